"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken

from docktide.llm import queries
from docktide.llm.byte_bpe import Vocabulary, decode_tokens, encode_texts
from tests.llm.corpus import make_df, generate_text, sample
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_leftmost_lowest_rank_pair_first(spark):
    small_vocabulary = Vocabulary(
        pa.array(
            [
                *(bytes([byte]) for byte in range(256)),
                b"aa",
                b"bc",
                b"ab",
                b"aaaa",
                b"xyz",
            ]
        )
    )
    encoded_df = encode_texts(
        make_df(spark, enumerate(["aaa", "abc", "aaaaa", "xyz", "xyzx"])),
        small_vocabulary,
    )
    expected = [[256, 97], [97, 257], [259, 97], [260], list(b"xyzx")]
    assert to_sorted_tuples(encoded_df, "doc_id", "token_ids") == list(
        enumerate(expected)
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rng = random.Random(0)
    symbols = " \t\n\r\0\x1c\x85\xa0\u2003\u180e\ufeff'sltre019é漢😀\u0301Ⅷ_!"
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "It's I'LL  we've\n\n",
        generate_text(rng, 50_000),
        "a" * 20_001,
        " " * 4096,
    ]
    texts += [
        "".join(rng.choices("etaoin", k=size))
        for size in (2, 15, 16, 17, 255, 256, 30_000)
    ]
    texts += ["".join(rng.choices(symbols, k=60)) for _ in range(200)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    decoded_df = decode_tokens(
        encode_texts(make_df(spark, rows), vocabulary), vocabulary
    )
    assert to_sorted_tuples(decoded_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[], [0], None, [0, None], [-1], [0, len(vocabulary.tokens)]]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "n int, token_ids array<int>"
    )
    assert to_sorted_tuples(decode_tokens(df, vocabulary), "n", "decoded") == list(
        enumerate([b"", b"!", *[None] * 4])
    )


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        encode_texts(make_df(spark, []), Vocabulary(pa.array([b"a"])))


def test_handles_empty_input(spark, vocabulary):
    assert (
        decode_tokens(
            encode_texts(make_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_sample_data_matches_tiktoken(spark, sample_dir, library):
    def compute_digests(doc):
        token_ids = library.encode_ordinary(doc["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert to_sorted_tuples(queries.token_digests(spark, sample_dir)) == sorted(
        map(compute_digests, sample(sample_dir))
    )
