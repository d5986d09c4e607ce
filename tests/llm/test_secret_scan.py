"""Tests for known secret patterns against Python regexes, and for the randomness tests on generated keys.

All keys, passwords and tokens in this file are fake test data and grant no access.
"""

import hashlib
import math
import random
import re
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from docktide.llm import queries
from docktide.llm.randomness import run_randomness_tests
from tests.llm.corpus import sample
from tests.support import to_sorted_tuples

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_randomness_p_values_match_reference_values(spark):
    token = "0f1e2d3c0f1e2d3c0f1e2d3c4b"
    centred = [int(symbol, 16) - 7.5 for symbol in token]
    serial_z_score = (
        sum(a * b for a, b in zip(centred, centred[1:])) / (255 / 12) / math.sqrt(25)
    )
    p_values = spark.range(1).select(run_randomness_tests(F.lit(token))).first()[0]
    # Chi-squared is 19.54 on 15 degrees of freedom for the symbols, and 2.55 on 2 for digits, vowels and consonants.
    assert p_values["symbols"] == pytest.approx(2 * 0.190, abs=0.005)
    assert p_values["classes"] == pytest.approx(math.exp(-2.554 / 2), abs=0.005)
    assert p_values["runs"] == pytest.approx(2 * NormalDist().cdf(-12 / 2.5), rel=0.1)
    assert p_values["serial"] == pytest.approx(
        math.erfc(abs(serial_z_score) / math.sqrt(2)), rel=0.1
    )
