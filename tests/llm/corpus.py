"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
STOP_WORDS = "the of and to in a is that".split()

# Column names that the operators use internally, for testing name collisions with input columns.
CONFLICTING_COLUMNS = """doc version section size digest component leader kept removed leaks block body draw domain tokens
           count score lang_pred token_ids host path rule entries at a.b""".split()

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words. A quarter are stop words, and the rest rarely repeat."""
    return [
        rng.choice(STOP_WORDS) if n % 4 == 1 else "".join(rng.choices(SYLLABLES, k=3))
        for n in range(count)
    ]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate a single line of ``count`` random words."""
    return " ".join(words(rng, count))


def replace_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Return ``text`` with ``n_changes`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_changes):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def table(rows, schema: pa.Schema = DOCUMENT_SCHEMA) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing values with null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema: pa.Schema = DOCUMENT_SCHEMA):
    """Build a DataFrame from tuples, with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    arrow_table = table(rows, schema)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(2, schema.names[0])


def sample(data_dir: str, name: str = "documents") -> list[dict]:
    """Read all rows of a Parquet table in ``data_dir``."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_reference_sql(sql: str, data_dir, name: str = "documents") -> pa.Table:
    """Run a DuckDB query against one table in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.execute(
            f"create view {name} as from '{Path(data_dir, name)}.parquet'"
        )
        return pa.table(connection.sql(sql))
