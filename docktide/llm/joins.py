"""Size-aware joins against lookup tables with variable-width rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.operators.skew import lookup_join

# Row size assumed by the broadcast threshold of ``lookup_join``.
NARROW_ROW_BYTES = 64


def size_weighted_row_count(df: DataFrame) -> int:
    """Count rows, weighting each by its JSON size in units of ``NARROW_ROW_BYTES``, rounded up."""
    n_bytes = F.octet_length(F.to_json(F.struct("*")))
    return df.agg(F.sum(F.ceil(n_bytes / NARROW_ROW_BYTES))).first()[0] or 0


def size_aware_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_col: str,
    how: str,
) -> DataFrame:
    """Run a ``lookup_join`` that broadcasts ``lookup_df`` only if it is also small in bytes, allowing for long names or URLs."""
    return lookup_join(
        df,
        lookup_df,
        join_keys,
        salt_col,
        how,
        max_table_rows=size_weighted_row_count(lookup_df),
    )
