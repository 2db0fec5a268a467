"""Checksums for detecting changes in a set of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows_digest(*columns: str) -> Column:
    """Return an aggregate checksum of the given columns that is independent of row order."""
    hash_inputs = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return F.expr(
        f"concat_ws(':', count(*), sum(CAST(xxhash64({hash_inputs}) AS decimal(38, 0))))"
    )
