"""Reproducible hashes for splits, folds and sampling.

They are computed from the row's key alone, with ``md5`` (which every SQL
engine offers), so a row lands in the same split whatever the file layout,
partitioning or order of the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(*parts) -> Column:
    """``part1:part2:...`` with numbers in decimal."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def md5_hex(*parts) -> Column:
    """md5 hex text of ``key_text(parts)`` (UTF-8)."""
    return F.md5(key_text(*parts))


def md5_prefix_int(*parts) -> Column:
    """The first 8 hex digits of the md5, read as an unsigned 32-bit integer."""
    return F.conv(F.substring(md5_hex(*parts), 1, 8), 16, 10).cast("long")
