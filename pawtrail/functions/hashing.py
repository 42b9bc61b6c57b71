"""Seeded hashes that order and assign files reproducibly.

The key is the file name, so moving the corpus root changes nothing. Both the
exact split (rank by hash) and the threshold split (compare a hash fraction
with cumulative fractions) use the same digest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(key: Column | str, seed: int = 7) -> Column:
    """Lowercase hex MD5 of the UTF-8 text ``'<seed>:' + key``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key) if isinstance(key, str) else key))


def hash_fraction(digest: Column) -> Column:
    """First 8 hex digits of a digest as an unsigned integer over 2^32, in [0, 1)."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_bucket(digest: Column, digits: int) -> Column:
    """Leading hex digits of a digest: a range bucket that keeps hash order."""
    return F.substring(digest, 1, digits)
