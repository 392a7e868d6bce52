"""Tables of keys and values that an expression can look up in constant time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 1024  # a power of two


def bucket_of(key: Column) -> Column:
    return F.hash(key).bitwiseAND(F.lit(BUCKETS - 1))


@dataclass(frozen=True)
class Lookup:
    """Values by key: ``lookup[key]`` is NULL for an unknown key.

    Spark searches a map from start to end. ``buckets`` is therefore an array of small
    maps, and a key is only searched in the one that its hash points to.
    """

    buckets: Column

    def __getitem__(self, key: Column) -> Column:
        return F.get(self.buckets, bucket_of(key))[key]
