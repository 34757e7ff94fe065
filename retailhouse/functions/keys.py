"""Surrogate keys computed from natural keys.

A key is a 64-bit hash of the natural key, so every executor derives the
same key for the same value without a global sequence, a sort or a join.
Each column's null indicator is hashed too, so ``('a', null)`` and
``(null, 'a')`` get different keys. The constraint check reports the rare
hash collision as a primary-key violation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column) -> Column:
    parts = []
    for col in cols:
        parts.extend([col, col.isNull()])
    return F.xxhash64(*parts)
