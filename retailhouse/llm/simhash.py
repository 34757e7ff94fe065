"""SimHash fingerprints of word lists, by DataFrame operations.

A fingerprint has 63 bits. Bit k is set if more than half of the words' hashes have
it. Three 21-bit counters share a long, so 21 sums count all bits, and they are
combined on each task before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LANE, _ONES = 21, 1 | 1 << 21 | 1 << 42


def with_simhash(rows: DataFrame, keys: list[str], words: str) -> DataFrame:
    """(keys, bits) for each distinct value of ``keys``, whose rows' ``words`` count together.

    Rows without words are left out. Lists of a million words or more, which the counters
    cannot hold, get a hash of what was counted: equal lists still have equal fingerprints.
    """
    return simhashes(rows.select(*keys, F.explode(words).alias("_word")).select(*keys, F.xxhash64("_word").alias("_hash")), keys)


def simhashes(hashed: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, bits) for each distinct value of ``keys``, from rows with one word's 64-bit ``_hash`` each."""
    sums = (F.try_sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_ONES))).alias(f"_c{i}") for i in range(_LANE))
    counts = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *sums)
    # with this added, a counter reaches the top bit of its lane if it is more than half of _n
    top = 1 << (_LANE - 1)
    counts = counts.withColumn("_fill", F.when(F.col("_n") < top, (F.lit(top) - 1 - F.floor(F.col("_n") / 2)) * F.lit(_ONES)))
    bits = [F.shiftleft(F.shiftrightunsigned(F.col(f"_c{i}") + F.col("_fill"), _LANE - 1).bitwiseAND(F.lit(_ONES)), i) for i in range(_LANE)]
    counted = F.xxhash64(*(f"_c{i}" for i in range(_LANE)))
    return counts.select(*keys, F.when(F.col("_fill").isNotNull(), reduce(Column.bitwiseOR, bits)).otherwise(counted).alias("bits"))


def near_bits(a: Column, b: Column, radius: int) -> Column:
    """True if two fingerprints differ in at most ``radius`` bits."""
    return F.bit_count(a.bitwiseXOR(b)) <= radius


def block_keys(bits: Column, radius: int, equal: int = 1) -> Column:
    """Lookup keys of a fingerprint: two within ``radius`` have one at least in common.

    The bits are cut into radius + equal blocks. ``radius`` changed bits leave ``equal`` of
    them untouched, so each choice of that many blocks is a key.
    """
    blocks = radius + equal
    edges = [63 * b // blocks for b in range(blocks + 1)]
    parts = [F.shiftrightunsigned(bits, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(n), *(parts[b] for b in chosen)) for n, chosen in enumerate(combinations(range(blocks), equal))))
