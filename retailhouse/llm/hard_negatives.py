"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are rotated and written as a short sum of sign vectors. Each term keeps one bit a
component and one number, how far the vector reaches along its sign vector (its alignment);
what no term covers is kept as a length only. The inner product with an anchor is then
estimated by counting bits, and by the Cauchy-Schwarz inequality it can miss the truth by no
more than the product of the uncovered lengths. So every pair has an interval that holds its
score for certain. Pairs whose interval cannot reach the result are left out, and the others
are scored on the original whole numbers. Nothing is lost to the estimate.

Rows and anchors are dealt into blocks of bounded size, and one task compares two blocks.
A block of rows is sent once per ANCHOR_BLOCK anchors: some megabytes for a task of many
seconds. Labels play no part in dealing, so a label that most rows carry is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailhouse.llm.scratch import written

#: Sign vectors per row. Each one leaves about three fifths of the length that the earlier ones left.
LEVELS = 4
#: Bits that an anchor's components are rounded to for counting.
GRADES = 6
ROW_BLOCK = 4_096
ANCHOR_BLOCK = 16_384
#: Anchors that a task compares with its rows at a time.
ANCHORS_AT_ONCE = 64
#: Pairs scored at a time.
PAIRS_AT_ONCE = 65_536
#: Vectors of whole numbers must be shorter than this, so that scores and their hundredfold fit 64 bits.
LONGEST = 2.0**27

_CODED = "vec_id long, label long, size int, vector array<long>, codes array<long>, alignment array<double>, rest double"


@cache
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def packed_bits(flags: np.ndarray) -> np.ndarray:
    """The last axis of truth values as 64-bit words, filled up with zeros."""
    room = -flags.shape[-1] % 64
    return np.packbits(np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, room)]), axis=-1).view(np.uint64)


def sign_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, alignment, rest) of each vector: code words and mean reach per level, and the uncovered length."""
    left = vectors @ rotation(vectors.shape[1])
    codes, alignment = [], []
    for _ in range(LEVELS):
        up = left > 0
        reach = np.abs(left).mean(axis=1)
        left = left - np.where(up, reach[:, None], -reach[:, None])
        codes.append(packed_bits(up))
        alignment.append(reach)
    return np.stack(codes, axis=1), np.stack(alignment, axis=1), np.linalg.norm(left, axis=1)


def score_intervals(anchors: np.ndarray, lengths: np.ndarray, codes: np.ndarray, alignment: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(least, most), anchors by rows: bounds of each inner product, from the rows' codes and ``lengths`` alone."""
    size = anchors.shape[1]
    turned = anchors @ rotation(size)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**GRADES - 1), 1e-300)
    grades = np.rint((turned - low) / step).astype(np.uint8)
    missed = np.linalg.norm(turned - low - step * grades, axis=1)
    planes = [packed_bits(grades >> bit & 1) for bit in range(GRADES)]
    total = grades.sum(axis=1, dtype=np.int64)[:, None]
    estimate = np.zeros((len(anchors), len(codes)))
    for level in range(LEVELS):
        own = codes[:, level]
        ups = np.bitwise_count(own).sum(axis=1, dtype=np.int64)
        graded = np.zeros(estimate.shape, np.int64)
        for bit, plane in enumerate(planes):
            for word in range(own.shape[1]):
                graded += np.bitwise_count(plane[:, word, None] & own[:, word]).astype(np.int64) << bit
        estimate += alignment[:, level] * (low * (2 * ups - size) + step * (2 * graded - total))
    own = np.linalg.norm(anchors, axis=1)[:, None]
    # the last term covers the rounding of floating-point numbers
    reach = own * rest + missed[:, None] * (lengths + rest) + 1e-9 * (own * lengths + 1)
    return estimate - reach, estimate + reach


def first_of_each(owner: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` entries of each owner: highest score first, then smallest id."""
    order = np.lexsort((ids, -scores, owner))
    owner = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(owner, owner) < k]


def _matrix(column: pa.ChunkedArray, rows: int, kind: type) -> np.ndarray:
    flat = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks]
    return np.concatenate(flat).astype(kind, copy=False).reshape(rows, -1)


def _best(anchors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], allowed: np.ndarray, lowest: np.ndarray, highest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of the first ``k`` allowed rows of each anchor that score from ``lowest`` to ``highest``.

    A row is scored if its interval meets the range and reaches as high as the k-th of
    those that lie in the range for certain.
    """
    least, most = bounds
    sure = np.where(allowed & (least >= lowest[:, None]) & (most <= highest[:, None]), least, -np.inf)
    reached = np.partition(sure, -k, axis=1)[:, -k, None] if sure.shape[1] >= k else -np.inf
    at, row = np.nonzero(allowed & (most >= lowest[:, None]) & (least <= highest[:, None]) & (most >= reached))
    scores = np.zeros(len(at), np.int64)
    for i in range(0, len(at), PAIRS_AT_ONCE):
        part = slice(i, i + PAIRS_AT_ONCE)
        scores[part] = np.einsum("ij,ij->i", anchors[at[part]], vectors[row[part]])
    inside = (scores >= lowest[at]) & (scores <= highest[at])
    at, row, scores = at[inside], row[inside], scores[inside]
    chosen = first_of_each(at, scores, ids[row], k)
    return at[chosen], row[chosen], scores[chosen]


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            own = pa.Table.from_batches([batch]).filter(pa.array(sizes == size))
            vectors = _matrix(own["vector"], len(own), np.int64)
            codes, alignment, rest = sign_codes(vectors.astype(np.float64))
            ends = lambda width: pa.array(np.arange(len(own) + 1, dtype=np.int32) * width)
            flat = codes.reshape(len(own), -1).view(np.int64)
            own = own.append_column("codes", pa.ListArray.from_arrays(ends(flat.shape[1]), pa.array(flat.reshape(-1))))
            own = own.append_column("alignment", pa.ListArray.from_arrays(ends(LEVELS), pa.array(alignment.reshape(-1))))
            yield from own.append_column("rest", pa.array(rest)).combine_chunks().to_batches()


def coded_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Each sound row once, with its whole numbers, sign codes, alignments and uncovered length."""
    v = F.col("embedding")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(v) > 0)
    # floating point until the length is known, as a huge number would not fit a long
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double"))
    short = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < LONGEST**2
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector")).where(short)
    once = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    once = once.select("vec_id", "row.label", F.size("row.vector").alias("size"), F.col("row.vector").cast("array<long>").alias("vector"))
    return written(once.mapInArrow(_encode, _CODED), "codes")


def _compared(coded: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """``search`` of every block of rows with every block of anchors of the same vector size."""
    counts = coded.agg(F.count(F.lit(1))).first()[0], anchors.agg(F.count(F.lit(1))).first()[0]
    blocks, anchor_blocks = (max(1, -(-n // most)) for n, most in zip(counts, (ROW_BLOCK, ANCHOR_BLOCK), strict=True))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = coded.withColumn("block", dealt(blocks)).withColumn("anchor_block", every(anchor_blocks))
    asked = anchors.withColumn("anchor_block", dealt(anchor_blocks)).withColumn("block", every(blocks))
    keys = ["size", "block", "anchor_block"]
    return rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding. Components are multiplied by ``scale`` and
    rounded down to whole numbers; a score is the inner product of two such vectors. An
    anchor's positives are the ``positives`` highest-scoring other rows of its label. For each
    of them, the ``negatives`` highest-scoring rows of other labels are returned whose score is
    at most the positive's and at least ``least_percent`` of it. Equal scores are ranked by
    vec_id. With fewer rows than asked for, all are returned; a positive without such rows, or
    with a negative score, has none.

    Rows with a null id, label or vector, an empty vector, or a null, infinite or undefined
    component take no part, nor do vectors of whole numbers longer than LONGEST. Vectors of
    different sizes are never compared. An id that is repeated counts once, with its smallest
    label and vector.
    """
    coded = coded_vectors(vectors, scale)
    anchors = coded.where(is_anchor).select("vec_id", "label", "size", "vector")

    def parts(rows: pa.Table, asked: pa.Table):
        """The rows' ids and whole numbers, then some anchors at a time with the bounds of their scores."""
        if not len(rows) or not len(asked):
            return
        ids, labels, rest = (rows[name].to_numpy() for name in ("vec_id", "label", "rest"))
        held = _matrix(rows["vector"], len(rows), np.int64)
        codes = _matrix(rows["codes"], len(rows), np.int64).view(np.uint64).reshape(len(rows), LEVELS, -1)
        alignment = _matrix(rows["alignment"], len(rows), np.float64)
        lengths = np.linalg.norm(held.astype(np.float64), axis=1)
        for first in range(0, len(asked), ANCHORS_AT_ONCE):
            some = asked.slice(first, ANCHORS_AT_ONCE)
            wanted = _matrix(some["vector"], len(some), np.int64)
            same = some["label"].to_numpy()[:, None] == labels
            yield ids, held, some, wanted, same, score_intervals(wanted.astype(np.float64), lengths, codes, alignment, rest)

    def nearest_positives(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        for ids, held, some, wanted, same, bounds in parts(rows, asked):
            own = some["vec_id"].to_numpy()
            any_score = np.full(len(some), np.iinfo(np.int64).max)
            at, row, scores = _best(wanted, held, ids, bounds, same & (own[:, None] != ids), -any_score, any_score, positives)
            found.append(np.stack([own[at], ids[row], scores]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "positive_id", "positive_score"])

    def nearest_negatives(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        for ids, held, some, wanted, same, bounds in parts(rows, asked):
            own, lists = some["vec_id"].to_numpy(), some["positives"].to_pylist()
            for place in range(max(len(p) for p in lists)):
                has = np.array([i for i, p in enumerate(lists) if len(p) > place])
                positive, score = (np.array([lists[i][place][name] for i in has], np.int64) for name in ("positive_id", "positive_score"))
                lowest = -(-score * least_percent // 100)
                at, row, scores = _best(wanted[has], held, ids, (bounds[0][has], bounds[1][has]), ~same[has], lowest, score, negatives)
                found.append(np.stack([own[has][at], positive[at], ids[row], score[at], scores]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = _compared(coded, anchors, nearest_positives, "anchor_id long, positive_id long, positive_score long")
    near = near.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = written(anchors.join(near, "vec_id"), "positives")

    found = _compared(coded, asked, nearest_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
