"""Document quality as an expected grade, learned from graded ratings.

The text is hashed into features: its words, the kinds of characters in each
token, kinds of neighbouring tokens, and repeated words. One set of weights is
shared by all grades, with an ordered threshold between neighbouring ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.ordinal import OrdinalModel, fit
from retailhouse.llm.words import run_hashes, run_starts, slices, text_bytes

FEATURES = 1 << 16
#: Kinds of bytes, one bit each: upper case, lower case, digit, sentence mark, other mark, beyond ASCII.
_KINDS = np.full(256, 16, np.uint8)
_KINDS[65:91], _KINDS[97:123], _KINDS[48:58], _KINDS[128:] = 1, 2, 4, 32
_KINDS[[44, 46, 58, 59, 63]] = 8


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) entries: each text's features, as shares of its tokens."""
    raw, bounds = text_bytes(texts)
    inside = raw > 32
    starts = run_starts(raw, bounds, inside)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    words = run_hashes(raw, inside, starts)
    kinds = np.bitwise_or.reduceat(np.where(inside, _KINDS[raw], 0).astype(np.uint8), starts).astype(np.int64)
    row = np.searchsorted(bounds, starts, "right") - 1
    before = np.concatenate([[False], row[1:] == row[:-1]])
    pair = np.where(before, np.roll(kinds, 1), 0) * 64 + kinds
    again = (before & (words == np.roll(words, 1))).astype(np.int64)
    half = FEATURES // 2
    feature = np.concatenate([(words % np.uint64(half)).astype(np.int64), half + pair, half + 4096 + again])
    share = 1 / np.bincount(row, minlength=len(texts))[row]
    return np.tile(row, 3), feature, np.tile(share, 3)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            row, feature, value = text_features(texts)
            keys, at = np.unique(row * FEATURES + feature, return_inverse=True)
            ends = np.searchsorted(keys, np.arange(len(texts) + 1) * FEATURES).astype(np.int32)
            flat = pa.array((keys % FEATURES).astype(np.int32)), pa.array(np.bincount(at, value, len(keys)).astype(np.float32))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *(pa.ListArray.from_arrays(pa.array(ends), x) for x in flat)], names=["grade", "feature", "value"])


def fit_quality(docs: DataFrame, ratings: DataFrame, most_rows: int = 8000) -> OrdinalModel:
    """Learn from ``ratings`` (doc_id, grade), of which ``most_rows`` at most are used, chosen by a hash of the id.

    Rows with a null id or grade take no part. Grades are whole numbers, any number of them.
    """
    rated = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade")).dropDuplicates(["doc_id"])
    sample = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("grade", "text")
        .mapInArrow(_features, "grade int, feature array<int>, value array<float>").toArrow()
    )
    entries = [rows.column(k).combine_chunks() for k in (1, 2)]
    feature, value = (np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in (e.chunks if isinstance(e, pa.ChunkedArray) else [e])] or [np.zeros(0)]) for e in entries)
    sizes = np.array([len(x) for x in rows.column(1).to_pylist()], np.int64)
    return fit(np.repeat(np.arange(len(sizes)), sizes), feature.astype(np.int64), value.astype(float), np.array(rows.column(0).to_pylist(), np.int64), FEATURES)


def quality_grades(docs: DataFrame, model: OrdinalModel, at_least: int, confidence: float = 0.5) -> DataFrame:
    """(doc_id, expected_grade, tail_probability, selected), one row for each row of ``docs``.

    tail_probability is that of a grade of ``at_least`` or more; a document is
    selected if it reaches ``confidence``. A null or empty text has no features and
    gets the grade that the thresholds alone give. Whole texts are scored.
    """
    column = int(np.searchsorted(model.grades, at_least)) - 1

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                row, feature, value = text_features(texts)
                scores = np.bincount(row, model.weights[feature] * value, len(texts))
                if column < 0:
                    tail = np.ones(len(texts))
                elif column < len(model.thresholds):
                    tail = model.above(scores)[:, column]
                else:
                    tail = np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(model.expected(scores)), pa.array(tail), pa.array(tail >= confidence)], names=["doc_id", "expected_grade", "tail_probability", "selected"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(graded, "doc_id long, expected_grade double, tail_probability double, selected boolean")
