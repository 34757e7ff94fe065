"""Passages that several documents share, wherever they stand in them.

Texts are cut into short paragraphs at places that their own words decide: a word
begins a paragraph if its hash is the smallest among its neighbours'. A passage
therefore falls into the same paragraphs in each document that holds it, also when
it was pasted into the middle of a line. Paragraphs that share a minwise hash in one
of BANDS single-row bands, the setting with the highest recall, are compared by their
exact Jaccard similarity and grouped through such links. Runs of neighbouring
paragraphs that other documents hold too are the shared passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailhouse.llm.links import similar_groups
from retailhouse.llm.near_duplicates import exact_comparisons
from retailhouse.llm.scratch import written
from retailhouse.llm.words import mix, occurrence_cells, shingle_hashes, slices, word_hashes

BANDS = 2
SIMILARITY = 0.8
#: Words on either side that a paragraph's first word is compared with.
REACH = 6
#: Words in whole paragraphs that make a shared passage: half of 50, as the paragraphs at both ends of a passage also hold other words.
LEAST_WORDS = 25


def paragraph_starts(words: np.ndarray, bounds: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Indices of the words that begin a paragraph; the first word of a text always does."""
    if not len(words):
        return np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    rank = mix(words, 11)
    least = np.ones(len(words), bool)
    for k in range(1, reach + 1):
        same = owner[k:] == owner[:-k]
        least[k:] &= ~same | (rank[k:] < rank[:-k])
        least[:-k] &= ~same | (rank[:-k] <= rank[k:])
    least[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(least)


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            words, bounds = word_hashes(texts)
            starts = paragraph_starts(words, bounds)
            if not len(starts):
                continue
            owner = np.searchsorted(bounds, starts, "right") - 1
            ends = np.append(starts, len(words))
            shingles, kept = shingle_hashes(words, ends)
            place = np.arange(len(words)) - np.repeat(starts, np.diff(ends))
            with np.errstate(over="ignore"):
                content = np.add.reduceat(mix(words + mix(place.astype(np.uint64), 3)), starts)
            keys = np.stack([np.minimum.reduceat(mix(shingles, 20 + band), kept[:-1]) for band in range(BANDS)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)).take(pa.array(owner)), pa.array((starts - bounds[owner]).astype(np.int32)), pa.array(np.diff(ends).astype(np.int32)), pa.array(content.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1).view(np.int64)))],
                names=["doc_id", "start_word", "n_words", "content", "keys"])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted shingle hashes of the paragraphs that are listed with each text."""
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            words, bounds = word_hashes(texts)
            lists = batch.column(2).slice(first, len(texts))
            content, start, size = lists.flatten().flatten()
            size = size.to_numpy().astype(np.int64)
            begins = np.repeat(bounds[:-1], lists.value_lengths().to_numpy()) + start.to_numpy()
            ends = np.concatenate([[0], np.cumsum(size)])
            own = words[np.repeat(begins - ends[:-1], size) + np.arange(ends[-1])]
            shingles, kept = shingle_hashes(own, ends)
            owner = np.repeat(np.arange(len(size)), np.diff(kept))
            cells = np.unique(owner.astype(np.uint64) << np.uint64(32) | occurrence_cells(shingles, owner) & np.uint64(0xFFFFFFFF))
            offsets = 4 * np.searchsorted(cells >> np.uint64(32), np.arange(len(size) + 1))
            profile = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(cells.astype(np.uint32))])
            yield pa.RecordBatch.from_arrays([content, profile], names=["node", "profile"])


def rare_cell_buckets(members: DataFrame, similarity: float) -> DataFrame:
    """(bucket, node): the buckets of ``members`` (bucket, node, profile) cut into finer ones, which similar nodes still share.

    A node lacks few of its cells in any similar one, so one of its rarest cells, taken one more than it
    may lack, is also among the rarest of the other. A phrase that very many paragraphs hold thus makes no candidates alone.
    """
    size = (F.length("profile") / 4).cast("int")
    lacking = (size - F.ceil(similarity * size - 1e-9)).cast("int")
    cells = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.substring(F.col("profile"), 4 * i + 1, F.lit(4)))
    held = members.select("bucket", "node", lacking.alias("lacking"), F.explode(cells).alias("cell"))
    holders = held.groupBy("bucket", "cell").agg(F.count(F.lit(1)).alias("holders"))
    rarest = held.join(holders, ["bucket", "cell"]).groupBy("bucket", "node").agg(
        F.first("lacking").alias("lacking"), F.sort_array(F.collect_list(F.struct("holders", "cell"))).alias("cells"))
    keys = rarest.select("bucket", "node", F.explode(F.slice("cells", F.lit(1), F.col("lacking") + 1)).alias("key")).where("key.holders > 1")
    return keys.select(F.xxhash64("bucket", "key.cell").alias("bucket"), "node")


def shared_passages(docs: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, start_word, n_words, first_doc_id, removed), one row for each shared passage of each document.

    start_word counts the text's words from 0, n_words covers the whole paragraphs of
    the passage. first_doc_id is the smallest id among the documents that hold all its
    paragraphs, or similar ones; that document keeps the passage, and it is removed from the
    others. Where the next paragraphs have another keeper, a new passage begins, so one copy
    of each paragraph always stays. ``least_words`` counts neighbouring passages together. A text that
    is null, empty or unlike all others has no rows. Rows with a null id are left out, and
    rows that repeat an id do not make a passage shared.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    paragraphs = written(texts.mapInArrow(_paragraphs, "doc_id long, start_word int, n_words int, content long, keys array<long>"), "paragraphs")
    several = written(
        paragraphs.select("content", F.explode("keys").alias("bucket")).groupBy("bucket")
        .agg(F.min("content").alias("lo"), F.max("content").alias("hi")).where("lo <> hi").select("bucket"), "several")
    members = written(
        paragraphs.select("doc_id", "start_word", "n_words", "content", F.explode("keys").alias("bucket")).join(several, "bucket")
        .groupBy("bucket", "content").agg(F.min("doc_id").alias("doc_id"), F.min_by(F.struct("start_word", "n_words"), "doc_id").alias("place")), "members")

    def profiled(nodes: DataFrame) -> DataFrame:
        listed = members.join(nodes.withColumnRenamed("node", "content"), "content").groupBy("content").agg(F.min(F.struct("doc_id", "place")).alias("at"))
        listed = listed.select("at.doc_id", F.struct("content", "at.place.start_word", "at.place.n_words").alias("paragraph"))
        listed = written(listed.groupBy("doc_id").agg(F.collect_list("paragraph").alias("listed")), "listed")
        own = texts.join(listed, "doc_id").select("doc_id", "text", "listed").mapInArrow(_profiles, "node long, profile binary")
        return written(own.dropDuplicates(["node"]), "profiles")

    # built once for all paragraphs that may be compared, as it takes a pass over the texts
    profiles = profiled(members.select(F.col("content").alias("node")).distinct())
    nodes = members.select("bucket", F.col("content").alias("node"), F.lit(0).cast("long").alias("bits"))
    labels, _ = similar_groups(
        nodes, 0, lambda wanted: profiles.join(wanted, "node"), *exact_comparisons(similarity),
        finer=lambda crowded: rare_cell_buckets(crowded.join(profiles, "node"), similarity))
    holders = written(
        paragraphs.groupBy("content").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
        .join(labels.withColumnRenamed("node", "content"), "content", "left").where("lo <> hi or group is not null"), "holders")
    groups = holders.groupBy(F.coalesce("group", "content").alias("group")).agg(F.min("lo").alias("first"), F.max("hi").alias("last")).where("first <> last")
    shared = written(
        holders.select("content", F.coalesce("group", "content").alias("group")).join(groups, "group").select("content", "first"), "shared")

    in_order = Window.partitionBy("doc_id").orderBy("start_word")
    found = paragraphs.select("doc_id", "start_word", "n_words", "content").join(shared, "content").dropDuplicates(["doc_id", "start_word"])
    follows = F.col("start_word") == F.lag(F.col("start_word") + F.col("n_words")).over(in_order)
    same_keeper = F.col("first") == F.lag("first").over(in_order)
    numbered = lambda goes_on: F.sum(F.when(goes_on, 0).otherwise(1)).over(in_order)
    runs = found.select("*", numbered(follows).alias("run"), numbered(follows & same_keeper).alias("passage"))
    long_enough = runs.withColumn("in_run", F.sum("n_words").over(Window.partitionBy("doc_id", "run"))).where(F.col("in_run") >= least_words)
    passages = long_enough.groupBy("doc_id", "passage").agg(F.min("start_word").alias("start_word"), F.sum("n_words").cast("int").alias("n_words"), F.first("first").alias("first_doc_id"))
    return passages.select("doc_id", "start_word", "n_words", "first_doc_id", (F.col("first_doc_id") != F.col("doc_id")).alias("removed"))
