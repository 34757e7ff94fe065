"""Near-duplicate documents by weighted minwise hashing with darts.

A document is a set of five-word shingles, each weighted with its number of
occurrences. Every unit of weight is a region at which hashed darts are thrown
at exponentially distributed times; each dart belongs to one of ``COORDINATES``
coordinates, and the earliest dart of a coordinate is its signature value. Long
documents need only the darts of a short time, so the work per shingle is one
comparison for most of them, and two documents agree in a coordinate with the
probability of their weighted Jaccard similarity.

Signatures are cut into bands; documents that agree in a band are candidates and
are compared exactly. Groups are connected through such links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.links import similar_groups
from retailhouse.llm.scratch import without_ids, written
from retailhouse.llm.words import mix, occurrence_cells, shingle_hashes, slices, word_hashes

COORDINATES = 64
BAND_ROWS = 4
SIMILARITY = 0.8
#: Width of the membership matrix when blocks are compared; it bounds a task's memory.
REGIONS_AT_ONCE = 4096
#: Signatures of documents with the wanted similarity differ in a tenth of their lowest bits; four deviations more are let through.
BIT_RADIUS = 16

SIGNATURE = "node long, c1 long, c2 long, bits long, bands array<long>"


def dart_signatures(cells: np.ndarray, bounds: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` values for each text; its unit regions are cells[bounds[i]:bounds[i + 1]].

    A text without regions gets zeros.
    """
    counts = np.diff(bounds)
    times = np.full((len(counts), coordinates), np.inf)
    values = np.zeros((len(counts), coordinates), np.uint64)
    todo = np.flatnonzero(counts)
    darts = coordinates * (np.log(coordinates) + 3)
    while len(todo):
        limit = darts / counts[todo]
        owner = np.repeat(np.arange(len(todo)), counts[todo])
        at = np.arange(len(owner)) - np.repeat(np.cumsum(counts[todo]) - counts[todo], counts[todo])
        live = cells[np.repeat(bounds[:-1][todo], counts[todo]) + at]
        clock = np.zeros(len(live))
        throw = 0
        while len(live):
            dart = mix(live, 2 * throw + 1)
            chance = ((dart >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
            left = limit[owner] - clock
            hit = np.flatnonzero(chance >= np.exp(-left))
            live, owner, dart = live[hit], owner[hit], dart[hit]
            clock = clock[hit] - np.log(chance[hit])
            tag = mix(dart, 2 * throw + 2)
            column = (tag % np.uint64(coordinates)).astype(np.int64)
            order = np.lexsort((clock, column, owner))
            key = owner[order] * coordinates + column[order]
            lead = order[np.flatnonzero(np.diff(key, prepend=-1))]
            row, col = todo[owner[lead]], column[lead]
            sooner = clock[lead] < times[row, col]
            times[row[sooner], col[sooner]] = clock[lead][sooner]
            values[row[sooner], col[sooner]] = tag[lead][sooner] | np.uint64(1 << 63)
            throw += 1
        todo = todo[np.isinf(times[todo]).any(axis=1)]  # a coordinate without a dart: go on for longer
        darts *= 2
    return mix(values, 7)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            words, bounds = word_hashes(texts)
            shingles, kept = shingle_hashes(words, bounds)
            owner = np.repeat(np.arange(len(texts)), np.diff(kept))
            values = dart_signatures(occurrence_cells(shingles, owner), kept)
            has = np.flatnonzero(np.diff(bounds))
            if not len(has):
                continue
            place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
            with np.errstate(over="ignore"):
                whole = [np.add.reduceat(mix(words + mix(place.astype(np.uint64), s)), bounds[:-1][has]) for s in (3, 4)]
                bands = values[has].reshape(len(has), -1, BAND_ROWS)
                turn = mix(np.arange(BAND_ROWS, dtype=np.uint64), 5) | np.uint64(1)
                band = mix((bands * turn).sum(axis=2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64))
                bits = ((values[has][:, :64] & np.uint64(1)) << np.arange(min(64, values.shape[1]), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
            flat = pa.array(band.reshape(-1).view(np.int64))
            ends = pa.array(np.arange(len(has) + 1, dtype=np.int32) * band.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)).take(pa.array(has)), *(pa.array(w.view(np.int64)) for w in whole), pa.array(bits.view(np.int64)), pa.ListArray.from_arrays(ends, flat)],
                names=["node", "c1", "c2", "bits", "bands"])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted 32-bit region hashes of each text."""
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            shingles, kept = shingle_hashes(*word_hashes(texts))
            cells = occurrence_cells(shingles, np.repeat(np.arange(len(texts)), np.diff(kept))).astype(np.uint32)
            packed = [np.unique(cells[a:b]).tobytes() for a, b in zip(kept[:-1], kept[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(packed, pa.binary())], names=["node", "profile"])


def jaccard_similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, similarity) of rows (a, b, and the sorted region hashes of both)."""
    for batch in batches:
        scores = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            a, b = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
            both = len(np.intersect1d(a, b, assume_unique=True))
            scores.append(both / max(1, len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], names=["a", "b", "similarity"])


def block_links(rows: pa.Table, similarity: float) -> pa.Table:
    """Links (a, b) that join the groups of one block pair, as few as it takes.

    Shared regions of all pairs are counted at once, as the product of the blocks'
    membership matrix with itself, a range of regions at a time.
    """
    node, group, part = (rows[name].to_numpy() for name in ("node", "group", "part"))
    cells = [np.frombuffer(p.as_buffer(), np.uint32) for chunk in rows["profile"].chunks for p in chunk]
    sizes = np.array([len(c) for c in cells])
    _, region, holders = np.unique(np.concatenate(cells), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(cells)), sizes)
    several = holders > 1
    owner, region = owner[several[region]], (np.cumsum(several) - 1)[region[several[region]]]
    order = np.argsort(region, kind="stable")
    owner, region = owner[order], region[order]
    both = np.zeros((len(cells), len(cells)), np.float32)
    for low in range(0, int(several.sum()), REGIONS_AT_ONCE):
        first, last = np.searchsorted(region, [low, low + REGIONS_AT_ONCE])
        held = np.zeros((len(cells), REGIONS_AT_ONCE), np.float32)
        held[owner[first:last], region[first:last] - low] = 1
        both += held @ held.T
    alike = both >= similarity * np.maximum(1, sizes[:, None] + sizes[None, :] - both)
    alike &= (node[:, None] < node[None, :]) & (group[:, None] != group[None, :])
    if rows["i"][0] != rows["j"][0]:
        alike &= part[:, None] != part[None, :]
    above: dict[int, int] = {}

    def top(label: int) -> int:
        while label in above:
            label = above[label]
        return label

    links = []
    for a, b in np.argwhere(alike).tolist():
        x, y = top(int(group[a])), top(int(group[b]))
        if x != y:
            above[max(x, y)] = min(x, y)
            links.append((a, b))
    at = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": node[at[:, 0]], "b": node[at[:, 1]]})


def exact_comparisons(similarity: float) -> tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]:
    """The comparisons of pairs and of blocks that ``similar_groups`` takes, for profiles of region hashes."""

    def similar(pairs: DataFrame) -> DataFrame:
        scored = pairs.mapInArrow(jaccard_similarities, "a long, b long, similarity double")
        return scored.where(F.col("similarity") >= similarity).select("a", "b")

    def similar_in_blocks(dealt: DataFrame) -> DataFrame:
        def compare(rows: pa.Table) -> pa.Table:
            return block_links(rows, similarity)

        return dealt.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")

    return similar, similar_in_blocks


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """(id, group_id, group_size, links) with one row for each distinct id.

    group_id is the smallest id among the documents that links lead to, where a
    link is a weighted Jaccard similarity of ``similarity`` or more; copies with
    equal words always share a group. links counts the different texts that the
    document's text is linked to directly in the search for groups. A text that is
    null, empty or without words is alone in its group; so is a text that resembles
    no other. Rows repeated with the same id count once; rows with a null id are
    left out. Texts are compared whole, whatever their length.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
    signed = written(texts.mapInArrow(_signatures, SIGNATURE), "signatures")
    contents = written(signed.groupBy("c1", "c2").agg(F.min("node").alias("first"), F.min("bits").alias("bits"), F.min("bands").alias("bands")), "contents")
    members = contents.select(F.col("first").alias("node"), "bits", F.explode("bands").alias("bucket"))

    def profiled(nodes: DataFrame) -> DataFrame:
        own = texts.join(nodes, "node", "left_semi").mapInArrow(_profiles, "node long, profile binary")
        return written(own.dropDuplicates(["node"]), "profiles")

    labels, links = similar_groups(members, BIT_RADIUS, profiled, *exact_comparisons(similarity))
    degree = links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").agg(F.count(F.lit(1)).alias("links"))
    groups = contents.select("c1", "c2", "first").join(labels.withColumnRenamed("node", "first"), "first", "left").join(degree, "first", "left")
    classes = signed.select("node", "c1", "c2").join(groups, ["c1", "c2"]).groupBy("node").agg(
        F.min(F.coalesce("group", "first")).alias("group"), F.max("links").alias("links"))
    found = written(
        texts.select("node").distinct().join(classes, "node", "left")
        .select("node", F.coalesce("group", "node").alias("group_id"), F.coalesce("links", F.lit(0)).alias("links")), "groups")
    sizes = found.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return found.join(sizes, "group_id").select(F.col("node").alias(id_column), "group_id", "group_size", "links")


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``, once.

    Documents with a null id are kept. Of rows that repeat an id, one is kept.
    """
    groups = near_duplicate_groups(docs, similarity=similarity)
    dropped = groups.where("group_id <> doc_id").select("doc_id")
    kept = without_ids(docs, dropped)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc_id")
    listed = repeated.select(F.col("doc_id").alias("listed"))
    once = kept.join(listed, kept["doc_id"] == listed["listed"], "left_semi").dropDuplicates(["doc_id"])
    return without_ids(kept, repeated).unionAll(once)
