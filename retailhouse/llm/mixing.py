"""Mix documents of overlapping sources so that each source meets its share of words.

Documents are first summed by membership pattern, the set of sources that they
belong to. A min-cost flow then routes the words of each pattern to the quotas of
its sources, where every further repetition of a word costs more than the one
before, so repeats spread as evenly as the quotas allow. Last, whole documents are
selected in a seeded order until each pattern has given what was routed from it.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailhouse.llm.scratch import written

MOST_REPEATS = 3
SHARE_CYCLE = (5, 2, 1)
#: The seeded order is cut into so many parts for each pattern, summed one by one.
_PARTS = 1024
#: Documents after the cut among which the last words of a quota are looked for.
_FILLERS = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_words(sizes: dict[str | None, int], weights: dict[str | None, float], most: int = MOST_REPEATS) -> dict[str | None, float]:
    """Share out the sum of ``sizes`` by weight; no source gets over ``most`` times its size, the others get the excess."""
    targets: dict[str | None, float] = {}
    open_sources, left = set(sizes), float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route(patterns: list[tuple[frozenset, int]], quotas: dict, most: int = MOST_REPEATS) -> list[int]:
    """Words to take of each pattern (sources, words): a flow to the quotas with the least cost of repetition.

    The k-th use of a word costs k. Patterns that share no source, directly or
    through others, are solved apart.
    """
    linked: dict = defaultdict(list)
    for i, (sources, _) in enumerate(patterns):
        for s in sources:
            linked[s].append(i)
    taken, seen = [0] * len(patterns), set()
    for begin in range(len(patterns)):
        if begin in seen:
            continue
        group, todo, sources = [], [begin], set()
        seen.add(begin)
        while todo:
            group.append(i := todo.pop())
            for s in patterns[i][0] - sources:
                sources.add(s)
                for k in linked[s]:
                    if k not in seen:
                        seen.add(k)
                        todo.append(k)
        for i, words in _cheapest_flow({i: patterns[i] for i in group}, {s: round(quotas[s]) for s in sources}, most).items():
            taken[i] = words
    return taken


def _cheapest_flow(patterns: dict[int, tuple[frozenset, int]], quotas: dict, most: int) -> dict[int, int]:
    """Successive cheapest paths from the start through patterns and sources to the end."""
    arcs: list[list] = []  # [to, capacity left, cost]; arc k ^ 1 runs backwards
    leaving: dict = defaultdict(list)

    def connect(a: object, b: object, capacity: int, cost: int) -> None:
        leaving[a].append(len(arcs))
        arcs.append([b, capacity, cost])
        leaving[b].append(len(arcs))
        arcs.append([a, 0, -cost])

    for i, (sources, words) in patterns.items():
        for use in range(1, most + 1):
            connect("start", ("pattern", i), words, use)
        for s in sources:
            connect(("pattern", i), ("source", s), most * words, 0)
    for s, quota in quotas.items():
        connect(("source", s), "end", quota, 0)
    height: dict = defaultdict(int)
    while True:
        distance, came, queue, tie = {"start": 0}, {}, [(0, 0, "start")], 0
        while queue:
            far, _, node = heapq.heappop(queue)
            if far > distance[node]:
                continue
            for k in leaving[node]:
                to, room, cost = arcs[k]
                reach = far + cost + height[node] - height[to]
                if room and reach < distance.get(to, float("inf")):
                    distance[to], came[to], tie = reach, k, tie + 1
                    heapq.heappush(queue, (reach, tie, to))
        if "end" not in distance:
            break
        farthest = max(distance.values())
        for node in list(leaving):
            height[node] += distance.get(node, farthest)
        path, node = [], "end"
        while node != "start":
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        amount = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= amount
            arcs[k ^ 1][1] += amount
    return {i: sum(arcs[k ^ 1][1] for k in leaving["start"] if arcs[k][0] == ("pattern", i)) for i in patterns}


def _fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each pattern's documents after the cut, those that fill what is left, largest first."""
    for frame in frames:
        chosen = []
        for row in frame.itertuples():
            left, docs = row.gap, sorted(row.after, key=lambda d: (-d["size"], d["spot"]))
            for doc in docs:
                if 0 < doc["size"] <= left:
                    chosen.append((row.pattern, doc["spot"], doc["tie"]))
                    left -= doc["size"]
            rest = [d for d in docs if d["size"] and (row.pattern, d["spot"], d["tie"]) not in chosen]
            if rest and abs(left - rest[-1]["size"]) < left:
                chosen.append((row.pattern, rest[-1]["spot"], rest[-1]["tie"]))
        yield pd.DataFrame(chosen, columns=["pattern", "spot", "tie"])


def mix_documents(docs: DataFrame, memberships: Column, size: Column, weights: dict | None = None, seed: int = 0, most: int = MOST_REPEATS) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken), one row for each row of ``docs``.

    memberships: array of the sources that a document belongs to; a null or empty
    array, or a null in it, is a source of its own. source is the first one by name,
    null last, and source_size and target are those of that source. Without ``weights``,
    sources weigh 5, 2, 1 in turn in order of their names. A document is taken whole,
    ``copies`` times, at most ``most``; taken is copies times size. The same rows and
    seed give the same mix. The table of sources and of the patterns in which they
    overlap is worked on by the driver; it has no row per document.
    """
    own = F.array_sort(F.array_distinct(F.coalesce(memberships, F.array(F.lit(None).cast("string")))))
    own = F.when(F.size(own) == 0, F.array(F.lit(None).cast("string"))).otherwise(own)
    rows = docs.select(F.col("doc_id"), own.alias("pattern"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    rows = written(
        rows.withColumn("spot", F.xxhash64("doc_id", F.lit(seed))).withColumn("tie", F.monotonically_increasing_id())
        .withColumn("part", F.shiftrightunsigned("spot", 64 - (_PARTS.bit_length() - 1)).cast("int")), "sizes")
    parts = written(rows.groupBy("pattern", "part").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")), "parts")
    patterns = [(frozenset(r.pattern), r.words, r.pattern) for r in parts.groupBy("pattern").agg(F.sum("words").alias("words")).collect()]
    sizes: dict = defaultdict(int)
    for sources, words, _ in patterns:
        for s in sources:
            sizes[s] += words
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights or {s: SHARE_CYCLE[i % len(SHARE_CYCLE)] for i, s in enumerate(order)}
    targets = target_words(sizes, weights, most)
    routed = route([(sources, words) for sources, words, _ in patterns], targets, most)
    plan = docs.sparkSession.createDataFrame(
        [(p, p[0], sizes[p[0]], targets[p[0]], take // words if words else 0, take % words if words else 0) for (_, words, p), take in zip(patterns, routed, strict=True)],
        "pattern array<string>, source string, source_size long, target double, rounds long, more long")

    ahead = Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("offset", F.coalesce(F.sum("words").over(ahead), F.lit(0))).withColumn("earlier", F.coalesce(F.sum("docs").over(ahead), F.lit(0)))
    cut = offsets.join(plan, "pattern").select("*", (F.col("offset") + F.col("words")).alias("end"))
    at_cut = cut.where("offset <= more and more < end and more > 0").select(
        "pattern", F.col("part").alias("first_part"), F.col("offset").alias("base"), (F.col("earlier") + F.col("docs") + _FILLERS).alias("enough"))
    around = cut.join(at_cut, "pattern").where("part >= first_part and earlier <= enough").select("pattern", "part", "base", "more")
    upto = Window.partitionBy("pattern").orderBy("part", "spot", "tie").rowsBetween(Window.unboundedPreceding, 0)
    near = written(rows.join(around, ["pattern", "part"]).withColumn("upto", F.col("base") + F.sum("size").over(upto)), "cut")
    inside = near.where("upto <= more").select("pattern", "spot", "tie")
    gaps = near.groupBy("pattern").agg((F.first("more") - F.coalesce(F.max(F.when(F.col("upto") <= F.col("more"), F.col("upto"))), F.first("base"))).alias("gap"))
    behind = near.where("upto > more").withColumn("rank", F.row_number().over(Window.partitionBy("pattern").orderBy("part", "spot", "tie"))).where(F.col("rank") <= _FILLERS)
    after = behind.groupBy("pattern").agg(F.collect_list(F.struct("size", "spot", "tie")).alias("after"))
    fill = gaps.join(after, "pattern").mapInPandas(_fill, "pattern array<string>, spot long, tie long")
    last = written(inside.unionAll(fill), "last").withColumn("once_more", F.lit(1))
    return (
        rows.join(cut, ["pattern", "part"]).join(last, ["pattern", "spot", "tie"], "left")
        .withColumn("copies", (F.col("rounds") + F.when((F.col("end") <= F.col("more")) & (F.col("more") > 0), 1).otherwise(F.coalesce("once_more", F.lit(0)))).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` as the mix of its sources takes them: a document stands in it as often as it is used.

    Documents that the mix does not use are left out; so are those of 0 words when
    their source is cut down. Rows that repeat a ``doc_id`` stand in it equally often, as
    often as the one used most; so do all rows with a null id.
    """
    uses = mix_documents(docs, F.array("source"), word_count(F.col("text")), seed=seed).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    whole = docs.select(F.struct("*").alias("doc"))
    used = whole.join(uses, F.col("doc.doc_id").eqNullSafe(uses["doc_id"])).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return used.select("doc.*")
