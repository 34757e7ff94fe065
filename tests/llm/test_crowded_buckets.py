"""Buckets that very many items share because of one common phrase; the items are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np

from retailhouse.llm.links import similar_groups
from retailhouse.llm.near_duplicates import exact_comparisons
from retailhouse.llm.passages import rare_cell_buckets


def test_a_common_phrase_alone_makes_no_candidates(spark):
    rng = random.Random(5)
    cells = {n: {1, 2, *rng.sample(range(10, 1 << 32), rng.randint(3, 9))} for n in range(300)}
    for n in range(300, 340):  # similar to another one: a cell more or less
        near = sorted(cells[n - 300])
        cells[n] = set(near[:-1]) if n % 2 and len(near) > 5 else {*near, rng.randrange(10, 1 << 32)}
    rows = [(9, n, bytearray(np.array(sorted(c), np.uint32).tobytes())) for n, c in cells.items()]
    members = spark.createDataFrame(rows, "bucket long, node long, profile binary")
    similar = {(a, b) for a, b in itertools.combinations(cells, 2) if len(cells[a] & cells[b]) >= 0.8 * len(cells[a] | cells[b])}

    buckets: dict[int, set[int]] = {}
    for r in rare_cell_buckets(members.select("bucket", "node", "profile"), 0.8).collect():
        buckets.setdefault(r.bucket, set()).add(r.node)
    candidates = {pair for nodes in buckets.values() for pair in itertools.combinations(sorted(nodes), 2)}
    assert len(similar) > 20 and similar <= candidates
    assert len(candidates) <= 3 * len(similar)

    profiles = members.select("node", "profile")
    labels, _ = similar_groups(
        members.selectExpr("bucket", "node", "0L bits"), 0, lambda wanted: profiles.join(wanted, "node"), *exact_comparisons(0.8),
        finer=lambda crowded: rare_cell_buckets(crowded.join(profiles, "node"), 0.8))
    groups = {r.node: r.group for r in labels.collect()}
    assert all(groups[a] == groups[b] for a, b in similar) and set(groups) == {n for pair in similar for n in pair}
