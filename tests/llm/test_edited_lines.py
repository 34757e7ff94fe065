"""Recall of repeated lines against the edit distance of every edited pair. The lines are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retailhouse.llm import fuzzy_lines


def test_edited_lines_of_all_lengths_are_found(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    rows = []
    for length in (8, 12, 20, 30, 60):
        for n in range(60):
            words = [vocabulary[int(3000 * rng.random() ** 2)] for _ in range(length)]
            edited = list(words)
            for at in rng.sample(range(length), 1 + n % max(1, length // 10)):
                edited[at] = edited[at][:-1] + "xyz"[n % 3] if n % 2 else rng.choice(vocabulary)[:5]
            rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(edited))]
    pairs = spark.createDataFrame([(a[0], a[1], b[1]) for a, b in zip(rows[::2], rows[1::2])], "id long, a string, b string")
    similar = {r.id for r in pairs.where("levenshtein(a, b) <= floor(0.1 * greatest(length(a), length(b)) + 1e-9)").collect()}
    group = {r.doc_id: r.group_id for r in fuzzy_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = {i for i in range(0, len(rows), 2) if i in group and group[i] == group.get(i + 1)}
    assert len(similar) > 200
    assert found <= similar
    assert len(found) >= 0.95 * len(similar)


def test_long_lines_are_judged_by_their_edit_distance(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("etaoinshrdlué") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for n in range(240):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(25, 120))]
        edited = list(words)
        for at in rng.sample(range(len(words)), len(words) * (n % 24) // 100):
            edited[at] = rng.choice(vocabulary)
        start = n % 5
        rows.append((" ".join(words), " ".join(edited[start:] + edited[:start] if n % 3 == 0 else edited)))
    x, y = F.col("x"), F.col("y")
    judged = spark.createDataFrame(rows, "x string, y string").select(
        fuzzy_lines.alike(x, y, 0.9).alias("alike"), F.levenshtein(x, y).alias("edits"), F.greatest(F.length(x), F.length(y)).alias("length"),
        fuzzy_lines.missing_pieces(x, y).alias("least"), fuzzy_lines.edits_between_anchors(x, y).alias("most")).collect()
    assert all(r.least <= r.edits <= r.most for r in judged)
    assert all(r.alike == (r.edits <= int(0.1 * r.length + 1e-9)) for r in judged)
    assert 50 < sum(r.alike for r in judged) < 200
