"""Texts without spaces between words, and repeated vectors; all of them are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from retailhouse.llm import decontamination, near_duplicates, passages, vector_search


def characters(rng: random.Random, n: int) -> str:
    return "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(n))


def test_copies_in_chinese_are_found(spark):
    rng = random.Random(1)
    text, item = characters(rng, 400), characters(rng, 70)
    texts = {1: text, 2: text[:200] + "一" + text[201:], 3: characters(rng, 400), 4: characters(rng, 150) + item + characters(rng, 90) + "。", 5: characters(rng, 50) + text[100:200]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.start_word, r.n_words) for r in decontamination.contaminated(docs, items).collect()] == [(4, 7, 150, 70)]
    assert 5 in {r.doc_id for r in passages.shared_passages(docs).where("removed").collect()}


def test_words_of_spaced_scripts_are_cut_as_before(spark):
    words = spark.range(1).select(decontamination.normal_words(F.lit("Été, l'an 2000: naïve\tстол 日本go")).alias("w")).first().w
    assert words == ["été", "l", "an", "2000", "naïve", "стол", "日", "本", "go"]


def test_a_repeated_neighbour_counts_once(spark):
    vectors = np.random.default_rng(2).normal(size=(60, 8))
    vectors[3] = vectors[0] * 2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist())] * 7
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    nearest = [r.vec_id for r in found.orderBy("rank").collect()]
    assert len(nearest) == len(set(nearest)) == 5 and nearest[0] == 3
