"""Each corpus operator on small rows built here, against brute force, round trips or known answers.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retailhouse.llm import (
    decontamination, fuzzy_lines, links, mixing, near_duplicates, ordinal, passages, quality, token_store, toxicity, vector_search, web_archive,
)
from retailhouse.llm.scratch import new_folder
from retailhouse.llm.simhash import with_simhash

DOCS = "doc_id long, text string, group string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(n)]


def weighted_jaccard(a: str, b: str) -> float:
    grams = [Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (re.findall(r"\w+", t.lower()) for t in (a, b))]
    return sum((grams[0] & grams[1]).values()) / sum((grams[0] | grams[1]).values())


@pytest.fixture(scope="module")
def copies() -> dict[int, str]:
    rng, texts = random.Random(3), {}
    for base in range(12):
        original = words(rng, 150)
        for copy in range(5):
            changed = list(original)
            for at in rng.sample(range(150), copy):
                changed[at] = "changed"
            texts[len(texts)] = " ".join(changed)
    return texts


def test_near_duplicates_equal_brute_force_groups(spark, copies):
    rows = [(i, t, "x") for i, t in copies.items()] + [(100, None, None), (101, "", "x"), (102, " ... ", "x"), (103, copies[0].upper() + "!", "x"), (0, copies[0], "x"), (None, "a b", "x")]
    group = {i: i for i in copies} | {103: 0}
    for a in copies:
        for b in copies:
            if a < b and weighted_jaccard(copies[a], copies[b]) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == group | {100: 100, 101: 101, 102: 102}


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    # made up for the test: texts that change a little at a time, so that leaders link few of them
    words = [f"word{n}" for n in range(160)]
    rows = [(n, " ".join(words[n : n + 100])) for n in range(0, 60, 3)]
    lines = [(n, " ".join(words[:40])[:250] + "abcdefghijklmnopqrstuvwxyz"[n % 26] * (3 * n)) for n in range(12)]
    docs, lined = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(lines, "doc_id long, text string")
    pairwise = [sorted(near_duplicates.near_duplicate_groups(docs).select("doc_id", "group_id").collect()), sorted(fuzzy_lines.repeated_lines(lined).select("doc_id", "copies", "kept").collect())]
    monkeypatch.setattr(links, "PAIRED", 3)
    monkeypatch.setattr(links, "BLOCK", 3)
    assert pairwise[0] == sorted(near_duplicates.near_duplicate_groups(docs).select("doc_id", "group_id").collect())
    assert pairwise[1] == sorted(fuzzy_lines.repeated_lines(lined).select("doc_id", "copies", "kept").collect())
    assert {r.group_id for r in pairwise[0]} == {0}


def test_buckets_of_three_link_their_two_larger_members(spark):
    members = spark.range(120).select(F.floor(F.col("id") / 3).alias("bucket"), F.col("id").alias("node"), F.lit(0).cast("long").alias("bits"))

    def similar(pairs):
        return pairs.where("a_profile > 0 and b_profile > 0").select("a", "b")

    labels, _ = links.similar_groups(members, 0, lambda nodes: nodes.withColumn("profile", F.col("node") % 3), similar, lambda dealt: None)
    assert {(r.node, r.group) for r in labels.collect()} == {(n, n - n % 3 + 1) for n in range(120) if n % 3}


def test_block_links_join_what_brute_force_joins():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 32, 400, dtype=np.uint32)
    sets = [np.unique(np.where(rng.random(400) < rng.choice([0.02, 0.2]), rng.integers(0, 1 << 32, 400, dtype=np.uint32), base)) for _ in range(40)]
    n = len(sets)
    rows = pa.table({"i": [0] * n, "j": [0] * n, "part": [0] * n, "node": range(n), "group": range(n), "profile": pa.array([s.tobytes() for s in sets], pa.binary())})
    pairs = [(a, b) for a in range(n) for b in range(a) if len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))]

    def groups(edges):
        label = list(range(n))
        for _ in range(n):
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
        return label

    found = near_duplicates.block_links(rows, 0.8).to_pydict()
    assert pairs and groups(list(zip(found["a"], found["b"]))) == groups(pairs)
    assert len(found["a"]) < n


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(random.Random(5), 60))
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame([(4, text, "x"), (2, text, None), (2, text, None), (3, "else", "x"), (None, "else", "x"), (None, "else", "x")], DOCS))
    assert kept.columns == ["doc_id", "text", "group"] and Counter(r.doc_id for r in kept.collect()) == {2: 1, 3: 1, None: 2}


def test_dart_signatures_estimate_weighted_similarity():
    shared, own = np.arange(1, 801, dtype=np.uint64), np.arange(1000, 1201, dtype=np.uint64)
    from retailhouse.llm.words import mix

    cells = mix(np.concatenate([shared, shared, own]))
    a, b = near_duplicates.dart_signatures(cells, np.array([0, 800, 1801]), 1024)
    assert abs((a == b).mean() - 800 / 1001) < 0.06


def test_simhash_bits_are_majorities(spark):
    rows = [(i, words(random.Random(i), i + 1)) for i in range(20)]
    df = spark.createDataFrame(rows, "i int, w array<string>")
    hashes = {r.i: r.h for r in df.select("i", F.transform("w", lambda w: F.xxhash64(w)).alias("h")).collect()}
    found = {r.i: r.bits for r in with_simhash(df, ["i"], "w").collect()}
    assert found == {i: sum(1 << k for k in range(63) if 2 * sum(x >> k & 1 for x in h) > len(h)) for i, h in hashes.items()}


def test_benchmark_items_are_found_in_edited_form(spark):
    rng = random.Random(8)
    item, filler = words(rng, 60), words(rng, 300)
    edited = [*item[:20], "other", *item[21:]]
    docs = [(1, " ".join(filler[:90] + item + filler[90:]), "x"), (2, " ".join(filler), "x"), (3, ", ".join(edited).upper(), None), (4, None, "x"), (5, "", "x"), (6, " ".join(item[:20]), "x")]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(spark.createDataFrame(docs, DOCS), items).collect()}
    assert set(found) == {(1, 7), (3, 7)}
    assert found[1, 7].similarity == 1 and found[1, 7].start_word == 90 and found[3, 7].similarity < 1
    assert {r.doc_id for r in decontamination.without_benchmark(spark.createDataFrame(docs, DOCS), items).collect()} == {2, 4, 5, 6}


def test_repeated_lines_keep_one_of_similar_ones(spark):
    line = " ".join(words(random.Random(9), 60))
    docs = [(1, f"first line\n{line}", "x"), (2, f"{line.upper()}!\nanother one", "x"), (3, line + "s\n\n--", "x"), (4, None, "x"), (5, "", "x")]
    found = {(r.doc_id, r.line_no): (r.copies, r.kept) for r in fuzzy_lines.repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert found == {(1, 1): (3, True), (2, 0): (3, False), (3, 0): (3, False)}


def test_lines_with_one_typo_equal_brute_force(spark):
    # made up for the test: each line twice, once with a wrong, a missing or an added character
    rng, rows = random.Random(14), []
    for n in [1, 2, 3, 5, *range(8, 31)]:
        line = " ".join(words(rng, n))
        at = rng.randrange(len(line))
        rows += [(len(rows), line), (len(rows) + 1, line[:at] + rng.choice(["z", "", "z" + line[at]]) + line[at + 1 :])]
    lined = spark.createDataFrame([*rows, (900, "日本語" * 5 + "の文章は空白を使わずに書かれているので一行が一語になることがよくあります"), (901, "日本語" * 5 + "の文章は空白を使わずに書かれているので一行が一語になることがよくありまず")], "doc_id long, text string")
    a, b = lined.toDF("a", "x"), lined.toDF("b", "y")
    pairs = a.join(b, F.col("a") < F.col("b")).where(F.levenshtein("x", "y") <= 0.1 * F.greatest(F.length("x"), F.length("y"))).collect()
    found = {r.doc_id for r in fuzzy_lines.repeated_lines(lined).collect()}
    assert len(pairs) > 20 and found == {i for r in pairs for i in (r.a, r.b)}


def test_shared_passage_is_found_inside_other_text(spark):
    rng = random.Random(11)
    passage = words(rng, 90)
    docs = [(i, " ".join(words(rng, 40 + i) + (passage if i < 3 else []) + words(rng, 30)), "x") for i in range(6)] + [(8, None, "x"), (9, "", "x")]
    found = passages.shared_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert {(r.doc_id, r.first_doc_id, r.removed) for r in found} == {(0, 0, False), (1, 0, True), (2, 0, True)}
    assert all(40 + r.doc_id <= r.start_word and r.start_word + r.n_words <= 130 + r.doc_id for r in found)


def test_disguised_words_are_restored_and_scored(spark):
    rng = random.Random(12)
    plain = words(rng, 200)
    rows = [(i, " ".join(rng.sample(plain, 30) + (["idiot"] if i % 4 == 0 else [])), "x") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    tests = [(1000, "an 1d10t " + " ".join(plain[:20]), "x"), (1001, "i d i o t " + " ".join(plain[:20]), "x"), (1002, " ".join(plain[:20]), "x"), (1003, None, "x"), (1004, "", "x")]
    docs = spark.createDataFrame(rows + tests, DOCS)
    found = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(docs, labels).where("doc_id >= 1000").collect()}
    assert found == {1000: 1, 1001: 1, 1002: 0, 1003: 0, 1004: 0}


def test_ordinal_model_orders_grades():
    rng = np.random.default_rng(1)
    x = rng.normal(size=600)
    model = ordinal.fit(np.arange(600), np.zeros(600, int), x, np.digitize(x, [-1, 0, 1]), 1)
    expected = model.expected(model.weights[0] * np.array([-2.0, -0.5, 0.5, 2.0]))
    assert list(np.round(expected)) == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()


def test_quality_grades_of_held_out_rows(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 40)) if i % 2 else " ".join(w.upper() + "!!" for w in words(rng, 40)), "x") for i in range(300)] + [(900, None, "x"), (901, "", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    model = quality.fit_quality(docs, docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).alias("grade")))
    found = {r.doc_id: r.selected for r in quality.quality_grades(docs, model, 1).collect()}
    assert len(found) == 302 and all(found[i] == bool(i % 2) for i in range(200, 300))


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 16)).round(3)
    vectors[7] = vectors[8] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (1050, [None] * 16)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = {(q, r): int(i) for q in range(0, 300, 50) for r, i in enumerate([j for j in np.lexsort((np.arange(300), -(unit @ unit[q]).round(12))) if j != q][:5], 1)}
    got = {(r.query_id, r["rank"]): r.vec_id for r in found}
    assert got.keys() == wanted.keys() and got[0, 1] == 7 and got[0, 2] == 8
    assert sum(got[k] == wanted[k] for k in wanted) >= 0.9 * len(wanted)


def test_archive_round_trip(spark):
    big = "<p>" + "é" * 100
    rows = [(3, "http://a", big), (1, None, big), (2, "http://b", "small"), (4, "http://c", "small"), (5, "http://d", None)]
    folder = new_folder(spark, "test")
    index = web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in web_archive.read_archive(index, folder).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert found[3].refers_to == 1 and found[3].record_type == "revisit" and found[1].payload.decode() == big
    assert [r.page_id for r in web_archive.read_archive(index.where("page_id = 4"), folder).collect()] == [4]


@pytest.mark.parametrize("width", [8, 16])
def test_token_codes_give_every_token(width):
    ids = np.random.default_rng(0).choice([0, 5, 255, 256, 50000, 70000, 2**32 - 1], 3000).astype(np.uint32)
    codes = token_store.TokenCodes(token_store.encode_codes(ids, width))
    assert [codes[i] for i in range(len(ids))] == ids.tolist()
    assert (codes.read(700, 1900) == ids[700:1900]).all() and len(token_store.TokenCodes(token_store.encode_codes(ids[:0], width)).read()) == 0


def test_piecewise_encoding_equals_whole_encoding():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, plain = token_store.PieceEncoder(file), Tokenizer.from_file(file)
    texts = [None, "", " ", "a  b\n c\t\td ", "it's we'll!!  x\x1cb !\x1c!　z\xa0 q\x85w", "<|endoftext|> x²3 a½4 abcЖd é× ×.!", "a  <|endoftext|>b<|endoftext|><|endoftext|> c <|endo", "ftext|> d", "o'neill y'all éb.", "日本 語。x"]
    whole = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == whole


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 60), "abc"[i % 3]) for i in range(600)] + [(900, None, None), (901, "w w", None)]
    docs = spark.createDataFrame(rows, DOCS)
    run = lambda: {r.doc_id: r for r in mixing.mix_documents(docs, F.array("group"), mixing.word_count(F.col("text"))).collect()}
    found = run()
    assert len(found) == 602 and all(r.taken <= 3 * r.size for r in found.values()) and found == run()
    for source in "abc":
        own = [r for r in found.values() if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 30


def test_flow_serves_overlapping_sources_with_least_repetition():
    patterns = [(frozenset("a"), 100), (frozenset("ab"), 100), (frozenset("b"), 10)]
    assert mixing.route(patterns, {"a": 100, "b": 110}) == [100, 100, 10]
    assert mixing.target_words({"a": 10, "b": 90}, {"a": 5, "b": 1}) == {"a": 30, "b": 70}
