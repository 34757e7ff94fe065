"""What removal leaves behind: a copy of every passage, and every row that no stage has a reason to drop.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import tempfile

import pytest

from retailhouse.llm import mixing, near_duplicates, passages

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(n)]


def test_one_copy_of_each_passage_stays(spark):
    rng = random.Random(8)
    passage = words(rng, 240)
    # 1 quotes the first part, 7 the last one, 5 holds it all
    texts = {1: [*words(rng, 40), *passage[:120]], 5: passage, 7: [*passage[130:], *words(rng, 40)], 9: [*words(rng, 30), *passage[:120], *words(rng, 30)]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = passages.shared_passages(docs).collect()
    left = {i: list(t) for i, t in texts.items()}
    for row in found:
        if row.removed:
            left[row.doc_id][row.start_word : row.start_word + row.n_words] = [None] * row.n_words
    for word in passage:
        assert any(word in t for t in left.values())
    assert sum(word in t for word in passage for t in left.values()) < 1.3 * len(passage)


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, `a.b` string, _copies int, copies int"


def test_stages_keep_columns_of_any_name_and_rows_without_an_id(spark):
    rng = random.Random(4)
    texts = [" ".join(words(rng, 30)) for _ in range(6)]
    rows = [(i if i else None, t, "en", "web", 1, "x", 2, 3) for i, t in enumerate([*texts, None, texts[1]])]
    docs = spark.createDataFrame([*rows, rows[2]], COLUMNS)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.schema == docs.schema and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "4", "5", "6", "None"]
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and {r.text for r in mixed.collect()} >= set(texts)


def test_the_pipeline_runs_over_odd_rows(spark):
    rng, folder = random.Random(6), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    plain = words(rng, 300)
    item = " ".join(words(rng, 20))
    texts = {i: " ".join([*rng.sample(plain, 40), *(["idiot"] if i % 5 == 0 else [])]) for i in range(1, 200)}
    texts |= {301: texts[1], 302: f"{texts[2]} {item}", 303: None, 304: "", 305: "short"}
    rows = [(i, t, "en", "web", 1, "x", 1, 1) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[3], (None, "no id here", None, "web", None, None, None, None)], COLUMNS)
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(1, 200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    clean = {i for i in texts if i < 200 and i % 5}
    assert clean <= set(kept) and None in kept
    assert not set(kept) & {302, *(i for i in range(5, 200, 5))} and len({1, 301} & set(kept)) == 1


def test_the_pipeline_of_no_documents_is_empty(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, columns in {"documents": COLUMNS, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
