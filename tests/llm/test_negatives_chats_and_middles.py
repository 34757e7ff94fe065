"""Hard negatives against brute force; chat formatting and middle filling against exact round trips.

All vectors, chat turns and texts are made up for the tests.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailhouse.llm import chat_format, fill_in_middle, hard_negatives

VECTORS = "vec_id long, label int, embedding array<float>, score string"


def brute_force(rows: dict[int, tuple[int, list[float]]], anchors: list[int], scale: int, k: int = 5) -> set[tuple]:
    whole = {i: [int(np.floor(scale * np.float64(np.float32(x)))) for x in v] for i, (_, v) in rows.items()}
    found = set()
    for a in anchors:
        scores = {i: sum(x * y for x, y in zip(whole[a], v, strict=True)) for i, v in whole.items() if len(v) == len(whole[a])}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if i != a and rows[i][0] == rows[a][0]][:k]:
            near = [i for i in ranked if rows[i][0] != rows[a][0] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(near[:k], 1)}
    return found


@pytest.mark.parametrize("size", [3, 64, 70])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 10)
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((6, size))
    vectors = [(centres[i % 6] + 0.5 * rng.standard_normal(size)).astype(np.float32).tolist() for i in range(230)]
    rows = {i: (i % 6 if i % 5 else i % 4, v) for i, v in enumerate(vectors)}
    # ties, a zero vector, a lone label and another vector size
    rows |= {300: rows[1], 301: (3, rows[1][1]), 302: (1, [0.0] * size), 303: (99, rows[2][1]), 304: (1, [1.0, 2.0]), 305: (2, [1.0, 2.0])}
    odd = [(None, 1, rows[1][1]), (310, None, rows[1][1]), (311, 1, None), (312, 1, [None] * size), (313, 1, [float("nan")] * size),
           (314, 1, [float("inf")] * size), (315, 1, []), (316, 1, [3e38] * size), (1, *rows[1])]
    table = spark.createDataFrame([(i, *r, "x") for i, r in rows.items()] + [(*r, None) for r in odd], VECTORS)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 < 4)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, [i for i in rows if i % 10 < 4], 256)


def test_intervals_hold_every_score_and_rule_out_most_pairs():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.standard_normal((400, 64)))
    scores = vectors[:50] @ vectors.T
    lengths = np.linalg.norm(vectors, axis=1)
    least, most = hard_negatives.score_intervals(vectors[:50], lengths, *hard_negatives.sign_codes(vectors))
    assert (least <= scores).all() and (scores <= most).all()
    assert (most < 0.5 * lengths[:50, None] * lengths).mean() > 0.9


def test_hard_negatives_of_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 2 == 0).isEmpty()


TURNS = f"conv_id long, turn int, role string, parts {chat_format.PARTS}, text string"


def part(kind: str, text: str | None = None, **more) -> dict:
    return dict.fromkeys(("ref", "width", "height", "seconds", "pages")) | {"type": kind, "text": text} | more


def test_attachments_become_ordered_placeholders(spark):
    asked = [part("text", "See <image> "), part("image", ref="a.png", width=57, height=28), part("text", "and [IN"), None, part("text", "ST]"),
             part("audio", ref="b.ogg", seconds=1.5), part("document", ref="c.pdf", pages=2), part("sketch", ref="d")]
    rows = [(1, 2, "assistant", [part("text", "Fine.")], None), (1, 1, "user", asked, "not used")]
    found = chat_format.format_chats(spark.createDataFrame(rows, TURNS)).first()
    assert found.formatted == r"[INST] See <\image> <image>and [\INST]<audio><document><document> [/INST]Fine.</s>"
    assert [(a.kind, a.ref, a.tokens) for a in found.attachments] == [("image", "a.png", 3), ("audio", "b.ogg", 38), ("document", "c.pdf", 2000), ("document", "d", 1)]
    assert all(found.formatted[a.at :].startswith(f"<{a.kind}>") for a in found.attachments)
    assert [found.formatted[p.start : p.end] for p in found.loss] == ["Fine."]


def test_any_text_and_role_reads_back(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PIECE_CHARS", 60)
    bits = ["", " ", "\\", "</s>", "<\\/s>", "[INST] ", " [/INST]", "[TEXT]", "[ROLE] x", "<", "[", "é🙂\n"]
    texts = ["".join(p) for p in product(bits, repeat=2)] + [None]
    roles = ["system", "user", "assistant", "tool", None, "[TEXT] \n"]
    turns = [(i % 7, i, roles[i % 6], [part("text", t)], None) for i, t in enumerate(texts)]
    turns += [(8, None, "user", None, None), (8, 1, "user", [part("text", "twice")], None), (8, 1, "user", [part("text", "twice")], None), (None, 1, "assistant", [], None)]
    pieces = chat_format.format_chats(spark.createDataFrame(turns, TURNS))
    found = pieces.orderBy("conv_id", "piece").collect()
    read, learned = {}, {}
    for row in found:
        read.setdefault(row.conv_id, []).extend(chat_format.read_turns(row.formatted))
        learned.setdefault(row.conv_id, []).extend(chat_format.unescaped(row.formatted[p.start : p.end]) for p in row.loss)
    expected = {}
    for conv, _, role, parts, _ in turns:
        expected.setdefault(conv, []).append((role or "", "".join(p["text"] or "" for p in parts or [])))
    assert read == expected and len(found) > len(expected)
    assert {c: "".join(t) for c, t in learned.items()} == {c: "".join(t for role, t in turns if role == "assistant") for c, turns in expected.items()}
    digests = chat_format.chat_digests(pieces).collect()
    assert {r.conv_id: r.n_turns for r in digests} == {c: len(t) for c, t in expected.items()}
    assert sum(r.formatted_chars for r in digests) == sum(len(r.formatted) for r in found)


def test_no_turns_make_no_chats(spark):
    pieces = chat_format.format_chats(spark.createDataFrame([], TURNS))
    assert pieces.isEmpty() and chat_format.chat_digests(pieces).isEmpty()


def test_middles_move_to_the_end_and_back(spark):
    texts = ["a\nbb\nccc\n", "é\n\n🙂\nx", "one line", "\n", "", None, "holds <P>", "<M", ">\n<S", "x\n" * 50_000, "<", "S>\n\n<"] * 4
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string").coalesce(1)
    moved = fill_in_middle.fill_in_middle(docs)
    forms = set()
    for row in fill_in_middle.restored_texts(moved).collect():
        text = texts[row.doc_id or 0] or ""
        forms.add(row.form)
        assert row.restored == text and row.n == len(re.findall(r"[^\n]*\n|[^\n]+", text))
        if not text or "<P>" in text:
            assert (row.form, row.output, row.prefix_chars) == ("plain", text, None)
            continue
        end = row.prefix_chars + row.middle_chars
        prefix, middle, suffix = text[: row.prefix_chars], text[row.prefix_chars : end], text[end:]
        assert row.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if row.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        assert all(not part or part.endswith("\n") for part in (prefix, prefix + middle)) or not suffix
    assert forms == {"plain", "psm", "spm"}
    assert {r.form for r in fill_in_middle.fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert fill_in_middle.restored_texts(fill_in_middle.fill_in_middle(docs.limit(0))).isEmpty()
