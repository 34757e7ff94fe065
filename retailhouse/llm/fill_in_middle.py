"""Documents rearranged so that a model learns to fill in their middle.

A text is cut between lines into prefix, middle and suffix, and the middle is moved to the
end. The texts of a batch are moved at once as one array of bytes: every part has a
displacement, its change from part to part is noted where the part begins, and a running
sum gives each byte its new place. The same places, read the other way round, restore the
texts from the output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.words import slices, text_bytes

#: Marks before the prefix, the suffix and the middle.
MARKS = (b"<P>", b"<S>", b"<M>")
MARK = 3
FORMS = np.array(["plain", "psm", "spm"])
PLAIN, PSM, SPM = range(3)


def new_places(bounds: np.ndarray, middles: np.ndarray, suffixes: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places, new_bounds, marks) for texts at bounds[i]:bounds[i + 1] of an array of bytes.

    ``middles`` and ``suffixes`` are where those parts begin. places has the new place of
    every byte, and marks those of the three marks of each text that is not plain.
    """
    starts, ends, cut = bounds[:-1], bounds[1:], forms != PLAIN
    new_bounds = np.concatenate([[0], np.cumsum(ends - starts + 3 * MARK * cut)])
    start, before, after = new_bounds[:-1], middles - starts, ends - suffixes
    prefix_mark = np.where(forms == SPM, start + MARK + after, start)
    suffix_mark = np.where(forms == SPM, start, start + MARK + before)
    middle_mark = start + 2 * MARK + before + after
    prefix = np.where(cut, prefix_mark + MARK, start) - starts
    suffix = np.where(cut, suffix_mark + MARK - suffixes, prefix)
    middle = np.where(cut, middle_mark + MARK - middles, prefix)
    changes = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(changes, starts, prefix - np.concatenate([[0], suffix[:-1]]))
    np.add.at(changes, middles, middle - prefix)
    np.add.at(changes, suffixes, suffix - middle)
    return np.arange(bounds[-1]) + np.cumsum(changes[:-1]), new_bounds, np.stack([prefix_mark, suffix_mark, middle_mark])[:, cut]


def mark_places(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where marks begin in the texts, in order."""
    at = np.flatnonzero((raw[:-2] == MARKS[0][0]) & (raw[2:] == MARKS[0][2]))
    at = at[np.isin(raw[at + 1], [mark[1] for mark in MARKS])]
    return at[at + MARK <= bounds[np.searchsorted(bounds, at, "right")]]


def line_cuts(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ends, first, lines): text i has lines[i] lines, and they end at ends[first[i]], ends[first[i] + 1], ..."""
    last = bounds[1:][bounds[1:] > bounds[:-1]]
    ends = np.union1d(np.flatnonzero(raw == 10) + 1, last)
    first = np.searchsorted(ends, bounds, "right")
    return ends, first[:-1], np.diff(first)


def _texts(raw: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw))


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first_cut, second_cut, form = (batch[name].to_numpy() for name in ("first_cut", "second_cut", "form"))
        for at, texts in slices(batch["text"]):
            own = slice(at, at + len(texts))
            raw, bounds = text_bytes(texts)
            ends, first, lines = line_cuts(raw, bounds)
            cuts = np.sort(np.stack([first_cut[own] % (lines + 1), second_cut[own] % (lines + 1)]), axis=0)
            with_start = np.append(ends, 0)  # a cut after no line takes the start instead
            middles, suffixes = np.where(cuts > 0, with_start[np.where(cuts > 0, first + cuts - 1, -1)], bounds[:-1])
            forms = np.where(lines > 0, form[own], PLAIN)
            forms[np.searchsorted(bounds, mark_places(raw, bounds), "right") - 1] = PLAIN
            places, new_bounds, marks = new_places(bounds, middles, suffixes, forms)
            out = np.empty(new_bounds[-1], np.uint8)
            out[places] = raw
            for mark, where in zip(MARKS, marks, strict=True):
                out[where[:, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
            chars = np.concatenate([[0], np.cumsum(raw & 0xC0 != 0x80)])
            plain = forms == PLAIN
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, len(texts)), pa.array(lines), pa.array(FORMS[forms]), pa.array(chars[middles] - chars[bounds[:-1]], mask=plain),
                 pa.array(chars[suffixes] - chars[middles], mask=plain), _texts(out, new_bounds)],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every document of ``docs`` (doc_id, text).

    The two cuts fall before, between or after the text's ``n`` lines, wherever a hash of the
    seed and the id says; equal ids are cut alike. ``form`` is psm (prefix, suffix, middle),
    spm (suffix first, for about ``suffix_first_percent`` of the documents) or plain. A text
    is left plain if it is empty or holds a mark, and so are all but about ``percent`` of
    them. The lengths count code points and are null for plain texts. A null text is empty,
    and a null id is hashed as an empty one. Other columns are not used.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    form = F.when(number(2) % 100 >= percent, PLAIN).when(number(3) % 100 < suffix_first_percent, SPM).otherwise(PSM)
    rows = docs.select("doc_id", "text", number(0).alias("first_cut"), number(1).alias("second_cut"), form.alias("form"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_rearrange, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_texts(outputs: DataFrame) -> DataFrame:
    """``outputs`` (with form and output) and the original text of each row as ``restored``, found from these two alone."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["output"]):
                raw, new_bounds = text_bytes(texts)
                rows = batch.slice(at, len(texts))
                names = rows["form"].to_numpy(zero_copy_only=False)
                forms = np.select([names == "psm", names == "spm"], [PSM, SPM], PLAIN)
                cut = forms != PLAIN
                found = mark_places(raw, new_bounds)
                found = found[cut[np.searchsorted(new_bounds, found, "right") - 1]].reshape(-1, 3)
                lengths = np.zeros((3, len(texts)), np.int64)  # of the parts, in the order of the output
                lengths[:, cut] = np.diff(np.column_stack([found, new_bounds[1:][cut]]), axis=1).T - MARK
                lengths[0, ~cut] = np.diff(new_bounds)[~cut]
                before = np.where(forms == SPM, lengths[1], lengths[0])
                bounds = np.concatenate([[0], np.cumsum(lengths.sum(axis=0))])
                middles = bounds[:-1] + before
                places, _, _ = new_places(bounds, middles, middles + lengths[2], forms)
                yield pa.RecordBatch.from_arrays([*rows.columns, _texts(raw[places], bounds)], names=[*rows.schema.names, "restored"])

    schema = outputs.withColumn("restored", F.lit("")).schema
    return outputs.mapInArrow(restore, schema)
