"""Word and shingle hashes of whole Arrow batches, computed with array arithmetic.

A word is a run of ASCII letters and digits or of any non-ASCII characters,
compared without regard to case; everything else separates words. Chinese and
Japanese do not put spaces between words, so each of their characters is a word. The bytes of
many texts are hashed at once by a polynomial over the buffer, so no Python code
runs per word. Batches are worked through in slices of about a megabyte, which
bounds the memory of a task however long the texts are in sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values, another one for each seed."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least n of them."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        with np.errstate(over="ignore"):
            known = np.cumprod(steps, dtype=np.uint64)
        if n <= 8 * SLICE_BYTES:
            _powers[int(base)] = known
    return known


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of about SLICE_BYTES (one text at least), each with its first index."""
    if len(texts) == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, bounds): text i is bytes[bounds[i]:bounds[i + 1]]; a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays([texts]) if texts.offset == 0 else pa.array(texts.to_pylist(), pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[: bounds[-1]], bounds


def run_starts(raw: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Where each run of bytes that are ``inside`` begins; no run reaches over the end of a text."""
    if not len(raw):
        return np.zeros(0, np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = np.zeros(len(raw) + 1, bool)
    begins[bounds] = True
    return np.flatnonzero(first | (inside & begins[:-1]))


def run_hashes(raw: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each run, equal for equal runs wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        terms = (raw.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(raw))[: len(raw)]
        terms[~inside] = 0
        return mix(np.add.reduceat(terms, starts) * _power(_BASE_INVERSE, len(raw))[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of text i are hashes[bounds[i]:bounds[i + 1]], in order."""
    raw, bounds = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    inside = _IS_WORD[raw]
    starts = run_starts(raw, bounds, inside)
    # the first of the three bytes of a character from U+3000 to U+9FFF
    alone = np.flatnonzero((raw >= 0xE3) & (raw <= 0xE9))
    if len(alone):
        after = alone[alone + 3 < len(raw)] + 3
        starts = np.union1d(starts, np.concatenate([alone, after[inside[after]]]))
    return run_hashes(raw, inside, starts), np.searchsorted(starts, bounds).astype(np.int64)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words, text by text; a shorter text with words is one shingle of all of them."""
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))
    with np.errstate(over="ignore"):
        rolled = np.zeros(len(words), np.uint64)
        for k in range(size):
            term = mix(words[k:], k + 1)
            rolled[: len(words) - k] += np.where(left[: len(words) - k] > k, term, np.uint64(0))
    keep = (left >= size) | ((np.repeat(counts, counts) < size) & (left == np.repeat(counts, counts)))
    kept = np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=len(counts)))]).astype(np.int64)
    return mix(rolled[keep]), kept


def occurrence_cells(shingles: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A distinct hash for the first, second, ... occurrence of a shingle within its text.

    Texts then compare as plain sets, and the Jaccard similarity of those sets is
    the weighted one of the shingles with their counts as weights.
    """
    order = np.lexsort((shingles, owner))
    s, o = shingles[order], owner[order]
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] != s[:-1]) | (o[1:] != o[:-1])
    at = np.arange(len(s))
    number = at - np.maximum.accumulate(np.where(new, at, 0))
    with np.errstate(over="ignore"):
        cells = mix(s + number.astype(np.uint64) * _BASE)
    out = np.empty_like(cells)
    out[order] = cells
    return out
