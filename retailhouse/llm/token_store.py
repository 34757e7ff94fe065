"""Token ids in files that give any token without decoding a block.

Directly addressable codes: an id is cut into chunks of bits, lowest first. Level 1
holds the first chunk of every id, level 2 the second chunk of those that need one,
and so on. A bitmap at each level says which ids go on, and a directory of its set
bits up to every 512th position gives the rank, which is the id's place on the next
level. Reading token i costs one step a level.

File: the magic ``DACT``, the number of levels and the chunk width in bits (8 or 16)
as bytes, two zero bytes, and the number of ids as a 64-bit integer. Then for each
level its length as a 64-bit integer, the chunks, the bitmap (lowest bit first) and the
rank directory in 64-bit integers. All numbers are little-endian.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailhouse.llm.scratch import written
from retailhouse.llm.words import run_hashes, slices, text_bytes

MAGIC = b"DACT"
#: Positions between two entries of a rank directory.
RANK_STEP = 512
#: A file is closed once it holds so many ids.
FILE_TOKENS = 8_000_000
_CACHED_PIECES = 600_000
_CLASS = np.zeros(256, np.uint8)  # 1: ASCII letter, 2: other visible ASCII character
_CLASS[33:127] = 2
_CLASS[[*range(65, 91), *range(97, 123)]] = 1


def encode_codes(ids: np.ndarray, width: int = 8) -> bytes:
    """The file's bytes for unsigned integers below 2**32."""
    kind = {8: np.uint8, 16: np.dtype("<u2")}[width]
    left, levels = np.asarray(ids, np.uint32), []
    while True:
        more = left >> width > 0 if width < 32 else np.zeros(len(left), bool)
        bitmap = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64))]) if len(more) else np.zeros(1)
        levels.append(struct.pack("<q", len(left)) + left.astype(kind).tobytes() + bitmap.tobytes() + ranks.astype("<i8").tobytes())
        if not more.any():
            return MAGIC + struct.pack("<BBxxq", len(levels), width, len(ids)) + b"".join(levels)
        left = left[more] >> width


class TokenCodes:
    """Random access to the ids in a file's bytes."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token code file")
        levels, self.width, self.size = struct.unpack_from("<BBxxq", data, 4)
        kind = {8: np.dtype("u1"), 16: np.dtype("<u2")}[self.width]
        self.levels, at = [], 16
        for _ in range(levels):
            (n,) = struct.unpack_from("<q", data, at)
            chunks = np.frombuffer(data, kind, n, at + 8)
            at += 8 + chunks.nbytes
            bitmap = np.frombuffer(data, np.uint8, (n + 7) // 8, at)
            at += bitmap.nbytes
            ranks = np.frombuffer(data, "<i8", (n + RANK_STEP - 1) // RANK_STEP + 1, at)
            at += ranks.nbytes
            self.levels.append((chunks, bitmap, ranks))

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        """Token ``i``, from one chunk a level."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = shift = 0
        for chunks, bitmap, ranks in self.levels:
            value |= int(chunks[i]) << shift
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_STEP
            before = np.unpackbits(bitmap[block * RANK_STEP // 8 : i // 8 + 1], bitorder="little")
            i = int(ranks[block]) + int(before[: i - block * RANK_STEP].sum())
            shift += self.width
        return value

    def read(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Tokens ``start`` to ``end`` as unsigned 32-bit integers; only their chunks are touched."""
        end = self.size if end is None else min(end, self.size)
        ids = np.zeros(max(0, end - start), np.uint32)
        live, shift = np.arange(len(ids)), 0
        for chunks, bitmap, ranks in self.levels:
            if not len(live):
                break
            ids[live] |= chunks[start:end].astype(np.uint32) << np.uint32(shift)
            block = start // RANK_STEP
            bits = np.unpackbits(bitmap[block * RANK_STEP // 8 : (end + 7) // 8], bitorder="little")
            skipped = start - block * RANK_STEP
            more = bits[skipped : skipped + end - start].astype(bool)
            start = int(ranks[block]) + int(bits[:skipped].sum())
            end = start + int(more.sum())
            live, shift = live[more], shift + self.width
        return ids


def piece_starts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes at which no token of a byte-level tokenizer reaches over, such as the space before a word.

    Its tokens keep letters apart from all else but a space before them, and white
    space apart from what stands before it. Only Latin letters are looked at; other
    texts are cut at fewer places.
    """
    kind = _CLASS[raw]
    lead = np.concatenate([[0], raw[:-1]])
    latin = (raw >= 128) & (lead >= 0xC3) & (lead <= 0xC9) & ~((lead == 0xC3) & ((raw == 0x97) | (raw == 0xB7)))
    letter = (kind == 1) | latin
    start = np.zeros(len(raw) + 1, bool)
    start[1:-1] = (letter[:-1] & (raw[1:] < 128) & (kind[1:] != 1)) | ((letter | (kind == 2))[:-1] & (raw[1:] == 32))
    start[bounds] = True
    return np.flatnonzero(start[:-1])


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word with the space before it once.

    Words are told apart by 64-bit hashes of their bytes, of which a worker remembers a
    bounded number.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.whole = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[int, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, with none added around it; a null has none. A special token that a text spells out is one id."""
        raw, bounds = text_bytes(texts)
        if not len(raw):
            return [np.zeros(0, np.uint32)] * len(texts)
        starts, data = piece_starts(raw, bounds), raw.tobytes()
        for token in self.whole:
            if found := [m.start() for m in re.finditer(re.escape(token), data)]:
                into = starts - np.array([-len(data), *found])[np.searchsorted(found, starts)]
                starts = starts[(into >= len(token)) | np.isin(starts, bounds)]
        keys, first, place = np.unique(run_hashes(raw, np.ones(len(raw), bool), starts), return_index=True, return_inverse=True)
        codes = list(map(self.known.get, keys.tolist()))
        fresh = [i for i, code in enumerate(codes) if code is None]
        if fresh:
            ends = np.append(starts[1:], len(raw))
            pieces = [data[starts[first[i]] : ends[first[i]]].decode() for i in fresh]
            if len(self.known) + len(fresh) > _CACHED_PIECES:
                self.known.clear()
            for i, code in zip(fresh, self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False), strict=True):
                codes[i] = self.known[int(keys[i])] = np.array(code.ids, "<u4").tobytes()
        sizes = np.array([len(c) // 4 for c in codes])
        flat, offsets = np.frombuffer(b"".join(codes), "<u4"), np.cumsum(sizes) - sizes
        counts = sizes[place]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = flat[np.repeat(offsets[place] - ends[:-1], counts) + np.arange(ends[-1])]
        cuts = ends[np.searchsorted(starts, bounds)]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> PieceEncoder:
    """One for all tasks of a Python worker."""
    return PieceEncoder(tokenizer_file)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Write the ids of every text to ``folder`` and return the index (doc_id, file, file_start, n_tokens).

    Files follow each other in ascending ``doc_id`` order, as do the documents in them,
    and ``end_id`` is appended to each document. A null or empty text is the end id alone.
    Repeated ids are written each time, in no set order among them. ``folder`` is a URI
    that every executor can write to. A task that is run again writes new files; the
    index names only those of the run that counted.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (store, root) = _encoder(tokenizer_file), fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        held, ids, total = [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.dact"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(encode_codes(np.concatenate(ids)))
            sizes = np.array([len(x) for x in ids], np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(held, pa.int64()), pa.array([name] * len(held)), pa.array(np.cumsum(sizes) - sizes), pa.array(sizes)], names=["doc_id", "file", "file_start", "n_tokens"])

        for batch in batches:
            for first, texts in slices(batch.column(1)):
                coded = [np.append(x, np.uint32(end_id)) for x in encoder.encode(texts)]
                ids += coded
                held += batch.column(0).slice(first, len(texts)).to_pylist()
                total += sum(map(len, coded))
                if total >= FILE_TOKENS:
                    yield close()
                    held, ids, total = [], [], 0
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(write, "doc_id long, file string, file_start long, n_tokens long"), "token-index")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, from the files that ``index`` names.

    start is the number of ids in all documents before it, and ids_crc32 the unsigned
    CRC-32 of its ids as little-endian 32-bit integers. Files are small next to a task's
    memory, and each is read by one task.
    """
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens").alias("tokens"))
    order = Window.orderBy("first", "last", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("before"))

    def read(frame: pd.DataFrame) -> pd.DataFrame:
        store, root = fs.FileSystem.from_uri(folder)
        with store.open_input_file(f"{root}/{frame.file.iloc[0]}") as source:
            codes = TokenCodes(source.read())
        sums = [zlib.crc32(codes.read(a, a + n).astype("<u4").tobytes()) for a, n in zip(frame.file_start, frame.n_tokens, strict=True)]
        return pd.DataFrame({"doc_id": frame.doc_id, "start": frame.before + frame.file_start, "n_tokens": frame.n_tokens, "ids_crc32": sums})

    return index.join(starts, "file").groupBy("file").applyInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
