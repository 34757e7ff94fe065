"""Web archives (WARC 1.1) with an index that is written first and read from afterwards.

Every record is a gzip member of its own, and the index holds its file, offset, length,
URL and payload digest. To read records, the index is filtered first; the byte ranges
of the selected records are sorted, ranges that lie close together are read at once,
and each record is unpacked from them.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.scratch import written

#: Payloads of fewer bytes are stored each time: a revisit record would be no shorter.
LEAST_REVISITED = 100
#: An archive is closed once it has so many bytes.
FILE_BYTES = 128 << 20
#: Ranges with a smaller gap are read together, up to a total of READ_BYTES.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20

INDEX = "page_id long, url string, payload_digest string, record_type string, refers_to long, file string, offset long, length long"


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page-{page_id}')}>"


def _record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that keeps the HTTP headers and names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", "".join(url.split())), ("WARC-Payload-Digest", f"sha256:{digest}"), ("X-Page-ID", str(page_id))]
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", _record_id(refers_to)), ("X-Refers-To-Page-ID", str(refers_to))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to ``folder``; returns the index.

    The payload is the html in UTF-8; a null is empty. Of equal payloads of at least
    LEAST_REVISITED bytes, the one with the smallest page_id is a response and the others
    are revisits of it. A null url is written as an empty one. Rows with a null page_id are
    left out; rows that repeat a page_id are written each time. A task that is run
    again writes new files; the index names only those of the run that counted.
    """
    rows = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    keys = written(
        rows.select("page_id", F.sha2("payload", 256).alias("digest")).where(F.length("payload") >= LEAST_REVISITED), "digests")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to <> last").select("digest", "refers_to")
    revisits = keys.join(first, "digest").where("page_id <> refers_to").select("page_id", F.col("digest").alias("of"), "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name = None, ""
        for batch in batches:
            index = []
            for page_id, url, payload, of, refers_to in zip(*(batch.column(k) for k in range(5)), strict=True):
                data, page, target = payload.as_py(), page_id.as_py(), refers_to.as_py()
                digest = hashlib.sha256(data).hexdigest()
                target = target if digest == of.as_py() else None
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = _record(page, url.as_py() or "", data, digest, target)
                index.append((page, url.as_py(), digest, "response" if target is None else "revisit", target, name, out.tell(), len(record)))
                out.write(record)
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
            if index:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*index, strict=True), (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                    names=["page_id", "url", "payload_digest", "record_type", "refers_to", "file", "offset", "length"])
        if out is not None:
            out.close()

    return written(rows.join(revisits, "page_id", "left").select("page_id", "url", "payload", "of", "refers_to").mapInArrow(write, INDEX), "archive-index")


def _parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload) of the records in ``index``.

    ``index`` is what write_archive returned, or any selection of its rows. Everything
    comes from the archives: payload_bytes from the HTTP headers, and for a response it
    and the digest are checked against the payload. The payload of a revisit is null; it
    is that of the page it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            wanted = sorted({(r["file"], r["offset"], r["length"]) for r in batch.to_pylist()})
            while wanted:
                name, start, length = wanted[0]
                end, n = start + length, 1
                while n < len(wanted) and wanted[n][0] == name and wanted[n][1] - end <= GAP_BYTES and wanted[n][1] + wanted[n][2] - start <= READ_BYTES:
                    end, n = wanted[n][1] + wanted[n][2], n + 1
                with store.open_input_file(f"{root}/{name}") as source:
                    data = source.read_at(end - start, start)
                out = []
                for _, offset, size in wanted[:n]:
                    fields, http, payload = _parse(data[offset - start : offset - start + size])
                    digest, response = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "response"
                    if response and (len(payload) != int(http["Content-Length"]) or hashlib.sha256(payload).hexdigest() != digest):
                        raise ValueError(f"damaged record at {offset} of {name}")
                    refers = fields.get("X-Refers-To-Page-ID")
                    out.append((int(fields["X-Page-ID"]), fields["WARC-Target-URI"], int(http["Content-Length"]), digest, fields["WARC-Type"], int(refers) if refers else None, payload if response else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()), strict=True)],
                    names=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                wanted = wanted[n:]

    ordered = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
