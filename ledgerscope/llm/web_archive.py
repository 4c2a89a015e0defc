"""Web archives with a two-level capture index.

Pages are written as WARC 1.1 records, each its own gzip member, so that one record can be read
by its byte range. Of captures with equal payloads one holds the payload, and the others are
revisits that refer to it. The index sorts all captures by their URL with the host reversed.
Its lines are compressed in blocks, and a sparse directory names the first key of each block. A
lookup binary-searches the directory, reads the byte range of one block, then that of the record.

Files are written by tasks straight to the given folder, which may be on any file system that
pyarrow reaches and must be visible to all executors. A task that runs again writes new files,
and only those of the run that succeeded are in the index.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import stored
from ledgerscope.session import ship_code

LINES_PER_BLOCK = 1000
_INDEX = "key string, page_id long, file string, offset long, length long"
_DIRECTORY = "first_key string, first_page long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """The URL in lower case with its host reversed, as in ``com,example)/path?query``."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return (url or "").lower()
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit has no payload, but states its length and digest."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "text/html; charset=utf-8",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        payload = b""
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(payload)}).items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + payload + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and content of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def _range(uri: str, offset: int, length: int) -> bytes:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        return gzip.decompress(file.read_at(length, offset))


class _Writer:
    """Appends gzip members to one new file; says where each lies."""

    def __init__(self, folder: str, ending: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}{ending}"
        fs, path = FileSystem.from_uri(self.uri)
        fs.create_dir(path.rpartition("/")[0], recursive=True)
        self.file, self.at = fs.open_output_stream(path, compression=None), 0

    def add(self, data: bytes) -> tuple[str, int, int]:
        member = gzip.compress(data, 6, mtime=0)
        self.file.write(member)
        self.at += len(member)
        return self.uri, self.at - len(member), len(member)


def _payload() -> Column:
    return F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """page_id, digest and refers_to of every page whose payload a larger page_id has too."""
    digests = stored(pages.where("page_id IS NOT NULL").select("page_id", F.sha1(_payload()).alias("digest"), F.octet_length(_payload()).alias("bytes")).where(F.col("bytes") >= least_bytes))
    last = digests.groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    return digests.join(last, ["digest", "bytes"]).where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write a record for every row of pages (page_id, url, html) and the index; return its
    directory.

    Null html is an empty payload. Payloads of fewer than least_bytes are always kept, as are
    those of rows without a page_id. Rows that repeat, or share a page_id, are written each by itself.
    """
    ship_code(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                out = out or _Writer(f"{folder}/archives", ".warc.gz")
                payload = (row["html"] or "").encode()
                places.append((url_key(row["url"]), row["page_id"], *out.add(record(row["page_id"], row["url"], payload, row["digest"], row["refers_to"]))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*places, strict=True), _types(_INDEX), strict=True)] if places else [pa.array([], t) for t in _types(_INDEX)], names=_names(_INDEX))
        if out:
            out.file.close()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, waiting = None, []
        for rows in [*([r] for b in batches for r in b.to_pylist()), None]:
            waiting += rows or []
            if waiting and (rows is None or len(waiting) == LINES_PER_BLOCK):
                out = out or _Writer(f"{folder}/index", ".cdx.gz")
                place = out.add("\n".join(json.dumps(list(r.values())) for r in waiting).encode())
                first = waiting[0]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((first["key"], first["page_id"], *place), _types(_DIRECTORY), strict=True)], names=_names(_DIRECTORY))
                waiting = []
        if out:
            out.file.close()

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(_payload()).alias("digest"))
    captures = stored(pages.join(revisits(pages, least_bytes), ["page_id", "digest"], "left").mapInArrow(write, _INDEX))
    return stored(captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(blocks, _DIRECTORY))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _types(schema: str) -> list[pa.DataType]:
    return [pa.string() if column.endswith("string") else pa.int64() for column in schema.split(", ")]


def read_archives(directory: DataFrame) -> DataFrame:
    """Read every record that the index knows, block by block, by its byte range."""
    ship_code(directory.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                rows = []
                for line in _range(block["file"], block["offset"], block["length"]).split(b"\n"):
                    _, page_id, file, offset, length = json.loads(line)
                    fields, payload = parsed(_range(file, offset, length))
                    kept = fields["WARC-Type"] == "response"
                    rows.append({
                        "page_id": page_id,
                        "payload_bytes": len(payload) if kept else int(fields["WARC-Payload-Length"]),
                        "payload_digest": hashlib.sha1(payload).hexdigest() if kept else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "record_type": fields["WARC-Type"],
                        "refers_to": None if kept else int(fields["WARC-Refers-To"][10:-1]),
                    })
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    spread = directory.repartition(max(1, directory.sparkSession.sparkContext.defaultParallelism * 2))
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


class CaptureIndex:
    """Looks up single captures by URL. The directory has one entry for a thousand captures."""

    def __init__(self, directory: DataFrame):
        self.blocks = sorted((r["first_key"], r["file"], r["offset"], r["length"]) for r in directory.collect())
        self.first_keys = [b[0] for b in self.blocks]

    def captures(self, url: str) -> list[tuple[dict[str, str], bytes]]:
        """All records of the URL; the captures of one URL may lie in several blocks."""
        key, found = url_key(url), []
        at = bisect_right(self.first_keys, key) - 1
        while at >= 0:
            lines = [json.loads(line) for line in _range(*self.blocks[at][1:]).split(b"\n")]
            found += [parsed(_range(*line[2:])) for line in lines if line[0] == key]
            if lines[0][0] != key:
                break
            at -= 1
        return found
