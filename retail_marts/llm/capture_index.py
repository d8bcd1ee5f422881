"""WARC archives of web pages and a two-level capture index to read single records back.

Records are compressed one by one, so each can be read alone from its offset. The index
lists all captures by reversed host, path and page id. Its lines are sorted by range over
shards and compressed in blocks; a sparse directory holds the first key of each block. A
lookup finds the shard among the shards' first keys and the block in the shard's directory,
both by binary search, and then reads only that block and the records it wants.

Archives and index lie in the folder shared by all executors and are opened through Arrow's
file systems, by address. A task that runs twice writes files of new names; only the files of
the attempt that finished are referred to.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts import session
from retail_marts.llm.tables import NULL_ID, ordered_id, partitions, stored

LEAST_BYTES = 100  # smaller payloads are stored again rather than referred to
BLOCK_LINES = 1000
FILE_BYTES = 1 << 30
_CAPTURE = "key string, page long, file string, at long, size long"
_FOUND = "page long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | None) -> str:
    """Host labels in reverse, then path and query: ``com,example,www)/a?b=1``. Null gives an empty key."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not an address; such keys still sort and match
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(data) + packer.flush()


def _record(page: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {url}')}>",
        "WARC-Date": date,
        "Content-Type": "text/html; charset=utf-8",
        "WARC-Target-URI": re.sub(r"\s", "%20", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page,
        "Payload-Length": len(payload),
    }
    if refers_to is not None:
        payload = b""
        fields |= {"Refers-To-Page-ID": refers_to, "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(payload)}).items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + payload + b"\r\n\r\n"


class _Writer:
    """Appends compressed members to files of bounded size in a shared folder."""

    def __init__(self, root: str, ending: str):
        self.system, self.path = _folder(root)
        self.system.create_dir(self.path, recursive=True)
        self.ending, self.stream, self.name, self.at = ending, None, "", 0

    def add(self, data: bytes) -> tuple[str, int, int]:
        if self.stream is None or self.at > FILE_BYTES:
            self.close()
            self.name, self.at = f"{uuid.uuid4().hex}{self.ending}", 0
            self.stream = self.system.open_output_stream(f"{self.path}/{self.name}", compression=None)
        place = self.name, self.at, len(packed := _member(data))
        self.stream.write(packed)
        self.at += len(packed)
        return place

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None


def _archived(root: str):
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")  # the same in every record of a run

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer(root, ".warc.gz")
        for batch in batches:
            rows = []
            for page, url, html, digest, first in zip(*(batch[c] for c in ("page", "url", "html", "digest", "first")), strict=True):
                payload, first = (html.as_py() or "").encode("utf-8", "surrogatepass"), first.as_py()
                refers_to = first if first is not None and first != page.as_py() else None
                rows.append((url_key(url.as_py()), page.as_py(), *writer.add(_record(page.as_py(), url.as_py() or "", payload, digest.as_py(), refers_to, date))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["key", "page", "file", "at", "size"])
        writer.close()

    return run


def write_archives(pages: DataFrame, root: str) -> DataFrame:
    """Write one WARC record per page under ``root``; returns their places (key, page, file, at, size).

    Of equal payloads of at least 100 bytes only the one with the smallest page_id is stored;
    the others are revisit records that refer to it. A null html is an empty payload. Rows
    without a page_id come after all others.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(ordered_id("page_id").alias("page"), "url", "html", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("length"))
    copies = rows.where(F.col("length") >= LEAST_BYTES).groupBy("digest").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = stored(copies.where("n > 1").select("digest", "first"), "copies")
    return stored(rows.join(copies, "digest", "left").mapInArrow(_archived(root), _CAPTURE), "captures")


@dataclass
class CaptureIndex:
    """Where archives and index lie, and the first key and directory file of each shard."""

    root: str
    first_keys: list[tuple[str, int]]
    directories: list[str]


def _sharded(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, directory, lines = _Writer(root, ".cdx.gz"), [], []

        def flush() -> None:
            if lines:
                directory.append([*lines[0][:2], *writer.add("\n".join(map(json.dumps, lines)).encode())])
                lines.clear()

        for batch in batches:
            for line in zip(*(batch[c].to_pylist() for c in ("key", "page", "file", "at", "size")), strict=True):
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    flush()
        flush()
        writer.close()
        if directory:
            sparse = _Writer(root, ".directory.gz")
            name, _, _ = sparse.add(json.dumps(directory).encode())
            sparse.close()
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*directory[0][:2], name)], ["key", "page", "file"])

    return run


def build_index(captures: DataFrame, root: str) -> CaptureIndex:
    """Sort captures by key into compressed blocks with a sparse directory per shard.

    The driver learns one row per shard, as many as there are shuffle partitions.
    """
    shards = captures.repartitionByRange(partitions(captures.sparkSession), "key", "page").sortWithinPartitions("key", "page")
    found = stored(shards.mapInArrow(_sharded(root), "key string, page long, file string"), "shards").collect()
    found = sorted((r["key"].encode(), r["page"], r["key"], r["file"]) for r in found)
    return CaptureIndex(root, [(key, page) for _, page, key, _ in found], [file for *_, file in found])


def _order(key: str, page: int) -> tuple[bytes, int]:
    return key.encode(), page  # as Spark sorts strings


def _shard_of(index: CaptureIndex):
    firsts = [_order(*k) for k in index.first_keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, pages = [url_key(u) for u in batch["url"].to_pylist()], batch["page"]
            shards = [max(0, bisect_right(firsts, _order(k, p)) - 1) for k, p in zip(keys, pages.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), pa.array(keys, pa.string()), pages], ["shard", "key", "page"])

    return run


def _read(system: fs.FileSystem, path: str, at: int, size: int | None) -> bytes:
    with system.open_input_file(path) as file:
        return zlib.decompress(file.read_at(size or file.size(), at), wbits=31)


def _looked_up(index: CaptureIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _folder(index.root)
        shard, directory, firsts, block, lines, keys = None, [], [], None, [], []
        for batch in batches:
            rows = []
            for wanted, key, page in zip(*(batch[c].to_pylist() for c in ("shard", "key", "page")), strict=True):
                if wanted != shard:
                    shard, block = wanted, None
                    directory = json.loads(_read(system, f"{path}/{index.directories[shard]}", 0, None))
                    firsts = [_order(*d[:2]) for d in directory]
                # Captures with one key and page may go over the edge of a block.
                n = max(0, bisect_left(firsts, _order(key, page)) - 1)
                while n < len(firsts) and firsts[n] <= _order(key, page):
                    if n != block:
                        block, (file, at, size) = n, directory[n][2:]
                        lines = [json.loads(x) for x in _read(system, f"{path}/{file}", at, size).decode().split("\n")]
                        keys = [_order(*x[:2]) for x in lines]
                    for line in lines[bisect_left(keys, _order(key, page)) : bisect_right(keys, _order(key, page))]:
                        rows.append(_parsed(_read(system, f"{path}/{line[2]}", *line[3:])))
                    n += 1
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = ["page", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return run


def _parsed(record: bytes) -> tuple[int, int, str, str, int | None]:
    """Page, payload length and digest, type and reference of a record; a stored payload is measured anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page, kind = int(fields["Page-ID"]), fields["WARC-Type"]
    if kind == "revisit":
        return page, int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:"), kind, int(fields["Refers-To-Page-ID"])
    payload = rest[: int(fields["Content-Length"])]
    return page, len(payload), hashlib.sha256(payload).hexdigest(), kind, None


def read_captures(requests: DataFrame, index: CaptureIndex) -> DataFrame:
    """Look up (url, page_id) pairs and read their records; pairs without a capture give no row.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, one row per capture.
    """
    wanted = requests.select("url", ordered_id("page_id").alias("page"))
    if not index.first_keys:
        wanted = wanted.limit(0)
    sharded = wanted.mapInArrow(_shard_of(index), "shard long, key string, page long").distinct()
    dealt = sharded.repartitionByRange(partitions(requests.sparkSession), "shard", "key", "page").sortWithinPartitions("shard", "key", "page")
    found = dealt.mapInArrow(_looked_up(index), _FOUND)
    page, refers_to = (F.when(F.col(c) != NULL_ID, F.col(c)) for c in ("page", "refers_to"))
    return found.select(page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to"))


def archive_pages(pages: DataFrame) -> tuple[DataFrame, CaptureIndex]:
    """Write the archives and their index to a new folder in the shared one."""
    root = session.new_storage_root(pages.sparkSession, "warc")
    captures = write_archives(pages, root)
    return captures, build_index(captures, root)
