"""Write pages to WARC archives and read archives back in splits.

Every record is a gzip member of its own, so a reader can start in the middle
of a file: it looks for the gzip signature, tests candidates by decoding their
headers, and owns the records that start inside its byte range.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import materialize

_SIGNATURE = b"\x1f\x8b\x08"
_GZIP = 31
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:record:"


def _open(path: str, mode: str):
    """A file in any storage that Arrow knows, by URI or absolute path."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    store, name = pyarrow.fs.FileSystem.from_uri(path)
    if mode == "r":
        return store.open_input_file(name)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def encode_record(key: str, url: str | None, payload: bytes, first: str | None, digest: str, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of record ``first`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{_RECORD}{quote(key, safe='')}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url:
        headers["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if first is not None:
        headers |= {"WARC-Refers-To": f"<{_RECORD}{quote(first, safe='')}>", "WARC-Profile": _PROFILE}
    block = http + (payload if first is None else b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    packer = zlib.compressobj(4, zlib.DEFLATED, _GZIP)
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url: str = "url", payload: str = "html"
) -> DataFrame:
    """Write a record for every row of ``pages`` under ``folder``; returns the written files (path, length).

    Among rows with equal payloads (NULL counts as empty) the one with the
    smallest id is a response and the others revisit it; rows that share that
    smallest id are responses too. Each task writes one file under a fresh name
    and only files of completed tasks are returned, so a repeated task leaves no
    double records.
    """
    rows = pages.select(
        pages[id_column].alias("key"), pages[url].alias("url"), F.coalesce(pages[payload], F.lit("")).alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    # Revisits are found by ids and digests alone, so payloads are never gathered by digest, however common one is.
    ids = rows.select("key", "digest")
    repeated = ids.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    found = ids.join(materialize(repeated, "repeated-payloads"), "digest").where(~F.col("key").eqNullSafe(F.col("first")))
    revisits = materialize(found.groupBy("key", "digest").agg(F.min("first").alias("first")), "revisits").alias("revisit")
    same = F.col("page.key").eqNullSafe(F.col("revisit.key")) & (F.col("page.digest") == F.col("revisit.digest"))
    rows = rows.alias("page").join(revisits, same, "left").select(
        F.col("page.key").cast("string"), "url", "payload", "page.digest", F.col("first").cast("string")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, length, out = f"{folder.rstrip('/')}/pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for key, address, text, digest, origin in batch.itertuples(index=False):
                out = _open(path, "w") if out is None else out
                base32 = base64.b32encode(bytes.fromhex(digest)).decode()
                record = encode_record(key or "", address, text.encode(), None if pd.isna(origin) else origin, base32, date)
                length += len(record)
                out.write(record)
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "length": [length]})

    return materialize(rows.mapInPandas(write, "path string, length long"), "archives")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.warc.gz`` files under ``folder`` with their lengths; contents are not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.warc.gz")
    return found.load(folder).select("path", "length")


def _member(file: io.BufferedReader, at: int, most: int | None = None) -> tuple[bytes, int]:
    """Decode the gzip member at ``at``, or its first ``most`` bytes; returns them and where the member ends."""
    file.seek(at)
    decoder, parts, size, read = zlib.decompressobj(_GZIP), [], 0, 0
    while not decoder.eof and (most is None or size < most):
        data = file.read(8192)
        if not data:
            raise zlib.error("the member is cut off")
        read += len(data)
        parts.append(decoder.decompress(data, 0 if most is None else most - size))
        size += len(parts[-1])
    return b"".join(parts), at + read - len(decoder.unused_data)


def _next_record(file: io.BufferedReader, at: int, end: int) -> int | None:
    """Position of the first record that starts in [at, end), found by its signature and a readable header."""
    while at < end:
        file.seek(at)
        block = file.read(min(1 << 16, end - at) + len(_SIGNATURE) - 1)
        found = block.find(_SIGNATURE)
        if found < 0:
            at += max(1, len(block) - len(_SIGNATURE) + 1)
            continue
        try:
            if _member(file, at + found, 5)[0].startswith(b"WARC/"):
                return at + found
        except zlib.error:
            pass
        at += found + 1
    return None


def decode_record(data: bytes) -> dict:
    """Headers and payload of a decoded record; a response's digest is checked against its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    lengths = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    kind = headers["WARC-Type"]
    if kind == "response" and digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not match its digest")

    def name(header: str) -> str | None:
        value = headers.get(header)
        return value and unquote(value.strip("<>").removeprefix(_RECORD))

    return {
        "record_id": name("WARC-Record-ID"),
        "record_type": kind,
        "url": headers.get("WARC-Target-URI"),
        "refers_to": name("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": lengths[0] if lengths else len(payload),
        "payload": payload if kind != "revisit" else None,
    }


def read_archives(files: DataFrame, split_bytes: int = 64 << 20, with_payload: bool = True) -> DataFrame:
    """All records of ``files`` (path, length), one row each, read in ranges of ``split_bytes``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload also
    for revisits, whose ``payload`` is NULL. A record that is cut off or whose
    payload does not match its digest stops the job.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    splits = files.select("path", "length", F.explode(starts).alias("start"))
    tasks = max(1, splits.count())
    names = ["record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes"] + ["payload"] * with_payload

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, length, start in batch.itertuples(index=False):
                end, rows, size = min(length, start + split_bytes), [], 0
                with io.BufferedReader(_open(path, "r"), 1 << 20) as file:
                    at = _next_record(file, start, end)
                    while at is not None:
                        data, after = _member(file, at)
                        rows.append(decode_record(data))
                        size += len(data)
                        if size > 16 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                        at = _next_record(file, after, end)
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    schema = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long"
    return splits.repartition(tasks, "path", "start").mapInPandas(read, schema + ", payload binary" * with_payload)
