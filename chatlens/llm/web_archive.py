"""Write web pages to WARC files and read them back through a two-level index.

Writing: every task appends its pages to WARC files in a shared folder, one gzip
member per record, and passes on where each record lies. A page whose payload was
already captured becomes a ``revisit`` record without payload.

Index: the captures are sorted by reversed-host key (``org,example,www)/path``)
and stored in compressed blocks of ``BLOCK_CAPTURES``. A sparse directory has a row for
each file of blocks, with the first and last keys of its blocks in order and where they
lie. A lookup goes to the files whose range holds the key; there it is a binary search
among the blocks, one range read of a block, a binary search in it, and one range
read of a record.

Files are opened with ``pyarrow.fs``, so the folder can be on any file system
that the executors share. Repeated tasks write files with new names, and only
those of successful tasks are in the index.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.arrow import text_slices
from chatlens.session import job_folder, materialize

#: Captures in a compressed block of the index.
BLOCK_CAPTURES = 1000
#: Size at which a task goes on with a new WARC file.
FILE_BYTES = 1_000_000_000
#: Shortest payload that is replaced by a reference to an equal one.
LEAST_REVISIT_BYTES = 100

_CAPTURE = "key string, page_id long, file string, start long, length long"
_DIRECTORY = ("file string, first_key string, last_key string, first_keys array<string>, last_keys array<string>, "
              "starts array<long>, lengths array<long>")


def url_key(url: str | None) -> str:
    """Sort key of an address: host parts in reverse, then port, path and query (null: empty)."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # not an address
        return (url or "").strip().lower()
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _record(page_id: int, url: str | None, payload: bytes | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """A WARC record as a gzip member of its own."""
    # White space and control characters in an address would break the header.
    address = "".join(f"%{b:02X}" if b <= 32 or b == 127 else chr(b) if b < 128 else f"%{b:02X}" for b in (url or "urn:unknown").encode())
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:uuid:{uuid4()}>",
            "WARC-Date": date, "WARC-Target-URI": address, "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Page-ID": page_id}
    if refers_to is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To-Page-ID": refers_to}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = http + (payload or b"")
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return _gzip(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(data) + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record's gzip member."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_archive(pages: DataFrame, folder: str | None = None) -> dict[str, str]:
    """Write pages to WARC files with an index; returns the paths of ``records``, ``blocks`` and ``directory``.

    Reads ``page_id`` (unique, not null), ``url`` and ``html``; other columns are
    ignored. A null html is an empty payload and a null url an unknown address. Of
    equal payloads of at least ``LEAST_REVISIT_BYTES`` the smallest page_id is
    written in full. ``folder`` must be new; without it one is made in the shared folder.
    """
    spark = pages.sparkSession
    folder = folder or job_folder(spark, "web-archive")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    copied = (hashed.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id"))
    # Written first, so that its real size decides how it is joined.
    captures = hashed.join(materialize(copied, "copied-payloads"), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")).alias("refers_to"))
    records = f"{folder}/records"
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(records)
        system.create_dir(path, recursive=True)
        file, name, at = None, "", 0
        try:
            for batch in text_slices(batches, "html"):
                rows = []
                for page in batch.to_pylist():
                    if file is None or at >= FILE_BYTES:
                        if file is not None:
                            file.close()
                        name, at = f"{uuid4().hex}.warc.gz", 0
                        file = system.open_output_stream(f"{path}/{name}", compression=None)
                    payload = page["html"].encode() if page["refers_to"] is None else None
                    member = _record(page["page_id"], page["url"], payload, page["digest"], page["refers_to"], date)
                    file.write(member)
                    rows.append((url_key(page["url"]), page["page_id"], name, at, len(member)))
                    at += len(member)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "page_id", "file", "start", "length"])
        finally:
            if file is not None:
                file.close()

    captured = materialize(captures.mapInArrow(write, _CAPTURE), "captures")
    return {"records": records} | _write_index(captured, folder)


def _write_index(captures: DataFrame, folder: str) -> dict[str, str]:
    """Sort the captures into compressed blocks and write the directory of the blocks."""
    blocks = f"{folder}/blocks"

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(blocks)
        system.create_dir(path, recursive=True)
        name, at, held, rows = f"{uuid4().hex}.gz", 0, [], []
        with system.open_output_stream(f"{path}/{name}", compression=None) as file:
            def close() -> None:
                nonlocal at
                member = _gzip("\n".join(json.dumps(x) for x in held[:BLOCK_CAPTURES]).encode())
                file.write(member)
                rows.append((held[0][0], held[:BLOCK_CAPTURES][-1][0], at, len(member)))
                at += len(member)
                del held[:BLOCK_CAPTURES]
            for batch in batches:
                held += zip(*(c.to_pylist() for c in batch.columns))
                while len(held) >= BLOCK_CAPTURES:
                    close()
            if held:
                close()
        if rows:
            first_keys, last_keys, starts, lengths = zip(*rows)
            row = {"file": name, "first_key": first_keys[0], "last_key": last_keys[-1], "first_keys": first_keys,
                   "last_keys": last_keys, "starts": starts, "lengths": lengths}
            yield pa.RecordBatch.from_pylist([row])

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    directory = (captures.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
                 .mapInArrow(write, _DIRECTORY))
    directory.write.parquet(f"{folder}/directory")
    return {"blocks": blocks, "directory": f"{folder}/directory"}


def blocks_holding(first_keys: list[str], last_keys: list[str], key: str) -> range:
    """The numbers of the blocks that can hold ``key``; there are several if many captures share it."""
    return range(bisect_left(last_keys, key), bisect_right(first_keys, key))


def read_archive(spark: SparkSession, archive: dict[str, str], urls: list[str] | None = None) -> DataFrame:
    """Captures of an archive: ``page_id, record_type, digest, refers_to, payload`` (null for revisits).

    With ``urls``, a short list, only the captures of those addresses are read.
    """
    wanted = sorted({url_key(url) for url in urls}) if urls is not None else None

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(archive["blocks"])
        for batch in batches:
            for row in batch.to_pylist():
                chosen = range(len(row["starts"])) if wanted is None else sorted(
                    {block for key in wanted for block in blocks_holding(row["first_keys"], row["last_keys"], key)})
                if not chosen:
                    continue
                with system.open_input_file(f"{path}/{row['file']}") as file:
                    for block in chosen:
                        lines = zlib.decompress(file.read_at(row["lengths"][block], row["starts"][block]), wbits=31).split(b"\n")
                        captures = [json.loads(line) for line in lines]
                        if wanted is not None:
                            keys = [x[0] for x in captures]
                            captures = [x for key in wanted for x in captures[bisect_left(keys, key):bisect_right(keys, key)]]
                        if captures:
                            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*captures)], ["key", "page_id", "file", "start", "length"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(archive["records"])
        name, file = "", None
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for capture in batch.to_pylist():
                if capture["file"] != name:
                    if file is not None:
                        file.close()
                    name, file = capture["file"], system.open_input_file(f"{path}/{capture['file']}")
                fields, payload = parse_record(file.read_at(capture["length"], capture["start"]))
                revisit = fields["WARC-Type"] == "revisit"
                rows.append((int(fields["WARC-Page-ID"]), fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                             int(fields["WARC-Refers-To-Page-ID"]) if revisit else None, None if revisit else payload))
                held += len(payload)
                if held > 4_000_000:
                    yield _contents(rows)
                    rows, held = [], 0
            if rows:
                yield _contents(rows)
        if file is not None:
            file.close()

    directory = spark.read.schema(_DIRECTORY).parquet(archive["directory"])
    if wanted is not None:
        directory = directory.where((F.col("first_key") <= max(wanted, default="")) & (F.col("last_key") >= min(wanted, default="")))
    found = directory.mapInArrow(find, _CAPTURE)
    # Records are read in the order of the files, spread over all tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return found.repartitionByRange(parts, "file", "start").sortWithinPartitions("file", "start").mapInArrow(
        read, "page_id long, record_type string, digest string, refers_to long, payload binary")


def _contents(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["page_id", "record_type", "digest", "refers_to", "payload"])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every row of ``pages``, read the archive back and describe each capture.

    The size and digest of a revisit are those of the response it refers to.
    """
    archive = write_archive(spark.read.parquet(f"{root}/pages.parquet"))
    read = materialize(read_archive(spark, archive).select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest")), "read-captures")
    responses = read.where("record_type = 'response'")
    full = responses.select(F.col("page_id").alias("refers_to"), F.col("bytes").alias("full_bytes"), F.col("digest").alias("full_digest"))
    referred = full.join(read.select("refers_to").where("refers_to is not null").distinct(), "refers_to", "left_semi")
    revisits = read.where("record_type = 'revisit'").join(referred, "refers_to").select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), F.col("full_digest").alias("payload_digest"), "record_type", "refers_to")
    return responses.select("page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type",
                            "refers_to").unionByName(revisits)
