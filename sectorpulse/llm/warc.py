"""WARC archives of web pages: a deterministic sharded writer and a reader.

Pages are ranged by page_id into shards of similar size, whose bounds follow
from the pages alone, and sorted within them.  A shard rolls to a new file
once its compressed size reaches a limit.  Headers, digests and record ids
are made anew from the page, so the same pages give the same files.

Tasks write to temporary names and report what they wrote.  Only files in
the report of a finished task get their final names; a manifest written last
lists them.  A reader follows the manifest, so leftovers of lost or repeated
tasks are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import filesystem

#: About so many ranges of page_id are measured at a time to find the bounds of the shards.
CELLS = 16_384
MANIFEST = "temporary string, file string, records bigint, bytes bigint, sha1 string"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Layout:
    """``file_bytes`` counts compressed bytes, ``shard_bytes`` those of the pages."""

    file_bytes: int = 64 << 20
    shard_bytes: int = 128 << 20
    date: str = "1970-01-01T00:00:00Z"
    least_payload: int = 0


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit holds the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(f"%{ord(c):02X}" if c <= " " else c for c in url) if url is not None else None
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("WARC-Profile", None if refers_to is None else REVISIT),
        ("WARC-Refers-To", None if refers_to is None else _record_id(refers_to)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


class _Roll:
    """The files of one shard, each begun under a temporary name."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.files, self.path = filesystem(folder)
        self.shard, self.limit, self.part, self.out = shard, limit, 0, None

    def add(self, record: bytes) -> Iterator[tuple]:
        if self.out is not None and self.size + len(record) > self.limit:
            yield self.close()
        if self.out is None:
            self.name, self.count, self.size, self.hash = f"tmp-{uuid.uuid4().hex}", 0, 0, hashlib.sha1()
            self.out = self.files.open_output_stream(f"{self.path}/{self.name}")
        self.out.write(record)
        self.hash.update(record)
        self.count, self.size = self.count + 1, self.size + len(record)

    def close(self) -> tuple:
        self.out.close()
        row = (self.name, f"shard-{self.shard:06d}-{self.part:04d}.warc.gz", self.count, self.size, self.hash.hexdigest())
        self.part, self.out = self.part + 1, None
        return row


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    columns = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[t]) for k, (_, t) in enumerate(columns)], [n for n, _ in columns])


def _write(folder: str, layout: Layout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, mark = None, (None, None)
        for batch in batches:
            for shard, page_id, kind, refers_to, url, html in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                if kind == 0:
                    mark = (page_id, refers_to)
                    continue
                if roll is None or roll.shard != shard:
                    if roll is not None:
                        yield _table([roll.close()], MANIFEST)
                    roll = _Roll(folder, shard, layout.file_bytes)
                target = mark[1] if mark[0] == page_id else None
                if done := list(roll.add(_record(page_id, url, (html or "").encode(), target, layout.date))):
                    yield _table(done, MANIFEST)
        if roll is not None:
            yield _table([roll.close()], MANIFEST)

    return run


def _commit(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = filesystem(folder)
        for batch in batches:
            for temporary, file in zip(batch["temporary"].to_pylist(), batch["file"].to_pylist()):
                if files.get_file_info(f"{path}/{file}").type == pa.fs.FileType.NotFound:
                    files.move(f"{path}/{temporary}", f"{path}/{file}")
            yield batch

    return run


def _shard_starts(sizes: DataFrame, shard_bytes: int) -> list[int]:
    """The first page_id of each shard, from ``sizes`` (page_id, bytes).

    Ranges that share their leading bits are measured, and those over half a
    shard measured again in finer ranges, so that a few ids far from the rest don't
    push all others into one shard.
    """
    low, high, total = sizes.agg(F.min("page_id"), F.max("page_id"), F.sum("bytes")).first()
    if total is None:
        return [0]
    shift = max(0, (high - low).bit_length() - CELLS.bit_length() + 1)
    ranges, rows = [], sizes
    while rows is not None:
        found = rows.groupBy(F.shiftright("page_id", shift).alias("range")).agg(F.sum("bytes").alias("bytes")).collect()
        full = [(r.range,) for r in found if shift and r.bytes > shard_bytes // 2]
        ranges += [(r.range << shift, r.bytes) for r in found if not shift or r.bytes <= shard_bytes // 2]
        if full:
            wide = sizes.sparkSession.createDataFrame(full, "range bigint")
            rows = rows.join(wide, F.shiftright("page_id", shift) == F.col("range"), "left_semi")
            shift = max(0, shift - max(1, (CELLS // len(full)).bit_length() - 1))
        else:
            rows = None
    shards, done, starts = total // shard_bytes + 1, 0, {}
    for first, size in sorted(ranges):
        starts.setdefault(done * shards // total, first)
        done += size
    return list(starts.values())


def _shard_of(page_id: Column, starts: list[int]) -> Column:
    """The number of the last shard that starts at or before ``page_id``, by binary search."""
    firsts = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    steps = F.lit([1 << k for k in reversed(range(len(starts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(firsts, at + step) <= page_id, at + step).otherwise(at))


def write_archive(spark: SparkSession, pages: DataFrame, folder: str, layout: Layout = Layout()) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files below ``folder``, a new folder; returns the manifest.

    Of equal payloads of ``least_payload`` bytes or more, the page with the
    largest page_id is the response and the others revisit it.  A null html
    is an empty payload, a null url gives a record without target.  page_id
    must be unique; rows without it are left out.  Other columns are ignored.
    An empty table gives an empty manifest.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    pages = pages.where("page_id is not null")
    size = F.octet_length(F.coalesce("html", F.lit(""))) + 500
    files, path = filesystem(folder)
    files.create_dir(path, recursive=True)
    pages.select("page_id", size.alias("bytes")).write.parquet(f"{folder}/_sizes")
    starts = _shard_starts(spark.read.parquet(f"{folder}/_sizes"), layout.shard_bytes)
    shard = _shard_of(F.col("page_id"), starts)

    payload = F.coalesce("html", F.lit(""))
    hashed = pages.where(F.octet_length(payload) >= layout.least_payload).select("page_id", F.sha2(payload, 256).alias("hash"))
    largest = hashed.groupBy("hash").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = hashed.join(largest, "hash").where("page_id <> refers_to")

    # A page's revisit mark sorts right before the page, so that the page itself is shuffled once and joined with nothing.
    marks = revisits.select(shard.alias("shard"), "page_id", F.lit(0).alias("kind"), "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    records = pages.select(shard.alias("shard"), "page_id", F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("refers_to"), "url", "html")
    (
        marks.unionByName(records)
        .repartitionById(len(starts), "shard")
        .sortWithinPartitions("shard", "page_id", "kind")
        .mapInArrow(_write(folder, layout), MANIFEST)
        .write.parquet(f"{folder}/_written")
    )
    written = spark.read.parquet(f"{folder}/_written")
    written.mapInArrow(_commit(folder), MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def parse_records(stream) -> Iterator[tuple]:
    """The records of an open archive, one at a time, as rows of RECORDS."""
    with gzip.GzipFile(fileobj=stream) as archive, io.BufferedReader(archive) as lines:
        while line := lines.readline():
            if not line.strip():
                continue
            fields = {}
            while (line := lines.readline()).strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            http, _, payload = lines.read(int(fields["content-length"])).partition(b"\r\n\r\n")
            length = int(next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")).split(b":")[1])
            number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
            revisit = fields["warc-type"] == "revisit"
            yield (
                number("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"], number("warc-refers-to"), length,
                fields["warc-payload-digest"].partition(":")[2], None if revisit else payload,
            )


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records (RECORDS) of all files in the manifest of ``folder``; a revisit's payload is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = filesystem(folder)
        for batch in batches:
            for file in batch["file"].to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{path}/{file}", compression=None) as stream:
                    for row in parse_records(stream):
                        rows.append(row if payloads else (*row[:-1], None))
                        held += row[4] if payloads else 100
                        if held > 8 << 20:
                            yield _table(rows, RECORDS)
                            rows, held = [], 0
                if rows:
                    yield _table(rows, RECORDS)

    manifest = spark.read.parquet(f"{folder}/manifest")
    turn = F.row_number().over(Window.orderBy("file")) - 1
    return manifest.select("file", turn.alias("turn")).repartitionById(max(1, manifest.count()), "turn").mapInArrow(run, RECORDS)
