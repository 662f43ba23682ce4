"""Web archives (WARC 1.1) written in deterministic shards, and read back.

Pages are sorted by id range, cut where equally many pages lie.  Each range is one shard, written by one task
as a series of files that roll at a compressed size.  A file gets its final
name only when it is complete, and the manifest that lists the files is
written last, so a repeated task replaces files by equal ones and readers
never see a part of a run.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.llm.storage import batch_of
from stocksight.operators.numbering import number_rows
from stocksight.session import ship_package

MANIFEST = "shard long, file string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")
_MANIFEST = pa.schema([("shard", pa.int64()), ("file", pa.string()), ("records", pa.int64()),
                       ("bytes", pa.int64())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("payload", pa.binary())])
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


MOST_RANGES = 4096     # ids that part shards are looked up by every task, so their number is bounded
NO_ID = (1 << 63) - 1  # stands for a missing page id while pages are sorted


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder)


def _record(page_id: int, copy: int | str, url: str | None, payload: bytes, digest: str,
            refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has the HTTP header alone."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(payload))
    block = http if refers_to is not None else http + payload
    name = f":{digest}-{copy}" if page_id == NO_ID else f"{page_id}:{copy}"
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{name}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%:/?#[]@!$&'()*+,;=~")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}:0>"), ("WARC-Profile", REVISIT)]
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"),
               ("WARC-Block-Digest", f"sha1:{digest_of(block)}"),
               ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


class _ShardFiles:
    """The open file of a shard; rolls when it has reached ``most`` compressed bytes."""

    def __init__(self, folder: str, most: int, level: int):
        self.fs, self.root = _filesystem(folder)
        self.most, self.level, self.out = most, level, None
        self.shard, self.number = None, 0

    def add(self, shard: int, record: bytes) -> Iterator[tuple]:
        if self.out and (shard != self.shard or self.size >= self.most):
            yield self.close()
        if shard != self.shard:
            self.shard, self.number = shard, 0
        if not self.out:
            self.name = f"pages-{shard:08d}-{self.number:05d}.warc.gz"
            self.open_name = f".{self.name}.{TaskContext.get().taskAttemptId()}.open"
            self.out = self.fs.open_output_stream(posixpath.join(self.root, self.open_name),
                                                  compression=None)
            self.size = self.records = 0
            self.number += 1
        gzip = zlib.compressobj(self.level, zlib.DEFLATED, 31)
        member = gzip.compress(record) + gzip.flush()
        self.out.write(member)
        self.size += len(member)
        self.records += 1

    def close(self) -> tuple:
        self.out.close()
        self.out = None
        self.fs.move(posixpath.join(self.root, self.open_name), posixpath.join(self.root, self.name))
        return self.shard, self.name, self.records, self.size


def _ranges(ids: DataFrame, rows: int, last: int, pages_per_shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of ids with equally many pages: first ids, widths and numbers of their first shards.

    There are at most ``MOST_RANGES``.  In a larger table each holds several
    shards, which are equally wide.
    """
    shards = -(-rows // (pages_per_shard * MOST_RANGES))
    numbered = number_rows(ids, ["page_id"], "row")
    starts = np.unique([r.page_id for r in numbered.where(
        F.col("row") % (shards * pages_per_shard) == 0).collect()]).astype(np.int64)
    widths = np.diff([*map(int, starts), last + 1]) // shards + 1
    return starts, widths, np.arange(len(starts)) * shards


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
               payload_col: str = "html", least_revisit_bytes: int = 0,
               pages_per_shard: int = 4000, file_bytes: int = 256 << 20, level: int = 4,
               date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` below the new folder ``folder`` and return its manifest.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one
    with the smallest id is stored; the others refer to it.  A null payload
    is empty, a null url is left out.  Pages without an id fill shards of their
    own, dealt by payload; nothing refers to them.  Equal rows give equal
    files, whatever the cluster.  A shard is a range of ids that holds
    ``pages_per_shard`` pages, however unevenly the ids are spread; in tables
    of more than ``MOST_RANGES`` shards it does so on average.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("page_id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    facts = pages.select("page_id", F.sha1("payload").alias("digest"),
                         F.octet_length("payload").alias("size"))
    known = F.when(F.col("page_id") != NO_ID, F.col("page_id"))
    last, named, rows = pages.agg(F.max(known), F.count(known), F.count("*")).first()
    if not rows:
        return spark.createDataFrame([], MANIFEST)
    starts, widths, numbers = np.zeros((3, 1), np.int64)
    if named:
        starts, widths, numbers = _ranges(pages.where(known.isNotNull()).select("page_id"), named, last,
                                          pages_per_shard)

    @F.pandas_udf("long")
    def shard_of(page_id: pd.Series) -> pd.Series:
        ids = page_id.to_numpy()
        at = np.searchsorted(starts, ids, side="right") - 1
        return pd.Series(numbers[at] + (ids - starts[at]) // np.maximum(1, widths[at]))

    nameless = int(numbers[-1]) + rows // pages_per_shard + 2 + F.pmod(
        F.xxhash64(F.coalesce("digest", F.sha1("payload"))), F.lit((rows - named) // pages_per_shard + 1))
    firsts = facts.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = facts.join(firsts, "digest").where("page_id != refers_to").select(
        "page_id", "digest", "refers_to").distinct()
    # What a page refers to comes as a row of its own just before the page, so
    # the payloads are shuffled once.
    rows_in = pages.select("page_id", "url", "payload", F.lit(None).cast("string").alias("digest"),
                           F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.select("page_id", "digest", "refers_to"), allowMissingColumns=True)
    shards = rows_in.withColumn("shard", F.when(F.col("page_id") == NO_ID, nameless).otherwise(
        shard_of("page_id"))).repartition(
        "shard").sortWithinPartitions("shard", "page_id", F.col("digest").desc_nulls_last(), "url",
                                      F.sha1("payload"))
    filesystem, root = _filesystem(folder)
    filesystem.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, done = _ShardFiles(folder, file_bytes, level), []
        page, known, copies = None, {}, 0
        for batch in batches:
            for page_id, url, payload, digest, refers_to, shard in zip(
                    *(c.to_pylist() for c in batch.columns), strict=True):
                if (shard, page_id) != page:
                    page, known, copies = (shard, page_id), {}, 0
                if digest is not None:
                    known[digest] = refers_to
                    continue
                own = hashlib.sha1(payload)
                earlier = known.get(own.hexdigest())
                record = _record(page_id, copies, url, payload,
                                 base64.b32encode(own.digest()).decode(), earlier, date)
                if len(payload) >= least_revisit_bytes and page_id != NO_ID:
                    known.setdefault(own.hexdigest(), page_id)
                copies += 1
                done += files.add(shard, record)
        if files.out:
            done.append(files.close())
        if done:
            yield batch_of(_MANIFEST, list(zip(*done, strict=True)))

    manifest = posixpath.join(folder, "manifest")
    shards.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def _members(stream: pa.NativeFile, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The gzip members of a stream, each one record."""
    gzip, parts, rest = zlib.decompressobj(31), [], b""
    while data := rest or stream.read(chunk):
        parts.append(gzip.decompress(data))
        rest = b""
        if gzip.eof:
            yield b"".join(parts)
            rest, gzip, parts = gzip.unused_data, zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends inside a record")


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha1:{digest_of(block)}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(fields.get(name, "::").split(":")[2] or NO_ID)
    own, other = (None if n == NO_ID else n for n in map(number, ("WARC-Record-ID", "WARC-Refers-To")))
    if kind == "response" and digest_of(payload) != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return (own, fields.get("WARC-Target-URI"), kind, other,
            int(http.rpartition(b"Content-Length: ")[2]), digest,
            payload if kind == "response" else None)


def read_warc(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all files that ``manifest`` lists, digests checked.

    A revisit has no payload of its own, but the size and digest of the full
    one.  A damaged record stops the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with filesystem.open_input_stream(posixpath.join(root, name),
                                                  compression=None) as stream:
                    rows, size = [], 0
                    for row in map(_parse, _members(stream)):
                        rows.append(row if with_payload else (*row[:-1], None))
                        size += len(row[-1] or b"")
                        if len(rows) >= 1000 or size >= 16 << 20:
                            yield batch_of(_RECORDS, list(zip(*rows, strict=True)))
                            rows, size = [], 0
                    if rows:
                        yield batch_of(_RECORDS, list(zip(*rows, strict=True)))

    ship_package(manifest.sparkSession)
    files = manifest.select("file")
    # One task per file: the names alone are so small that Spark would put them together.
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)
