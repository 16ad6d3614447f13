"""Web pages as WARC archives: a sharded writer with repeated payloads stored once, and a reader.

Records are range-sorted by their key, so the archives read one after the other hold all
records in key order.  Each task writes its range as gzip members, one for each record, and
starts a new file when the current one reaches its compressed size.  Headers and digests are
made afresh from the payloads.

A file appears under a temporary name and is renamed when complete; the manifest, written
last by Spark's own commit, lists the files that count.  A task that runs twice writes the same
bytes again, and readers see either the whole archive or none of it.

Payloads are shuffled once.  Which record a repeated payload refers to is worked out on
digests alone and reaches the payload's row through the same sort.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import new_folder

FILE_BYTES = 1 << 30
MANIFEST = "file string, records long, bytes long"
RECORDS = "key long, url string, payload string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _file_system(folder: str):
    """The file system of a folder (local, HDFS or object store), and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))


def _record_id(key: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}:{digest}')}>"


def warc_record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record.  A revisit has the HTTP header of the full response, whose length it keeps, but no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(key, digest)), ("WARC-Date", date)]
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url, safe="".join(map(chr, range(0x21, 0x7F))))))
    headers += [("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{hashlib.sha1(block).hexdigest()}")]
    if key is not None:
        headers.append(("X-Source-Key", str(key)))
    if revisit:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", _record_id(refers_to, digest)), ("X-Refers-To-Key", str(refers_to))]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # gzip without a time stamp: equal input, equal bytes
    return packer.compress(record) + packer.flush()


class _Shard:
    """The files of one task, rolled by compressed size."""

    def __init__(self, folder: str, file_bytes: int):
        self.fs, self.root = _file_system(folder)
        self.file_bytes, self.task = file_bytes, TaskContext.get()
        self.stream, self.number = None, 0

    def write(self, member: bytes) -> Iterator[tuple[str, int, int]]:
        if self.stream is None:
            self.name = f"part-{self.task.partitionId():06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.root}/.{self.name}.{self.task.taskAttemptId()}.tmp"
            self.stream, self.records, self.size = self.fs.open_output_stream(self.temporary, compression=None), 0, 0
        self.stream.write(member)
        self.records, self.size = self.records + 1, self.size + len(member)
        if self.size >= self.file_bytes:
            yield from self.close()

    def close(self) -> Iterator[tuple[str, int, int]]:
        if self.stream is not None:
            self.stream.close()
            self.fs.move(self.temporary, f"{self.root}/{self.name}")
            self.stream, self.number = None, self.number + 1
            yield self.name, self.records, self.size


def repeated_payloads(records: DataFrame, least_bytes: int) -> DataFrame:
    """(key, digest, refers_to) of the records whose payload, of at least ``least_bytes``, is
    also that of a record with a larger key; ``refers_to`` is the largest such key."""
    long = records.where(F.col("size") >= least_bytes).select("key", "digest")
    original = long.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (long.join(original.drop("n"), "digest").where("refers_to is not null and not key <=> refers_to")
            .select("key", "digest", "refers_to").distinct())


def write_warc(pages: DataFrame, folder: str, date: str, key: str = "page_id", payload: str = "html",
               least_bytes: int = 1000, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every row of ``pages`` (``key``, url, ``payload``) as a record into ``folder``,
    which must be new, and return the manifest (file, records, bytes).

    A NULL payload is an empty one; a NULL url or key leaves its header out.  Rows without a key
    refer to the largest key with their payload, and are whole records if there is none.  Rows
    that share key and payload are all written, and none of them refers to the other.
    """
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col("url").cast("string").alias("url"),
                        F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    links = repeated_payloads(rows, least_bytes).select(
        "key", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("payload"), "digest", "refers_to")
    both = rows.drop("size").withColumn("refers_to", F.lit(None).cast("long")).unionByName(links)
    order = ["key", "digest", F.col("payload").isNotNull(), "url"]  # a link comes just before the rows it is for
    both = both.repartitionByRange("key", "digest").sortWithinPartitions(*order)

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, link, done = _Shard(folder, file_bytes), (None, None, None), []
        for part in parts:
            part = part.astype({"key": "Int64", "refers_to": "Int64"}).astype(object)
            for k, url, text, digest, refers in part.itertuples(index=False):
                k = None if pd.isna(k) else int(k)
                if text is None:
                    link = k, digest, int(refers)
                else:
                    refers = link[2] if link[:2] == (k, digest) else None
                    done += shard.write(_member(warc_record(k, url, text.encode("utf-8", "replace"), digest, refers, date)))
        yield pd.DataFrame([*done, *shard.close()], columns=["file", "records", "bytes"])

    spark = pages.sparkSession
    files, _ = _file_system(folder)
    files.create_dir(_)
    both.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[dict]:
    """Parse the records of an open, decompressed archive."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        http, _, body = (block := stream.read(int(headers["Content-Length"]))).partition(b"\r\n\r\n")
        stream.read(4)
        digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
        if headers["WARC-Block-Digest"] != f"sha1:{hashlib.sha1(block).hexdigest()}" or not revisit and hashlib.sha1(body).hexdigest() != digest:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        number = lambda name: int(headers[name]) if name in headers else None
        yield {"key": number("X-Source-Key"), "url": headers.get("WARC-Target-URI"), "payload": None if revisit else body.decode(),
               "payload_bytes": int(http.rpartition(b"Content-Length:")[2]), "payload_digest": digest,
               "record_type": headers["WARC-Type"], "refers_to": number("X-Refers-To-Key")}


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the files that ``folder``'s manifest lists, checked against their digests.
    A revisit has no payload but the size and digest of the one it refers to."""
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, root = _file_system(folder)
        for part in parts:
            for name in part.file:
                with source.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    batch = []
                    for record in _records(stream):
                        batch.append(record if payloads else record | {"payload": None})
                        if len(batch) == 1000:
                            yield _frame(batch)
                            batch = []
                    yield _frame(batch)

    return files.repartition(max(1, files.count())).mapInPandas(read, RECORDS)


def _frame(batch: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(batch, columns=[c.split()[0] for c in RECORDS.split(", ")])
    return frame.astype({"key": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})


def archived_pages(spark, source_dir: str) -> DataFrame:
    """Archive every page, then list the records as the archives hold them."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    folder = new_folder(pages, "warc")
    write_warc(pages, folder, date="2025-01-01T00:00:00Z")
    return read_warc(spark, folder, payloads=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
