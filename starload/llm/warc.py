"""Web archives: sharded WARC files written in order by Spark tasks, and read back."""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.text_arrays import text_slices

SMALLEST_REVISIT = 100  # payloads of fewer bytes are stored again and not referred to
FILE_BYTES = 64 << 20  # compressed size at which the next file begins
DATE = "2024-01-01T00:00:00Z"  # of every record, so that equal input gives equal files


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One compressed WARC record; its length and block digest are worked out here."""
    own = {"WARC-Type": kind, "WARC-Date": DATE, **headers, "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in own.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """The record of a page: a response, or a revisit that has only the headers and names the response."""
    safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    headers = {"WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Target-URI": safe, "WARC-Payload-Digest": f"sha256:{digest}"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers["Content-Type"] = "application/http;msgtype=response"
    if refers_to is None:
        return record("response", headers, http + payload)
    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return record("revisit", headers | {"WARC-Refers-To": f"<urn:page:{refers_to}>"}, http)


def revisits(pages: DataFrame) -> DataFrame:
    """Pages that repeat another's payload: ``page_id``, ``refers_to`` (the smallest id with that payload) and its ``digest``.

    Only digests are shuffled. Payloads under 100 bytes and pages without an id never count.
    """
    sizes = pages.where("page_id is not null").select("page_id", F.octet_length("payload").alias("size"), F.unhex(F.sha2("payload", 256)).alias("digest"))
    sizes = sizes.where(F.col("size") >= SMALLEST_REVISIT).drop("size")
    shared = sizes.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return sizes.join(shared, "digest").where("page_id <> refers_to").select("page_id", "refers_to", "digest")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for each page (``page_id``, ``url``, ``html``) and return the manifest.

    Records are sorted by page id over all files. Notes of what a page repeats are
    sorted in just before it, so payloads are shuffled once. A task writes its range under
    temporary names, starts a new file after ``file_bytes`` compressed bytes and
    renames each file when it is complete; a task that is repeated replaces its
    files with equal ones. The manifest (``file``, ``records``, ``bytes``) is
    written last, and only files named in it count. NULL html is an empty
    payload. ``folder`` is a new folder that all executors can write to.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    spark = pages.sparkSession
    notes = revisits(rows).select("page_id", F.lit(None).cast("string").alias("url"), F.col("digest").alias("payload"), "refers_to")
    marked = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(notes)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = marked.repartitionByRange(ranges, "page_id").sortWithinPartitions("page_id", F.desc_nulls_last("refers_to"), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        context = TaskContext.get()
        shard, attempt = context.partitionId(), context.taskAttemptId()
        done, out, name, size, count = [], None, "", 0, 0
        noted, repeats = None, {}  # of the page whose notes came last: digests of repeated payloads and who has them

        def close() -> None:
            out.close()
            system.move(f"{path}/.{name}.{attempt}", f"{path}/{name}")
            done.append((name, count, size))

        for batch in text_slices(batches, "payload"):
            for row in batch.to_pylist():
                if row["page_id"] != noted:
                    noted, repeats = row["page_id"], {}
                if row["refers_to"] is not None:
                    repeats[row["payload"]] = row["refers_to"]
                    continue
                if out is None:
                    name, size, count = f"pages-{shard:06d}-{len(done):05d}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{path}/.{name}.{attempt}", compression=None)
                    size += out.write(record("warcinfo", {"WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                payload = row["payload"]
                digest = hashlib.sha256(payload)
                size += out.write(page_record(row["page_id"], row["url"], payload, digest.hexdigest(), len(payload), repeats.get(digest.digest())))
                count += 1
                if size >= file_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        names, counts, sizes = zip(*done) if done else ((), (), ())
        yield pa.record_batch([pa.array(names, pa.string()), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())], ["file", "records", "bytes"])

    ordered.mapInArrow(write, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode().partition(":")
            headers[key] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages in the archives of a folder's manifest.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and the ``payload`` (NULL for revisits). Files are read one
    record at a time. A payload that doesn't match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with system.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for headers, block in records(stream):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        is_response = headers["WARC-Type"] == "response"
                        if is_response and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload of {headers['WARC-Record-ID']} in {name}")
                        size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
                        rows.append((_page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], _page(headers.get("WARC-Refers-To")), payload if is_response else None))
                        held += len(block)
                        if held > 1 << 22:
                            yield _rows(rows)
                            rows, held = [], 0
                    yield _rows(rows)

    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return manifest.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file").mapInArrow(read, schema)


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 6
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
