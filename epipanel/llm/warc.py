"""Web archives written in shards by Spark tasks, and read back.

Records are range-sorted, so a shard holds a run of ids.  A task rolls to a
new file when the current one reaches the size limit, writes under a name of
its own attempt and then renames the file to the name that its content
decides.  A manifest, written last, lists the files of the finished archive;
files that a lost task left are not in it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.lookup import text_bytes
from epipanel.session import new_run_dir

_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(key: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record, compressed on its own, with headers made anew from the payload.

    A revisit keeps the HTTP headers only; their Content-Length tells the
    payload's size.  Dates are fixed, so equal input gives equal files.
    """
    name = lambda k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, k)}>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    sha = lambda x: "sha1:" + base64.b32encode(hashlib.sha1(x).digest()).decode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(key), "WARC-Date": _DATE,
               "WARC-Target-URI": "".join((url or "").split()) or f"urn:record:{key}", "Content-Type": "application/http; msgtype=response",
               "WARC-Payload-Digest": sha(payload), "X-Record-Key": key}
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": name(refers_to), "X-Refers-To-Key": refers_to}
    headers |= {"WARC-Block-Digest": sha(block), "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _headers(stream) -> dict[str, str]:
    out = {}
    while (line := stream.readline().decode().rstrip("\r\n")):
        name, _, value = line.partition(": ")
        out[name] = value
    return out


def parse(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record; raises if a digest or length is wrong."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content))
    while stream.readline():
        head = _headers(stream)
        block = stream.read(int(head["Content-Length"]))
        if "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode() != head["WARC-Block-Digest"] or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {head.get('WARC-Record-ID')}")
        body = io.BytesIO(block)
        body.readline()
        yield head, _headers(body), body.read()


def _in_order(rows: DataFrame, revisit_bytes: int, parts: int) -> DataFrame:
    """The rows by id, each revisit after a mark: a row without payload that has its digest and the ``first`` id with that payload.

    Marks travel with the rows, so payloads are shuffled once.
    """
    digests = rows.where("id is not null").where(F.octet_length("payload") >= revisit_bytes).select(
        "id", F.unhex(F.sha1("payload")).alias("sha"), F.xxhash64("payload").alias("spot"))
    first = digests.groupBy("sha").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("sha", "first")
    marks = digests.join(first, "sha").where("id > first").select("id", "spot", "sha", "first").distinct()
    spot = F.when(F.col("id").isNull(), F.xxhash64("url", "payload")).otherwise(F.xxhash64("payload"))
    return (rows.withColumn("spot", spot).unionByName(marks, allowMissingColumns=True).repartitionByRange(parts, "id", "spot")
            .sortWithinPartitions("id", "spot", F.col("payload").isNotNull(), "url", "payload").select("id", "url", "payload", "sha", "first"))


def write_archive(pages: DataFrame, folder: str, file_bytes: int = 32 << 20, revisit_bytes: int = 0, id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per row, in order of id, and return the manifest (file, first, records, bytes).

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id becomes a response and the others revisit it.  Smaller
    payloads are all responses.  A null payload counts as empty, a null url is
    replaced by a name made from the id.  Rows without an id, and rows equal to
    another in id and payload, are responses of their own.  A file rolls once
    it has ``file_bytes`` compressed bytes.  ``folder`` must be new.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.encode(payload_col, "UTF-8"), F.lit(b"")).alias("payload"))
    parts = max(1, -(-text_bytes(pages, payload_col) // (4 * file_bytes)), spark.sparkContext.defaultParallelism)
    ordered = _in_order(rows, revisit_bytes, parts)

    uri = folder if ":" in folder.partition("/")[0] else f"file://{folder}"
    store, root = fs.FileSystem.from_uri(uri)
    store.create_dir(f"{root}/data", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        buffer, first, count, digest = io.BytesIO(), None, 0, hashlib.sha256()
        marked, firsts = None, {}

        def close() -> pa.RecordBatch:
            name = f"data/{0 if first is None else first:020d}-{digest.hexdigest()[:16]}.warc.gz"
            attempt = f"{root}/{name}.{uuid.uuid4().hex}.part"
            with store.open_output_stream(attempt, compression=None) as f:
                f.write(buffer.getvalue())
            store.move(attempt, f"{root}/{name}")
            return pa.record_batch({"file": [name], "first": pa.array([first], pa.int64()), "records": pa.array([count], pa.int64()),
                                    "bytes": pa.array([buffer.tell()], pa.int64())})

        for batch in batches:
            for key, url, payload, sha, refers in zip(*(batch.column(k) for k in range(5))):
                key, payload = key.as_py(), payload.as_py()
                if key != marked:
                    marked, firsts = key, {}
                if payload is None:
                    firsts[sha.as_py()] = str(refers.as_py())
                    continue
                if not count:
                    first = key
                made = record("" if key is None else str(key), url.as_py(), payload, firsts.get(hashlib.sha1(payload).digest()) if firsts else None)
                digest.update(made)
                buffer.write(made)
                count += 1
                if buffer.tell() >= file_bytes:
                    yield close()
                    buffer, count, digest = io.BytesIO(), 0, hashlib.sha256()
        if count:
            yield close()

    ordered.mapInArrow(write, "file string, first long, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files in the manifest: id, url, type, payload size and digest, what it refers to, and the payload of responses."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for head, http, payload in parse(content.as_py()):
                    key, refers = head["X-Record-Key"], head.get("X-Refers-To-Key")
                    response = head["WARC-Type"] == "response"
                    size = len(payload) if response else int(http["Content-Length"])
                    rows.append((int(key) if key else None, head["WARC-Target-URI"], head["WARC-Type"], size,
                                 head["WARC-Payload-Digest"].removeprefix("sha1:"), int(refers) if refers else None, payload if response else None))
                    if len(rows) == 512:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    names = spark.read.parquet(f"{folder}/manifest").select("file")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(f"{folder}/data")
    listed = files.withColumn("file", F.concat(F.lit("data/"), F.element_at(F.split("path", "/"), -1))).join(names, "file", "left_semi")
    return listed.select("content").mapInArrow(
        read, "id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "refers_to": pa.int64(), "payload": pa.binary()}
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record."""
    folder = f"{new_run_dir(spark, 'archived_pages')}/archive"
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archive(spark, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
