"""Write pages as WARC archives and read archives back.

Writing is DataFrame work: pages with equal long payloads are stored once, the others revisit that
record, and Spark's text writer puts the records into compressed files.

Reading trusts no marker by itself, since a payload may hold one. A task lists every place of a file
where a record seems to begin and the offset at which that record would be over; pointer jumping from
the start of the file then keeps the places that a chain of whole records leads to.

A NULL payload counts as empty, and a NULL address is written as an empty one. Repeated keys are
written as they come. An empty table gives archives without records. A file is read by one task, so
files are kept small by ``records_per_file`` and by the partitions that write them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.session import new_work_dir

MAGIC = b"WARC/1.0\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, refers_to string, target string, payload_digest string, payload_bytes long, payload binary"


def _lines(*lines: Column | str) -> Column:
    return F.concat(*[part for line in lines for part in (F.lit(line) if isinstance(line, str) else line, F.lit("\r\n"))])


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   captured: str = "2024-01-01T00:00:00Z", least_bytes: int = 1000, records_per_file: int = 20_000) -> None:
    """Write a record per page, in no set order. Of equal payloads of ``least_bytes`` or more the page with
    the largest key holds the payload."""
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(key).cast("string").alias("id"), F.col(key).alias("key"), body.alias("body"),
                        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"\s", "%20").alias("url"),
                        F.octet_length(body).alias("bytes"), F.sha1(body.cast("binary")).alias("digest"))
    shared = (rows.filter(F.col("bytes") >= least_bytes).groupBy(F.col("digest").alias("same"))
              .agg(F.max("key").cast("string").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    rows = rows.join(shared, (F.col("digest") == F.col("same")) & (F.col("bytes") >= least_bytes), "left")
    revisits = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(_lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                           F.concat(F.lit("Content-Length: "), F.col("bytes")), ""), F.when(revisits, "").otherwise(F.col("body")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c, F.lit("")), F.lit(">"))
    record = F.concat(
        _lines("WARC/1.0", F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
               F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))), f"WARC-Date: {captured}",
               F.concat(F.lit("WARC-Target-URI: "), F.col("url")), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))),
        F.when(revisits, _lines(f"WARC-Profile: {SAME_PAYLOAD}", F.concat(F.lit("WARC-Refers-To: "), name(F.col("first"))))).otherwise(""),
        _lines("Content-Type: application/http; msgtype=response", F.concat(F.lit("Content-Length: "), F.octet_length("http")), ""),
        F.col("http"), F.lit("\r\n\r"))  # the writer ends each row with the last line feed
    (rows.withColumn("http", http).select(record.alias("record")).write
     .option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def record_offsets(content: bytes) -> list[tuple[int, int, int]]:
    """Where each record of a file begins, where its block begins, and where the block ends."""
    found: list[tuple[int, int, int]] = []
    for match in re.finditer(re.escape(MAGIC), content):
        head = content.find(b"\r\n\r\n", match.start()) + 4
        length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", content[match.start():head]) if head > 3 else None
        if length and content[(end := head + int(length[1])):end + 4] == b"\r\n\r\n":
            found.append((match.start(), head, end))
    if not found or found[0][0]:
        return []
    begins, ends = np.array([f[0] for f in found]), np.array([f[2] for f in found]) + 4
    after = np.searchsorted(begins, ends)
    after[(after < len(found)) & (begins[np.minimum(after, len(found) - 1)] != ends)] = len(found)
    jump, reached = np.append(after, len(found)), np.zeros(len(found) + 1, bool)
    reached[0] = True
    for _ in range(len(found).bit_length()):  # those reached so far, and as many steps further
        reached[jump[reached]] = True
        jump = jump[jump]
    return [f for f, ok in zip(found, reached) if ok]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files below ``path``, plain or gzip; a revisit has its own digest and size but no payload."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (value.as_py() for batch in batches for value in batch.column("content")):
            if content[:2] == b"\x1f\x8b":
                parts = []
                while content:  # one member after another
                    member = zlib.decompressobj(31)
                    parts.append(member.decompress(content))
                    content = member.unused_data
                content = b"".join(parts)
            at = record_offsets(content)
            for some in (at[i:i + 256] for i in range(0, len(at), 256)):
                rows = []
                for start, head, end in some:
                    fields = _fields(content[start:head - 4])
                    http, _, payload = content[head:end].partition(b"\r\n\r\n")
                    revisit = fields.get("warc-type") == "revisit"
                    rows.append((fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"), fields.get("warc-target-uri"),
                                 fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
                                 int(_fields(http).get("content-length", 0)) if revisit else len(payload), None if revisit else payload))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string()] * 5 + [pa.int64(), pa.binary()])],
                    ["record_id", "record_type", "refers_to", "target", "payload_digest", "payload_bytes", "payload"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and report from the archives what each page's record holds."""
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return read_archives(spark, path).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                             "record_type", page("refers_to").alias("refers_to"))
