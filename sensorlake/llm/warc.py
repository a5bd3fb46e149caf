"""Web archives with records compressed one by one against a shared dictionary.

An archive begins with a skippable Zstandard frame that holds a dictionary
built from its first records; each record follows as a frame of its own, so
any record can be read alone. A payload that occurs more than once is stored in
one response record; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table, written
from sensorlake.session import job_dir

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def _record_id(page: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page))}>"


def _record(page, url, html, size, sha1, original, date: str) -> bytes:
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if pd.isna(original) else 'revisit'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: {uuid.uuid4().urn if pd.isna(page) else _record_id(page)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if not pd.isna(page):
        head.append(f"Page-Id: {int(page)}")
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if pd.isna(original):
        block += html.encode("utf-8")
    else:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_record_id(original)}", f"Refers-To-Page-Id: {int(original)}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_frames(out, records: Iterator[bytes]) -> int:
    """Write dictionary and records; without a dictionary where too few records are there to build one."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), sample)
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary.as_bytes())) + dictionary.as_bytes())
    except zstandard.ZstdError:
        dictionary = None
    compressor, n = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True), 0
    for part in (sample, records):
        for record in part:
            out.write(compressor.compress(record))
            n += 1
    return n


def write_archives(pages: DataFrame, folder: str, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, html) as archives below ``folder``; returns (path, records) of each.

    Of equal payloads of at least ``least`` bytes, the one with the smallest
    page_id is the response; rows that repeat this page_id are responses too, as
    are payloads none of whose rows has a page_id. A null html is an empty one.
    Each task writes one archive under a name of its own attempt and renames it
    when complete, so a repeated task leaves one archive.
    """
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumns({"size": F.octet_length("html").cast("long"), "sha1": F.sha1(F.col("html").cast("binary"))})
    # Written first: the planner then knows its size, and the pages stay where they are when it is small.
    copied = written(page.where(F.col("size") >= least).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null").drop("n"), "copied")
    original = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    rows = page.join(copied, "sha1", "left").withColumn("original", original) \
        .withColumn("html", F.when(F.col("original").isNull(), F.col("html")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        records = (_record(*row, date) for batch in batches for row in zip(*(batch[c] for c in (
            "page_id", "url", "html", "size", "sha1", "original"))))
        first = next(records, None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        task = TaskContext.get()
        name, attempt = f"{root}/pages-{task.partitionId():06d}.warc.zst", f"{root}/.attempt-{task.taskAttemptId()}"
        with store.open_output_stream(attempt) as out:
            n = _write_frames(out, (r for part in ([first], records) for r in part))
        store.move(attempt, name)
        yield pd.DataFrame({"path": [f"{folder}/{name.rpartition('/')[2]}"], "records": [n]})

    return written(rows.mapInPandas(write, "path string, records long"), "archives")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record."""
    while stream.readline():
        head = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8").partition(": ")
            head[name] = value
        yield head, stream.read(int(head["Content-Length"]))
        stream.read(4)


def read_archive(file) -> Iterator[tuple]:
    """A row of PAGES for every record of an open archive; size and digest of responses are those of the payload read."""
    start, dictionary = file.read(8), None
    magic, size = struct.unpack("<II", start)
    if magic == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(file.read(size))
    else:
        file.seek(0)
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True), 1 << 20)
    for head, block in _records(plain):
        http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response":
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        number = lambda name: int(head[name]) if name in head else None
        yield number("Page-Id"), size, digest, head["WARC-Type"], number("Refers-To-Page-Id"), head.get("WARC-Target-URI")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives in ``path``, one archive after another in each task."""
    columns = [c.split()[0] for c in PAGES.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                rows = pd.DataFrame(read_archive(file), columns=columns)
            yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.repartition(max(1, archives.count())).select("path").mapInPandas(read, PAGES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written as archives and read back."""
    return read_archives(write_archives(read_table(spark, folder, "pages"), job_dir(spark, "warc"))).drop("url")
