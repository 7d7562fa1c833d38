"""Write pages as WARC archives and read archives as a table of payload chunks.

A payload longer than a chunk is written as a segmented record: a response and
its continuations, each of bounded size.  The reader streams an archive and
yields one row for each chunk, with the size and SHA-1 digest of the payload up
to there, so neither side holds a whole oversized record.  Of equal payloads
one is stored and the others refer to it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.llm.tables import read_table
from skyrank.session import work_folder

#: Characters of a written segment, and bytes of a chunk that is read.
CHUNK = 1 << 16
#: Smaller payloads are always stored.
REVISIT_BYTES = 1000
BATCH_BYTES = 1 << 23
VERSION = "WARC/1.1"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_END = "\r\n\r\n"
CHUNKS = (
    "record_id string, chunk long, record_type string, target string, refers_to string, "
    "data binary, payload_bytes long, payload_sha1 string, last boolean"
)


def _record(fields: dict[str, str | int | None], block: str) -> str:
    """A record without the two line ends that close it."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"{VERSION}\r\n{head}Content-Length: {len(block.encode())}\r\n\r\n{block}"


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> None:
    """Write one record for each row of ``pages`` to gzipped archives in ``folder``.

    Of records with equal payloads of at least 1000 bytes the one with the
    largest id is a response and the others revisit it.  A null payload is
    empty and a null address is left out.  Line ends and other control
    characters in an address are percent-encoded.  Rows that repeat the id of a
    response are responses too; rows with a null id are always responses.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("order"),
        F.col(url).cast("string").alias("url"), payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("sha1"), F.octet_length(payload).alias("size"),
    )
    originals = (
        rows.where(F.col("size") >= REVISIT_BYTES).groupBy("sha1", "size")
        .agg(F.max("order").alias("original"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    original = F.when(F.col("original") != F.col("order"), F.col("original").cast("string"))
    records = rows.join(originals, ["sha1", "size"], "left").select(
        "id", "url", "sha1", "size", original.alias("original"),
        F.when(original.isNull(), F.col("payload")).otherwise("").alias("payload"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    controls = re.compile(r"[\x00-\x20\x7f-\x9f]")

    def segments(row: dict) -> Iterator[str]:
        name = f"<urn:page:{row['id']}>"
        address = row["url"] and controls.sub(lambda m: f"%{ord(m.group()):02X}", row["url"])
        fields = {
            "WARC-Type": "revisit" if row["original"] else "response",
            "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": address,
            "WARC-Payload-Digest": f"sha1:{row['sha1']}",
            "Content-Type": "application/http;msgtype=response",
        }
        if row["original"]:
            yield _record(fields | {
                "WARC-Refers-To": f"<urn:page:{row['original']}>",
                "WARC-Profile":
                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "X-Payload-Length": row["size"],
            }, HTTP_HEAD)
            return
        text = row["payload"]
        if len(text) <= CHUNK:
            yield _record(fields, HTTP_HEAD + text)
            return
        yield _record(fields | {"WARC-Segment-Number": 1}, HTTP_HEAD + text[:CHUNK])
        for number, start in enumerate(range(CHUNK, len(text), CHUNK), 2):
            yield _record({
                "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{row['id']}:{number}>",
                "WARC-Date": date, "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length":
                    len(HTTP_HEAD) + row["size"] if start + CHUNK >= len(text) else None,
            }, text[start:start + CHUNK])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for i in range(batch.num_rows):
                for segment in segments({n: batch[n][i].as_py() for n in batch.schema.names}):
                    out.append(segment)
                    size += len(segment)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(out)], ["value"])
                        out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])

    # Each row is a record, and the separator of rows is what ends a record.
    records.mapInArrow(run, "value string").write.text(
        folder, compression="gzip", lineSep=RECORD_END
    )


class _Payload:
    """The chunks of one payload, with its running size and digest."""

    def __init__(self, fields: dict[str, str]):
        self.fields, self.digest = fields, hashlib.sha1()
        self.size, self.number, self.waiting, self.held = 0, 0, [], 0

    def add(self, data: bytes) -> Iterator[tuple]:
        self.digest.update(data)
        self.size += len(data)
        self.waiting.append(data)
        self.held += len(data)
        if self.held >= CHUNK:
            yield self._row(False)

    def end(self) -> tuple:
        declared = self.fields.get("warc-payload-digest", "")
        if self.fields["warc-type"] != "revisit":
            if declared.startswith("sha1:") and declared[5:] != self.digest.hexdigest():
                raise ValueError(f"damaged payload in {self.fields['warc-record-id']}")
            return self._row(True)
        size = self.fields.get("x-payload-length")
        row = self._row(True)
        return (*row[:6], int(size) if size else None, declared.removeprefix("sha1:"), True)

    def _row(self, last: bool) -> tuple:
        data, self.waiting, self.held = b"".join(self.waiting), [], 0
        self.number += 1
        fields = self.fields
        return (fields["warc-record-id"], self.number, fields["warc-type"],
                fields.get("warc-target-uri"), fields.get("warc-refers-to"), data, self.size,
                self.digest.hexdigest(), last)


def parse_records(lines: Iterator[bytes]) -> Iterator[tuple]:
    """Chunk rows from the lines of whole archives, each line with its line end.

    The length of a record, not its text, tells where it ends, so a payload may
    hold anything.  Continuations follow their record in the same archive.
    """
    payload = None
    for line in lines:
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"no record starts with {line[:40]!r}")
            continue
        fields = {}
        while (line := next(lines)).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        left = int(fields["content-length"])
        if fields["warc-type"] == "continuation":
            if payload is None or payload.fields["warc-record-id"] != fields[
                "warc-segment-origin-id"
            ]:
                raise ValueError(f"{fields['warc-record-id']} does not follow its record")
        else:
            if payload:
                yield payload.end()
            payload = _Payload(fields)
            if fields.get("content-type", "").startswith("application/http"):
                while left and (line := next(lines)):
                    left -= len(line)
                    if not line.strip():
                        break
        # What follows the block on its last line is the first of two line ends.
        while left > 0:
            line = next(lines)
            yield from payload.add(line[:left])
            left -= len(line)
    if payload:
        yield payload.end()


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each chunk of the payloads in the gzipped archives of ``folder``.

    ``payload_bytes`` and ``payload_sha1`` cover the payload up to the chunk;
    the row marked ``last`` has those of the whole.  A revisit has one row
    without data, with the size and digest of the payload that it refers to.
    A payload that does not match its digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in CHUNKS.split(", ")]
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(),
                 pa.int64(), pa.string(), pa.bool_()]
        lines = (line + b"\n" for batch in batches for line in batch[0].to_pylist())
        rows, size = [], 0

        def packed() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types)], names
            )

        for row in parse_records(lines):
            rows.append(row)
            size += len(row[5]) + 200
            if size > BATCH_BYTES:
                yield packed()
                rows, size = [], 0
        yield packed()

    # A gzipped file is never split, so each task reads whole archives from their start.
    lines = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.gz")
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, CHUNKS)


def run_archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    folder = work_folder(spark, "warc")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_chunks(spark, folder).where("last").select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"),
    )
