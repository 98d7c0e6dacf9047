"""WARC archives of web pages: writing, record-wise recompression, random access.

``write_archives`` stores pages as WARC records, each file one gzip stream.
Such a file is small but can only be read from its start.  ``normalise``
inflates it once, writes every record again as a gzip member of its own, and
puts an index of the members' offsets beside it.  ``read_archives`` then
fetches each record by its index entry alone.

Pages with equal payloads are stored once: the others are revisit records
that refer to it.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.components import cut
from wardwatch.session import run_dir
from wardwatch.sinks.files import open_folder
from wardwatch.sinks.tables import write_and_read
from wardwatch.sources.tables import read_table

#: Smaller payloads are always stored, as a revisit record would save little.
LEAST_REVISITED = 1000
RECORDS_PER_FILE = 100_000
#: Shared payloads known to every task at once; about 100 bytes each.
BROADCAST_PAYLOADS = 500_000
CHUNK = 1 << 20
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_records(pages: DataFrame, date: str) -> DataFrame:
    """One text column: a WARC record, without its closing blank lines, per row of (page_id, url, html).

    Of the pages with one payload of ``LEAST_REVISITED`` bytes or more, that
    with the largest page_id holds it (every such row, if the id repeats).  A
    null payload is empty, a null url is left out, and control characters in a
    url are dropped.  A null page_id gives a record id without a number.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    shared = cut(pages.where(F.col("size") >= LEAST_REVISITED).groupBy("digest").agg(F.max("page_id").alias("held_by"), F.count("*").alias("n")).where("n > 1").drop("n"))
    if shared.count() <= BROADCAST_PAYLOADS:
        shared = F.broadcast(shared)
    revisit = (F.col("size") >= LEAST_REVISITED) & F.col("held_by").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("held_by"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page_urn = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page_urn(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", page_urn(F.col("held_by"))))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("html")),
    )
    return pages.join(shared, "digest", "left").select(record.alias("record"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` to ``folder`` as WARC files, each one gzip stream."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (page_records(pages, date).write.option("compression", "gzip").option("lineSep", END.decode())
                              .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip stream of one or more members, in chunks."""
    member = zlib.decompressobj(31)
    while data := stream.read(CHUNK):
        while data:
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)


def warc_fields(head: bytes) -> dict[str, str]:
    """The named fields of a WARC or HTTP header, names in lower case."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, whole record) of each record in a WARC stream; one is held at a time."""
    held = bytearray()

    def fill(enough) -> bool:
        while not enough():
            chunk = next(chunks, None)
            if chunk is None:
                return False
            held.extend(chunk)
        return True

    while fill(lambda: held.find(END) >= 0):
        head = held.find(END) + len(END)
        fields = warc_fields(bytes(held[:head]))
        size = head + int(fields["content-length"]) + len(END)
        if not fill(lambda: len(held) >= size):
            raise ValueError(f"a record of {size} bytes ends after {len(held)}")
        yield fields, bytes(held[:size])
        del held[:size]


def gzip_member(data: bytes) -> bytes:
    """``data`` as one gzip member, the same bytes each time."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def recompress(source: str, folder: str, attempt: str) -> tuple[str, int, int]:
    """Rewrite the WARC file ``source`` record by record into ``folder``, with its index.

    Both files are written under names of this attempt and then renamed, so
    a task that is lost or runs twice leaves one whole archive.
    """
    files, path = open_folder(source)
    target_files, target = open_folder(folder)
    name = posixpath.join(target, posixpath.basename(path).split(".")[0] + ".warc.gz")
    offset = n = 0
    with files.open_input_stream(path, compression=None) as stream, target_files.open_output_stream(f"{name}.{attempt}", compression=None) as archive, \
            target_files.open_output_stream(f"{name}.idx.{attempt}", compression=None) as index:
        for fields, record in records(inflated(stream)):
            member = gzip_member(record)
            archive.write(member)
            entry = {"offset": offset, "length": len(member), "type": fields["warc-type"], "id": fields["warc-record-id"], "uri": fields.get("warc-target-uri")}
            index.write(json.dumps(entry).encode() + b"\n")
            offset, n = offset + len(member), n + 1
    for suffix in (".idx", ""):
        target_files.move(f"{name}{suffix}.{attempt}", f"{name}{suffix}")
    return posixpath.basename(name), n, offset


def normalise(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite all WARC files of folder ``source`` into ``folder``: one gzip member per record.

    Returns the list of archives (archive, n_records, n_bytes).  Each has an
    index of JSON lines beside it (``.idx``): offset, length, type, id, uri.
    """
    target_files, target = open_folder(folder)
    target_files.create_dir(target, recursive=True)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = f"part-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pylist([dict(zip(("archive", "n_records", "n_bytes"), recompress(path, folder, attempt)))])

    sources = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    return write_and_read(sources.mapInArrow(rewrite, "archive string, n_records bigint, n_bytes bigint"), f"{folder}-list")


def parsed(record: bytes) -> dict:
    """A record's columns; a payload that doesn't match its digest is an error."""
    head, _, block = record[: -len(END)].partition(END)
    http, _, payload = block.partition(END)
    fields, answer = warc_fields(head), warc_fields(http)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its digest")
    number = lambda urn: int(n) if urn and (n := urn.removeprefix("<urn:page:").removesuffix(">")) else None
    return {"page_id": number(fields["warc-record-id"]), "payload_bytes": int(answer["content-length"]), "payload_digest": digest,
            "record_type": fields["warc-type"], "refers_to": number(fields.get("warc-refers-to")), "url": fields.get("warc-target-uri"), "payload": payload}


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of ``archives`` (as ``normalise`` lists them), each fetched by its index entry.

    Columns: page_id, payload_bytes and payload_digest (of the full payload,
    also for revisits), record_type, refers_to, url and, if asked for, payload.
    """
    columns = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string()}
    kinds = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string"
    if with_payload:
        columns["payload"], kinds = pa.binary(), f"{kinds}, payload binary"
    schema = pa.schema(list(columns.items()))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, size = [], 0
            with files.open_input_file(posixpath.join(path, name)) as archive, files.open_input_stream(posixpath.join(path, f"{name}.idx"), compression=None) as index:
                for entry in map(json.loads, index.read().splitlines()):
                    archive.seek(entry["offset"])
                    row = parsed(zlib.decompress(archive.read(entry["length"]), 31))
                    size += len(row["payload"])
                    rows.append({c: row[c] for c in columns})
                    if len(rows) >= 10_000 or size >= 8 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(fetch, kinds)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back record by record."""
    folder = run_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), f"{folder}/streams")
    archives = normalise(spark, f"{folder}/streams", f"{folder}/archives")
    return read_archives(archives, f"{folder}/archives", with_payload=False).drop("url")
