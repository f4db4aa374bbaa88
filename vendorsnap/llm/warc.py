"""Writing page captures as WARC files, and assembling captures from the records of such files.

A capture is a response (or a revisit, which refers to an equal payload), the request and
metadata.  These are records of their own; WARC-Concurrent-To ties them together, in
either direction.

Each task writes one `.warc.gz` file in which every record is a gzip member of its own, so
that other tools can seek to a record by its offset.  Reading goes through Spark's text
source, which cuts records where `WARC/1.0` begins a line; a payload that has this line in
it is put together again by its Content-Length.  Either way a task holds one batch of
records at a time.
"""

from __future__ import annotations

import base64
import gzip
from collections.abc import Iterator
from hashlib import sha1
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.llm.shared_files import make_folder, put_file
from vendorsnap.session import fresh_dir, materialize, path_exists
from vendorsnap.sources.tables import read_table

VERSION = "WARC/1.0\r\n"
#: For pages without a time of capture.
NO_DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Higher levels take much longer and save little on single records.
GZIP_LEVEL = 4
#: Repeated payloads broadcast to the tasks that write; beyond this the join is shuffled.
BROADCAST_DIGESTS = 200_000

RECORD = (
    "record_id string, warc_type string, target_uri string, concurrent_to array<string>, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary, fields array<struct<name: string, value: string>>"
)


def payload_digest(data: Column) -> Column:
    """SHA-1 in upper-case base32, from pieces of ten hexadecimal digits, which are eight digits in base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{kind}/"), F.coalesce(key.cast("string"), F.lit("null"))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, block: Column, **fields: Column | str) -> Column:
    """A whole record; fields that are null are left out."""
    as_column = lambda x: F.lit(x) if isinstance(x, str) else x
    headers = {"WARC-Type": as_column(kind), "WARC-Record-ID": record_id, **{k.replace("_", "-"): as_column(v) for k, v in fields.items()}}
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers.items()]
    return F.concat(F.lit(VERSION), *lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"))


def _write_records(records: DataFrame, folder: str) -> None:
    """Write the texts of the only column to `folder`, one file for each task with rows.

    A file appears whole under the number of its partition, so a repeated task replaces it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (value.as_buffer() for batch in batches for value in batch.column(0))
        if (first := next(rows, None)) is None:
            return

        def fill(stream) -> None:
            for record in chain([first], rows):
                stream.write(gzip.compress(record, GZIP_LEVEL, mtime=0))

        put_file(f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz", fill)
        yield pa.RecordBatch.from_pydict({"files": pa.array([1], pa.int32())})

    if path_exists(records.sparkSession, folder):
        raise FileExistsError(folder)
    make_folder(folder)
    records.mapInArrow(write, "files int").count()


def write_captures(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = NO_DATE) -> None:
    """Write each page as a response or revisit record with its request and metadata, in gzipped WARC files of a new folder.

    Of pages with equal payloads the one with the largest id is the response and the others are revisits that
    refer to it.  Null html is an empty payload.  The metadata record keeps the page's id.  A null id is smaller
    than others and a null address is left out; white space in an address becomes %20.  Every row is written.
    """
    text = F.coalesce(F.col(html_col), F.lit(""))
    digests = pages.select(F.col(id_col).alias("id"), payload_digest(text.cast("binary")).alias("same"))
    repeated = materialize(digests.groupBy("same").agg(F.max("id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    if repeated.count() <= BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    url = F.regexp_replace(F.col(url_col), r"[\s\p{Cntrl}]", "%20")
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), text.alias("text"), payload_digest(text.cast("binary")).alias("digest"))
    rows = rows.join(repeated, F.col("digest") == F.col("same"), "left")
    again = F.col("keeper").isNotNull() & ~F.col("id").eqNullSafe(F.col("keeper"))
    own, uri = _record_id("response", F.col("id")), F.col("url")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("text").cast("string"), F.lit("\r\n\r\n"))
    response = _record(
        F.when(again, "revisit").otherwise("response"), own, F.when(again, http).otherwise(F.concat(http, "text")), WARC_Date=date, WARC_Target_URI=uri,
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), "digest"), WARC_Refers_To=F.when(again, _record_id("response", F.col("keeper"))),
        WARC_Profile=F.when(again, SAME_PAYLOAD), Content_Type="application/http; msgtype=response",
    )
    part = lambda name, otherwise: F.coalesce(F.expr(f"try_parse_url(url, '{name}')"), F.lit(otherwise))
    ask = F.concat(F.lit("GET "), part("FILE", "/"), F.lit(" HTTP/1.1\r\nHost: "), part("HOST", ""), F.lit("\r\n\r\n"))
    request = _record("request", _record_id("request", F.col("id")), ask, WARC_Date=date, WARC_Target_URI=uri, WARC_Concurrent_To=own, Content_Type="application/http; msgtype=request")
    about = F.coalesce(F.concat(F.lit("page_id: "), F.col("id").cast("string"), F.lit("\r\n")), F.lit(""))
    metadata = _record("metadata", _record_id("metadata", F.col("id")), about, WARC_Date=date, WARC_Target_URI=uri, WARC_Concurrent_To=own, Content_Type="application/warc-fields")
    _write_records(rows.select(F.explode(F.array(request, response, metadata))), folder)


def _fields(lines: bytes) -> list[tuple[str, str]]:
    found = (line.partition(b":") for line in lines.split(b"\r\n"))
    return [(name.decode("utf-8", "replace").strip().lower(), value.decode("utf-8", "replace").strip()) for name, colon, value in found if colon]


def parse_record(header: bytes, block: bytes, keep_payload: bool) -> tuple:
    """One record as a tuple in the order of RECORD; of a revisit without payload, length and digest are those it states."""
    named = _fields(header)
    of = dict(named)
    http = of.get("content-type", "").startswith("application/http")
    head, _, payload = block.partition(b"\r\n\r\n") if http else (block, b"", block)
    fields = _fields(head) if http or of.get("content-type") == "application/warc-fields" else []
    if of.get("warc-type") == "revisit":
        size, digest = int(dict(fields).get("content-length", len(payload))), of.get("warc-payload-digest", "").rpartition(":")[2]
    else:
        size, digest = len(payload), base64.b32encode(sha1(payload).digest()).decode()
    ties = [value for name, value in named if name == "warc-concurrent-to"]
    return (of.get("warc-record-id"), of.get("warc-type"), of.get("warc-target-uri"), ties, of.get("warc-refers-to"), digest, size, payload if keep_payload else None,
            [{"name": name, "value": value} for name, value in fields])


def read_records(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """The records of gzipped WARC files.  A file that ends inside a record fails the read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))]
        names = [part.split()[0] for part in RECORD.split(", ")[:8]] + ["fields"]
        held: list[bytes] = []
        for batch in batches:
            rows = []
            for value in batch.column(0):
                piece = value.as_py()
                if not held and not piece:
                    continue  # What stands before a file's first record.
                held.append(piece)
                header, _, block = held[0].partition(b"\r\n\r\n")
                size = int(dict(_fields(header))["content-length"])
                if len(block) + sum(len(VERSION) + len(p) for p in held[1:]) >= size:
                    rows.append(parse_record(header, VERSION.encode().join([block, *held[1:]])[:size], keep_payload))
                    held = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        if held:
            raise ValueError("a WARC file ends inside a record")

    pieces = spark.read.option("lineSep", VERSION).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record, with `request` (a struct) and `metadata` (an array of structs).

    Records belong together if one names the other in concurrent_to.  Of several requests the one with the smallest
    record id stays; a capture without requests or metadata has null and an empty array.  Requests and metadata of
    no capture are left out.
    """
    captures = records.where(F.col("warc_type").isin("response", "revisit"))
    others = records.where(F.col("warc_type").isin("request", "metadata"))
    part = others.select("record_id", "warc_type", "concurrent_to", F.struct("record_id", "target_uri", "fields").alias("part"))
    named = part.select(F.explode("concurrent_to").alias("capture_id"), "record_id", "warc_type", "part")
    naming = captures.select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("record_id")).join(part, "record_id").select("capture_id", "record_id", "warc_type", "part")
    of_kind = lambda kind: F.when(F.col("warc_type") == kind, F.col("part"))
    tied = named.union(naming).groupBy("capture_id").agg(F.min(of_kind("request")).alias("request"), F.sort_array(F.collect_set(of_kind("metadata"))).alias("metadata"))
    joined = captures.join(tied, captures["record_id"] == tied["capture_id"], "left").drop("capture_id", "concurrent_to")
    return joined.withColumn("metadata", F.coalesce("metadata", F.array()))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC files, read them back and return each capture's payload and the page it refers to."""
    folder = fresh_dir(spark, "captures")
    write_captures(read_table(spark, root, "pages"), folder)
    captures = assemble_captures(materialize(read_records(spark, folder, keep_payload=False)))
    fields = F.flatten(F.transform("metadata", lambda m: m["fields"]))
    page = F.filter(fields, lambda f: f["name"] == "page_id")
    rows = materialize(captures.select(F.get(page, F.lit(0))["value"].cast("long").alias("page_id"), "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"), "record_id", F.col("refers_to").alias("target")))
    responses = rows.where("record_type = 'response'").groupBy("record_id").agg(F.max("page_id").alias("refers_to")).withColumnRenamed("record_id", "target")
    return rows.drop("record_id").join(responses, "target", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
