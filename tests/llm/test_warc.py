"""WARC files: an exact round trip of pages, and captures tied in either direction."""

import base64
import gzip
import os
import zlib
from hashlib import sha1

import pytest

from vendorsnap.llm.warc import archived_pages, assemble_captures, read_records, write_captures


def expected(rows):
    """Every page's payload, and which page with an equal payload is the response."""
    keeper = {}
    for page, html in rows:
        keeper[html or ""] = max(keeper.get(html or "", page), page)
    out = set()
    for page, html in rows:
        data, other = (html or "").encode(), keeper[html or ""]
        out.add((page, len(data), base64.b32encode(sha1(data).digest()).decode(), *(("response", None) if other == page else ("revisit", other))))
    return out


def test_round_trip_of_odd_pages(spark, scratch):
    odd = ["", None, "é\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n", "WARC/1.0\r\n" * 3, "WARC/1.0\r\n", "\r\n", "x\r\n\r\n", "<p>a</p>", "<p>a</p>", "\x00\x01", "long " * 200_000]
    pages = spark.createDataFrame([(i, f"http://host/a b?q={i}" if i % 3 else None, t, "clash") for i, t in enumerate(odd)], "page_id int, url string, html string, digest string").repartition(3)
    write_captures(pages, scratch)
    captures = assemble_captures(read_records(spark, scratch)).collect()
    assert len(captures) == len(odd)
    for c in captures:
        page = int(c.metadata[0].fields[0].value)
        assert c.payload_bytes == len((odd[page] or "").encode())
        assert c.warc_type == "revisit" or bytes(c.payload) == (odd[page] or "").encode()
        assert c.request.target_uri == (f"http://host/a%20b?q={page}" if page % 3 else None)


def test_repeated_rows_missing_ids_and_empty_table(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "same"), (1, "u", "same"), (None, None, "same"), (None, None, "other")], "page_id long, url string, html string")
    write_captures(pages, scratch)
    kinds = sorted(r.warc_type for r in read_records(spark, scratch).collect() if r.warc_type[:2] == "re" and r.warc_type != "request")
    assert kinds == ["response", "response", "response", "revisit"]
    write_captures(pages.limit(0), f"{scratch}-empty")
    assert assemble_captures(read_records(spark, f"{scratch}-empty")).count() == 0


def test_every_record_is_a_gzip_member(spark, scratch):
    pages = spark.createDataFrame([(i, "http://host/", f"<p>{i % 4}</p>" * i) for i in range(40)], "page_id int, url string, html string").repartition(2)
    write_captures(pages, scratch)
    records = 0
    for name in os.listdir(scratch):
        if name.endswith(".warc.gz"):
            with open(f"{scratch}/{name}", "rb") as file:
                data = file.read()
            while data:
                member = zlib.decompressobj(wbits=31)
                record = member.decompress(data)
                header, _, block = record.partition(b"\r\n\r\n")
                size = int(header.rpartition(b"Content-Length: ")[2])
                assert record.startswith(b"WARC/1.0\r\n") and block[size:] == b"\r\n\r\n"
                data, records = member.unused_data, records + 1
    assert records == 3 * 40
    with pytest.raises(FileExistsError):
        write_captures(pages, scratch)


def made_record(**fields):
    block = fields.pop("block", "")
    lines = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.0\r\n{lines}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def test_captures_that_name_their_requests(spark, scratch):
    os.makedirs(scratch)
    http = {"Content_Type": "application/http"}
    records = [
        made_record(WARC_Type="warcinfo", WARC_Record_ID="<i>"),
        made_record(WARC_Type="request", WARC_Record_ID="<q1>", block="GET / HTTP/1.1\r\nHost: a\r\n\r\n", **http),
        made_record(WARC_Type="response", WARC_Record_ID="<r1>", WARC_Concurrent_To="<q1>", block="HTTP/1.1 200 OK\r\n\r\nbody", **http),
        made_record(WARC_Type="response", WARC_Record_ID="<r2>", block="HTTP/1.1 200 OK\r\n\r\n", **http),
        made_record(WARC_Type="metadata", WARC_Record_ID="<m>", WARC_Concurrent_To="<r2>", block="k: v"),
        made_record(WARC_Type="request", WARC_Record_ID="<q3>", WARC_Concurrent_To="<gone>"),
    ]
    with open(f"{scratch}/one.warc.gz", "wb") as file:
        file.writelines(map(gzip.compress, records))
    got = {r.record_id: (r.request and r.request.record_id, [m.record_id for m in r.metadata], bytes(r.payload)) for r in assemble_captures(read_records(spark, scratch)).collect()}
    assert got == {"<r1>": ("<q1>", [], b"body"), "<r2>": (None, ["<m>"], b"")}
    with open(f"{scratch}/two.warc.gz", "wb") as file:
        file.write(gzip.compress(records[2][:-30]))
    with pytest.raises(Exception, match="ends inside a record"):
        read_records(spark, f"{scratch}/two.warc.gz").count()


def test_whole_table(spark, sf0001):
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()]
    rows = archived_pages(spark, sf0001).collect()
    assert len(rows) == len(pages) and set(map(tuple, rows)) == expected(pages)
