"""Tests for ARC and WARC parsing and conversion. All archives, even corrupt ones, are synthetic."""

import gzip
import hashlib
import uuid
import zlib

from sitevec.llm.arc import arc_to_warc, read_arc
from sitevec.llm.archives import read_archive_files
from sitevec.llm.warc import read_warc, write_warc
from sitevec.session import preferring
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_tuples

ARCHIVES_SCHEMA = "path string, content binary"
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
ALL_BYTES = bytes(range(256))


def rows(df):
    return [row.asDict() for row in df.collect()]


def make_arc_record(url, block, date="19961104142103", more="", kind="text/html"):
    return (
        f"{url} 192.0.2.7 {date} {kind}{more} {len(block)}\n".encode() + block + b"\n"
    )


def make_arc_file(version, *records):
    v2_fields = " 200 - - 0 test.arc" * (version == 2)
    description = f"{version} 0 Test\nURL IP-address ...\n".encode()
    version_block = make_arc_record(
        "filedesc://test.arc", description, more=v2_fields, kind="text/plain"
    )
    return version_block + b"".join(records)


def convert(spark, archives, folder):
    write_warc(
        arc_to_warc(
            read_arc(with_conflicting_columns(table(spark, ARCHIVES_SCHEMA, archives)))
        ),
        str(folder),
    )
    return rows(read_warc(read_archive_files(spark, str(folder))))


def test_parses_arc_v1_and_v2_header_lines(spark):
    arc_v1 = make_arc_file(
        1,
        make_arc_record(
            "http://a.example/x y", HTTP_HEADER + b"one", kind="text/html; a=b"
        ),
    )
    arc_v2 = make_arc_file(
        2,
        make_arc_record(
            "http://b.example/", b"two", "199701020304", " 302 ab12 /to 9 f"
        ),
    )
    records_df = read_arc(
        table(
            spark,
            ARCHIVES_SCHEMA,
            [("both", gzip.compress(arc_v1) + gzip.compress(arc_v2))],
        )
    )
    pages_df = records_df.filter("url LIKE 'http%'")
    assert collect_tuples(
        pages_df, "version", "url", "date", "content_type", "status", "location"
    ) == [
        (
            1,
            "http://a.example/x y",
            "1996-11-04T14:21:03Z",
            "text/html; a=b",
            None,
            None,
        ),
        (2, "http://b.example/", "1997-01-02T03:04:00Z", "text/html", "302", "/to"),
    ]
    for row in rows(records_df):
        assert (arc_v1 + arc_v2)[row["offset"] :].startswith(row["url"].encode())


def test_reports_parse_errors_and_continues_reading(spark):
    valid_record = make_arc_record("http://a.example/", HTTP_HEADER)
    archives = {
        "cut": make_arc_file(1, valid_record[:-5]),
        "date": make_arc_file(
            1,
            make_arc_record("http://a.example/", b"x\ny", "19961304142103"),
            valid_record,
        ),
        "gzip": gzip.compress(make_arc_file(1)) + gzip.compress(valid_record)[:20],
        "version": make_arc_file(3, valid_record),
        "empty": b"",
        None: None,
    }
    records_df = read_arc(table(spark, ARCHIVES_SCHEMA, archives.items()))
    pages_and_errors_df = records_df.filter(
        "offset IS DISTINCT FROM 0 OR error IS NOT NULL"
    )
    assert collect_tuples(pages_and_errors_df, "path", "error") == [
        ("cut", "cut-off record"),
        ("date", None),
        ("date", "bad header line"),
        ("gzip", "broken gzip stream"),
        ("version", "unknown version"),
    ]
    assert (
        arc_to_warc(records_df).filter("headers['WARC-Type'] <> 'warcinfo'").count()
        == 1
    )


def test_binary_blocks_round_trip_with_record_types_and_digests(spark, tmp_path):
    nested = b"\r\n\r\nWARC/1.1\r\n" + make_arc_record(
        "http://inner.example/", b"not a record"
    )
    blocks = {
        "http://a.example/bytes": ("response", HTTP_HEADER, ALL_BYTES),
        "http://a.example/nested": ("response", HTTP_HEADER, nested),
        "http://a.example/empty": ("response", HTTP_HEADER, b""),
        "http://a.example/long": ("response", HTTP_HEADER, b"long " * 3_500_000),
        "dns:a.example": ("response", b"", b"a.example. 60 IN A 192.0.2.7"),
        "ftp://a.example/file": ("resource", b"", ALL_BYTES),
    }
    content = make_arc_file(
        1,
        *(make_arc_record(url, head + body) for url, (_, head, body) in blocks.items()),
    )
    warc_records = convert(spark, [(None, content)], tmp_path / "first")
    by_url = {row["headers"].get("warc-target-uri"): row for row in warc_records}
    assert (
        by_url.pop(None)["headers"]["warc-type"] == "warcinfo"
        and by_url.keys() == blocks.keys()
    )
    for url, (warc_type, head, body) in blocks.items():
        row, headers = by_url[url], by_url[url]["headers"]
        assert (headers["warc-type"], row["http_head"], row["payload"]) == (
            warc_type,
            head,
            body,
        )
        assert (
            headers["warc-payload-digest"]
            == f"sha256:{hashlib.sha256(body).hexdigest()}"
        )
        assert (
            headers["warc-block-digest"]
            == f"sha256:{hashlib.sha256(head + body).hexdigest()}"
        )
        assert headers["warc-date"] == "1996-11-04T14:21:03Z"
        assert uuid.UUID(headers["warc-record-id"].strip("<>")).version == 8

    def get_record_ids(records):
        return sorted({row["headers"]["warc-record-id"] for row in records})

    assert get_record_ids(warc_records) == get_record_ids(
        convert(spark, [(None, content)], tmp_path / "second")
    )
    assert len(get_record_ids(warc_records)) == len(warc_records)
    remaining = b"".join(
        file.read_bytes() for file in (tmp_path / "first").glob("*.warc.gz")
    )
    members = []
    while remaining:
        members.append((decompressor := zlib.decompressobj(31)).decompress(remaining))
        remaining = decompressor.unused_data
    boundaries = [(member[:21], member[-4:]) for member in members if member]
    assert boundaries == [(b"WARC/1.1\r\nWARC-Type: ", b"\r\n\r\n")] * len(warc_records)


def test_duplicate_payloads_become_revisit_records(spark, tmp_path):
    def make_page(name, size, year):
        return make_arc_record(
            f"http://{name}", HTTP_HEADER + b"x" * size, f"{year}0101000000"
        )

    archives = [
        (
            "a",
            make_arc_file(
                1, make_page("late", 100, 1999), make_page("small", 99, 1997)
            ),
        ),
        (
            "b",
            make_arc_file(
                1,
                make_page("first", 100, 1998),
                make_page("tie", 100, 1998),
                make_page("tiny", 99, 1999),
            ),
        ),
    ]
    warc_records = convert(spark, [*archives, archives[0]], tmp_path / "warc")
    assert len(warc_records) == 10
    by_name = {
        row["headers"].get("warc-target-uri", "")[7:]: row for row in warc_records
    }
    for name in ("first", "small", "tiny"):
        assert by_name[name]["headers"]["warc-type"] == "response"
    for row in (by_name["late"], by_name["tie"]):
        assert (row["headers"]["warc-type"], row["http_head"], row["payload"]) == (
            "revisit",
            HTTP_HEADER,
            b"",
        )
        assert (
            row["headers"]["warc-refers-to"]
            == by_name["first"]["headers"]["warc-record-id"]
        )


def test_streaming_oversized_archives_matches_whole_file_read(spark, tmp_path):
    pages = [
        make_arc_record(f"http://a.example/{n}", HTTP_HEADER + ALL_BYTES * n)
        for n in range(60)
    ]
    arc_bytes = make_arc_file(1, *pages[:30], b"junk\n", *pages[30:])
    folder = tmp_path / "a b%20c"
    warc_bytes = b"".join(
        b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%b" % (len(p), p) for p in pages
    )
    folder.mkdir()
    for extension, content in {"arc": arc_bytes, "warc": warc_bytes}.items():
        (folder / f"plain.{extension}").write_bytes(content)
        (folder / f"packed.{extension}.gz").write_bytes(gzip.compress(content))
        (folder / f"cut.{extension}.gz").write_bytes(gzip.compress(content)[:-100])

    for reader, pattern in ((read_arc, "*.arc*"), (read_warc, "*.warc*")):
        columns = "path", "offset", "payload", "error"
        expected = collect_tuples(
            reader(read_archive_files(spark, str(folder), pattern)), *columns
        )
        assert len(expected) > 150 and "broken gzip stream" in [
            row[-1] for row in expected
        ]
        with preferring(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
            streamed_df = reader(
                read_archive_files(spark, str(folder), pattern, max_whole_bytes=100)
            )
            assert collect_tuples(streamed_df, *columns) == expected


def test_handles_third_party_warc_records_and_empty_input(spark, tmp_path):
    content = b"junk\nWARC/1.0\r\nX-Long: a\r\n b\r\ncontent-length: 2\r\n\r\nhi"
    invalid, valid = rows(
        read_warc(table(spark, ARCHIVES_SCHEMA, [("w", content)])).orderBy("offset")
    )
    assert invalid["error"] == "bad record header"
    assert (valid["offset"], valid["headers"]["x-long"], valid["payload"]) == (
        5,
        "a b",
        b"hi",
    )
    assert convert(spark, [], tmp_path / "none") == []
