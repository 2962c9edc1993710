"""Tests for CSV parsing, landing directories, and upload notifications."""

import csv
import io
import json
import os
import random
from urllib.parse import unquote_plus

from pyspark.sql import functions as F

from sitevec.plans.uploads import accept_records, read_companies
from sitevec.plans.uploads_sql import AUDIT_CSV_FILES, READ_COMPANIES
from sitevec.schemas import COMPANY_FIELDS
from sitevec.session import preferring
from sitevec.sources import csv_records, huge_csv, uploads
from tests.support import (
    CSV_HEADER,
    assert_rows_equal,
    at,
    make_input_df,
    collect_tuples,
)


def objects(spark, files):
    records = [
        {"object_id": n, "object_key": key, "uploaded_at": at(n), "file_bytes": content}
        for n, (key, content) in enumerate(files)
    ]
    return make_input_df(spark, "csv_objects", records)


def parse_csv_records(spark, text):
    companies_df = csv_records.read_companies(
        objects(spark, [("a.csv", text.encode())])
    )
    return collect_tuples(companies_df, "record_no", *COMPANY_FIELDS)


def make_special_char_records(n):
    """Return numbered records containing quotes, commas and line breaks, and their CSV text."""
    rng = random.Random(0)
    rows = [
        [
            "".join(rng.choices('a,"\n\r \\é😀\u2028\ufeff', k=rng.randrange(6)))
            for _ in range(4)
        ]
        for _ in range(n)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([COMPANY_FIELDS, *rows])
    return [
        (record_no, *row) for record_no, row in enumerate(rows, 1)
    ], buffer.getvalue()


def test_columns_are_mapped_by_header_name(spark):
    text = '\ufeff\n"location",x,employee_size,company_website,company_name,location\r\n\r\n'
    text += 'first,x,45,a.com,"A ""B"" C","SF,\r\nUSA",surplus\n,,NA, b.com \n""\n5" disk,x,1,c,d,e'
    assert parse_csv_records(spark, text) == [
        (1, 'A "B" C', "a.com", "45", "SF,\r\nUSA"),
        (2, "", " b.com ", "NA", ""),
        (3, "", "", "", ""),
        (4, "d", "c", "1", "e"),
    ]


def test_csv_writer_output_round_trips(spark):
    expected, text = make_special_char_records(500)
    assert parse_csv_records(spark, text) == expected


def test_large_file_is_partitioned_and_preserves_record_order(spark):
    rng = random.Random(0)
    lines = "".join(
        f'{n},{rng.randbytes(40).hex()},1,"x\ny"\n' for n in range(1, 60_001)
    )
    companies_df = csv_records.read_companies(
        objects(spark, [("a.csv", f"{CSV_HEADER}\n{lines}".encode())])
    )
    in_order_count = F.count_if(
        F.col("company_name") == F.col("record_no").cast("string")
    )
    partition_counts_df = (
        companies_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(in_order_count)
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 60_000 and max(counts) < 40_000


def test_split_read_matches_whole_file_read(spark, awkward, out, monkeypatch):
    monkeypatch.setattr(huge_csv, "MAX_WHOLE_BYTES", 0)
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_rows_equal(
            read_companies(spark, awkward.dir, out.folder), awkward.sql(READ_COMPANIES)
        )
    assert_rows_equal(
        out.table("read_companies/unreadable_files").read().drop("object_key"),
        awkward.sql(f"""SELECT object_id, status AS reason, missing_columns
            FROM ({AUDIT_CSV_FILES}) WHERE status NOT IN ('ok', 'ignored')"""),
    )


def test_parsed_records_are_independent_of_file_size(spark, tmp_path, out, monkeypatch):
    expected, text = make_special_char_records(3000)
    # Synthetic files; all but the first intentionally contain stray or unclosed quotes.
    files = {
        "a+[ü] %41*.csv": f"\ufeff{text}",
        "_b.csv": f'{CSV_HEADER}\n5" Disks\n{text}',
    }
    files["c.csv"] = f'{CSV_HEADER}\n"never closed\n' + 'a,"",b\n' * 2000
    for seed in range(40):
        noise = random.Random(seed).choices(["a", ",", '"', '"', "\n", "\r\n"], k=200)
        files[f"noise{seed}.csv"] = f"{CSV_HEADER}\n{''.join(noise)}"
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content.encode())

    def read_records():
        parsed_df = huge_csv.parse_or_defer(
            uploads.read_uploads(spark, str(tmp_path / "in"))
        )
        return collect_tuples(
            accept_records(parsed_df, out), "object_id", "record_no", *COMPANY_FIELDS
        )

    whole_file_records = read_records()
    assert {*expected, (1, '5" Disks', "", "", ""), (2001, "a", "", "b", "")} < {
        r[1:] for r in whole_file_records
    }
    monkeypatch.setattr(huge_csv, "MAX_WHOLE_BYTES", 100)
    monkeypatch.setattr(huge_csv, "MAX_RECORD_BYTES", 1000)
    (tmp_path / "in/d.csv").write_text(
        f'{CSV_HEADER}\n"opened\n' + "a,b\n" * 1000 + 'closed"'
    )
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert read_records() == whole_file_records
    assert collect_tuples(out.table("unreadable_files").read(), "reason") == [
        ("record_too_long",)
    ]


def test_unreadable_files_report_a_reason_and_yield_no_records(spark):
    # Synthetic files, each with a single defect.
    files_df = objects(
        spark,
        [
            ("a.CSV", f"{CSV_HEADER}\na,b,c,d".encode()),
            ("b.csv", f"{CSV_HEADER}\nü,b,c,d".encode("latin-1")),
            ("c.csv", b"\xef\xbb\xbf\r\n"),
            ("d.csv", b"Company_Name,company_website,employee_size\na,b,c"),
            ("e.csv", CSV_HEADER.encode()),
        ],
    )
    assert csv_records.read_companies(files_df).isEmpty()
    unreadable_df = csv_records.unreadable_files(csv_records.parse_files(files_df))
    assert collect_tuples(unreadable_df, "object_key", "reason", "missing_columns") == [
        ("b.csv", "bad_encoding", None),
        ("c.csv", "empty", None),
        ("d.csv", "missing_columns", "company_name,location"),
    ]


def test_all_csv_object_versions_are_readable_after_landing(spark, tmp_path):
    keys = [
        "_a.csv",
        "_a.csv",
        ".b/../../ü +%*[:.csv",
        "long" * 200 + ".csv",
        "c.CSV",
        "d.csv.txt",
    ]
    files_df = objects(spark, [(key, b"x") for key in keys] + [("empty.csv", b"")])
    landing_dir = str(tmp_path / "in box")
    for _ in range(2):
        uploads.land_uploads(files_df, landing_dir)
    landed_df = uploads.read_uploads(spark, landing_dir)
    expected_df = files_df.filter(F.col("object_key").endswith(".csv"))
    version_cols = "object_id", "uploaded_at"
    assert collect_tuples(landed_df, *version_cols) == collect_tuples(
        expected_df, *version_cols
    )


def test_plain_files_are_ordered_by_modification_time(spark, tmp_path):
    for name, mtime in [("b.csv", 1e9), ("a.csv", 1e9 + 1)]:
        (tmp_path / name).write_text(name)
        os.utime(tmp_path / name, (mtime, mtime))
    rows = collect_tuples(
        uploads.read_uploads(spark, str(tmp_path)), "object_id", "file_bytes"
    )
    assert [content for _, content in rows] == [b"b.csv", b"a.csv"]


def test_object_keys_are_url_decoded_once(spark):
    keys = [
        "my+file%281%29.csv",
        "%2B%2520",
        "100%.csv",
        "%zz%4",
        "%+1",
        "%FF%C3",
        "ü%C3%BC",
        "",
    ]
    events = [
        {"s3": {"bucket": {"name": "b+"}, "object": {"key": key}}} for key in keys
    ]
    notifications_df = make_input_df(
        spark, "upload_notices", [{"payload": json.dumps({"Records": events})}]
    )
    decoded = collect_tuples(
        uploads.decode_file_events(notifications_df),
        "record_no",
        "bucket_name",
        "object_key",
    )
    assert decoded == [(n, "b+", unquote_plus(key)) for n, key in enumerate(keys, 1)]
