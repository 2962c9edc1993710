"""Tests for envelopes, message bodies and queue directories. The malformed JSON is synthetic."""

import json

from pyspark.sql import functions as F

from sitevec.plans import queues
from sitevec.schemas import COMPANY_FIELDS
from sitevec.sources import messages
from sitevec.streaming.runs import await_all, start_foreach_batch
from tests.support import (
    assert_rows_equal,
    company,
    make_input_df,
    rows,
    collect_tuples,
)

VALID_COMPANY = company("a.com")


def read(spark, envelopes, queue="company"):
    deliveries = [
        dict(delivery_id=n, queue_name=queue, envelope=text)
        for n, text in enumerate(envelopes)
    ]
    return messages.read_messages(make_input_df(spark, "queue_deliveries", deliveries))


def parse_message_bodies(spark, bodies, queue="company"):
    texts = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
    parsed_df = read(
        spark, [json.dumps({"Records": [{"body": text} for text in texts]})], queue
    )
    return rows(parsed_df.orderBy("record_no"))


def test_malformed_envelopes_are_quarantined_with_raw_text(spark):
    malformed = [
        None,
        "",
        "{}",
        '{"Records": [',
        '{"records": []}',
        '[{"Records": []}]',
    ]
    malformed += ['{"Records": {}}', "{'Records': []}", '{"Records": []} trailing']
    quarantined_df = messages.bad_messages(read(spark, [*malformed, '{"Records": []}']))
    assert collect_tuples(
        quarantined_df, "delivery_id", "record_no", "reason", "raw_text"
    ) == [(n, 0, "bad_envelope", text) for n, text in enumerate(malformed)]


def test_null_field_is_accepted_but_missing_field_is_rejected(spark):
    missing_location = {
        key: value for key, value in VALID_COMPANY.items() if key != "location"
    }
    bodies = [
        VALID_COMPANY | {"company_name": None, "extra": [1]},
        missing_location,
        missing_location | {"Location": "x"},
    ]
    bodies += [
        company(None),
        company(5),
        [VALID_COMPANY],
        json.dumps(VALID_COMPANY)[:-1],
        json.dumps(VALID_COMPANY) + "}",
    ]
    assert [m["status"] for m in parse_message_bodies(spark, bodies)] == ["ok"] + [
        "bad_message"
    ] * 7


def test_non_string_fields_are_converted_to_json_text(spark):
    sizes = [50, 45.0, 10**30, True, [1], {"a": "b"}, "null", None]
    parsed = parse_message_bodies(
        spark, [company("a.com", size=size) for size in sizes]
    )
    expected = ["50", "45.0", str(10**30), "true", "[1]", '{"a":"b"}', "null", None]
    assert [message["employee_size"] for message in parsed] == expected


def test_each_queue_validates_only_its_own_field(spark):
    vectors = [
        [1, 2.5],
        [],
        ["1"],
        [1, None],
        [[1]],
        [True],
        "[1]",
        None,
        [float("nan")],
    ]
    bodies = [{"embeddings": vector, "id": 7} | VALID_COMPANY for vector in vectors]
    vector_messages = parse_message_bodies(spark, bodies, "vector")
    assert [m["embeddings"] for m in vector_messages] == [[1.0, 2.5]] + [None] * 8
    assert [m["status"] for m in vector_messages] == ["ok"] + ["bad_message"] * 8
    assert {m["status"] for m in parse_message_bodies(spark, bodies, "metadata")} == {
        "bad_message"
    }
    other_messages = parse_message_bodies(spark, bodies[:-1], "other")
    assert {(m["status"], m["embeddings"], m["id"]) for m in other_messages} == {
        ("ok", None, None)
    }


def test_published_messages_round_trip_and_rerun_overwrites_them(spark, data, out):
    for _ in range(2):
        published_df = queues.write_messages(spark, data.dir, queues_dir=out.folder)
    expected = data.sql("SELECT DISTINCT * EXCLUDE (sent_at) FROM scraped_companies")
    assert_rows_equal(
        [{"seq": m["seq"]} | json.loads(m["body"]) for m in rows(published_df)],
        expected,
    )

    lines_df = messages.get_queue_table(out, "embedding").read()
    assert lines_df.count() == len(expected)
    counts = []
    stream_df = messages.stream_queue(spark, messages.get_queue_table(out, "embedding"))
    await_all(
        start_foreach_batch(
            stream_df,
            lambda batch_df, _: counts.append(batch_df.count()),
            out.path("seen"),
        )
    )
    assert sum(counts) == len(expected)
    consumed_df = messages.parse_bodies(
        messages.queue_lines_to_records(lines_df), "embedding"
    )
    valid_df = consumed_df.filter("status = 'ok'")
    assert_rows_equal(
        valid_df.selectExpr("delivery_id seq", *COMPANY_FIELDS, "scraped_text"),
        [
            row
            for row in expected
            if None not in (row["company_website"], row["scraped_text"])
        ],
    )


def test_large_text_round_trips_without_truncation(spark, out):
    text = 'ü"\n x' * 5_000_000
    scraped_df = make_input_df(
        spark, "scraped_companies", [VALID_COMPANY | {"seq": 1, "scraped_text": text}]
    )
    lines_df = messages.write_messages(scraped_df, out, "embedding", ["seq"])
    consumed_df = messages.parse_bodies(
        messages.queue_lines_to_records(lines_df), "embedding"
    )
    assert collect_tuples(consumed_df, "status", F.length("scraped_text")) == [
        ("ok", 25_000_000)
    ]
