"""End-to-end CLI tests, from CSV ingestion to search."""

import json

import pytest

from sitevec.cli import main
from sitevec.plans.upkeep_sql import REPAIR_METADATA_STORE
from sitevec.sources.stores import ModelMismatchError, Stores
from tests.support import (
    CSV_HEADER,
    assert_rows_equal,
    at,
    make_input_df,
    collect_tuples,
    write_tables,
)

PAGES = {
    "baker.test": "We bake fresh bread every morning. ",
    "mill.test": "Steel pipes and tubes. ",
}


def test_load_watch_search_and_audit(spark, tmp_path, out, capsys):
    responses = [
        {"response_id": n, "url": f"https://www.{host}", "fetched_at": at()}
        | {"status_code": 200, "html": text * 9}
        for n, (host, text) in enumerate(PAGES.items())
    ]
    crawl_path = (
        f"{write_tables(tmp_path, site_responses=responses).dir}/site_responses.parquet"
    )
    main(
        ["sort-crawl", "--crawl", crawl_path, "--to", crawl_path := out.path("crawl")],
        spark,
    )
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    store_args = ["--stores", out.path("stores")]
    load_args = [
        *store_args,
        "--uploads",
        str(uploads_dir),
        "--crawl",
        crawl_path,
        "--out",
        out.folder,
    ]

    (uploads_dir / "first.csv").write_text(
        f"{CSV_HEADER}\nThe Baker,baker.test,4,Oslo\n"
    )
    main(["load", *load_args], spark)
    (uploads_dir / "second.csv").write_text(
        f"{CSV_HEADER}\nThe Mill,mill.test,400,Lima\n"
    )
    main(["watch", *load_args], spark)
    main(["compact", *store_args], spark)
    main(["search", *store_args, "-k", "1", "steel pipes"], spark)
    stdout = capsys.readouterr().out
    assert "The Mill" in stdout and "The Baker" not in stdout
    with pytest.raises(ModelMismatchError):
        main(["search", *store_args, "--vocabulary", "another", "steel pipes"], spark)

    (uploads_dir / "first.csv").write_text(
        f"{CSV_HEADER}\nThe Bakery,baker.test,4,Oslo\n"
    )
    event = {"s3": {"bucket": {"name": ""}, "object": {"key": "first.csv"}}}
    notification = {
        "notice_id": 1,
        "received_at": at(),
        "payload": json.dumps({"Records": [event]}),
    }
    make_input_df(spark, "upload_notices", [notification]).write.parquet(
        out.path("notices_in")
    )
    main(
        [
            "watch",
            *load_args,
            "--notices",
            out.path("notices_in"),
            "--checkpoint",
            out.path("c"),
        ],
        spark,
    )
    main(["export", *store_args, "--to", out.path("export")], spark)
    exported = spark.read.json(out.path("export/changes/*")).filter("store = 'vectors'")
    assert collect_tuples(exported, "change", "company_name") == [
        ("insert", "The Bakery"),
        ("insert", "The Mill"),
    ]

    main(["snapshot", *store_args, "--data", out.path("data")], spark)
    main(
        [
            "run",
            "audit_stored_vectors",
            "--data",
            out.path("data"),
            "--out",
            out.folder,
        ],
        spark,
    )
    audit = out.table("results/audit_stored_vectors").read()
    assert collect_tuples(audit, "verdict", "id_matches") == [("ok", True)] * 2


def test_existing_tables_are_adopted_once_and_then_repaired(spark, awkward, out):
    store_args = ["--stores", out.path("elsewhere")]
    with pytest.raises(SystemExit, match="no stores"):
        main(["compact", *store_args], spark)
    main(["adopt", *store_args, "--data", awkward.dir], spark)
    with pytest.raises(SystemExit, match="not empty"):
        main(["adopt", *store_args, "--data", awkward.dir], spark)

    main(["run", "repair_metadata_store", *store_args, "--data", awkward.dir], spark)
    repaired = Stores(spark, out.path("elsewhere")).metadata.read().drop("provenance")
    assert_rows_equal(
        repaired,
        awkward.sql(f"SELECT * EXCLUDE (action) FROM ({REPAIR_METADATA_STORE})"),
    )


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {
        "ingest_company_files",
        "similar_companies",
        "stream_fetch_sessions",
    } <= descriptions.keys()
