"""Tests for the number of Python workers required by a single load task."""

from pyspark.sql import DataFrameWriter

from sitevec.plans.loads import ingest_into_existing_stores
from tests.support import at, company, collect_tuples, write_tables


def test_extraction_and_embedding_udfs_run_in_separate_writes(
    spark, tmp_path, monkeypatch, capsys
):
    site = "https://www.a.test"
    original_write = DataFrameWriter.parquet
    page = {"fetched_at": at(), "status_code": 200, "html": "word " * 30}
    data = write_tables(
        tmp_path,
        company_rows=[dict(company(site), seq=1, list_id=1, listed_at=at())],
        site_responses=[dict(page, response_id=1, url=site)],
    )

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    assert collect_tuples(ingest_into_existing_stores(spark, data.dir), "action") == [
        ("inserted",)
    ]
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1
