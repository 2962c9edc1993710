"""Tests that streaming ingestion reuses one Python worker pool for embedding calls."""

import os

from sitevec.operators.embedding import Embedder
from sitevec.streaming.listings import ingest_lists_stream
from tests.support import at, company, collect_tuples, write_tables


def test_all_micro_batches_are_embedded_by_same_worker_pool(spark, tmp_path):
    def embed_as_parent_pid(texts):
        return [[os.getppid(), 1.0] for _ in texts]

    sites = list(enumerate(f"https://www.{name}.test" for name in "abcd"))
    page = {"fetched_at": at(), "status_code": 200, "html": "word " * 30}
    data = write_tables(
        tmp_path,
        company_rows=[
            dict(company(site), seq=n, list_id=1, listed_at=at()) for n, site in sites
        ],
        site_responses=[dict(page, response_id=n, url=site) for n, site in sites],
    )
    stored_df = ingest_lists_stream(
        spark, data.dir, embedder=Embedder(embed_as_parent_pid)
    )
    vectors = collect_tuples(stored_df, "embedding")
    assert vectors == vectors[:1] * 4 and vectors
