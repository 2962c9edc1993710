"""Run a corpus job and write its result to a new folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sitevec.llm import jobs
from sitevec.session import build_session

JOBS = (
    jobs.convert_archives,
    jobs.encode_documents,
    jobs.format_chat_log,
    jobs.link_near_duplicates,
    jobs.mix_documents,
    jobs.nearest_embeddings,
    jobs.scan_document_licenses,
    jobs.score_quality,
    jobs.shard_documents,
    jobs.top_inner_products,
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Parse the arguments and run the selected job."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="python -m sitevec.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--data", required=True, help="folder of the corpus tables or ARC files"
    )
    parser.add_argument("--out", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master; by default that of the Spark settings"
    )
    options = parser.parse_args(arguments)
    job = jobs_by_name[options.job]
    spark = spark or build_session(options.master)
    if job is jobs.convert_archives:
        job(spark, options.data, f"{options.out}/warc").write.parquet(
            f"{options.out}/unreadable"
        )
    else:
        job(spark, options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
