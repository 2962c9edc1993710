"""Corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``.

=================  ===========================================
``documents``      doc_id, text, lang, source, n_chars
``labels``         doc_id, quality (1 is good), toxic
``embeddings``     vec_id, embedding
``pages``          page_id, url, html
``conversations``  conv_id, turn, role, text
``chat_events``    conv_id, message_id, seq, kind, role, text
=================  ===========================================
"""

from pyspark.sql import DataFrame, SparkSession

from sitevec.sources.inputs import repartition_for_parallelism


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, partitioned to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    return repartition_for_parallelism(spark.read.parquet(path), path)
