"""Build a training set from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.
Every stage returns an empty result for empty input and passes through extra columns of any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.llm import jaccard, jobs, mixing, pieces, quality
from sitevec.llm.frames import unwrap_rows, wrap_rows
from sitevec.llm.tables import read_corpus_table
from sitevec.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on the ``labels`` table.

    Null text is scored as empty text, and duplicate rows get the same result. If the labels do not
    include both good and bad documents, no ranker can be trained and all documents are kept.
    """
    _, ranker, threshold = jobs.train_quality_ranker(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, ranker, threshold)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles.

    Each cluster keeps one row with the smallest id. Null texts and texts without words are all kept.
    """
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source contributes its target share of words.

    Copies keep the original id. Null counts as a separate source, sources with no words are
    excluded, and duplicate rows get the same number of copies.
    """
    plan = jobs.plan_word_mix(docs, mixing.word_count(F.col("text")))
    wrapped_df = wrap_rows(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return unwrap_rows(mixing.mix_sources(wrapped_df, plan))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text. Null text yields null ids.
    """
    return jobs.encode_with_round_trip_check(
        docs, pieces.SentencePieceModel.load(spark)
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
