"""Jobs that apply the operators to full corpus tables, as ``(spark, data_dir) -> DataFrame``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.llm import (
    bit_slices,
    forest,
    jaccard,
    licenses,
    mixing,
    pieces,
    quality,
    sharding,
)
from sitevec.llm.arc import arc_to_warc, read_arc
from sitevec.llm.archives import read_archive_files
from sitevec.llm.chat import apply_chat_events, render_chats
from sitevec.llm.frames import join_lookup
from sitevec.llm.license_templates import LICENSE_NAMES
from sitevec.llm.tables import read_corpus_table
from sitevec.llm.warc import write_warc
from sitevec.session import materialize

# Vectors whose id is a multiple of QUERY_STRIDE are used as queries, with TOP_K results each.
QUERY_STRIDE = 50
TOP_K = 5

# One in FOLDS labels is held out of training to evaluate the classifier.
FOLDS = 5

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

# Weights are assigned to sources round-robin. The budget is MIX_SHARE times the total word count,
# and each source's sampling rate is capped at MAX_REPEATS.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 5 cosine neighbours of every 50th vector with a projection forest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    hits = forest.search_forest(
        forest.build_forest(embeddings), _select_queries(embeddings), TOP_K
    )
    return hits.withColumnRenamed("id", "vec_id")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 quantised inner products of every 50th vector with a bit-sliced index."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    hits = bit_slices.search_bit_sliced_index(
        bit_slices.build_bit_sliced_index(embeddings),
        _select_queries(embeddings),
        TOP_K,
    )
    return hits.withColumnRenamed("id", "vec_id")


def _select_queries(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)


def encode_documents(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids and flag whether they round-trip exactly."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_with_round_trip_check(
        docs, pieces.SentencePieceModel.load(spark, model)
    )


def encode_with_round_trip_check(
    docs: DataFrame, model: pieces.SentencePieceModel
) -> DataFrame:
    """Replace the text column with ``token_ids, round_trip, n_tokens``."""
    encoded = pieces.encode(docs, model, check=True)
    return encoded.withColumn("n_tokens", F.array_size("token_ids").cast("bigint"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document's label is held out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def train_quality_ranker(
    docs: DataFrame, labels: DataFrame
) -> tuple[DataFrame, quality.Ranker, float]:
    """Return each document's ``doc_id, features, label``, plus the fitted ranker and threshold.

    Training uses only 0/1 labels that are not held out. Duplicate ids resolve to the lowest label.
    """
    eligible_labels = labels.filter(
        F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id"))
    )
    train_labels = eligible_labels.groupBy("doc_id").agg(
        F.min("quality").alias("label")
    )
    features = quality.with_features(docs.select("doc_id", "text")).drop("text")
    labelled = join_lookup(
        materialize(features, "features"), train_labels, "doc_id", "features"
    )
    ranker = quality.Ranker.from_labels(labelled)
    return labelled, ranker, quality.quantile_threshold(labelled, ranker)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a ranker trained on preferences between labelled documents."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    docs, ranker, threshold = train_quality_ranker(*tables)
    return docs.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        quality.quality_score(F.col("features"), ranker, threshold).alias("score"),
    ).withColumn("predicted", (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and spans, plus a summary of licence name mentions."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    name_spans = F.filter("spans", lambda span: span["template"] < len(LICENSE_NAMES))
    return licenses.scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size(name_spans).cast("bigint").alias("n_base"),
        F.array_min(name_spans["start"]).alias("first_word"),
        F.array_max(name_spans["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(name_spans["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "spans",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, each a contiguous range of ids.

    Null text is treated as empty, so its checksum is 0.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), F.crc32(text_bytes).alias("text_crc32")
    )
    sort_keys = [F.col("doc_id"), F.col("text_crc32")]
    return sharding.assign_shards(docs, N_SHARDS, F.col("size"), sort_keys).select(
        *docs.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and links at word-trigram Jaccard >= 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard.jaccard_join(docs, words=3, threshold=0.9)


def plan_word_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Plan per-source targets and rates from ``SOURCE_WEIGHTS``, ``MIX_SHARE``, ``MAX_REPEATS``."""
    sources = mixing.with_cycled_weights(
        mixing.compute_source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.plan_mix(sources, MIX_SHARE, MAX_REPEATS)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        F.monotonically_increasing_id().alias("number"),
        "doc_id",
        "source",
        mixing.word_count(F.col("text")).alias("size"),
    )
    docs = materialize(docs, "sizes")
    plan = plan_word_mix(docs, F.col("size"))
    copy_counts = (
        mixing.mix_sources(docs, plan)
        .groupBy("number")
        .agg(F.count("*").alias("copies"))
    )
    docs_with_counts = docs.join(copy_counts, "number", "left").fillna(0, "copies")
    join_inputs = (
        df.withColumn("source", F.array("source")) for df in (docs_with_counts, plan)
    )
    return join_lookup(*join_inputs, "source", "number").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
    )


def format_chat_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the transcript and loss mask of each conversation in the ``chat_events`` table."""
    return render_chats(
        apply_chat_events(read_corpus_table(spark, data_dir, "chat_events"))
    )


def convert_archives(spark: SparkSession, arc_dir: str, warc_dir: str) -> DataFrame:
    """Convert the ARC files under ``arc_dir`` to WARC in a new directory and return read errors."""
    records = read_arc(read_archive_files(spark, arc_dir, "*.{arc,arc.gz}"))
    write_warc(arc_to_warc(records), warc_dir)
    return records.dropna(subset="error").select("path", "offset", "error")
