"""Jobs that preprocess page text for embedding and postprocess the model's responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitevec.functions.order import utc_date
from sitevec.functions.vectors import (
    DIMS,
    is_finite,
    l2_norm,
    l2_normalize,
    truncate_dims,
)
from sitevec.models.hashing import WordHashModel
from sitevec.models.tokenizers import BpeTokenizer, Tokenizer
from sitevec.operators import embedding, pages
from sitevec.operators.embedding import MAX_TOKENS, Embedder
from sitevec.operators.ingest import EMBED_FAILED, TEXT_TOO_SHORT
from sitevec.operators.keyed import latest_by_key
from sitevec.schemas import COMPANY_FIELDS
from sitevec.sources.inputs import read_deduplicated, read_repartitioned, read_table
from sitevec.sources.outputs import Outputs


def tidy_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace in each scraped text and return it with its normalized length."""
    scraped = read_deduplicated(spark, data_dir, "scraped_companies")
    return pages.normalize_texts(scraped.select("seq", "scraped_text"))


def latest_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message per website, which holds the source text of its stored vector."""
    scraped = read_table(spark, data_dir, "scraped_companies")
    return latest_by_key(
        scraped.dropna(subset="company_website"), ["company_website"], "seq"
    )


def filter_min_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_chars: int = pages.MIN_TEXT_CHARS,
) -> DataFrame:
    """Return companies with enough text to embed and write the rest to the ``rejects`` table.

    Length is measured in code points after collapsing whitespace.
    """
    scraped = read_repartitioned(spark, data_dir, "scraped_companies").drop("sent_at")
    too_short = (
        pages.normalize_texts(scraped)
        .filter(~pages.has_min_length(min_chars))
        .dropDuplicates(["seq"])
    )
    out = Outputs.of("filter_min_text", spark, out_dir)
    out.save("rejects", too_short.withColumn("reason", F.lit(TEXT_TOO_SHORT)))
    return pages.filter_min_text(scraped.dropDuplicates(["seq"]), min_chars)


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer = BpeTokenizer()
) -> DataFrame:
    """Count the tokens in each scraped text."""
    scraped = read_repartitioned(spark, data_dir, "scraped_companies").select(
        "seq", "scraped_text"
    )
    return embedding.count_tokens(scraped, tokenizer).drop("scraped_text").distinct()


def truncate_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: Tokenizer = BpeTokenizer(),
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Return each scraped text's token count and the text truncated to the model's token limit.

    Texts within the limit are unchanged. Longer texts keep only their leading tokens, and a
    character split by the truncation becomes U+FFFD.
    """
    scraped = read_deduplicated(spark, data_dir, "scraped_companies").select(
        "seq", "scraped_text"
    )
    truncated = embedding.truncate_tokens(scraped, tokenizer, max_tokens)
    return truncated.select("seq", "n_tokens", "truncated", "cut_text")


def token_budget_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer: Tokenizer = BpeTokenizer(),
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Report daily tokens billed, tokens lost to truncation and potential savings from reuse.

    Tokens are counted before aggregation, which shuffles hashes instead of full texts. The first
    occurrence of a text must be paid for; its duplicates could reuse the embedding.
    """
    scraped = read_repartitioned(spark, data_dir, "scraped_companies").dropna(
        subset="scraped_text"
    )
    dated_texts = scraped.select(
        "seq", utc_date("sent_at").alias("sent_day"), "scraped_text"
    )
    daily_counts = (
        embedding.count_tokens(dated_texts, tokenizer)
        .select(
            "seq", "sent_day", "n_tokens", F.sha2("scraped_text", 256).alias("text")
        )
        .distinct()
        .groupBy("text", "n_tokens", "sent_day")
        .agg(F.count("*").alias("copies"), F.min("seq").alias("seq"))
        .withColumn(
            "has_first", F.col("seq") == F.min("seq").over(Window.partitionBy("text"))
        )
    )
    copies = F.col("copies")
    billed_tokens = F.least("n_tokens", F.lit(max_tokens))
    return daily_counts.groupBy("sent_day").agg(
        F.sum(copies).alias("n_texts"),
        F.sum(copies * (F.col("n_tokens") > max_tokens).cast("int")).alias(
            "n_truncated"
        ),
        F.sum(copies * billed_tokens).alias("billed_tokens"),
        F.sum(copies * (F.col("n_tokens") - billed_tokens)).alias("discarded_tokens"),
        F.sum((copies - F.col("has_first").cast("int")) * billed_tokens).alias(
            "reusable_tokens"
        ),
    )


def embed_text(
    spark: SparkSession, data_dir: str, model: embedding.Model = WordHashModel()
) -> DataFrame:
    """Embed each full text as a unit vector. The default model is lexical, not semantic."""
    scraped = read_deduplicated(spark, data_dir, "scraped_companies").select(
        "seq", "scraped_text"
    )
    return embedding.embed_text(scraped, Embedder(model, tokenizer=None)).select(
        "seq",
        F.col("embeddings").alias("embedding"),
        F.isnull("embeddings").alias("failed"),
    )


def reduce_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, dims: int = DIMS
) -> DataFrame:
    """Truncate the model's embeddings to the first ``dims`` dimensions, then L2-normalize them.

    Failed responses are written to the ``rejects`` table.
    """
    replies = read_table(spark, data_dir, "model_replies")
    rejects = replies.filter(~embedding.has_embedding("embedding", dims)).select(
        "reply_id", *COMPANY_FIELDS, F.lit(EMBED_FAILED).alias("reason"), "error_text"
    )
    out = Outputs.of("reduce_embeddings", spark, out_dir)
    out.save("rejects", rejects)
    reduced = embedding.reduce_embeddings(replies, "embedding", dims)
    return reduced.select("reply_id", *COMPANY_FIELDS, "embeddings")


def successful_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successfully embedded companies with each embedding's dimension count."""
    replies = embedding.filter_successful_embeddings(
        read_table(spark, data_dir, "model_replies"), "embedding"
    )
    return replies.select(
        "reply_id", *COMPANY_FIELDS, F.size("embedding").alias("dims")
    )


def shortened_replies(
    spark: SparkSession, data_dir: str, dims: int = DIMS
) -> DataFrame:
    """Truncate each finite embedding and report the fraction of its L2 norm that is retained."""
    replies = read_repartitioned(spark, data_dir, "model_replies").filter(
        is_finite("embedding")
    )
    truncated = replies.withColumn("head", truncate_dims("embedding", dims))
    norm_ratio = F.try_divide(l2_norm("head"), l2_norm("embedding"))
    return truncated.select(
        "reply_id", F.col("head").alias("embedding"), norm_ratio.alias("length_kept")
    )


def rescaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize every finite stored vector, for stores that earlier loads left unnormalized."""
    stored = read_repartitioned(spark, data_dir, "stored_vectors").filter(
        is_finite("embedding")
    )
    return stored.select("id", l2_normalize("embedding").alias("embedding"))
