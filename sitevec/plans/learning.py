"""Jobs that learn from the store. Each saves its model beside its result, for later loads."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitevec.functions.companies import valid_size_band, website_id
from sitevec.functions.text import has_word, extract_lowercase_words
from sitevec.models.classifier import accuracy_report, fit_discriminant, predict
from sitevec.models.projection import Projection, fit_projection
from sitevec.models.segments import Segments, fit_segments
from sitevec.models.topics import fit_topic_model
from sitevec.operators.embedding import Embedder, embed_text
from sitevec.operators.fetch import get_latest_pages
from sitevec.operators.keyed import top_n_by_key, latest_by_key
from sitevec.operators.packing import pack_vectors
from sitevec.operators.pages import extract_text
from sitevec.operators.search import filter_usable_vectors
from sitevec.plans.texts import latest_texts
from sitevec.plans.upkeep import latest_vector_records
from sitevec.session import cached, run_concurrently, materialize
from sitevec.sources.inputs import read_repartitioned, read_table
from sitevec.sources.outputs import Outputs

N_SEGMENTS = 20
N_AXES = 32

# A segment's description has this many words and companies.
N_DISTINCTIVE_WORDS = 10
N_REPRESENTATIVE_COMPANIES = 5


def segment_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = N_SEGMENTS
) -> DataFrame:
    """Divide the stored companies into market segments. Saves ``segment_centres``.

    One row per usable vector, with its ``segment`` and its ``distance`` from that segment's mean.
    """
    vectors = _to_unit_vectors(
        read_repartitioned(spark, data_dir, "stored_vectors").drop("metadata")
    )
    with cached(vectors):
        segments = fit_segments(vectors, k)
    out = Outputs.of("segment_companies", spark, out_dir)
    out.save("segment_centres", segments.to_frame(spark))
    return segments.assign(vectors).select("id", "segment", "distance")


def describe_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = N_SEGMENTS
) -> DataFrame:
    """Each segment's size, the words that set its pages apart, and its most central companies.

    A word is telling when a large share ``p`` of the segment's pages hold it and a small share
    ``q`` of all pages do; words are ranked by ``p * ln(p / q)``.
    """
    members = materialize(segment_companies(spark, data_dir, out_dir, k), "members")
    pages = get_latest_pages(read_table(spark, data_dir, "site_responses")).select(
        "url", "html"
    )
    words = extract_text(pages).select(
        website_id("url").alias("id"),
        F.array_distinct(extract_lowercase_words("scraped_text")).alias("words"),
    )
    # The null word stands for the page itself, so one pass also counts each segment's pages.
    mentions = members.join(words, "id").select(
        "segment", F.explode(F.array_append("words", None)).alias("word")
    )
    counts = materialize(mentions.groupBy("segment", "word").count(), "mentions")
    n_pages = counts.filter(F.isnull("word")).select(
        "segment", F.col("count").alias("n_pages")
    )

    here = F.col("count") / F.col("n_pages")
    all_pages = n_pages.select(F.sum("n_pages")).scalar()
    scored = (
        counts.dropna(subset="word")
        .withColumn("anywhere", F.sum("count").over(Window.partitionBy("word")))
        .join(n_pages, "segment")
        .withColumn("weight", here * F.ln(here * all_pages / F.col("anywhere")))
        .filter(F.col("weight") > 0)
    )
    names = read_table(spark, data_dir, "stored_vectors").select(
        "id", "metadata.company_name"
    )
    central = (
        members.join(names.filter(has_word("company_name")), "id")
        .groupBy("segment", "company_name")
        .agg((-F.min("distance")).alias("weight"))
    )
    typical = _concat_top_values(
        central, "company_name", N_REPRESENTATIVE_COMPANIES, "typical_companies"
    )
    return (
        members.groupBy("segment")
        .agg(F.count("*").alias("n_companies"))
        .join(n_pages, "segment", "left")
        .join(
            _concat_top_values(scored, "word", N_DISTINCTIVE_WORDS, "telling_words"),
            "segment",
            "left",
        )
        .join(typical, "segment", "left")
        .fillna({"n_pages": 0, "telling_words": "", "typical_companies": ""})
    )


def _concat_top_values(rows: DataFrame, column: str, n: int, name: str) -> DataFrame:
    """Each segment's ``n`` values of the greatest ``weight``, as one line of text."""
    best = top_n_by_key(rows, ["segment"], [F.desc("weight"), column], n)
    ordered = F.sort_array(F.collect_list(F.struct("rank", column)))[column]
    return best.groupBy("segment").agg(F.array_join(ordered, "; ").alias(name))


def classify_sector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag every stored company with a trade learned from the hand labels, never from its own.

    Saves ``model``, ``predictions`` and their held-out ``accuracy``.
    """
    vectors = _to_unit_vectors(
        read_repartitioned(spark, data_dir, "stored_vectors").drop("metadata")
    )
    known = _read_latest_sectors(spark, data_dir).withColumnRenamed(
        "sector", "known_sector"
    )
    out = Outputs.of("classify_sector", spark, out_dir)
    return _classify(
        vectors.join(known, "id", "left"), "known_sector", "predicted_sector", out
    )


def impute_size_band(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate every stored company's size band from its vector, so size filters can find it.

    The stored sizes stay as they are: ``model``, ``predictions`` and their held-out ``accuracy``
    are saved beside them.
    """
    stored = read_repartitioned(spark, data_dir, "stored_vectors").select(
        "id",
        "embedding",
        valid_size_band(F.col("metadata.employee_size")).alias("known_size"),
    )
    out = Outputs.of("impute_size_band", spark, out_dir)
    return _classify(_to_unit_vectors(stored), "known_size", "predicted_size", out)


def _classify(
    vectors: DataFrame, known: str, predicted: str, out: Outputs
) -> DataFrame:
    with cached(vectors):
        model = fit_discriminant(vectors, known)
        tagged = model.predict_held_out(vectors, known, predicted).select(
            "id", known, predicted
        )
        predictions, _ = run_concurrently(
            out.spark,
            lambda: out.save("predictions", tagged),
            lambda: out.save("model", model.to_frame(out.spark)),
        )
    out.save("accuracy", accuracy_report(predictions, known, predicted))
    return predictions


def learn_vector_projection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_axes: int = N_AXES
) -> DataFrame:
    """Each stored vector on the store's leading principal axes. Saves the ``projection``.

    These ``coordinates`` keep more than as many leading values do; ``residual`` is the length of
    what they miss.
    """
    vectors = _to_unit_vectors(
        read_repartitioned(spark, data_dir, "stored_vectors").drop("metadata")
    )
    projection = fit_projection(vectors, n_axes)
    out = Outputs.of("learn_vector_projection", spark, out_dir)
    out.save("projection", projection.to_frame(spark))
    return projection.project(vectors).select("id", "coordinates", "residual")


def tag_new_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Give each newly embedded company its segment, trade, size band and short vector.

    Uses the models that the jobs above saved in ``out_dir``, and first learns any that is missing.
    """

    def saved(
        name: str, learn: Callable[[SparkSession, str, str], DataFrame]
    ) -> DataFrame:
        model = Outputs.of(learn.__name__, spark, out_dir).table(name)
        if not model.exists():
            learn(spark, data_dir, out_dir)
        return model.read()

    out_dir = Outputs.at(spark, out_dir).folder
    centres, sectors, sizes, axes = run_concurrently(
        spark,
        lambda: saved("segment_centres", segment_companies),
        lambda: saved("model", classify_sector),
        lambda: saved("model", impute_size_band),
        lambda: saved("projection", learn_vector_projection),
    )
    latest = latest_vector_records(read_table(spark, data_dir, "embedded_companies"))
    vectors = filter_usable_vectors(
        latest.select("id", "metadata.company_website", "values"), "values"
    )
    return (
        pack_vectors(vectors)
        .transform(Segments.from_frame(centres).assign)
        .transform(predict, sectors, "predicted_sector")
        .transform(predict, sizes, "predicted_size")
        .transform(Projection.from_frame(axes).project)
        .drop("vector", "distance", "residual")
    )


def train_text_embedder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn an embedding model from the sites' latest texts, and embed every site with it.

    Saves ``text_model``. The hand label is returned beside each vector so that the model can be
    judged; it plays no part in learning.
    """
    latest = latest_texts(spark, data_dir).select("company_website", "scraped_text")
    sites = latest.filter(has_word("scraped_text"))
    # A parked page on a third of all sites must not become the leading topic.
    with cached(sites.select("scraped_text").distinct()) as corpus:
        model = fit_topic_model(corpus, "scraped_text")
    out = Outputs.of("train_text_embedder", spark, out_dir)
    out.save("text_model", model.to_frame(spark))
    return (
        embed_text(sites, Embedder(model, tokenizer=None))
        .withColumn("id", website_id("company_website"))
        .join(_read_latest_sectors(spark, data_dir), "id", "left")
        .select("company_website", "sector", F.col("embeddings").alias("embedding"))
    )


def _to_unit_vectors(stored: DataFrame) -> DataFrame:
    return pack_vectors(filter_usable_vectors(stored, "embedding"))


def _read_latest_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "sector_labels")
    return latest_by_key(labels, ["id"], "label_id").select("id", "sector")
