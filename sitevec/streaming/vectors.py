"""Streaming jobs that process newly embedded companies."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructType

from sitevec.functions.companies import website_id
from sitevec.functions.order import to_microseconds, position
from sitevec.operators import search
from sitevec.operators.ordered import forward_fill
from sitevec.operators.records import write_rejection_reason
from sitevec.plans.searches import (
    MATCH_SCORE,
    make_request_scorer,
    build_vector_queries,
)
from sitevec.schemas import LONG, STRING, TABLE_SCHEMAS, make_struct
from sitevec.session import cached
from sitevec.sources.inputs import read_table
from sitevec.sources.outputs import KeyedTable, Outputs
from sitevec.streaming.runs import (
    backfill,
    read_log_periods,
    start_foreach_batch,
    start_stateful_foreach_batch,
    get_period_log,
)

# A vector sent more than this long after a scraped text is not matched to it.
MAX_LAG = timedelta(hours=1)

LATEST_VECTOR_SCHEMA = StructType(
    [
        *make_struct(id=STRING),
        *TABLE_SCHEMAS["embedded_companies"],
        *make_struct(n_writes=LONG),
    ]
)
ALERT_SCHEMA = make_struct(
    request_id=LONG, company_website=STRING, seq=LONG, score=DoubleType()
)
LAG_SCHEMA = make_struct(
    seq=LONG, company_website=STRING, embedded_seq=LONG, lag_us=LONG
)


def latest_vectors(out: Outputs) -> KeyedTable:
    """Return the output table of ``start_upserts``."""
    return KeyedTable(
        out.spark, out.path("latest_vectors"), LATEST_VECTOR_SCHEMA, ["id"]
    )


def alerts(out: Outputs) -> KeyedTable:
    """Return the output table of ``start_alerts``."""
    return KeyedTable(
        out.spark, out.path("alerts"), ALERT_SCHEMA, ["request_id", "company_website"]
    )


def lags(out: Outputs) -> KeyedTable:
    """Return the output table of ``start_lags``."""
    return KeyedTable(out.spark, out.path("lags"), LAG_SCHEMA, ["seq"])


def start_upserts(
    embedded: DataFrame, out: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Upsert each id's latest vector by send time, so late messages never overwrite newer ones.

    Invalid rows are written to ``invalid_writes`` exactly once.
    """
    reason = F.col("reason")
    row = F.struct(*embedded.columns)
    # Key invalid rows by seq so that each passes through the aggregation as its own group.
    group_key = F.nvl2(reason, F.col("seq").cast(STRING), website_id("company_website"))
    latest_df = (
        embedded.dropDuplicates(["seq"])
        .withColumn("reason", write_rejection_reason())
        .groupBy(group_key.alias("id"), reason)
        .agg(
            F.max_by(row, F.struct("sent_at", "seq")).alias("row"),
            F.count("*").alias("n_writes"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        changes_df = batch_df.select("id", "row.*", "n_writes", reason)
        latest_vectors(out).upsert(changes_df.filter(reason.isNull()), batch_label)
        invalid_df = changes_df.filter(reason.isNotNull()).drop("id", "n_writes")
        out.table("invalid_writes").append(invalid_df, batch_label)

    return start_stateful_foreach_batch(
        latest_df, upsert_batch, out.path("checkpoints/upserts"), interval
    )


def start_alerts(
    embedded: DataFrame,
    requests: DataFrame,
    out: Outputs,
    interval: str | None = None,
    min_score: float = MATCH_SCORE,
) -> StreamingQuery:
    """Emit one alert per saved search and website, for the first matching vector.

    A search only matches vectors sent at or after the time it was saved. A late row with a lower
    ``seq`` updates the alert; any other match for an already alerted pair is ignored.
    """
    queries_df = build_vector_queries(requests)

    def upsert_alerts(batch_df: DataFrame, batch_label: str) -> None:
        keyed_df = batch_df.dropna(subset="company_website").withColumnRenamed(
            "seq", "id"
        )
        companies_df = search.filter_usable_vectors(
            keyed_df.drop("company_name"), "embeddings"
        )
        matches_df = search.similarity_join(
            queries_df,
            companies_df,
            min_score,
            make_request_scorer(),
            ["query_id", "requested_at"],
        )
        first_matches_df = (
            matches_df.filter(F.col("sent_at") >= F.col("requested_at"))
            .groupBy(F.col("query_id").alias("request_id"), "company_website")
            .agg(F.min("id").alias("seq"), F.min_by("score", "id").alias("score"))
        )
        with cached(first_matches_df):
            alerts(out).upsert(
                first_matches_df,
                batch_label,
                unless=F.col("held.seq") <= F.col("new.seq"),
            )

    return start_foreach_batch(
        embedded, upsert_alerts, out.path("checkpoints/alerts"), interval
    )


def start_lags(
    scraped: DataFrame,
    embedded: DataFrame,
    out: Outputs,
    interval: str | None = None,
    max_lag: timedelta = MAX_LAG,
) -> StreamingQuery:
    """Track the lag from each scraped text to the next vector for its website, up to ``max_lag``.

    A stream-stream join would pair every text of a hot key with every vector in the lag window,
    and its watermark would drop late rows. Instead, both streams are logged without their payloads,
    and each micro-batch uses an as-of join to recompute the texts that its rows can affect.
    """
    max_lag_us = to_microseconds(max_lag)
    site_col = "company_website"

    def to_events(df: DataFrame, is_vector: bool) -> DataFrame:
        sent_us = F.unix_micros("sent_at")
        period = F.floor(sent_us / max(max_lag_us, 1)).alias("period")
        return df.select(
            "seq",
            site_col,
            sent_us.alias("sent_us"),
            period,
            F.lit(is_vector).alias("is_vector"),
        )

    def expand_periods(df: DataFrame, offsets: list[int], is_vector: bool) -> DataFrame:
        period = F.explode(
            F.array(*(F.col("period") + offset for offset in offsets))
        ).alias("period")
        return df.select(site_col, period, F.lit(is_vector).alias("is_vector"))

    events_df = to_events(scraped, False).unionByName(
        to_events(embedded.dropna(subset=site_col), True)
    )
    event_log = get_period_log(out, "lag_events", events_df.schema)

    def upsert_lags(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            new_df = event_log.append(batch_df, batch_label)
        # Each period spans max_lag, so a text's vector falls in the same period or the next one.
        keys_df = expand_periods(new_df, [-1, 0], False).union(
            expand_periods(new_df, [-1, 0, 1], True)
        )
        affected_df = read_log_periods(event_log, keys_df)
        with cached(
            affected_df.unionByName(new_df.filter(F.isnull(site_col))).distinct()
        ) as timeline_df:
            lags(out).upsert(
                _match_texts_to_embeddings(timeline_df, max_lag_us), batch_label
            )

    return start_foreach_batch(
        events_df, upsert_lags, out.path("checkpoints/lags"), interval
    )


def _match_texts_to_embeddings(events_df: DataFrame, max_lag_us: int) -> DataFrame:
    """Return the text events with ``embedded_seq`` and ``lag_us``, both null if unmatched."""
    sent_us = F.col("sent_us")
    is_vector = F.col("is_vector")
    # Forward-filling in reverse time order gives each text the first vector sent at or after it.
    reverse_order = position(
        F.bitwise_not(sent_us), (~is_vector).cast(LONG), F.bitwise_not("seq")
    )
    timeline_df = events_df.withColumns(
        {
            "position": reverse_order,
            "answer": F.when(is_vector, F.struct("seq", sent_us)),
        }
    )
    texts_df = forward_fill(timeline_df, ["company_website"], "answer").filter(
        ~is_vector
    )
    lag_us = F.col("answer.sent_us") - sent_us
    match_cols = {"embedded_seq": F.col("answer.seq"), "lag_us": lag_us}
    return texts_df.withColumns(
        {k: F.when(lag_us <= max_lag_us, v) for k, v in match_cols.items()}
    )


def stream_upserts_by_send_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a vector table from an out-of-order queue, keeping each id's latest row by send time.

    ``n_writes`` counts the distinct valid messages for each id, including superseded ones.
    """
    out = Outputs.of("stream_upserts_by_send_time", spark, out_dir)
    embedded_df = read_table(spark, data_dir, "embedded_companies")
    backfill(start_upserts, out, embedded_companies=embedded_df)
    return latest_vectors(out).read()


def stream_saved_search_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match embedded companies against saved searches, returning one alert per search and website.

    A company matches if it passes the search's filters and scores at least ``MATCH_SCORE``.
    """
    out = Outputs.of("stream_saved_search_alerts", spark, out_dir)
    start_query = partial(
        start_alerts, requests=read_table(spark, data_dir, "search_requests")
    )
    backfill(
        start_query,
        out,
        embedded_companies=read_table(spark, data_dir, "embedded_companies"),
    )
    return alerts(out).read()


def stream_embedding_lag(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the embedding lag of each scraped text, or null if it has no matching vector.

    There is one row per text, matched to the first vector for the same website within ``MAX_LAG``.
    """
    out = Outputs.of("stream_embedding_lag", spark, out_dir)
    event_tables = {
        name: read_table(spark, data_dir, name).select(
            "seq", "sent_at", "company_website"
        )
        for name in ("scraped_companies", "embedded_companies")
    }
    backfill(start_lags, out, **event_tables)
    return lags(out).read()
