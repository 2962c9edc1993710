"""Streaming jobs over the scraper's requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType, DoubleType

from sitevec.functions.order import to_microseconds, sort_key_timestamp, time_sort_key
from sitevec.operators.fetch import is_successful_response
from sitevec.operators.ordered import assign_run_numbers
from sitevec.schemas import LONG, STRING, TIME, make_struct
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

WINDOW, SLIDE = "6 hours", "1 hour"
TOO_MANY_REQUESTS = 429

# Alert when a window has at least this many requests and its failure rate exceeds this threshold.
ALERT_MIN_REQUESTS = 10
ALERT_FAILURE_RATE = 0.5

# A session ends when the gap between consecutive requests to a site exceeds this.
SESSION_GAP = timedelta(seconds=60)

# Sessions are stored as bursts, split at the boundaries of fixed periods of this length.
PERIOD = timedelta(hours=1)

FAILURE_WINDOW_SCHEMA = make_struct(
    window_start=TIME,
    n_requests=LONG,
    n_failed=LONG,
    n_throttled=LONG,
    failure_rate=DoubleType(),
    alert=BooleanType(),
)
BURST_SCHEMA = make_struct(
    first_at=TIME, last_at=TIME, n_requests=LONG, tries_to_success=LONG
)
PERIOD_BURSTS_SCHEMA = make_struct(
    url=STRING, period=LONG, bursts=ArrayType(BURST_SCHEMA)
)


def failure_windows(out: Outputs) -> KeyedTable:
    """Return the output table of ``start_failure_windows``."""
    return KeyedTable(
        out.spark, out.path("failure_windows"), FAILURE_WINDOW_SCHEMA, ["window_start"]
    )


class SessionTable:
    """The output table of ``start_sessions``, with an array of bursts per site and ``PERIOD``."""

    def __init__(self, out: Outputs, gap: timedelta = SESSION_GAP):
        self.gap = gap
        self.periods = KeyedTable(
            out.spark, out.path("sessions"), PERIOD_BURSTS_SCHEMA, ["url", "period"]
        )

    def read(self) -> DataFrame:
        """Merge bursts into full sessions. Even a hot site has at most one burst per ``gap``."""
        url_window = Window.partitionBy("url").orderBy("first_at")
        idle_micros = F.unix_micros("first_at") - F.unix_micros(
            F.lag("last_at").over(url_window)
        )
        bursts = (
            self.periods.read()
            .select("url", F.inline("bursts"))
            .withColumn("pause", idle_micros)
        )
        running_totals = {
            "session": F.count_if(F.col("pause") > to_microseconds(self.gap)).over(
                url_window
            ),
            "before": F.sum("n_requests").over(url_window) - F.col("n_requests"),
        }
        tries_to_success = F.min(F.col("before") + F.col("tries_to_success")) - F.min(
            "before"
        )
        return (
            bursts.withColumns(running_totals)
            .groupBy("url", "session")
            .agg(
                F.min("first_at"),
                F.max("last_at"),
                F.sum("n_requests"),
                tries_to_success,
            )
            .drop("session")
            .toDF("url", *BURST_SCHEMA.names)
        )


def start_failure_windows(
    responses: DataFrame, out: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the failure rate over six-hour windows, sliding hourly.

    There is no watermark, so all late responses are counted. State grows by 24 small rows a day.
    """
    failure_rate = F.col("n_failed") / F.col("n_requests")
    alert = (F.col("n_requests") >= ALERT_MIN_REQUESTS) & (
        failure_rate > ALERT_FAILURE_RATE
    )
    windows = (
        responses.groupBy(F.window("fetched_at", WINDOW, SLIDE))
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(~is_successful_response()).alias("n_failed"),
            F.count_if(F.col("status_code") == TOO_MANY_REQUESTS).alias("n_throttled"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "failure_rate": failure_rate,
                "alert": alert,
            }
        )
    )
    checkpoint_dir = out.path("checkpoints/failure_windows")
    return start_stateful_foreach_batch(
        windows, failure_windows(out).upsert, checkpoint_dir, interval
    )


def sessionize_by_period(
    requests: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group requests into bursts per site and period, returning ``PERIOD_BURSTS_SCHEMA`` rows.

    Expects the columns ``url, period, fetched_at, response_id, status_code``.
    """
    keys = ["url", "period"]
    with_position = requests.select(
        *keys,
        "status_code",
        time_sort_key("fetched_at", "response_id").alias("position")
    )
    sessionized = assign_run_numbers(
        with_position,
        keys,
        F.col("position")[0],
        lambda prev, curr: curr - prev > to_microseconds(gap),
    )
    fetched_at = sort_key_timestamp(F.col("position"))
    row_no = F.col("row_no")
    bursts = sessionized.groupBy(*keys, "run").agg(
        F.min(fetched_at).alias("first_at"),
        F.max(fetched_at).alias("last_at"),
        F.count("*").alias("n_requests"),
        (F.min(F.when(is_successful_response(), row_no)) - F.min(row_no) + 1).alias(
            "tries_to_success"
        ),
    )
    return bursts.groupBy(keys).agg(
        F.collect_list(F.struct(*BURST_SCHEMA.names)).alias("bursts")
    )


def start_sessions(
    responses: DataFrame,
    out: Outputs,
    interval: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Start a query that maintains each site's request sessions, including open ones.

    A late response can merge two old sessions or change the first success, which a watermarked
    session window cannot handle. Instead, requests are logged without their page content, and each
    micro-batch recomputes only the ``(url, period)`` pairs it affects.
    """
    period = F.floor(F.unix_micros("fetched_at") / to_microseconds(PERIOD)).alias(
        "period"
    )
    requests = responses.select(
        "url", period, "fetched_at", "response_id", "status_code"
    )
    request_log = get_period_log(out, "requests", requests.schema)

    def update_sessions(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            affected_keys = request_log.append(batch_df, label).select("url", "period")
        with cached(read_log_periods(request_log, affected_keys)) as affected_requests:
            SessionTable(out).periods.upsert(
                sessionize_by_period(affected_requests, gap), label
            )

    return start_foreach_batch(
        requests, update_sessions, out.path("checkpoints/sessions"), interval
    )


def stream_fetch_failure_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the scraper's failure rate in sliding windows, flagging widespread outages.

    Windows are six hours long and start on every UTC hour. Anything but status 200 is a failure.
    """
    out = Outputs.of("stream_fetch_failure_windows", spark, out_dir)
    backfill(start_failure_windows, out, site_responses=_read_requests(spark, data_dir))
    return failure_windows(out).read()


def stream_fetch_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize requests by website to show attempts per page and heavily requested hosts.

    A gap longer than ``SESSION_GAP`` starts a new session. ``tries_to_success`` is the 1-based
    index of the session's first successful request, or null if there is none.
    """
    out = Outputs.of("stream_fetch_sessions", spark, out_dir)
    backfill(start_sessions, out, site_responses=_read_requests(spark, data_dir))
    return SessionTable(out).read()


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored responses without the ``html`` column, which neither stream uses."""
    return read_table(spark, data_dir, "site_responses").drop("html")
