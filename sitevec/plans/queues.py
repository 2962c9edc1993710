"""Jobs that read, publish and monitor the queue messages passed between pipeline stages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitevec.functions.order import utc_date
from sitevec.schemas import COMPANY_FIELDS
from sitevec.sources import messages
from sitevec.sources.inputs import read_deduplicated, read_repartitioned
from sitevec.sources.outputs import Outputs


def read_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every delivered record against its queue's schema and return it with its status.

    Malformed envelopes and messages are also written to ``bad_messages`` with their raw text.
    """
    parsed = messages.read_messages(
        read_repartitioned(spark, data_dir, "queue_deliveries")
    )
    out = Outputs.of("read_messages", spark, out_dir)
    out.save("bad_messages", messages.bad_messages(parsed))
    fields = [*COMPANY_FIELDS, "scraped_text", "embeddings", "id"]
    return parsed.select("delivery_id", "record_no", "queue_name", "status", *fields)


def write_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    queues_dir: str | None = None,
) -> DataFrame:
    """Publish the scraped companies to the embedding stage's queue directory for a backfill.

    Returns the messages as written to the directory. A rerun overwrites them.
    """
    scraped = read_deduplicated(spark, data_dir, "scraped_companies")
    out = Outputs.of("write_messages", spark, out_dir, queues_dir)
    lines = messages.write_messages(scraped, out, "embedding", ["seq"])
    return lines.select(F.col("position")[0].alias("seq"), "body")


def queue_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each queue's daily traffic, malformed messages, redeliveries and maximum wait time.

    Every delivery of a message is a redelivery except the first, which falls on its earliest day.
    Pre-aggregating by message and day is therefore enough, however often a message is redelivered.
    """
    records = messages.read_messages(
        read_repartitioned(spark, data_dir, "queue_deliveries")
    )
    is_ok = F.col("status") == "ok"
    wait_ms = F.unix_millis("delivered_at") - F.col("sent_ms")
    daily_counts = records.groupBy(
        "queue_name", "message_id", utc_date("delivered_at").alias("delivered_day")
    ).agg(
        F.count_if(is_ok).alias("n_ok"),
        F.count_if(~is_ok).alias("n_bad"),
        F.max(wait_ms).alias("wait"),
    )
    first_day = F.min("delivered_day").over(
        Window.partitionBy("queue_name", "message_id")
    )
    redeliveries = (
        F.col("n_ok")
        + F.col("n_bad")
        - (F.col("delivered_day") == first_day).cast("int")
    )
    return (
        daily_counts.withColumn(
            "repeats", F.when(F.col("message_id").isNull(), 0).otherwise(redeliveries)
        )
        .groupBy("queue_name", "delivered_day")
        .agg(
            F.sum("n_ok").alias("n_ok"),
            F.sum("n_bad").alias("n_bad"),
            F.sum("repeats").alias("n_redelivered"),
            F.max("wait").alias("max_wait_ms"),
        )
    )
