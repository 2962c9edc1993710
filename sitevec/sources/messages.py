"""Parse incoming queue envelopes and message bodies, and write outgoing messages as JSON Lines."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from sitevec import schemas
from sitevec.functions.evaluation import let, evaluate_once
from sitevec.functions.json import (
    UNLIMITED_STRING_OPTIONS,
    is_string,
    json_object,
    parse_object,
    string_value,
)
from sitevec.functions.order import position
from sitevec.functions.vectors import is_finite
from sitevec.schemas import (
    VARIANT,
    MESSAGE_BODY_SCHEMAS,
    QUEUED_MESSAGE_SCHEMA,
    STRING,
    make_struct,
)
from sitevec.sources import files
from sitevec.sources.outputs import Outputs, Table

# These fields must be present, but may be null or of any type. All others must match the schema.
LENIENT_FIELDS = ("company_name", "employee_size", "location")


def explode_envelopes(deliveries: DataFrame) -> DataFrame:
    """Explode each delivery's ``envelope`` into one row per record, dropping that column.

    Adds a one-based ``record_no``, plus ``message_id``, ``body`` and ``sent_ms``, which are null if
    missing or of the wrong type. A malformed envelope produces one row with ``record_no`` 0. That
    row, and any record without an ID or body, keeps its original text in ``raw_text``.
    """
    elements = parse_object("envelope", schemas.ENVELOPE_SCHEMA)["Records"]
    is_malformed = F.col("_elements").isNull()
    passthrough_cols = [name for name in deliveries.columns if name != "envelope"]
    records = (
        deliveries.withColumn("_elements", evaluate_once(elements))
        .filter(is_malformed | (F.size("_elements") > 0))
        .withColumn("envelope", F.when(is_malformed, F.col("envelope")))
        .select(
            *passthrough_cols,
            "envelope",
            F.posexplode_outer("_elements").alias("_index", "_element"),
        )
        .withColumn(
            "_record",
            evaluate_once(F.col("_element").try_cast(schemas.QUEUE_RECORD_SCHEMA)),
        )
    )
    message_id, body, sent_timestamp = (
        string_value(F.col(f"_record.{field_path}"))
        for field_path in ("messageId", "body", "attributes.SentTimestamp")
    )
    raw_text = F.coalesce("envelope", F.to_json("_element"))
    return records.select(
        *passthrough_cols,
        F.zeroifnull(F.col("_index") + 1).alias("record_no"),
        message_id.alias("message_id"),
        body.alias("body"),
        F.when(
            sent_timestamp.rlike(r"\A[0-9]{1,15}\z"), sent_timestamp.try_cast("long")
        ).alias("sent_ms"),
        F.when(message_id.isNull() | body.isNull(), raw_text).alias("raw_text"),
    )


def parse_bodies(records: DataFrame, queue: str | None = None) -> DataFrame:
    """Parse each ``body`` with the schema for ``queue``, defaulting to the row's ``queue_name``.

    Adds ``status`` and the message fields, which are null unless the status is ``ok``. A valid
    message has all four company fields, a string website, and its queue-specific field. Queues
    without a declared schema require only the company fields.
    """
    error_status = F.when(F.col("record_no") == 0, "bad_envelope").otherwise(
        "bad_message"
    )
    status = F.when(F.isnotnull("_message"), "ok").otherwise(error_status)
    parsed_df = records.withColumn("_message", evaluate_once(_message(queue)))
    return parsed_df.select(*records.columns, status.alias("status"), "_message.*")


def read_messages(deliveries: DataFrame) -> DataFrame:
    """Explode batch or streaming deliveries and parse each record with its queue's schema."""
    return parse_bodies(explode_envelopes(deliveries))


def bad_messages(messages: DataFrame) -> DataFrame:
    """Return the records that failed parsing or validation, with their original text."""
    return messages.filter(F.col("status") != "ok").select(
        "delivery_id",
        "record_no",
        "queue_name",
        F.col("status").alias("reason"),
        F.coalesce("body", "raw_text").alias("raw_text"),
    )


@cache
def _message(queue: str | None) -> Column:
    """Build the parsed ``body`` expression (null if invalid). Cached for reuse across micro-batches."""
    body_schemas = (
        {queue: MESSAGE_BODY_SCHEMAS[queue]} if queue else dict(MESSAGE_BODY_SCHEMAS)
    )
    field_types = {
        field.name: field.dataType
        for schema in body_schemas.values()
        for field in schema
    }
    message = _parse_body(body_schemas.pop(queue or "company"), field_types)
    for queue_name, schema in body_schemas.items():
        queue_message = _parse_body(schema, field_types)
        message = F.when(F.col("queue_name") == queue_name, queue_message).otherwise(
            message
        )
    return message


def _parse_body(schema: StructType, field_types: dict[str, DataType]) -> Column:
    """Parse ``body`` into a struct of ``field_types``, or null if it does not conform to ``schema``."""
    # Parse strings as VARIANT: with STRING, Spark accepts any value and cannot tell null from missing.
    raw_schema = make_struct(
        **{f.name: VARIANT if f.dataType == STRING else f.dataType for f in schema}
    )

    def validate_and_cast(body: Column) -> Column:
        values = {
            name: F.lit(None).cast(data_type) for name, data_type in field_types.items()
        }
        values |= {field.name: _member_value(body, field) for field in schema}
        is_valid = reduce(and_, [_is_valid_member(body, field) for field in schema])
        return F.when(
            is_valid, F.struct(*[value.alias(name) for name, value in values.items()])
        )

    return let(parse_object("body", raw_schema), validate_and_cast)


def _is_valid_member(body: Column, field: StructField) -> Column:
    raw_value = body[field.name]
    if field.name in LENIENT_FIELDS:
        return raw_value.isNotNull()
    return is_string(raw_value) if field.dataType == STRING else is_finite(raw_value)


def _member_value(body: Column, field: StructField) -> Column:
    """Cast a valid field to its declared type. Non-string lenient fields are returned as JSON text."""
    raw_value = body[field.name]
    value = raw_value.cast(field.dataType)
    if field.name not in LENIENT_FIELDS:
        return value
    return F.when(is_string(raw_value), value).otherwise(
        F.get_json_object("body", f"$.{field.name}")
    )


def get_queue_table(outputs: Outputs, queue: str) -> Table:
    """Return the JSON Lines table used to pass messages from one stage to the next."""
    return Table(
        outputs.spark,
        f"{outputs.queues_dir or outputs.folder}/{queue}_queue",
        QUEUED_MESSAGE_SCHEMA,
        "json",
    )


def write_messages(
    df: DataFrame,
    outputs: Outputs,
    queue: str,
    order_cols: Sequence[str] = ("delivery_id", "record_no"),
) -> DataFrame:
    """Publish one JSON message per row to a queue table and return the stored rows.

    The body contains exactly the fields of the queue's schema, including nulls. Each message also
    has a ``position`` built from ``order_cols``, and ``entry_queue``, the first queue the row entered.
    """
    entry_queue = F.col("entry_queue") if "entry_queue" in df.columns else F.lit(queue)
    messages = df.select(
        position(*order_cols).alias("position"),
        entry_queue.alias("entry_queue"),
        json_object(*MESSAGE_BODY_SCHEMAS[queue].names).alias("body"),
    )
    return outputs.save(get_queue_table(outputs, queue), messages)


def requeue_companies(companies: DataFrame, outputs: Outputs) -> DataFrame:
    """Requeue companies at a position that gives any real delivery precedence over them.

    The batch label is derived from a content hash, so rerunning the job does not add duplicates.
    """
    row_hash = F.xxhash64(json_object(*schemas.COMPANY_FIELDS)).cast("decimal(38, 0)")
    [content_hash] = companies.select(F.sum(row_hash)).first()
    requeued_df = companies.withColumns(
        {"delivery_id": F.lit(-1), "record_no": F.lit(1)}
    )
    return write_messages(
        requeued_df, outputs.for_batch(f"requeued{content_hash or 0}"), "company"
    )


def deliveries_to_records(deliveries: DataFrame, queue: str) -> DataFrame:
    """Convert one queue's deliveries to the records expected by ``parse_bodies`` and the stages."""
    records = explode_envelopes(deliveries.filter(F.col("queue_name") == queue))
    return records.select("delivery_id", "record_no", "queue_name", "body", "raw_text")


def queue_lines_to_records(lines: DataFrame) -> DataFrame:
    """Convert queue table rows to the same record schema as ``deliveries_to_records``."""
    return lines.select(
        F.col("position")[0].alias("delivery_id"),
        F.coalesce(F.get("position", 1), F.lit(1)).cast("int").alias("record_no"),
        F.col("entry_queue").alias("queue_name"),
        "body",
        F.lit(None).cast("string").alias("raw_text"),
    )


def stream_queue(spark: SparkSession, queue_table: Table) -> DataFrame:
    """Stream a queue table's current records and any that arrive later.

    Writes that were overwritten or aborted before the stream starts are skipped. Delivery is
    at-least-once.
    """
    files.make_folder(spark, queue_table.path)
    live_numbers = {part.number for part in queue_table.live_parts()}
    first_live = min(live_numbers, default=0)
    last_live = max(live_numbers, default=0)
    part_number = F.regexp_extract(
        "_metadata.file_path", r"/(\d{8})-[^/]*/[^/]*$", 1
    ).try_cast("int")
    is_live = (part_number >= first_live) & ~part_number.isin(
        set(range(first_live, last_live)) - live_numbers
    )
    reader = spark.readStream.schema(QUEUED_MESSAGE_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return queue_lines_to_records(
        reader.options(**UNLIMITED_STRING_OPTIONS)
        .json(queue_table.path)
        .filter(is_live)
    )
