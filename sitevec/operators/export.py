"""Export records to external systems, as batched JSON files or through direct requests."""

from collections.abc import Callable, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitevec.functions.json import UNLIMITED_STRING_OPTIONS, json_object
from sitevec.operators.batches import Batches, map_batches, with_batch_column
from sitevec.operators.retry import RetryPolicy, format_error
from sitevec.schemas import COMPANY_FIELDS

# Maximum number of records per upsert request.
BATCH_RECORDS = 100

# A picklable function that sends JSON values to a store and returns one result for each, or raises.
Sink = Callable[[Sequence[str]], Sequence]


def vector_json() -> Column:
    """Serialize a vector record to JSON. Null metadata is written as four null fields."""
    metadata = F.struct(
        *[F.col("metadata")[name].alias(name) for name in COMPANY_FIELDS]
    )
    return json_object("id", "values", metadata.alias("metadata"))


def upsert_requests(records: DataFrame, batch_size: int = BATCH_RECORDS) -> DataFrame:
    """Build one ``{"batch_id": ..., "vectors": [...]}`` line per ``batch_size`` vector records.

    Records are batched within each partition, without a shuffle. The batch id is the hash of the
    batch's first record id, so it is unique as long as record ids are.
    """

    def batch_records(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for request in batched(rows, batch_size):
            vectors_json = ",".join(row["json"] for row in request)
            yield pa.record_batch({"id": [request[0]["id"]], "json": [vectors_json]})

    json_df = records.select("id", vector_json().alias("json"))
    line = F.format_string(
        '{"batch_id":"%s","vectors":[%s]}', F.sha2("id", 256), "json"
    )
    return map_batches(json_df, batch_records, "id string, json string").select(
        line.alias("value")
    )


def parse_request_records(lines: DataFrame) -> DataFrame:
    """Parse ``upsert_requests`` output into one ``id, batch_id, record_json`` row per record."""
    request = F.from_json(
        "value", "batch_id string, vectors array<string>", UNLIMITED_STRING_OPTIONS
    )
    records = lines.select(F.inline(F.array(request))).select(
        "batch_id", F.explode("vectors").alias("record_json")
    )
    return records.select(F.get_json_object("record_json", "$.id").alias("id"), "*")


def push_records(
    records: DataFrame,
    vector_sink: Sink,
    metadata_sink: Sink,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Upsert records to the vector and metadata stores, adding ``outcome`` and ``error_text``.

    The outcome is ``stored``, ``vector_lost`` or ``metadata_lost``; metadata is sent only if the
    vector write succeeded. Writes are upserts by id, so task retries are idempotent. Materialize
    the result before reusing it, or every action will send the records again.
    """
    sent_df = _send_to_sink(
        records, "vector_error", vector_sink, vector_json(), retry_policy
    )
    metadata_payload = F.when(
        F.col("vector_error").isNull(), json_object("id", "metadata.*")
    )
    outcome = (
        F.when(F.isnotnull("vector_error"), "vector_lost")
        .when(F.isnotnull("metadata_error"), "metadata_lost")
        .otherwise("stored")
    )
    return _send_to_sink(
        sent_df, "metadata_error", metadata_sink, metadata_payload, retry_policy
    ).select(
        *records.columns,
        outcome.alias("outcome"),
        F.coalesce("vector_error", "metadata_error").alias("error_text"),
    )


def push_removals(
    ids: DataFrame,
    vector_sink: Sink,
    metadata_sink: Sink,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Delete each ``id`` from both stores and return ``id, outcome, error_text``.

    Ids are sent as JSON strings. The outcome is ``removed`` or ``removal_lost``. Metadata is
    deleted only after its vector, so a search never returns a company without metadata. As with
    ``push_records``, materialize the result before reusing it.
    """
    id_json = F.regexp_extract(F.to_json(F.array("id")), r"(?s)\[(.*)]", 1)
    sent_df = _send_to_sink(
        ids.select("id"), "vector_error", vector_sink, id_json, retry_policy
    )
    metadata_payload = F.when(F.isnull("vector_error"), id_json)
    error = F.coalesce("vector_error", "metadata_error")
    return _send_to_sink(
        sent_df, "metadata_error", metadata_sink, metadata_payload, retry_policy
    ).select(
        "id",
        F.when(error.isNull(), "removed").otherwise("removal_lost").alias("outcome"),
        error.alias("error_text"),
    )


def _send_to_sink(
    df: DataFrame,
    error_col: str,
    sink: Sink,
    payload: Column,
    retry_policy: RetryPolicy,
) -> DataFrame:
    """Send each non-null payload to the sink and record any error in ``error_col``."""

    def send_chunk(payloads: pa.Array) -> pa.Array:
        encoded = payloads.dictionary_encode()
        results = retry_policy.call_each(sink, encoded.dictionary.to_pylist())
        errors = [
            format_error(r) if isinstance(r, Exception) else None for r in results
        ]
        return pa.array(errors, pa.string()).take(encoded.indices)

    return with_batch_column(
        df, error_col, "string", send_chunk, payload, BATCH_RECORDS
    )
