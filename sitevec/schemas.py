"""Schemas for the input tables, queue messages and stores."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()
VECTOR_TYPE = ArrayType(DoubleType())

# For JSON fields type-checked after parsing, to distinguish missing, null and mistyped values.
VARIANT = VariantType()

# A row's position in its feed, e.g. [object_id, record_no]. Positions compare lexicographically.
POSITION_TYPE = ArrayType(LONG)


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


COMPANY_FIELDS = ("company_name", "company_website", "employee_size", "location")
_COMPANY_FIELD_TYPES = dict.fromkeys(COMPANY_FIELDS, STRING)
COMPANY_SCHEMA = make_struct(**_COMPANY_FIELD_TYPES)

TABLE_SCHEMAS = {
    "csv_objects": make_struct(
        object_id=LONG,
        bucket_name=STRING,
        object_key=STRING,
        uploaded_at=TIME,
        file_bytes=BinaryType(),
    ),
    "upload_notices": make_struct(notice_id=LONG, received_at=TIME, payload=STRING),
    "company_rows": make_struct(
        seq=LONG, list_id=LONG, listed_at=TIME, **_COMPANY_FIELD_TYPES
    ),
    "site_responses": make_struct(
        response_id=LONG,
        url=STRING,
        fetched_at=TIME,
        elapsed_ms=INT,
        status_code=INT,
        error_text=STRING,
        html=STRING,
    ),
    "queue_deliveries": make_struct(
        delivery_id=LONG, queue_name=STRING, delivered_at=TIME, envelope=STRING
    ),
    "scraped_companies": make_struct(
        seq=LONG, sent_at=TIME, **_COMPANY_FIELD_TYPES, scraped_text=STRING
    ),
    "model_replies": make_struct(
        reply_id=LONG,
        replied_at=TIME,
        **_COMPANY_FIELD_TYPES,
        error_text=STRING,
        embedding=VECTOR_TYPE
    ),
    "embedded_companies": make_struct(
        seq=LONG, sent_at=TIME, **_COMPANY_FIELD_TYPES, embeddings=VECTOR_TYPE
    ),
    "stored_vectors": make_struct(
        id=STRING, embedding=VECTOR_TYPE, metadata=COMPANY_SCHEMA
    ),
    "stored_metadata": make_struct(id=STRING, **_COMPANY_FIELD_TYPES),
    "search_requests": make_struct(
        request_id=LONG,
        requested_at=TIME,
        query_text=STRING,
        query_vector=VECTOR_TYPE,
        example_websites=ArrayType(STRING),
        size_bands=ArrayType(STRING),
        location=STRING,
        top_k=INT,
    ),
    "sector_labels": make_struct(
        label_id=LONG, labelled_at=TIME, id=STRING, sector=STRING
    ),
}

# Schema of Spark's binaryFile data source.
BINARY_FILE_SCHEMA = make_struct(
    path=STRING, modificationTime=TIME, length=LONG, content=BinaryType()
)

# Upload notifications and queue deliveries share an envelope but have different record schemas.
ENVELOPE_SCHEMA = make_struct(Records=ArrayType(VARIANT))
FILE_EVENT_SCHEMA = make_struct(
    s3=make_struct(bucket=make_struct(name=VARIANT), object=make_struct(key=VARIANT))
)
QUEUE_RECORD_SCHEMA = make_struct(
    messageId=VARIANT, body=VARIANT, attributes=make_struct(SentTimestamp=VARIANT)
)

# Schema of the JSON message body, by queue.
MESSAGE_BODY_SCHEMAS = {
    "company": COMPANY_SCHEMA,
    "embedding": make_struct(**_COMPANY_FIELD_TYPES, scraped_text=STRING),
    "vector": make_struct(**_COMPANY_FIELD_TYPES, embeddings=VECTOR_TYPE),
    "metadata": make_struct(**_COMPANY_FIELD_TYPES, id=STRING),
}

# One line in a queue folder: the JSON body and where the record first entered the pipeline.
QUEUED_MESSAGE_SCHEMA = make_struct(
    position=POSITION_TYPE, entry_queue=STRING, body=STRING
)

# Provenance of a stored record. Null for imported records.
PROVENANCE_SCHEMA = make_struct(
    feed=STRING,
    position=POSITION_TYPE,
    entry_queue=STRING,
    text_chars=INT,
    n_tokens=INT,
)
VECTOR_RECORD_SCHEMA = make_struct(
    id=STRING, values=VECTOR_TYPE, metadata=COMPANY_SCHEMA, provenance=PROVENANCE_SCHEMA
)
METADATA_RECORD_SCHEMA = make_struct(
    id=STRING, **_COMPANY_FIELD_TYPES, provenance=PROVENANCE_SCHEMA
)
