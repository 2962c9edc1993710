"""Parse company records from uploaded CSV files with differing column layouts.

Spark's CSV reader applies one schema to all files, masks invalid bytes and cannot number records.
This module instead maps each file's header to the company schema, using built-in functions that
also work on streams. Uploads must have ``object_id, object_key, uploaded_at, file_bytes``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitevec.functions.evaluation import evaluate_once
from sitevec.schemas import COMPANY_SCHEMA

CSV_SUFFIX = ".csv"

# Records from files above this size are repartitioned before their fields are parsed.
LARGE_FILE_BYTES = 1 << 20

FILE_COLUMNS = ("object_id", "object_key", "uploaded_at", "status", "missing_columns")

# RFC 4180 fields and records. A quote opens a quoted field only at the start of the field.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_FILE_START_PATTERN = r"\A\x{FEFF}?+"


def inspect_files(uploads: DataFrame) -> DataFrame:
    """Add each file's ``status``, and its header's ``width``, ``columns`` and ``missing_columns``.

    The status is the first of ``ignored`` (not a ``.csv``), ``bad_encoding``, ``empty``,
    ``missing_columns`` and ``ok`` that applies. ``columns`` holds the header index of each company
    field; for duplicate column names, the last occurrence is used.
    """
    first_line = F.regexp_extract(
        _decode_utf8(), rf"{_FILE_START_PATTERN}(?:\r?\n)*+{_RECORD_PATTERN}", 1
    )
    header_df = uploads.withColumn("_line", evaluate_once(first_line)).withColumn(
        "header", F.transform(_split_fields(F.col("_line")), _unquote)
    )
    required_names = F.lit(COMPANY_SCHEMA.names)
    missing_names = F.array_except(required_names, "header")
    status = (
        F.when(~F.col("object_key").endswith(CSV_SUFFIX), "ignored")
        .when(F.col("_line").isNull(), "bad_encoding")
        .when(F.col("_line") == "", "empty")
        .when(F.size(missing_names) > 0, "missing_columns")
        .otherwise("ok")
    )
    missing_columns = F.when(
        F.col("status") == "missing_columns", F.array_join(missing_names, ",")
    )
    width = F.size("header")
    indices = F.transform(
        required_names, lambda name: width - F.array_position(F.reverse("header"), name)
    )
    layout_cols = {
        "width": width,
        "columns": indices.cast("array<int>"),
        "missing_columns": missing_columns,
    }
    return (
        header_df.withColumn("status", status)
        .withColumns(layout_cols)
        .drop("_line", "header")
    )


def parse_files(uploads: DataFrame) -> DataFrame:
    """Return one row per file (``record_no`` 0) and per data record (numbered from 1 in file order).

    See ``bind_fields`` for the output columns.
    """
    lines = F.regexp_extract_all(
        _decode_utf8(), F.lit(rf"(?:{_FILE_START_PATTERN})?+{_RECORD_PATTERN}"), 1
    )
    numbered_lines = F.posexplode_outer(
        F.when(F.col("status") == "ok", F.array_remove(lines, ""))
    )
    select_cols = (
        *FILE_COLUMNS,
        "width",
        "columns",
        numbered_lines.alias("line_no", "line"),
    )
    # File sources get the size from metadata, so each file is read only once despite the two branches.
    file_size = (
        F.col("n_bytes") if "n_bytes" in uploads.columns else F.length("file_bytes")
    )
    small_df = inspect_files(uploads.filter(file_size <= LARGE_FILE_BYTES)).select(
        *select_cols
    )
    large_df = inspect_files(uploads.filter(file_size > LARGE_FILE_BYTES)).select(
        *select_cols
    )
    return bind_fields(
        small_df.unionByName(large_df.repartition("object_id", "line_no"))
    )


def bind_fields(records: DataFrame) -> DataFrame:
    """Parse each ``line`` using the layout from ``inspect_files``; ``line_no`` becomes ``record_no``.

    All rows have ``FILE_COLUMNS``. Data records also have the raw company fields, with ``''`` for
    empty or missing values, and ``surplus_fields``, the record's field count minus the header's.
    """
    is_record = F.col("line_no") > 0
    values = F.transform(
        "columns", lambda index: _unquote(F.nvl(F.get("fields", index), F.lit("")))
    )
    return (
        records.withColumn("fields", _split_fields(F.when(is_record, F.col("line"))))
        .withColumn("values", F.when(is_record, values))
        .select(
            *FILE_COLUMNS,
            F.zeroifnull("line_no").alias("record_no"),
            *[
                F.col("values")[index].alias(name)
                for index, name in enumerate(COMPANY_SCHEMA.names)
            ],
            (F.array_size("fields") - F.col("width")).alias("surplus_fields"),
        )
    )


def filter_company_records(parsed_df: DataFrame) -> DataFrame:
    """Return only the data records from the output of ``parse_files``."""
    records = parsed_df.filter(F.col("record_no") > 0)
    return records.select(
        "object_id", "record_no", *COMPANY_SCHEMA.names, "uploaded_at", "object_key"
    )


def unreadable_files(inspected_df: DataFrame) -> DataFrame:
    """Return the CSV files rejected by ``inspect_files`` or ``parse_files``, with the reason."""
    return inspected_df.filter(~F.col("status").isin("ok", "ignored")).select(
        "object_id", "object_key", F.col("status").alias("reason"), "missing_columns"
    )


def read_companies(uploads: DataFrame) -> DataFrame:
    """Return the raw company records from all readable files."""
    return filter_company_records(parse_files(uploads))


def _decode_utf8() -> Column:
    """Decode ``file_bytes`` as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(F.col("file_bytes").cast("string"))


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
