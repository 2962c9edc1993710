"""Parse company records from CSV files that are too large for a single task.

These files are read in splits by Spark's text source and follow the same rules as whole-file parsing.
Quoted fields may contain line breaks, so whether a line starts a record depends on all preceding
lines. Finding record boundaries takes several shuffles, which is why smaller files are parsed whole.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.order import position
from sitevec.operators.ordered import forward_fill, assign_run_numbers
from sitevec.operators.skew import lookup
from sitevec.session import materialize
from sitevec.sources import csv_records
from sitevec.sources.files import literal

# Size limit for whole-file parsing, which needs several times the file size in memory.
MAX_WHOLE_BYTES = 128 << 20

# Matches the longest record possible with whole-file parsing.
MAX_RECORD_BYTES = MAX_WHOLE_BYTES

DEFERRED = "deferred"

_FILE = ["object_key"]

# Matches a line that ends in an unclosed quoted field. An opening quote must start the field.
_QUOTED = r'"(?:[^"]++|"")*+'
_OPENS_FIELD = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'


def parse_or_defer(uploads: DataFrame) -> DataFrame:
    """Parse uploads like ``parse_files``, but mark oversized files ``deferred`` without reading them."""
    is_oversized = F.col("n_bytes") > MAX_WHOLE_BYTES
    deferred_df = uploads.filter(is_oversized).select(
        "object_id", "object_key", "uploaded_at"
    )
    return csv_records.parse_files(uploads.filter(~is_oversized)).unionByName(
        deferred_df.withColumn("status", F.lit(DEFERRED)), allowMissingColumns=True
    )


def parse_deferred(parsed_df: DataFrame) -> DataFrame | None:
    """Parse the deferred files into the ``parse_files`` schema, or return None if there are none.

    Two stray quotes far apart would merge everything between them into one record. A file with a
    record larger than ``MAX_RECORD_BYTES`` gets the status ``record_too_long``.
    """
    files = parsed_df.filter(F.col("status") == DEFERRED).select(
        "object_id", *_FILE, "uploaded_at"
    )
    paths = [path for [path] in files.select(_FILE).collect()]
    if not paths:
        return None
    lines = _number_records(
        _mark_record_starts(_read_lines(parsed_df.sparkSession, paths))
    )
    line = F.col("line")

    file_stats = (
        lines.groupBy(*_FILE, "line_no")
        .agg(
            F.bool_and(F.is_valid_utf8(line)).alias("decodes"),
            F.sum(F.octet_length(line)).alias("size"),
        )
        .groupBy(_FILE)
        .agg(F.bool_and("decodes").alias("decodes"), F.max("size").alias("longest"))
    )
    is_too_long = F.col("longest") > MAX_RECORD_BYTES
    error_status = F.when(~F.col("decodes"), "bad_encoding").when(
        is_too_long, "record_too_long"
    )
    files = materialize(
        files.join(file_stats, _FILE, "left").withColumn("fault", error_status),
        "checks",
    )
    valid_files = files.filter(F.isnull("fault")).select(_FILE)
    records = _join_lines(lookup(lines, valid_files, _FILE, "position", "inner"))

    # Inspect only the header, passing it as if it were a small standalone file.
    headers = records.filter(F.col("line_no") == 0).select(
        *_FILE, line.alias("file_bytes")
    )
    layouts = csv_records.inspect_files(
        files.join(headers, _FILE, "left").fillna("", "file_bytes")
    )
    layouts = layouts.withColumn("status", F.coalesce("fault", "status"))
    data_records = lookup(
        records.filter(F.col("line_no") > 0), layouts, _FILE, "line_no"
    )
    combined_df = data_records.filter(F.col("status") == "ok").unionByName(
        layouts, allowMissingColumns=True
    )
    return csv_records.bind_fields(combined_df)


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the files into one ``object_key, position, line`` row per line."""
    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(list(map(literal, paths)), lineSep="\n").select(
        file_path.alias("object_key"),
        position("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "position"
        ),
        F.col("value").alias("line"),
    )
    return materialize(lines, "lines")


def _mark_record_starts(lines: DataFrame) -> DataFrame:
    """Add a ``starts`` flag marking the first line of each record, and drop empty records.

    The parser state is either inside or outside a quoted field. Each line preserves that state,
    toggles it, or resets it to a fixed value. The state after a line is therefore the latest reset
    value XOR the parity of the toggles since. A quote that is never closed does not open a field.
    """
    line = F.col("line")
    reset_state = F.col("inside")
    parity = F.col("odd")
    open_from_outside, open_from_inside = (
        F.concat(F.lit(q), line).rlike(_OPENS_FIELD) for q in ("", '"')
    )
    transitions = lines.withColumns(
        {"opens": open_from_outside, "stays": open_from_inside}
    )
    is_toggle = F.col("opens") & ~F.col("stays")
    is_reset = F.col("opens") == F.col("stays")
    # ``odd`` is true if an odd number of preceding lines toggled the state.
    parity_df = assign_run_numbers(
        transitions, _FILE, is_toggle, lambda toggled, _: toggled
    ).withColumn("odd", F.col("run") % 2 == 0)
    # A reset takes effect on the next line, so insert it as a separate row just after its own line.
    reset_position = F.array_append("position", F.lit(0).cast("bigint")).alias(
        "position"
    )
    parity_df = materialize(parity_df.select(*transitions.columns, "odd"), "lines")
    resets = parity_df.filter(is_reset).select(
        *_FILE, reset_position, (F.col("opens") != parity).alias("inside")
    )
    combined_df = parity_df.unionByName(resets, allowMissingColumns=True)
    filled_df = (
        forward_fill(combined_df, _FILE, "inside")
        .dropna(subset="line")
        .fillna(False, "inside")
    )

    has_closing_quote = F.replace(line, F.lit('""')).contains('"')
    last_quotes = (
        lines.filter(has_closing_quote)
        .groupBy(_FILE)
        .agg(F.max("position").alias("last_closer"))
    )
    is_continuation = (reset_state != parity) & (
        F.col("position") <= F.col("last_closer")
    )
    # Safe to broadcast: at most one row per oversized file.
    flagged_df = filled_df.join(F.broadcast(last_quotes), _FILE, "left").select(
        *lines.columns, (~is_continuation).alias("starts")
    )
    return materialize(
        flagged_df.filter(~(F.col("starts") & line.isin("", "\r"))), "lines"
    )


def _number_records(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the zero-based index of the record each line belongs to."""
    numbered_df = assign_run_numbers(
        lines, _FILE, F.col("starts"), lambda _, is_start: is_start
    )
    line_no = (F.col("run") - 1).alias("line_no")
    return materialize(numbered_df.select(*_FILE, "position", "line", line_no), "lines")


def _join_lines(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each record into a single ``line`` value."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "line")))["line"]
    record_text = F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "").alias(
        "line"
    )
    return materialize(lines.groupBy(*_FILE, "line_no").agg(record_text), "records")
