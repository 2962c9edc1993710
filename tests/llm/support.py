"""Helpers for small corpus tables. All texts, pages and chat turns in these tests are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"

# Names of the operators' internal columns, plus a few edge-case names.
CONFLICTING_COLUMNS = (
    "row size key tie range rank before total start digest root id ids node rate draw number "
    "features label vector leaves block part head _fields a.b"
).split()


def table(spark, schema, records, num_partitions=3):
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, record)) for record in records]
    df = spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
    return df.coalesce(num_partitions)


def with_conflicting_columns(df):
    """Add a literal column for each name in ``CONFLICTING_COLUMNS`` that ``df`` does not have."""
    return df.select(
        "*", *(F.lit(n).alias(n) for n in CONFLICTING_COLUMNS if n not in df.columns)
    )


def kept_clashes(record):
    return all(record[name] == name for name in CONFLICTING_COLUMNS)


def write_corpus(spark, folder, **tables):
    """Write each ``name=(schema, records)`` as a Parquet corpus table and return the folder."""
    for name, (schema, records) in tables.items():
        pq.write_table(
            table(spark, schema, records).toArrow(), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def sql(folder, table_name, query):
    """Run a DuckDB query against one corpus table and return the rows as dicts."""
    conn = duckdb.connect()
    conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
    return conn.sql(query).to_arrow_table().to_pylist()


def generate_text(n_words, seed):
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = (
        "an be cor del en fu gi hal in ko lu mer no pa ri sol te um vi the of".split()
    )
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return " ".join(sentences)
