"""Read and write input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from sitevec.schemas import TABLE_SCHEMAS
from sitevec.session import get_parallelism
from sitevec.sources import files

# Minimum Parquet input size that justifies a separate task for expensive per-row processing.
MIN_TASK_BYTES = 256 << 10

# With this many Parquet bytes per core, a table has enough row groups to keep all cores busy.
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning it if needed to parallelize expensive per-row processing."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame read from the Parquet ``path`` if it would underuse the available cores.

    Each row group is read by a single task, so a moderately sized table stored in few files is
    hash-partitioned by its first column. Other tables are returned unchanged.
    """
    spark = df.sparkSession
    n_files, n_bytes = files.count_files_and_bytes(spark, path)
    n_partitions = min(get_parallelism(spark), n_bytes // MIN_TASK_BYTES + 1)
    if n_files >= n_partitions or n_bytes >= get_parallelism(spark) * ROW_GROUP_BYTES:
        return df
    return df.repartition(n_partitions, df.columns[0])


def read_deduplicated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and deduplicate it on its first column."""
    return read_repartitioned(spark, data_dir, name).dropDuplicates(
        TABLE_SCHEMAS[name].names[:1]
    )


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a DataFrame as a new input table, failing if the table already exists."""
    df.to(TABLE_SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream Parquet files arriving under ``folder``, using the named input table's schema."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
