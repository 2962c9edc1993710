"""The vector and metadata stores: two tables keyed by the hash of a company's website."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitevec.operators.embedding import Embedder
from sitevec.operators.records import to_metadata_records
from sitevec.schemas import METADATA_RECORD_SCHEMA, VECTOR_RECORD_SCHEMA
from sitevec.session import run_concurrently
from sitevec.sources import files
from sitevec.sources.inputs import read_table, write_table
from sitevec.sources.outputs import KeyedTable, Outputs


class ModelMismatchError(ValueError):
    """Raised on an attempt to write to or search the stores with a different embedding model."""


class Stores:
    """The two stores, kept in the ``vectors`` and ``metadata`` subdirectories of ``folder``.

    New stores start empty, or are seeded from the ``stored_vectors`` and ``stored_metadata`` tables
    in ``origin``. Seed tables are read in place and never copied or modified. The origin path is
    persisted and must stay available until the stores are compacted. The ``model`` file records
    which tokenizer and model produced the vectors, if known.
    """

    def __init__(self, spark: SparkSession, folder: str, origin: str | None = None):
        if origin and not files.names(spark, folder):
            files.write_bytes(
                spark, f"{folder}/origin", files.qualify_path(spark, origin).encode()
            )
        origin = files.read_text(spark, f"{folder}/origin")

        def open_store(name: str, schema: StructType) -> KeyedTable:
            def read_seed_table() -> DataFrame:
                seed_df = read_table(spark, origin, f"stored_{name}")
                return seed_df.withColumnRenamed("embedding", "values")

            seed_reader = None if origin is None else read_seed_table
            return KeyedTable(
                spark, f"{folder}/{name}", schema, ["id"], seed_reader, _is_late_record
            )

        self.spark = spark
        self.folder = folder
        self.vectors = open_store("vectors", VECTOR_RECORD_SCHEMA)
        self.metadata = open_store("metadata", METADATA_RECORD_SCHEMA)

    @classmethod
    def under(
        cls, out: Outputs, folder: str | None = None, origin: str | None = None
    ) -> Self:
        """Open the stores in ``folder``, or under the job's output directory by default."""
        return cls(out.spark, folder or out.path("stores"), origin)

    def check_model(self, embedder: Embedder) -> None:
        """Raise if a model signature is recorded and the embedder does not match it."""
        stored_signature = files.read_text(self.spark, f"{self.folder}/model")
        if stored_signature not in (None, embedder.signature):
            raise ModelMismatchError(
                f"{self.folder} was filled by {stored_signature}, not {embedder.signature}"
            )

    def bind_model(self, embedder: Embedder) -> None:
        """Validate an embedder before writing, and record its signature if the stores are empty."""
        self.check_model(embedder)
        if not files.names(self.spark, self.folder):
            files.write_bytes(
                self.spark, f"{self.folder}/model", embedder.signature.encode()
            )

    def compact(self) -> None:
        """Compact both stores, so that reads are plain scans and no longer need ``origin``."""
        run_concurrently(self.spark, self.vectors.compact, self.metadata.compact)

    def snapshot(self, data_dir: str) -> None:
        """Export both stores as new input tables for the search, audit and learning jobs."""
        vectors = self.vectors.read().withColumnRenamed("values", "embedding")
        run_concurrently(
            self.spark,
            lambda: write_table(vectors, data_dir, "stored_vectors"),
            lambda: write_table(self.metadata.read(), data_dir, "stored_metadata"),
        )

    def upsert_vectors(self, records: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert complete vector records, unique on id, and return the rows written."""
        return self.vectors.upsert(records, label)

    def upsert_metadata(
        self, records: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Upsert complete metadata records, unique on id, and return the rows written."""
        return self.metadata.upsert(records, label)

    def upsert(self, records: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert vector records into both stores and return the rows written.

        Metadata is derived from the committed vector write, so it is never ahead of the vectors or
        inconsistent with them. Errors propagate, and retrying the call recovers from a failure
        between the two writes.
        """
        written = self.upsert_vectors(records, label)
        self.metadata.upsert(to_metadata_records(written), label)
        return written


def _is_late_record(held: Column, new: Column) -> Column:
    """Return whether a micro-batch record precedes the existing record in the same feed.

    Batch runs have already deduplicated to the latest record per id, so they always overwrite.
    """
    held, new = held["provenance"], new["provenance"]
    return (held["feed"] == new["feed"]) & (held["position"] > new["position"])
