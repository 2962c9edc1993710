"""Output tables stored in plain directories.

Each write is a regular Spark write to a new numbered subdirectory, a *part*, which is committed
once its ``_SUCCESS`` marker exists. Parts are never overwritten or deleted. As a result, a failed
write leaves the table unchanged, a job can read a table while writing its next version, and a
DataFrame keeps reading the snapshot it was created from. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from sitevec.functions.json import UNLIMITED_STRING_OPTIONS
from sitevec.operators.keyed import latest_by_key
from sitevec.session import new_work_folder
from sitevec.sources import files

# Every this many upserts, a keyed table is compacted if it has at least as many delta as base rows.
MAX_LIVE_PARTS = 256

# Row group size limits. A point lookup reads a single row group.
LOOKUP_GROUP_ROWS = 4096
LOOKUP_GROUP_BYTES = 4 << 20

_PART = re.compile(r"(\d{8})-(full|more)(?:-(.+))?")
_DELETED, _STREAMED = "_deleted", "_streamed"

# ignoreInvalidPartitionPaths lets Spark read several partitioned parts as one table.
_READ_OPTIONS = {**UNLIMITED_STRING_OPTIONS, "ignoreInvalidPartitionPaths": "true"}


def write_for_lookups(rows: DataFrame, key: str) -> DataFrameWriter:
    """Return a Parquet writer that sorts and bloom-filters on ``key`` for row group pruning."""
    parquet_options = {
        "parquet.block.size": LOOKUP_GROUP_BYTES,
        "parquet.block.row.count.limit": LOOKUP_GROUP_ROWS,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": LOOKUP_GROUP_ROWS,
        f"parquet.bloom.filter.fpp#{key}": 1e-5,
    }
    return (
        rows.repartitionByRange(key)
        .sortWithinPartitions(key)
        .write.options(**parquet_options)
    )


def publish(rows: DataFrame, folder: str, file_format: str) -> DataFrame:
    """Replace the contents of ``folder`` with ``rows`` and return them as read from there.

    The rows are staged in ``<folder>.history`` and swapped in only once the write is complete. The
    previous export moves to the history directory, where it can be expired like a superseded part.
    """
    spark = rows.sparkSession
    history_dir = f"{folder}.history"
    target_exists = files.exists(spark, folder)
    if target_exists and not files.exists(spark, history_dir):
        raise FileExistsError(f"{folder} exists and is no earlier export")
    version = len(files.names(spark, history_dir))
    rows.write.save(f"{history_dir}/{version:08d}-next", file_format)
    if target_exists:
        files.rename(spark, folder, f"{history_dir}/{version:08d}-replaced")
    files.rename(spark, f"{history_dir}/{version:08d}-next", folder)
    return spark.read.load(folder, file_format, rows.schema)


class TablePart(NamedTuple):
    """The output of a single write. A full part supersedes all earlier parts."""

    number: int
    full: bool
    label: str | None
    path: str


class Table:
    """A table that supports appends and full overwrites.

    Pass ``writer`` to customize the file layout of each part.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
        writer: Callable[[DataFrame], DataFrameWriter] = lambda rows: rows.write,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self.writer = writer

    def exists(self) -> bool:
        """Return whether the table has a committed part."""
        return any(map(self._finished, reversed(self._parts())))

    def live_parts(self) -> list[TablePart]:
        """Return the latest committed full part, if any, and the committed parts after it."""
        markers = files.glob_paths(self.spark, self.path, "*/_SUCCESS")
        committed = self._named_parts([marker.partition("/")[0] for marker in markers])
        return committed[
            max((i for i, part in enumerate(committed) if part.full), default=0) :
        ]

    def superseded_paths(self) -> list[str]:
        """Return the paths of superseded parts, safe to delete once existing readers finish."""
        base_number = max(
            (part.number for part in self.live_parts() if part.full), default=0
        )
        return [part.path for part in self._parts() if part.number < base_number]

    def read(self, parts: Sequence[TablePart] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given parts."""
        paths = [part.path for part in (self.live_parts() if parts is None else parts)]
        if not paths and self.schema is None:
            raise FileNotFoundError(f"no finished write in {self.path}")
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.load(
            paths, self.file_format, self.schema, **_READ_OPTIONS
        )

    def lacking(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is not in the table yet."""
        return (
            rows.join(self.read().select(key), key, "left_anti")
            if self.exists()
            else rows
        )

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows and return them as read back from storage.

        Appends are idempotent per ``label``: when a stream replays a micro-batch, the rows from
        the first write are returned and nothing is recomputed.
        """
        if label and (
            committed := [
                p for p in self._parts() if p.label == label and self._finished(p)
            ]
        ):
            self.schema = self.schema or rows.schema
            return self.read(committed)
        return self._write(rows, f"more-{label}" if label else "more")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        return self._write(rows, "full")

    def _parts(self) -> list[TablePart]:
        """List all parts in write order, including uncommitted ones."""
        return self._named_parts(files.names(self.spark, self.path))

    def _named_parts(self, dir_names: list[str]) -> list[TablePart]:
        return [
            TablePart(
                int(match[1]), match[2] == "full", match[3], f"{self.path}/{name}"
            )
            for name in dir_names
            if (match := _PART.fullmatch(name))
        ]

    def _finished(self, part: TablePart) -> bool:
        return files.exists(self.spark, f"{part.path}/_SUCCESS")

    def _write(self, rows: DataFrame, name: str) -> DataFrame:
        part_number = 1 + max((part.number for part in self._parts()), default=0)
        path = f"{self.path}/{part_number:08d}-{name}"
        writer = self.writer(rows).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(path, self.file_format)
        self.schema = self.schema or rows.schema
        return self.spark.read.load(
            path, self.file_format, self.schema, **_READ_OPTIONS
        )


class KeyedTable:
    """A merge-on-read table with unique, non-null keys and last-write-wins semantics.

    An upsert writes only a delta, regardless of table size. Reads merge the deltas into the latest
    full part with an anti join; ``compact`` materializes that merge. Until a full part exists, the
    DataFrame returned by ``initial`` serves as the base.

    A micro-batch row is ignored where ``gives_way(existing, incoming)`` is true for the two row
    structs. This is also evaluated on read, so a stream never has to look up existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        initial: Callable[[], DataFrame] | None = None,
        gives_way: Callable[[Column, Column], Column] | None = None,
    ):
        self.schema = schema
        self.keys = list(keys)
        self.initial = initial
        self.gives_way = gives_way
        flag_fields = [
            StructField(name, BooleanType()) for name in (_DELETED, _STREAMED)
        ]
        self.log = Table(spark, path, StructType([*schema, *flag_fields]))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        parts = self.log.live_parts()
        full_parts = [part for part in parts if part.full]
        if self.initial and not full_parts:
            base = self.initial().to(self.schema)
        else:
            base = self.log.read(full_parts).select(self.schema.names)
        delta_parts = [part for part in parts if not part.full]
        if not delta_parts:
            return base
        changes = latest = self.log.read(delta_parts)
        # Part numbers are zero-padded, so file paths sort in write order.
        changes_with_path = changes.withColumn("_file", F.col("_metadata.file_path"))
        if self.gives_way and any(part.label for part in delta_parts):
            existing = base.join(changes.select(self.keys), self.keys, "left_semi")
            latest = self._replay(
                changes_with_path.unionByName(existing, allowMissingColumns=True)
            )
        elif len(delta_parts) > 1:
            latest = latest_by_key(changes_with_path, self.keys, "_file")
        return (
            latest.filter(F.col(_DELETED).isNull())
            .select(self.schema.names)
            .unionByName(base.join(changes.select(self.keys), self.keys, "left_anti"))
        )

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        *,
        unless: Column | None = None,
        delete: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique on the keys, and return the rows written.

        ``unless`` is a condition on the aliases ``held`` (existing row) and ``new`` (incoming row).
        Where it is true, the existing row is kept. Keys in ``delete`` are deleted in the same
        write, unless that write also upserts them.
        """
        if self._outgrown():
            self.compact()
        changes = rows.to(self.schema)
        if unless is not None and (self.initial or self.log.exists()):
            existing = (
                self.read()
                .join(rows.select(self.keys), self.keys, "left_semi")
                .alias("held")
            )
            keys_match = [
                F.col(f"held.{key}") == F.col(f"new.{key}") for key in self.keys
            ]
            changes = changes.alias("new").join(
                existing, [*keys_match, unless], "left_anti"
            )
        if delete is not None:
            tombstones = delete.select(*self.keys, F.lit(True).alias(_DELETED))
            combined = changes.unionByName(tombstones, allowMissingColumns=True)
            changes = latest_by_key(combined, self.keys, F.col(_DELETED).isNull())
        written = self.log.append(
            changes.withColumn(_STREAMED, F.lit(bool(label))), label
        )
        return written.filter(F.col(_DELETED).isNull()).select(self.schema.names)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which must be unique on the keys."""
        return self.log.replace(rows.to(self.schema)).select(self.schema.names)

    def compact(self) -> DataFrame:
        """Merge all deltas into a single full part, so that reads become plain scans."""
        if [part.full for part in self.log.live_parts()] == [True]:
            return self.read()
        return self.replace(self.read())

    def _replay(self, changes: DataFrame) -> DataFrame:
        """Apply each key's changes in write order. A key has at most one change per live part."""

        def resolve_conflict(existing: Column, incoming: Column) -> Column:
            return F.when(
                incoming[_STREAMED] & self.gives_way(existing, incoming), existing
            ).otherwise(incoming)

        sorted_changes = F.sort_array(
            F.collect_list(F.struct("_file", *self.log.schema.names))
        )
        changes_by_key = changes.groupBy(self.keys).agg(sorted_changes.alias("_writes"))
        return changes_by_key.select(
            F.inline(
                F.array(F.reduce("_writes", F.col("_writes")[0], resolve_conflict))
            )
        )

    def _outgrown(self) -> bool:
        """Return whether compaction is due and costs at most twice what the pending upserts did."""
        parts = self.log.live_parts()
        if len(parts) < 2 or (len(parts) - 1) % MAX_LIVE_PARTS:
            return False
        base = (
            self.initial()
            if self.initial and not parts[0].full
            else self.log.read(parts[:1])
        )
        return self.log.read(parts[1:]).count() >= base.count()


@dataclass(frozen=True)
class Outputs:
    """A job's output directory and the named tables in it.

    A batch run overwrites the previous run's output, while a micro-batch has a ``label`` and
    appends idempotently, so the same job code works in both modes. Queues are stored in the same
    directory, unless ``queues_dir`` points to one shared by several jobs.
    """

    spark: SparkSession
    folder: str
    label: str | None = None
    queues_dir: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> Self:
        """Return outputs rooted at ``folder``, or at a new directory under the shared directory."""
        return cls(spark, folder or new_work_folder(spark, "run"))

    @classmethod
    def of(
        cls,
        job: str,
        spark: SparkSession,
        out_dir: str | None,
        queues_dir: str | None = None,
    ) -> Self:
        """Return outputs in a per-job subdirectory of ``out_dir``, isolating each job's tables."""
        return replace(cls.at(spark, out_dir).child(job), queues_dir=queues_dir)

    def path(self, name: str) -> str:
        """Return the path of the named table or subdirectory."""
        return f"{self.folder}/{name}"

    def child(self, name: str) -> Self:
        """Return outputs rooted at the named subdirectory."""
        return replace(self, folder=self.path(name))

    def for_batch(self, label: str) -> Self:
        """Return a copy of these outputs that writes under the given micro-batch label."""
        return replace(self, label=label)

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return the named Parquet table."""
        return Table(self.spark, self.path(name), schema)

    def save(self, target: str | Table, rows: DataFrame) -> DataFrame:
        """Write rows to a ``Table`` or named Parquet table and return them as read back."""
        table = self.table(target) if isinstance(target, str) else target
        return (
            table.replace(rows)
            if self.label is None
            else table.append(rows, self.label)
        )
