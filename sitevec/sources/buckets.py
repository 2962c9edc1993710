"""Upload buckets whose files are read individually, by path, on the executors.

Spark's file sources cannot do this: they read a path only once per stream and skip names that
start with ``_`` or ``.``. These files are read with PyArrow, which must support their file system.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from shutil import copyfileobj
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from sitevec.operators.batches import Batches, map_batches
from sitevec.operators.keyed import prefilter_by_keys
from sitevec.schemas import LONG, STRING, TIME, make_struct
from sitevec.session import get_parallelism, ship_package, new_work_folder
from sitevec.sources import files, huge_csv

# A notification can resolve to a version only if it was received at or after ``held_since``.
VERSION_SCHEMA = make_struct(
    bucket_name=STRING,
    object_key=STRING,
    path=STRING,
    object_id=LONG,
    uploaded_at=TIME,
    held_since=TIME,
    n_bytes=LONG,
)
UPLOAD_SCHEMA = make_struct(
    object_id=LONG,
    object_key=STRING,
    uploaded_at=TIME,
    file_bytes=BinaryType(),
    n_bytes=LONG,
)

# Generated object IDs combine the file's mtime in milliseconds with this many bits of a path hash.
PATH_BITS = 20

_PATH_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)


@dataclass(frozen=True)
class Buckets:
    """Buckets stored as directories, ``<root>/<bucket>/<key>``, with only the latest content per key.

    A change in a file's modification time or size counts as a new version. Keys that would escape
    the root directory are treated as missing.
    """

    root: str

    def versions(self, keys: DataFrame) -> DataFrame:
        """Return version metadata for the given distinct ``bucket_name, object_key`` rows."""
        root = files.qualify_path(keys.sparkSession, self.root)

        def find_versions(batches: Batches) -> Batches:
            for batch_keys in map(pa.RecordBatch.to_pylist, batches):
                rows = [
                    key | version
                    for key in batch_keys
                    for version in self._find(root, **key)
                ]
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(VERSION_SCHEMA))

        return map_batches(
            keys.select("bucket_name", "object_key"), find_versions, VERSION_SCHEMA
        )

    def _find(self, root: str, bucket_name: str, object_key: str) -> Iterator[dict]:
        segments = [
            segment for segment in f"{bucket_name}/{object_key}".split("/") if segment
        ]
        if any(
            segment == ".." or "\0" in segment or len(segment.encode()) > 255
            for segment in segments
        ):
            return
        filesystem, fs_path = resolve_file_system(path := "/".join([root, *segments]))
        if (file_info := filesystem.get_file_info(fs_path)).is_file:
            path_hash = zlib.crc32(path.encode()) % (1 << PATH_BITS)
            object_id = (file_info.mtime_ns // 10**6 << PATH_BITS) + path_hash
            timestamps = {"uploaded_at": file_info.mtime_ns // 1000, "held_since": 0}
            yield {
                "path": path,
                "object_id": object_id,
                "n_bytes": file_info.size,
                **timestamps,
            }

    def open(self, versions: DataFrame) -> DataFrame:
        """Read the given versions as uploads; see ``open_versions``."""
        return open_versions(versions)


@dataclass(frozen=True)
class UploadTable:
    """An alternative to ``Buckets`` backed by ``csv_objects``, which has every version of a key.

    Versions are looked up with a join. A version is written to ``folder`` only when it is opened,
    so it can be read like any other upload, including in splits if it is oversized.
    """

    objects: DataFrame
    folder: str

    def versions(self, keys: DataFrame) -> DataFrame:
        """Return metadata for all versions of the given distinct ``bucket_name, object_key`` rows."""
        root = files.qualify_path(keys.sparkSession, self.folder)
        file_name = F.format_string(
            "upload_%d_%d_.csv", "object_id", F.unix_micros("uploaded_at")
        )
        metadata_cols = {
            "path": F.concat(F.lit(f"{root}/"), file_name),
            "held_since": F.col("uploaded_at"),
            "n_bytes": F.zeroifnull(F.length("file_bytes")).cast("long"),
        }
        objects = prefilter_by_keys(self.objects, keys, "object_key")
        matched_df = objects.join(keys, ["bucket_name", "object_key"], "left_semi")
        return matched_df.withColumns(metadata_cols).select(VERSION_SCHEMA.names)

    def open(self, versions: DataFrame) -> DataFrame:
        """Write the given versions to files and read them as uploads. The writes are idempotent."""

        def write_files(uploads: Iterable[Row]) -> None:
            for path, content in uploads:
                with new_file(path) as file:
                    file.write(content or b"")

        ship_package(versions.sparkSession)
        matched_df = prefilter_by_keys(self.objects, versions, "object_id").join(
            versions, "object_id"
        )
        matched_df.select("path", "file_bytes").foreachPartition(write_files)
        return open_versions(versions)


def open_versions(versions: DataFrame) -> DataFrame:
    """Read versions as uploads for ``parse_or_defer``, using their path as ``object_key``.

    Oversized files are not loaded, so Spark can read them in splits later. Those that Spark would
    skip as hidden files are first copied to the shared work directory.
    """
    spark = versions.sparkSession
    max_bytes = huge_csv.MAX_WHOLE_BYTES
    staging_dir = files.qualify_path(spark, new_work_folder(spark, "uploads"))

    def read_file(path: str, n_bytes: int) -> dict:
        filesystem, fs_path = resolve_file_system(path)
        with filesystem.open_input_stream(fs_path, compression=None) as file:
            if n_bytes <= max_bytes:
                return {"object_key": path, "file_bytes": file.read()}
            if (file_name := path.rpartition("/")[2]).startswith(("_", ".")):
                path = (
                    f"{staging_dir}/{sha256(path.encode()).hexdigest()}/copy{file_name}"
                )
                with new_file(path) as staged_file:
                    copyfileobj(file, staged_file)
            return {"object_key": path}

    def read_batches(batches: Batches) -> Batches:
        buffer = []
        buffered_bytes = 0
        schema = to_arrow_schema(UPLOAD_SCHEMA)
        for version in (version for batch in batches for version in batch.to_pylist()):
            buffer.append(version | read_file(version["path"], version["n_bytes"]))
            if (buffered_bytes := buffered_bytes + version["n_bytes"]) > max_bytes // 8:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    # Set the partition count explicitly: path rows are small, so AQE would coalesce them into few tasks.
    return map_batches(
        versions.repartition(get_parallelism(spark), "path"),
        read_batches,
        UPLOAD_SCHEMA,
    )


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from ``files.qualify_path`` to a PyArrow file system and a path within it."""
    scheme, host, uri_path = _PATH_PATTERN.fullmatch(path).groups("")
    filesystem, root = _get_file_system(f"{scheme.replace('s3a', 's3')}://{host}/")
    return filesystem, root.rstrip("/") + uri_path


@cache
def _get_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it to ``path`` once the write completes."""
    filesystem, fs_path = resolve_file_system(path)
    parent_dir = fs_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path := f"{parent_dir}/.{uuid4().hex}"
    ) as file:
        yield file
    filesystem.move(temp_path, fs_path)
