"""Photo object store: write blobs under keys from the executors, and list what exists.

Writes run inside ``mapInArrow`` with one filesystem handle per task (not one client per
attempt), up to ``max_attempts`` tries per object with no back-off, and return one status
row per object. The caller materializes that status table once, so a re-evaluated plan
does not write again; keys are deterministic, so a retried task rewrites the same bytes
under the same key.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabflow.functions.batches import small_batches
from slabflow.session import local_path, ship_package


@dataclass(frozen=True)
class ObjectStore:
    """A bucket under a filesystem root (local path, ``file:``, ``hdfs://`` or ``s3://``).

    ``failures`` maps keys to a number of attempts that fail before the store accepts the
    write; it rehearses transient store errors and is empty in production.
    """

    root: str
    bucket: str = "slab-photos"
    failures: Mapping[str, int] = field(default_factory=dict)

    def filesystem(self) -> tuple[pafs.FileSystem, str]:
        local = local_path(self.root)
        if local is not None:
            return pafs.LocalFileSystem(), os.path.join(local, self.bucket)
        fs, base = pafs.FileSystem.from_uri(self.root)
        return fs, f"{base.rstrip('/')}/{self.bucket}"

    def uri(self, key: str) -> str:
        return f"{self.root.rstrip('/')}/{self.bucket}/{key}"


STATUS_SCHEMA = "object_key STRING, status STRING, attempts INT"


class _TransientStoreError(IOError):
    pass


def put_whole(fs: pafs.FileSystem, path: str, body: bytes, parts: str | None = None) -> None:
    """Write a file that appears under its name only once it is complete.

    Until then it lies in the folder ``parts``, by default that of the file itself.
    """
    temporary = f"{parts or path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(temporary) as out:
        out.write(body)
    fs.move(temporary, path)


def _holds(fs: pafs.FileSystem, path: str, body: bytes | None) -> bool:
    """Whether an object is stored under ``path``, with exactly ``body`` unless that is None."""
    info = fs.get_file_info(path)
    if info.type != pafs.FileType.File or body is not None and info.size != len(body):
        return False
    if body is None:
        return True
    with fs.open_input_stream(path) as stored:
        return stored.read() == body


def _write_batches(batches: Iterator[pa.RecordBatch], store: ObjectStore, max_attempts: int,
                   overwrite: bool, keep_equal: bool) -> Iterator[pa.RecordBatch]:
    fs, base = store.filesystem()
    # Tasks that create files in one folder wait for each other, so unfinished files have a folder for each task.
    parts = f"{base}/.parts-{uuid.uuid4().hex}"
    made_dirs: set[str] = set()
    try:
        yield from _written(small_batches(batches), store, max_attempts, overwrite, keep_equal, fs, base, parts, made_dirs)
    finally:
        if parts in made_dirs:
            fs.delete_dir(parts)


def _written(batches: Iterator[pa.RecordBatch], store: ObjectStore, max_attempts: int, overwrite: bool, keep_equal: bool,
             fs: pafs.FileSystem, base: str, parts: str, made_dirs: set[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, statuses, attempts = [], [], []
        for key, body in zip(batch.column("object_key").to_pylist(), batch.column("body").to_pylist()):
            path = f"{base}/{key}"
            if not overwrite and _holds(fs, path, None) or keep_equal and _holds(fs, path, body):
                keys.append(key)
                statuses.append("existing")
                attempts.append(0)
                continue
            status, used = "failed", 0
            for attempt in range(1, max_attempts + 1):
                used = attempt
                try:
                    if attempt <= store.failures.get(key, 0):
                        raise _TransientStoreError(f"store refused {key}")
                    for folder in (path.rsplit("/", 1)[0], parts):
                        if folder not in made_dirs:
                            fs.create_dir(folder, recursive=True)
                            made_dirs.add(folder)
                    put_whole(fs, path, body, parts)
                    status = "written"
                    break
                except (OSError, pa.ArrowException):
                    continue
            keys.append(key)
            statuses.append(status)
            attempts.append(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array(statuses, pa.string()), pa.array(attempts, pa.int32())],
            names=["object_key", "status", "attempts"],
        )


def holds_nothing(store: ObjectStore) -> bool:
    """Whether nothing was ever written to the bucket."""
    fs, base = store.filesystem()
    return fs.get_file_info(base).type == pafs.FileType.NotFound


def write_objects(objects: DataFrame, store: ObjectStore, max_attempts: int = 3,
                  overwrite: bool = True, keep_equal: bool = False) -> DataFrame:
    """Write (object_key, body) rows; returns (object_key, status, attempts).

    status is 'written' or 'failed'; 'existing' when overwrite is off and the key is already
    stored, or with ``keep_equal`` when it already holds these bytes. The result is lazy:
    materialize it once before reusing it.
    """
    ship_package(objects.sparkSession)
    return objects.select("object_key", "body").mapInArrow(
        lambda it: _write_batches(it, store, max_attempts, overwrite, keep_equal), STATUS_SCHEMA)


def _remove_batches(batches: Iterator[pa.RecordBatch], store: ObjectStore) -> Iterator[pa.RecordBatch]:
    fs, base = store.filesystem()
    for batch in batches:
        for key in batch.column("object_key").to_pylist():
            if _holds(fs, f"{base}/{key}", None):
                fs.delete_file(f"{base}/{key}")
        yield batch


def remove_own_objects(keys: DataFrame, store: ObjectStore) -> DataFrame:
    """Remove the objects under ``object_key``; returns their keys.

    For objects that the caller itself wrote in the same run, and no others. The result is
    lazy, like that of a write.
    """
    ship_package(keys.sparkSession)
    return keys.select("object_key").mapInArrow(lambda it: _remove_batches(it, store), "object_key STRING")


LISTING_SCHEMA = "object_key STRING, size_bytes BIGINT, last_modified TIMESTAMP_NTZ"


def list_objects(spark: SparkSession, store: ObjectStore) -> DataFrame:
    """(object_key, size_bytes, last_modified) of every object in the bucket.

    Uses the ``binaryFile`` source with only path, length and time selected, so no
    object content is read. An absent bucket lists as empty.
    """
    fs, base = store.filesystem()
    if fs.get_file_info(base).type != pafs.FileType.Directory:
        return spark.createDataFrame([], LISTING_SCHEMA)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load(store.uri("")).select("path", "length", "modificationTime")
    )
    marker = f"/{store.bucket}/"
    return files.select(
        F.substring_index(F.col("path"), marker, -1).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )


def read_object(store: ObjectStore, key: str) -> bytes:
    """Bytes of one object (for checks and small tools, not for bulk reads)."""
    fs, base = store.filesystem()
    with fs.open_input_stream(f"{base}/{key}") as f:
        return f.read()
