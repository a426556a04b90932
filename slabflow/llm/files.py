"""Files that Spark tasks write to and read from the shared folder."""

from __future__ import annotations

import math
import os
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabflow.session import local_path

BINS = 4096


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The filesystem and path of a folder given as a local path or a URI."""
    local = local_path(uri)
    return (pafs.LocalFileSystem(), local) if local is not None else pafs.FileSystem.from_uri(uri)


def write_whole(folder: str, name: str, body: bytes) -> None:
    """Write a file under a temporary name, then move it: readers never see a part of it.

    A repeated task writes the same bytes under the same name.
    """
    fs, base = open_folder(folder)
    fs.create_dir(base, recursive=True)
    temporary = os.path.join(base, f".{name}.{uuid.uuid4().hex}.tmp")
    with fs.open_output_stream(temporary) as out:
        out.write(body)
    fs.move(temporary, os.path.join(base, name))


def read_whole(folder: str, name: str) -> bytes:
    fs, base = open_folder(folder)
    with fs.open_input_file(os.path.join(base, name)) as file:
        return file.read()


def shard_starts(sizes: DataFrame, target: int) -> list[int]:
    """The smallest id of each shard, for rows (id, size) cut by id into shards of about ``target``.

    The cuts depend on the rows alone, never on how they are partitioned. Sizes are summed in
    equal ranges of ids; a range that alone exceeds the target is cut again the same way.
    """
    low, high = sizes.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return []
    width = math.ceil((high - low + 1) / BINS)
    bins = (sizes.groupBy(F.expr(f"(id - {low}L) div {width}L").alias("bin"))
            .agg(F.sum("size").alias("size"), F.min("id").alias("first")).orderBy("bin").collect())
    starts, held = [], target + 1
    for each in bins:
        if each["size"] > 2 * target and width > 1:
            inside = sizes.where(F.expr(f"(id - {low}L) div {width}L = {each['bin']}L"))
            starts += shard_starts(inside, target)
            held = target + 1
            continue
        if held + each["size"] > target:
            starts.append(each["first"])
            held = 0
        held += each["size"]
    return starts


def shard_of(ids: pa.Array, starts: list[int]) -> pa.Array:
    """The shard of each id; a null id belongs to the first."""
    if not starts:
        return pa.array(np.zeros(len(ids), np.int32))
    known = ids.fill_null(starts[0]).to_numpy(zero_copy_only=False)
    return pa.array((np.searchsorted(starts, known, "right") - 1).clip(0).astype(np.int32))


def gather_shards(rows: DataFrame, shards: int, *order: str) -> DataFrame:
    """One partition for each value of the column ``shard``, sorted by ``order``."""
    return rows.repartitionById(max(shards, 1), F.col("shard")).sortWithinPartitions(*order)
