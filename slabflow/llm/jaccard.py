"""Similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their distinct 5-word shingles reaches a
threshold. The join is exact and never compares all documents of a group with each other:

1. Documents with equal sets collapse into the one with the smallest id.
2. A set can only reach the threshold with another if both hold one of each other's first
   few shingles in one common order. Shingles found often go last in that order, so a
   passage that many documents share does not bring them together.
3. Every document that shares such a shingle is compared with a few hubs of its group.
   Copies of one text join one component here, in a number of comparisons that grows with
   the group, not with its square.
4. Documents that share a shingle but are still apart meet in tiles by shingle and size
   band. Hashed bitmaps of their sets bound the overlap from above; only pairs that pass
   go on to the exact intersection of the sorted sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabflow.llm.components import connected_components
from slabflow.llm.words import sets_by_row
from slabflow.session import checkpoint, materialize, ship_package

SHINGLE_WORDS = 5
PERCENT = 80
# A group's hubs are its smallest ids after an exclusive or with each of these.
HUB_MASKS = (0, 0x5555555555555555, 0x3C6EF372FE94F82B)
TILE_ROWS = 1500
FREQUENT_SHINGLES = 1 << 19
FILTER_BITS = 26


def linked(overlap, left, right, percent: int):
    """Whether overlap / union reaches ``percent``, in whole numbers."""
    return 100 * overlap >= percent * (left + right - overlap)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, pa.int64())


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), _long(flat))


def _frequent(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of one batch hold, with how many do."""
    for batch in batches:
        sets = list(sets_by_row(batch.column(0), words))
        every = np.sort(np.concatenate([*sets, np.empty(0, np.uint64)]))
        starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[:len(every)])
        values, counts = every[starts], np.diff(np.append(starts, len(every)))
        often = counts > 1
        yield pa.RecordBatch.from_arrays([_long(values[often]), pa.array(counts[often], pa.int64())], ["shingle", "n"])


def frequent_shingles(texts: DataFrame, words: int = SHINGLE_WORDS, most: int = FREQUENT_SHINGLES) -> np.ndarray:
    """Up to ``most`` shingles held by many documents, sorted.

    They only set the order in which shingles are tried. Any order gives the same links, so
    the bound on this table, which each task receives, affects speed and nothing else.
    """
    found = (texts.mapInArrow(lambda it: _frequent(it, words), "shingle BIGINT, n BIGINT")
             .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(most).select("shingle").toArrow())
    return np.sort(found.column("shingle").to_numpy().view(np.uint64))


def _profiles(batches: Iterator[pa.RecordBatch], words: int, percent: int,
              frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document: set size, two digests of the set, and the shingles tried for partners."""
    for batch in batches:
        sizes, one, two, tried = [], [], [], []
        for own in sets_by_row(batch.column(1), words):
            n = len(own)
            take = n - -(-percent * n // 100) + 1 if n else 0
            sizes.append(n)
            one.append(np.bitwise_xor.reduce(own) if n else np.uint64(0))
            two.append(np.add.reduce(own * (own | np.uint64(1))) if n else np.uint64(0))
            if len(frequent) and n:
                rare = frequent[np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)] != own
                own = np.concatenate([own[rare], own[~rare]])
            tried.append(own[:take])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), _long(np.array(one, np.uint64)),
             _long(np.array(two, np.uint64)), _lists(tried)], ["id", "n", "digest1", "digest2", "tried"])


def _bitmap(own: np.ndarray) -> np.ndarray:
    """The set hashed into a power of two of bits, at least eight times its size.

    Elements of one side alone then seldom hide behind a shared bit, and the bound is close.
    """
    bits = 1 << max(6, math.ceil(math.log2(8 * len(own) + 1)))
    at = (own >> np.uint64(20)) & np.uint64(bits - 1)
    flags = np.zeros(bits, np.uint8)
    flags[at.astype(np.int64)] = 1
    return np.packbits(flags, bitorder="little")


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks the hashes of ``ids``; other ids may share a mark."""
    place = F.shiftrightunsigned(F.xxhash64("id"), 64 - FILTER_BITS)
    words = (ids.select(F.shiftright(place, 6).alias("word"), F.expr("1L").alias("one"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow())
    marks = np.zeros(1 << FILTER_BITS - 6, np.int64)
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return marks


def _sets(batches: Iterator[pa.RecordBatch], words: int, wanted: np.ndarray, whole: bool) -> Iterator[pa.RecordBatch]:
    """The sorted set of each wanted document, or only its bitmap."""
    for batch in batches:
        place = batch.column(2).to_numpy()
        batch = batch.filter(pa.array((wanted[place >> 6] >> (place & 63) & 1).astype(bool)))
        own = list(sets_by_row(batch.column(1), words))
        body = [(s if whole else _bitmap(s)).tobytes() for s in own]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in own], pa.int64()), pa.array(body, pa.binary())], ["id", "n", "body"])


def document_sets(rows: DataFrame, ids: DataFrame, words: int, whole: bool) -> DataFrame:
    """(id, n, body) of the documents with one of ``ids``, and perhaps of a few others."""
    wanted = id_filter(ids)
    placed = rows.select("id", "text", F.shiftrightunsigned(F.xxhash64("id"), 64 - FILTER_BITS).alias("place"))
    return materialize(placed.mapInArrow(lambda it: _sets(it, words, wanted, whole), "id BIGINT, n BIGINT, body BINARY"))


def overlap_bound(left: np.ndarray, right: np.ndarray, n_left: int, n_right: np.ndarray) -> np.ndarray:
    """Upper bound of the overlap of one set with each of many, from their bitmaps.

    Every bit set on one side alone stands for at least one element missing on the other.
    """
    alone = np.bitwise_count(left & ~right).sum(axis=-1, dtype=np.int64)
    missing = np.bitwise_count(right & ~left).sum(axis=-1, dtype=np.int64)
    return np.minimum(n_left - alone, n_right - missing)


def fold(bitmap: np.ndarray, size: int) -> np.ndarray:
    """A bitmap narrowed to ``size`` bytes; bits that fall together are joined."""
    return np.bitwise_or.reduce(bitmap.reshape(-1, size), axis=0)


def _tile_pairs(tile: pa.Table, percent: int) -> pa.Table:
    """Pairs of one tile in different components whose bitmaps allow the threshold."""
    ids = tile.column("id").to_numpy()
    parts = tile.column("part").to_numpy()
    sizes = tile.column("n").to_numpy()
    raw = [np.frombuffer(b, np.uint8) for b in tile.column("bitmap").to_pylist()]
    width = min((len(b) for b in raw), default=8)
    maps = np.stack([fold(b, width) for b in raw]).view(np.uint64)
    left, right = [], []
    for i in range(len(ids) - 1):
        rest = i + 1 + np.flatnonzero(parts[i + 1:] != parts[i])
        most = np.minimum(overlap_bound(maps[i], maps[rest], sizes[i], sizes[rest]), np.minimum(sizes[i], sizes[rest]))
        rest = rest[linked(most, sizes[i], sizes[rest], percent)]
        left.append(np.full(len(rest), ids[i]))
        right.append(ids[rest])
    a = np.concatenate(left) if left else np.empty(0, np.int64)
    b = np.concatenate(right) if right else np.empty(0, np.int64)
    return pa.table({"a": pa.array(np.minimum(a, b), pa.int64()), "b": pa.array(np.maximum(a, b), pa.int64())})


def _passing(batches: Iterator[pa.RecordBatch], percent: int, whole: bool) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) whose sets reach the threshold, or whose bitmaps allow it."""
    for batch in batches:
        keep = []
        for m, n, x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4), batch.column(5)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            if whole:
                overlap = int((y[np.minimum(np.searchsorted(y, x), n - 1)] == x).sum())
            else:
                width = min(len(x), len(y))
                overlap = min(m, n, int(overlap_bound(fold(x, width), fold(y, width), m, n)))
            keep.append(bool(linked(overlap, m, n, percent)))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _filtered(pairs: DataFrame, sets: DataFrame, percent: int, whole: bool) -> DataFrame:
    left = sets.select(F.col("id").alias("a"), F.col("n").alias("m"), F.col("body").alias("x"))
    right = sets.select(F.col("id").alias("b"), "n", F.col("body").alias("y"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "m", "n", "x", "y")
            .mapInArrow(lambda it: _passing(it, percent, whole), "a BIGINT, b BIGINT"))


def like_sized(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that could reach the threshold if the larger set held all of the smaller."""
    sizes = sets.select("id", "n").distinct()
    return (pairs.join(sizes.select(F.col("id").alias("a"), F.col("n").alias("m")), "a")
            .join(sizes.withColumnRenamed("id", "b"), "b")
            .where(linked(F.least("m", "n"), F.col("m"), F.col("n"), percent)).select("a", "b"))


def exact_links(rows: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""
    pairs = checkpoint(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    return checkpoint(_filtered(pairs, document_sets(rows, ids, words, True), percent, True))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component_id) of every document, under the id column's own name.

    component_id is the smallest id reachable by links, the document itself included. Texts
    that are null, empty or only white space have no shingles and no links. Rows without an
    id are left out; a repeated row is returned as often as it occurs. Other columns of
    ``docs`` are ignored, whatever their names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    frequent = frequent_shingles(rows.select("text"), words)
    profiles = materialize(rows.mapInArrow(lambda it: _profiles(it, words, percent, frequent),
                                          "id BIGINT, n BIGINT, digest1 BIGINT, digest2 BIGINT, tried ARRAY<BIGINT>"))
    digest = ["n", "digest1", "digest2"]
    first = profiles.where("n > 0").groupBy(*digest).agg(F.min("id").alias("head"))
    members = materialize(profiles.drop("tried").join(first, digest, "left")
                         .select("id", "n", F.coalesce("head", "id").alias("head")))

    tried = (profiles.where("n > 0").groupBy(*digest).agg(F.min(F.struct("id", "tried")).alias("first"))
             .select("first.id", "n", F.explode("first.tried").alias("shingle")))
    # Most shingles are found once, so they are counted before anything else moves with them.
    common = tried.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where("held > 1").select("shingle")
    held = materialize(tried.join(common, "shingle"))
    hub_names = [f"hub{k}" for k in range(len(HUB_MASKS))]
    hubs = [F.min(F.col("id").bitwiseXOR(F.lit(m))).bitwiseXOR(F.lit(m)).alias(h) for h, m in zip(hub_names, HUB_MASKS)]
    # Neighbouring shingles of one passage are held by the same documents: one of them is enough.
    who = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"who{k}") for k in (1, 2)]
    shared = (held.groupBy("shingle").agg(F.count(F.lit(1)).alias("held"), *hubs, *who)
              .groupBy("held", "who1", "who2", *hub_names).agg(F.min("shingle").alias("shingle")).drop("held", "who1", "who2"))
    groups = materialize(held.join(shared, "shingle"))

    bitmaps = document_sets(rows, groups.select("id"), words, False)
    stars = (groups.select("id", F.explode(F.array(*hub_names)).alias("hub")).where("id <> hub")
             .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    star_links = exact_links(rows, _filtered(like_sized(stars, bitmaps, percent), bitmaps, percent, False), words, percent)
    joined = connected_components(star_links)

    # Each pair with a hub has been compared, so only the other members meet.
    others = groups.where(~F.array_contains(F.array(*hub_names), F.col("id")))
    placed = others.select("shingle", "id", "n").join(joined, "id", "left").select(
        "shingle", "id", "n", F.coalesce("component", "id").alias("part"))
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent)).cast("int")
    tiles = placed.select("shingle", "id", "n", "part", F.posexplode(F.array(band, band + 1)).alias("above", "band"))
    # Documents that all come from the band below have met there.
    apart = (tiles.groupBy("shingle", "band").agg(F.min("part").alias("p"), F.max("part").alias("q"), F.count(F.lit(1)).alias("rows"), F.min("above").alias("above"))
             .where("p < q AND above = 0").select("shingle", "band", F.ceil(F.col("rows") / TILE_ROWS).cast("int").alias("cuts")))
    # A tile of many rows is cut into blocks, and each pair of blocks becomes its own tile.
    block = F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other")
    cut = (tiles.join(apart, ["shingle", "band"]).select("*", block.alias("block"), other)
           .select("shingle", "band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "n", "part")
           .join(bitmaps.select("id", F.col("body").alias("bitmap")), "id"))
    crossing = (cut.groupBy("shingle", "band", "i", "j")
                .applyInArrow(lambda tile: _tile_pairs(tile, percent), "a BIGINT, b BIGINT").distinct())
    more_links = exact_links(rows, crossing, words, percent)
    components = connected_components(star_links.unionByName(more_links))
    return (members.join(components.withColumnRenamed("id", "head"), "head", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "head").alias("component_id")))


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of every group of linked ones."""
    groups = jaccard_components(docs, id_col, text_col, words, percent)
    rest = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("later"))
    return docs.join(rest, docs[id_col] == rest["later"], "left_anti")
