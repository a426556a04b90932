"""Near-duplicate embeddings through an inverted multi-index.

Unit vectors are cut in half and each half gets its own codebook; a pair of codewords is a
cell of a grid. A vector asks the cells in the order of their distance, which is the sum of
its distances to the two codewords' regions, and stops at a distance that a sample sets: there
the target recall of vectors at the least similarity is met. The codebooks grow with the
table, so cells keep their size. Cosines are then computed in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabflow.llm.components import connected_components
from slabflow.session import checkpoint, ship_package

COSINE = 0.98
TRAINING_ROWS = 10_000
ROWS_PER_CODEWORD = 20
CELL_ROWS = 200
TILE_ROWS = 2000
RECALL = 0.9999


def nearest(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every codeword."""
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ codes.T + (codes ** 2).sum(1), 0)


def train_codebook(points: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """k-means codewords, started from evenly spread sample rows."""
    codes = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(steps):
        own = np.concatenate([nearest(points[k:k + 4096], codes).argmin(1) for k in range(0, len(points), 4096)])
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        codes[used] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(points)))[:, None]
    return np.unique(codes, axis=0)


def least_distances(points: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's codeword, and its squared distance to every codeword's region (a lower bound)."""
    squares = nearest(points, codes)
    own = squares.argmin(1)
    between = np.sqrt(nearest(codes, codes))[own]
    margin = (squares - squares[np.arange(len(points)), own][:, None]) / (2 * np.maximum(between, 1e-12))
    return own, np.where(between > 0, margin, 0) ** 2


def stopping_distance(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float = RECALL) -> float:
    """The squared distance up to which cells are visited to meet ``recall``.

    Every sample vector gets two partners at exactly ``cosine``, in random directions, and
    is compared with the next sample vectors; the distance reaches the cells of that part of
    the made partners, and of that part of the real ones.
    """
    half, draw = sample.shape[1] // 2, np.random.default_rng(0)

    def distances(points: np.ndarray, partners: np.ndarray) -> np.ndarray:
        sides = ((points[:, :half], partners[:, :half], books[0]), (points[:, half:], partners[:, half:], books[1]))
        return sum(least_distances(own, codes)[1][np.arange(len(own)), nearest(other, codes).argmin(1)] for own, other, codes in sides)

    made, real = [], []
    for at in range(0, len(sample), 1000):
        points = sample[at:at + 1000]
        for _ in range(2):
            aside = draw.normal(size=points.shape)
            aside -= (aside * points).sum(1, keepdims=True) * points
            aside /= np.maximum(np.sqrt((aside ** 2).sum(1, keepdims=True)), 1e-12)
            made.append(distances(points, cosine * points + math.sqrt(1 - cosine ** 2) * aside))
        one, other = np.nonzero(np.triu(points @ points.T >= cosine, 1))
        for k in range(0, len(one), 1000):
            real.append(distances(points[one[k:k + 1000]], points[other[k:k + 1000]]))
    return max(float(np.quantile(np.concatenate(found), recall, method="higher")) for found in (made, real) if found) + 1e-9


def cells_within(left: np.ndarray, right: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, left codeword, right codeword) of the cells whose two distances add up to ``limit`` or less.

    These are the cells that each row's multi-sequence traversal meets before it stops. Only
    codewords that are near enough by themselves are paired.
    """
    row, i = np.nonzero(left <= limit)
    other, j = np.nonzero(right <= limit)
    count = np.bincount(other, minlength=len(right))
    start, size = (np.cumsum(count) - count)[row], count[row]
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - start, size)
    row, i, j = np.repeat(row, size), np.repeat(i, size), j[place]
    near = left[row, i] + right[row, j] <= limit
    return row[near], i[near], j[near]


def _unit(column: pa.Array, width: int) -> np.ndarray:
    rows = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def _visits(batches: Iterator[pa.RecordBatch], books: tuple[np.ndarray, np.ndarray], width: int, limit: float) -> Iterator[pa.RecordBatch]:
    """A row for each vector and visited cell; ``home`` marks the cell that holds the vector."""
    for batch in batches:
        vectors, half = batch.column("embedding"), width // 2
        for at in range(0, len(batch), 500):
            points = _unit(vectors.slice(at, 500), width)
            first, left = least_distances(points[:, :half], books[0])
            second, right = least_distances(points[:, half:], books[1])
            row, i, j = cells_within(left, right, limit)
            taken = pa.array(row + at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").take(taken), pa.array(i * len(books[1]) + j, pa.int64()),
                 pa.array((i == first[row]) & (j == second[row])), batch.column("point").take(taken)], ["label", "cell", "home", "point"])


def _tile_links(tile: pa.Table, width: int, cosine: float) -> pa.Table:
    """Per visitor its links to the vectors at home here, and edges that keep both connected."""
    ids, copies = tile.column("id").to_numpy(), tile.column("copies").to_numpy()
    points = _unit(tile.column("embedding").combine_chunks(), width)
    asks, held = np.flatnonzero(tile.column("asks").to_numpy()), np.flatnonzero(tile.column("held").to_numpy())
    close = (points[asks] @ points[held].T >= cosine) & (ids[asks][:, None] != ids[held])
    links = close @ copies[held]
    reach, root = ids[asks].copy(), ids[held].copy()
    top = np.iinfo(np.int64).max
    while close.any():
        reach = np.minimum(reach, np.where(close, root, top).min(axis=1))
        lower = np.minimum(root, np.where(close, reach[:, None], top).min(axis=0))
        if (lower == root).all():
            break
        root = lower
    node, low = np.concatenate([ids[asks], ids[held]]), np.concatenate([reach, root])
    count = np.concatenate([links, np.zeros(len(held), np.int64)])
    keep = (count > 0) | (node != low)
    return pa.table({"a": node[keep], "b": low[keep], "links": count[keep].astype(np.int64)})


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     cosine: float = COSINE, training_rows: int = TRAINING_ROWS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(id, n_links, component_id, kept) of every vector.

    Only vectors of one label are compared. A vector links with nothing when it or its label
    is null, when it is zero, or when it holds a null or non-finite component; vectors of
    different lengths do not link. Equal vectors are one point with a count. The index is
    fitted on ``training_rows`` vectors, or 20 for each codeword if those are more; their
    number grows with the square root of the table. Every vector is indexed and asks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding"))
    top = F.lit(float("inf"))
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < top))
             & F.exists("embedding", lambda x: x != 0))
    usable = rows.where(F.coalesce(sound, F.lit(False)))
    points = checkpoint(usable.groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                        .withColumn("point", F.monotonically_increasing_id()))
    result = None
    for width, count in sorted((r[0], r[1]) for r in points.groupBy(F.size("embedding")).count().collect()):
        own = points.where(F.size("embedding") == width)
        linked = _links_of_width(own, width, count, cosine, training_rows, cell_rows)
        result = linked if result is None else result.unionByName(linked)
    if result is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    edges = checkpoint(result)
    components = connected_components(edges.select("a", "b"))
    counts = edges.where("links > 0").groupBy(F.col("a").alias("head")).agg(F.sum("links").alias("links"))
    heads = (points.withColumnRenamed("id", "head").join(counts, "head", "left")
             .join(components.withColumnRenamed("id", "head"), "head", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "head").alias("component_id")))
    found = usable.join(heads, ["label", "embedding"]).select("id", "n_links", "component_id")
    rest = rows.where(~F.coalesce(sound, F.lit(False))).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return found.unionByName(rest).select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def _links_of_width(points: DataFrame, width: int, count: int, cosine: float, training_rows: int, cell_rows: int) -> DataFrame:
    """Edges (a, b) and link counts of a among vectors of one length."""
    size, half = max(1, int(math.sqrt(count / cell_rows))), width // 2
    rows = max(training_rows, ROWS_PER_CODEWORD * size)
    sample = points.orderBy(F.xxhash64("id"), "id").limit(rows).select("embedding").toArrow()
    units = _unit(sample.column(0).combine_chunks(), width)
    books = (train_codebook(units[:, :half], size), train_codebook(units[:, half:], size))
    limit = stopping_distance(units, books, cosine)
    label = points.schema["label"].dataType.simpleString()
    visits = checkpoint(points.select("label", "point", "embedding").mapInArrow(
        lambda it: _visits(it, books, width, limit), f"label {label}, cell BIGINT, home BOOLEAN, point BIGINT"))
    # Vectors at home in a large cell are cut into blocks, and so are its visitors. Cells without two vectors are left out.
    total = F.count(F.lit(1))
    cuts = (visits.groupBy("label", "cell").agg(F.ceil(total / TILE_ROWS).cast("int").alias("cuts"), F.max("home").alias("any"), total.alias("rows"))
            .where("any AND rows > 1").drop("any", "rows"))
    block = F.pmod(F.xxhash64("point"), F.col("cuts")).cast("int")
    other = F.sequence(F.lit(0), F.col("cuts") - 1)
    placed = visits.join(cuts, ["label", "cell"]).withColumn("block", block)
    asking = placed.select("*", F.explode(other).alias("j")).withColumn("i", F.col("block")).withColumn("asks", F.lit(True)).withColumn("held", F.lit(False))
    holding = placed.where("home").select("*", F.explode(other).alias("i")).withColumn("j", F.col("block")).withColumn("asks", F.lit(False)).withColumn("held", F.lit(True))
    tiles = asking.unionByName(holding).drop("cuts", "block", "home").join(points.select("point", "id", "copies", "embedding"), "point")
    return tiles.groupBy("label", "cell", "i", "j").applyInArrow(lambda tile: _tile_links(tile, width, cosine), "a BIGINT, b BIGINT, links BIGINT")
