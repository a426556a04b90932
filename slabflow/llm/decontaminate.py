"""Finding benchmark items inside documents.

Every document is read through windows as long as each item. A window's SimHash, 64 bits
from its 5-word shingles, is looked up in an index of the items' SimHashes cut into eight
blocks: two fingerprints within the radius must have a block within an eighth of it, so no
fingerprint within the radius is missed. Candidates are verified by the exact similarity of
their shingles, weighted by how often each occurs. Windows without any shingle of the
benchmark have similarity zero and are not fingerprinted.

Texts with a weighted similarity of 0.8 differ in about 10 of 64 bits, with a standard
deviation of 3; the radius of 20 lies more than three deviations above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabflow.llm.words import distinct, mix, shingle_hashes, text_slices, word_hashes
from slabflow.session import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 20
GROUP_ITEMS = 2000
PIECE_SHINGLES = 1 << 14
_FIELDS = "item_id BIGINT, similarity DOUBLE, first_word BIGINT, n_words BIGINT"


def _signs(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of 64 bits of every shingle."""
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """SimHashes, as eight bytes each, of summed signs."""
    return np.packbits(sums > 0, axis=1)


def weighted_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Sum of the lesser over sum of the greater count of every shingle."""
    values, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    a = np.bincount(codes[:len(left)], minlength=len(values))
    b = np.bincount(codes[len(left):], minlength=len(values))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


class _SizeIndex:
    """The items of one length in words, with their Hamming blocks."""

    def __init__(self, n_words: int, items: list[tuple[int, np.ndarray]], radius: int):
        self.n_words, self.size, self.radius = n_words, min(SHINGLE_WORDS, n_words), radius
        self.ids = [i for i, _ in items]
        self.shingles = [shingle_hashes(w, SHINGLE_WORDS) for _, w in items]
        self.prints = fingerprints(np.stack([_signs(s).sum(axis=0) for s in self.shingles]))
        apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
        self.near = [apart[:, self.prints[:, block]] <= radius // 8 for block in range(8)]

    def candidates(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """(window, item) pairs within the radius."""
        found = np.zeros((len(prints), len(self.ids)), bool)
        for block in range(8):
            found |= self.near[block][prints[:, block]]
        window, item = np.nonzero(found)
        close = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1) <= self.radius
        return zip(window[close].tolist(), item[close].tolist())


class BenchmarkIndex:
    """Benchmark items ready to be found in texts; items without words are left out."""

    def __init__(self, items: list[tuple[int, str]], similarity: float = SIMILARITY, radius: int = RADIUS,
                 piece: int = PIECE_SHINGLES):
        self.similarity, self.piece = similarity, piece
        by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
        texts = pa.array([t for _, t in items], pa.string())
        for first, data, offsets in text_slices(texts):
            words, _, bounds = word_hashes(data, offsets)
            for row in range(len(offsets) - 1):
                own = words[bounds[row]:bounds[row + 1]]
                if len(own):
                    by_size.setdefault(len(own), []).append((items[first + row][0], own))
        self.sizes = [_SizeIndex(n, own, radius) for n, own in sorted(by_size.items())]
        self.known = {k: distinct(np.concatenate([s for x in self.sizes if x.size == k for s in x.shingles]))
                      for k in {x.size for x in self.sizes}}

    def _regions(self, hits: np.ndarray, reach: int, length: int) -> Iterator[tuple[int, int]]:
        """Ranges of shingles around hits that windows with a hit can cover.

        Long ranges are cut into pieces that share ``reach`` shingles, so that each window lies
        within one, and a text full of hits takes no more memory than any other.
        """
        cuts = np.flatnonzero(np.diff(hits) > 2 * reach)
        for a, b in zip(hits[np.concatenate([[0], cuts + 1])], hits[np.append(cuts, len(hits) - 1)]):
            low, high = max(0, int(a) - reach), min(int(b) + reach + 1, length)
            while low + self.piece + reach < high:
                yield low, low + self.piece + reach
                low += self.piece
            yield low, high

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """(row, item, similarity, first word, words): the best window of each found item."""
        for first, data, offsets in text_slices(texts):
            words, _, bounds = word_hashes(data, offsets)
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for size, known in self.known.items():
                if len(words) < size:
                    continue
                every = shingle_hashes(words, size)
                hit = np.flatnonzero(known[np.minimum(np.searchsorted(known, every), len(known) - 1)] == every)
                row = np.searchsorted(bounds, hit, "right") - 1
                inside = hit + size <= bounds[row + 1]
                hit, row = hit[inside], row[inside]
                starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])[:len(row)])
                for a, b in zip(starts, np.append(starts[1:], len(row))):
                    own = every[bounds[row[a]]:bounds[row[a] + 1] - size + 1]
                    self._search(int(first + row[a]), own, hit[a:b] - bounds[row[a]], size, best)
            for (at, item), (similarity, start, n) in sorted(best.items()):
                yield at, item, similarity, start, n

    def _search(self, row: int, shingles: np.ndarray, hits: np.ndarray, size: int,
                best: dict[tuple[int, int], tuple[float, int, int]]) -> None:
        sizes = [x for x in self.sizes if x.size == size]
        for low, high in self._regions(hits, sizes[-1].n_words, len(shingles)):
            region = shingles[low:high]
            sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(region), axis=0)])
            for index in sizes:
                # A text shorter than the item is one window, at most the item's length.
                width = min(index.n_words - size + 1, len(region))
                prints = fingerprints(sums[width:] - sums[:-width])
                for window, item in index.candidates(prints):
                    similarity = weighted_similarity(region[window:window + width], index.shingles[item])
                    key = (row, index.ids[item])
                    if similarity >= self.similarity and similarity > best.get(key, (0,))[0]:
                        best[key] = (similarity, low + window, width + size - 1)


def benchmark_indexes(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      group_items: int = GROUP_ITEMS) -> Iterator[BenchmarkIndex]:
    """Indexes of at most ``group_items`` items each, so that none outgrows a task."""
    group: list[tuple[int, str]] = []
    rows = items.select(id_col, text_col).where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    for row in rows.toLocalIterator():
        group.append((row[0], row[1]))
        if len(group) == group_items:
            yield BenchmarkIndex(group)
            group = []
    if group:
        yield BenchmarkIndex(group)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, item_id, similarity, first_word, n_words) of every benchmark item found in a document.

    A repeated document or item is reported as often as it occurs. Null and empty texts hold
    no item. Case of A-Z and kinds of white space make no difference.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    found = spark.createDataFrame([], f"id BIGINT, {_FIELDS}")
    for index in benchmark_indexes(items):
        sent = spark.sparkContext.broadcast(index)  # bounded by the items of a group

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = list(sent.value.find(batch.column(1)))
                at = pa.array([x[0] for x in leaks], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), *(pa.array([x[k] for x in leaks], kind) for k, kind in
                                                 ((1, pa.int64()), (2, pa.float64()), (3, pa.int64()), (4, pa.int64())))],
                    ["id", "item_id", "similarity", "first_word", "n_words"])

        found = found.unionByName(rows.mapInArrow(search, f"id BIGINT, {_FIELDS}"))
    return found.withColumnRenamed("id", id_col)


def drop_leaking(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_col)
    for index in benchmark_indexes(items):
        sent = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the items of a group

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[x[0] for x in sent.value.find(batch.column(at))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
