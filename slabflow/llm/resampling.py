"""Importance resampling: draw the documents of a corpus that look like a target text.

A feature is a run of words, hashed into one of a fixed number of buckets. Buckets that are more
frequent in the target than in the corpus gain weight, others lose it. A document's weight is
the sum over its features. Gumbel noise is added to it, so the highest scores are a random
draw without replacement in which a document's chance follows its weight.

The hash is a CRC-32 over the feature's bytes. The distinct features of a slice of text are laid
out as matrices, one for each length, and all checksums of a matrix advance together, one
column of bytes at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabflow.llm.words import mix, powers, text_slices
from slabflow.operators.sequence import with_position
from slabflow.session import materialize, ship_package

BUCKETS = 10_000
MAX_WORDS = 1
MIN_WORDS = 20
PERCENT = 10
SEED = "2024"
MATRIX_BYTES = 64

_BASE, _BASE_INVERSE = (np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in (1, -1))
_SPACE = 32
# Words are ASCII letters and digits and everything outside ASCII; the letters A-Z are lower-cased.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else _SPACE for b in range(256)], np.uint8)
# What each byte adds to the checksum's register, which starts and ends inverted.
_STEP = np.array([zlib.crc32(bytes([255 - k])) ^ 0xFF000000 for k in range(256)], np.uint32)


def crc32_of(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of every range of ``data``.

    Ranges of equal length form a matrix with a row for each. Long ranges, of which a text
    holds few, are taken one by one.
    """
    sums = np.empty(len(starts), np.uint32)
    order = np.argsort(sizes, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = int(sizes[own[0]]) if len(own) else 0
        if size > MATRIX_BYTES:
            sums[own] = [zlib.crc32(data[a:a + size]) for a in starts[own].tolist()]
            continue
        matrix = data[starts[own, None] + np.arange(size)]
        register = np.full(len(own), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            register = _STEP[(register ^ column) & np.uint32(0xFF)] ^ (register >> np.uint32(8))
        sums[own] = ~register
    return sums


def feature_buckets(texts: pa.Array, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, rows, words of each row, row and bucket of each feature) for slices of ``texts``.

    Features are all runs of 1 to ``max_words`` words of a text, joined by one space. A null
    text has none.
    """
    for first, data, offsets in text_slices(texts):
        codes = _FOLD[data]
        # Of the bytes between words, only the first stays, so a run of words is one range.
        keep = codes != _SPACE
        keep[1:] |= keep[:-1].copy()
        stream = codes[keep]
        edges = np.concatenate([[0], np.cumsum(keep)])[offsets]
        inside = stream != _SPACE
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        rows_at = edges[:-1][edges[:-1] < len(stream)]
        begins[rows_at] = inside[rows_at]
        starts = np.flatnonzero(begins)
        bounds = np.searchsorted(starts, edges)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        ends = starts + (np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else 0)

        prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(stream.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(stream)), dtype=np.uint64)])
        found = []
        for words in range(1, max_words + 1):
            at = np.flatnonzero(row[words - 1:] == row[:len(row) - words + 1]) if words > 1 else np.arange(len(row))
            found.append((starts[at], ends[at + words - 1], row[at]))
        begin, end, owner = (np.concatenate(parts) for parts in zip(*found))
        keys = (prefix[end] - prefix[begin]) * powers(_BASE_INVERSE, len(stream) + 1)[begin]
        _, one, back = np.unique(keys, return_index=True, return_inverse=True)
        distinct = crc32_of(stream, begin[one], (end - begin)[one]).astype(np.int64) % buckets
        yield first, len(offsets) - 1, np.diff(bounds), owner, distinct[back]


def bucket_counts(texts: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of a one-column table fall into each bucket. Tasks send one row a bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, bucket in feature_buckets(batch.column(0), max_words, buckets):
                held += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], ["bucket", "n"])

    ship_package(texts.sparkSession)
    found = texts.mapInArrow(counted, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down."""
    width, held, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (held + width) / ((s + 1) * (wanted + width))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
             min_words: int = MIN_WORDS, max_words: int = MAX_WORDS, buckets: int = BUCKETS, seed: str = SEED) -> DataFrame:
    """(id, n_features, weight, score, rank) of every document; ``target`` holds texts in ``text_col``.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down: those
    of the highest scores, of equal ones those of the smaller id. They have a ``rank`` from 1 on,
    the others none. The noise depends on seed and id alone. Null and empty texts have no
    features and weight 0. Rows without an id take part as one with an empty id would. Other
    columns are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(rows.select("text"), max_words, buckets), bucket_counts(target.select(text_col), max_words, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = (np.zeros(len(batch), np.int64) for _ in range(3))
            for first, count, n_words, row, bucket in feature_buckets(batch.column(1), max_words, buckets):
                own = slice(first, first + count)
                words[own], features[own] = n_words, np.bincount(row, minlength=count)
                np.add.at(weights[own], row, gains[bucket])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, weights))], ["id", "words", "n_features", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = materialize(rows.mapInArrow(weighed, f"id {rows.schema['id'].dataType.simpleString()}, words BIGINT, n_features BIGINT, weight BIGINT")
                         .withColumn("score", F.col("weight") + noise), "scores")
    long_enough = scored.where(F.col("words") >= min_words)
    drawn = percent * long_enough.count() // 100
    ranked = with_position(long_enough.withColumn("falling", -F.col("score")), ["falling", "id", "n_features"], "place").select(
        "id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
    rest = scored.where(F.col("words") < min_words).select("id", "n_features", "weight", "score", F.lit(None).cast("bigint").alias("rank"))
    return ranked.unionByName(rest).withColumnRenamed("id", id_col)
