"""Toxicity scores from a linear classifier on character n-grams.

Every distinct n-gram of a text is a feature, scaled by its naive Bayes log-count ratio:
how much likelier it is in toxic than in other labelled texts. A logistic regression on
these scaled features gives each text a probability. N-grams are hashed into a fixed number
of features, so the model that each task receives has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabflow.llm.words import distinct, mix, text_slices
from slabflow.session import ship_package

LENGTHS = (4, 5, 6)
FEATURE_BITS = 20
TRAINING_ROWS = 20_000
KEPT_FEATURES = 8192
MIN_DOCUMENTS = 5
MIN_DEVIATIONS = 4.0
HOLD_OUT_FOLDS = 5
BLOCK_ENTRIES = 1 << 16

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_FOLD[9:14] = 32


def feature_slices(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row, feature) for the distinct features of each row of a slice.

    ``wanted`` marks the features to return; None returns all.
    """
    for first, data, offsets in text_slices(texts):
        rows, codes = len(offsets) - 1, _FOLD[data]
        keys = []
        for length in LENGTHS:
            count = len(codes) - length + 1
            if count <= 0:
                continue
            gram = np.full(count, length, np.uint64)
            for k in range(length):
                gram = (gram << np.uint64(8)) | codes[k:k + count]
            feature = mix(gram) >> np.uint64(64 - FEATURE_BITS)
            at = np.arange(count) if wanted is None else np.flatnonzero(wanted[feature])
            row = np.repeat(np.arange(rows), np.diff(offsets))[at]
            inside = at + length <= offsets[row + 1]
            keys.append((row[inside] << FEATURE_BITS) | feature[at[inside]].astype(np.int64))
        found = distinct(np.concatenate([*keys, np.empty(0, np.int64)]))
        yield first, rows, found >> FEATURE_BITS, found & ((1 << FEATURE_BITS) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per hashed n-gram and a bias; ``score`` is their logistic sum."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        for first, rows, row, feature in feature_slices(texts, self.weights != 0):
            total[first:first + rows] += np.bincount(row, self.weights[feature], rows)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False)
        for first, _, row, feature in feature_slices(batch.column("text")):
            for k in (0, 1):
                counts[k] += np.bincount(feature[label[first + row] == k], minlength=1 << FEATURE_BITS)
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])],
                                     ["feature", "clean", "toxic"])


def _examples(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: list[list[int]] = [[] for _ in range(len(batch))]
        for first, _, row, feature in feature_slices(batch.column("text"), wanted):
            cuts = np.flatnonzero(np.diff(row)) + 1
            for r, own in zip(row[np.concatenate([[0], cuts])] if len(row) else (), np.split(feature, cuts)):
                found[first + r] = own.tolist()
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(found, pa.list_(pa.int32()))],
                                         ["id", "label", "features"])


def _list_sums(starts: np.ndarray, members: np.ndarray, values: np.ndarray, factors: np.ndarray | None = None) -> np.ndarray:
    """For each list, the sum of the values at its members, each times the list's factor.

    The lists follow each other in ``members``. A block of them is taken at a time, so no copy
    of all members is held.
    """
    total = np.zeros(len(starts) - 1)
    first = 0
    while first < len(total):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_ENTRIES, "right")) - 1)
        sizes, each = np.diff(starts[first:last + 1]), values[members[starts[first]:starts[last]]]
        if factors is not None:
            each *= np.repeat(factors[first:last], sizes)
        total[first:last] = np.bincount(np.repeat(np.arange(last - first), sizes), each, last - first)
        first = last
    return total


def fit_logistic(lengths: np.ndarray, columns: np.ndarray, scales: np.ndarray, labels: np.ndarray,
                 penalty: float = 1e-3, steps: int = 15) -> tuple[np.ndarray, float]:
    """Logistic regression on rows that each hold some of the columns.

    ``columns`` lists those of one row after another, ``lengths`` says how many are a row's, and
    a column has the value ``scales`` gives it wherever it is held. Newton steps, each solved
    by conjugate gradients and halved until the loss falls.
    """
    n, width = len(labels), len(scales)
    row_starts = np.concatenate([[0], np.cumsum(lengths)])
    column_starts = np.concatenate([[0], np.cumsum(np.bincount(columns, minlength=width))])
    rows = np.repeat(np.arange(n, dtype=np.int32), lengths)[np.argsort(columns, kind="stable")]

    def times(w: np.ndarray) -> np.ndarray:
        return _list_sums(row_starts, columns, scales * w[:-1]) + w[-1]

    def gathered(error: np.ndarray, w: np.ndarray) -> np.ndarray:
        return np.append(_list_sums(column_starts, rows, error, scales) / n + penalty * w[:-1], error.mean())

    def loss(w: np.ndarray) -> float:
        total = times(w)
        return float(np.mean(np.logaddexp(0, total) - labels * total) + penalty * (w[:-1] @ w[:-1]) / 2)

    weights = np.zeros(width + 1)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(times(weights), -500, 500)))
        spread = chance * (1 - chance) + 1e-9
        slope = gathered(chance - labels, weights)
        move, left = np.zeros(width + 1), -slope
        towards, size = left.copy(), left @ left
        for _ in range(30):
            if size <= 1e-6 * (slope @ slope):
                break
            bent = gathered(spread * times(towards), towards)
            reach = size / (towards @ bent)
            move += reach * towards
            left -= reach * bent
            towards, size = left + (left @ left) / size * towards, left @ left
        now, step = loss(weights), 1.0
        while step > 1e-4 and loss(weights + step * move) > now:
            step /= 2
        weights = weights + step * move
        if step <= 1e-4 or now - loss(weights) < 1e-7:
            break
    return weights[:-1], float(weights[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the classifier on labelled texts.

    At most ``training_rows`` labelled rows are used, those whose hashed ids are smallest.
    Labels other than 0 and 1 are ignored. With one class or none the model is constant:
    every score is near that class, or 0 without any label.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where("id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(training_rows))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), "id"))  # bounded by training_rows
    counts = (sample.select("text", "label").mapInArrow(_class_counts, "feature BIGINT, clean BIGINT, toxic BIGINT")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    weights = np.zeros(1 << FEATURE_BITS)
    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(totals) < 2:
        return ToxicityModel(weights, {0: -10.0, 1: 10.0}.get(next(iter(totals), 0)))
    clean, toxic = (counts.column(c).to_numpy().astype(float) for c in ("clean", "toxic"))
    p, q = (toxic + 1) / (totals[1] + 2), (clean + 1) / (totals[0] + 2)
    both = (toxic + clean + 1) / (totals[0] + totals[1] + 2)
    deviations = np.abs(p - q) / np.sqrt(both * (1 - both) * (1 / totals[0] + 1 / totals[1]))
    telling = (deviations >= MIN_DEVIATIONS) & (toxic + clean >= MIN_DOCUMENTS)
    best = np.flatnonzero(telling)[np.argsort(-deviations[telling], kind="stable")][:KEPT_FEATURES]
    features = counts.column("feature").to_numpy()[best]
    ratios = (np.log(p / q))[best]
    wanted = np.zeros(1 << FEATURE_BITS, bool)
    wanted[features] = True
    examples = sample.mapInArrow(lambda it: _examples(it, wanted), "id BIGINT, label INT, features ARRAY<INT>").toArrow()
    place = np.zeros(1 << FEATURE_BITS, np.uint16)
    place[features] = np.arange(len(features))
    held = examples.column("features")
    columns = np.concatenate([place[chunk.flatten().to_numpy()] for chunk in held.chunks])
    lengths = np.concatenate([chunk.value_lengths().to_numpy() for chunk in held.chunks])
    targets = examples.column("label").to_numpy().astype(float)
    del examples, held
    fitted, bias = fit_logistic(lengths, columns, ratios, targets)
    weights[features] = fitted * ratios
    return ToxicityModel(weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row; null and empty texts get the score of a text without n-grams."""
    ship_package(docs.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], [id_col, "score"])

    rows = docs.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).alias("_text"))
    return rows.mapInArrow(scored, f"`{id_col}` BIGINT, score DOUBLE")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores at or above ``threshold``."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(at)) < threshold))

    return docs.mapInArrow(kept, docs.schema)


def held_out(id_column: Column, folds: int = HOLD_OUT_FOLDS) -> Column:
    """Whether a row is kept from training: crc32 of its id as text is divisible by ``folds``."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds == 0
