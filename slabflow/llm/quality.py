"""Text quality from a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over byte 4-grams, one for each
language, counted over all trusted texts. The corpus is read once to list the n-grams of
each block of documents; joins with the model's counts give each n-gram its probability, and
each block then receives those of its own n-grams. So no task holds the whole model, and what
moves are distinct n-grams and each text once, compressed. A document is kept when its
perplexity is within a quantile of that of the trusted texts in its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabflow.llm.files import shard_of, shard_starts
from slabflow.llm.words import text_slices
from slabflow.operators.marks import likely_matches
from slabflow.session import checkpoint, materialize, ship_package

ORDER = 4
QUANTILE = 0.995
BLOCK_BYTES = 32 << 20
HELD_GRAMS = 1 << 22  # n-grams that a task sums up before it sends them on
SENT_ROWS = 1 << 17
BROADCAST_LANGUAGES = 100_000


def gram_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, n-gram) of every run of ORDER bytes inside a row; white space counts as a space."""
    folded = data.astype(np.int64)
    folded[(data >= 9) & (data <= 13)] = 32
    count = len(data) - ORDER + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gram = np.zeros(count, np.int64)
    for k in range(ORDER):
        gram = gram << 8 | folded[k:count + k]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    inside = np.arange(count) + ORDER <= offsets[row + 1]
    return row[inside], gram[inside]


def _groups(blocks: pa.Array, langs: pa.Array, names: dict[tuple[int, str], int]) -> np.ndarray:
    """A number for each row's block and language; new ones are added to ``names``."""
    found = langs.dictionary_encode()
    pairs = blocks.to_numpy(zero_copy_only=False).astype(np.int64) * len(found.dictionary) + found.indices.to_numpy(zero_copy_only=False)
    values, place = np.unique(pairs, return_inverse=True)
    known = found.dictionary.to_pylist()
    return np.array([names.setdefault((v // len(known), known[v % len(known)]), len(names)) for v in values.tolist()], np.int64)[place]


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several tables (key, count) as one, sorted by key."""
    keys, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _counted(batches: Iterator[pa.RecordBatch], starts: list[int]) -> Iterator[pa.RecordBatch]:
    """(block, lang, n-gram, count) for rows (id, lang, text).

    Counts are summed over a task before they leave it. When it holds many, they are sent on.
    """
    names: dict[tuple[int, str], int] = {}
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    held = merged = 0

    def rows(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        blocks, langs = pa.array([b for b, _ in names], pa.int32()), pa.array([lang for _, lang in names], pa.string())
        for at in range(0, len(keys), SENT_ROWS):
            some = keys[at:at + SENT_ROWS]
            group = pa.array(some >> 8 * ORDER)
            yield pa.RecordBatch.from_arrays([blocks.take(group), langs.take(group), pa.array(some & ((1 << 8 * ORDER) - 1)),
                                              pa.array(counts[at:at + SENT_ROWS])], ["block", "lang", "gram", "n"])

    for batch in batches:
        if not len(batch):
            continue
        groups = _groups(shard_of(batch.column(0), starts), batch.column(1), names)
        for first, data, offsets in text_slices(batch.column(2)):
            row, gram = gram_codes(data, offsets)
            keys = np.sort(groups[first + row] << 8 * ORDER | gram)
            found = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
            parts.append((keys[found], np.diff(np.append(found, len(keys)))))
            held += len(found)
            if held > 2 * merged + HELD_GRAMS // 4:
                parts = [_summed(parts)]
                held = merged = len(parts[0][0])
                if merged > HELD_GRAMS:
                    yield from rows(*parts[0])
                    parts, held, merged = [], 0, 0
    if parts:
        yield from rows(*_summed(parts))


def _counts(texts: DataFrame, starts: list[int]) -> DataFrame:
    """How often each n-gram occurs in each block and language, for rows (id, lang, text)."""
    return (texts.select("id", "lang", "text").mapInArrow(lambda it: _counted(it, starts), "block INT, lang STRING, gram BIGINT, n BIGINT")
            .groupBy("block", "lang", "gram").agg(F.sum("n").alias("n")))


class KneserNey:
    """Count tables of the model: for each order the n-grams and their contexts."""

    def __init__(self, trusted: DataFrame):
        """``trusted`` has the columns id, lang and text, without nulls."""
        grams = checkpoint(_counts(trusted, []).select("lang", "gram", "n"))
        self.orders: list[tuple[DataFrame, DataFrame]] = []
        for order in range(ORDER, 0, -1):
            if order < ORDER:  # lower orders count in how many longer n-grams a run occurs
                grams = grams.groupBy("lang", F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1)).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
            counted = {k: F.count_if(F.col("n") == k).cast("double").alias(f"n{k}") for k in (1, 2, 3, 4)}
            rare = grams.groupBy("lang").agg(*counted.values())
            share = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
            enough = (F.col("n1") > 0) & (F.col("n2") > 0) & (F.col("n3") > 0)
            cuts = [F.when(enough, F.greatest(F.lit(0.0), k - (k + 1) * share * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}"))))
                    .otherwise(F.lit(k / 2)).alias(f"d{k}") for k in (1, 2, 3)]
            discounted = grams.join(rare.select("lang", *cuts), "lang")
            cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
            kept = checkpoint(discounted.select("lang", "gram", "n", cut.alias("cut")))
            contexts = kept.groupBy("lang", F.shiftright("gram", 8).alias("context")).agg(
                F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("spared"))
            self.orders.insert(0, (kept.select("lang", "gram", (F.col("n") - F.col("cut")).alias("count")), contexts))

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """(lang, gram, logp): the last byte's log-probability after the bytes before it."""
        found = grams.select("lang", "gram", F.lit(1 / 256).alias("p"))
        for order, (counts, contexts) in enumerate(self.orders, 1):
            run = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
            found = (found.withColumn("run", run).withColumn("context", F.shiftright("run", 8))
                     .join(counts.withColumnRenamed("gram", "run"), ["lang", "run"], "left").join(contexts, ["lang", "context"], "left")
                     .select("lang", "gram", F.when(F.col("total").isNull(), F.col("p")).otherwise(
                         F.coalesce("count", F.lit(0.0)) / F.col("total") + F.col("spared") * F.col("p")).alias("p")))
        return found.select("lang", "gram", F.log("p").alias("logp"))


def _packed(batches: Iterator[pa.RecordBatch], starts: list[int]) -> Iterator[pa.RecordBatch]:
    """The texts of each block and language in a batch, compressed together."""
    for batch in batches:
        if not len(batch):
            continue
        names: dict[tuple[int, str], int] = {}
        groups = _groups(shard_of(batch.column(0), starts), batch.column(1), names)
        for (block, lang), group in names.items():
            rows = batch.filter(pa.array(groups == group))
            texts = rows.column(2).cast(pa.large_binary())
            sizes = pc.binary_length(texts)
            body = pa.compress(b"".join(texts.to_pylist()), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([lang]), pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
                 pa.array([sizes.to_pylist()], pa.list_(pa.int64())), pa.array([body], pa.binary())], ["block", "lang", "ids", "sizes", "body"])


def _scored(docs: pa.Table, grams: pa.Table) -> pa.Table:
    """Mean negative log-probability of each text of a block and language."""
    order = np.argsort(grams.column("gram").to_numpy())
    known, logp = grams.column("gram").to_numpy()[order], grams.column("logp").to_numpy()[order]
    ids, langs, scores = [], [], []
    for lang, own, sizes, body in zip(*(docs.column(name).to_pylist() for name in ("lang", "ids", "sizes", "body"))):
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        data = pa.decompress(body, int(ends[-1]), "zstd") if ends[-1] else pa.py_buffer(b"")
        score = np.full(len(own), np.nan)
        for first, data, offsets in text_slices(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(ends), data])):
            row, gram = gram_codes(data, offsets)
            if len(row):
                sums = np.bincount(row, logp[np.searchsorted(known, gram)], len(offsets) - 1)
                counts = np.bincount(row, minlength=len(offsets) - 1)
                score[first:first + len(counts)] = -sums / np.where(counts, counts, np.nan)
        ids += own
        langs += [lang] * len(own)
        scores.append(score)
    return pa.table({"id": pa.array(ids, pa.int64()), "lang": pa.array(langs, pa.string()),
                     "surprise": pa.array(np.concatenate([*scores, np.empty(0)]), pa.float64(), from_pandas=True)})


def _rows_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of ``ids``, without a shuffle of texts while few others look like them.

    A table of marks picks the rows. The ids that it picks wrongly are found by a join of ids
    alone, and are few enough to broadcast until there are many more ids than marks.
    """
    wrong = materialize(likely_matches(rows.select("id"), ids, "id").join(ids, "id", "left_anti").distinct())
    return likely_matches(rows, ids, "id").join(wrong, "id", "left_anti")


def perplexities(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """(id, lang, perplexity, threshold, kept) of every document.

    ``trusted_ids`` lists the ids of the trusted documents. Perplexity is per byte. Texts of
    fewer than four bytes, null and empty ones included, have none and are not kept. A
    language without trusted text has no threshold and its other texts are kept. A null
    language is a language of its own. Rows without an id are left out; a repeated id is
    returned as often as it occurs, each time with the perplexity of its own text.

    A block is a range of ids. In a table stored by id, a task thus meets few blocks and sends
    each of its n-grams about once; any other order gives the same result with more to send.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id IS NOT NULL")
    starts = shard_starts(rows.select("id", F.octet_length("text").alias("size")), BLOCK_BYTES)
    trusted = trusted_ids.select(F.col(id_col).cast("bigint").alias("id")).distinct()
    model = KneserNey(_rows_of(rows, trusted))
    asked = checkpoint(_counts(rows, starts).select("block", "lang", "gram"))
    answers = asked.join(model.log_probabilities(asked.select("lang", "gram").distinct()), ["lang", "gram"]).select("block", "lang", "gram", "logp")
    texts = rows.mapInArrow(lambda it: _packed(it, starts), "block INT, lang STRING, ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, body BINARY")
    scored = texts.groupBy("block", "lang").cogroup(answers.groupBy("block", "lang")).applyInArrow(_scored, "id BIGINT, lang STRING, surprise DOUBLE")
    found = checkpoint(scored.select("id", "lang", F.exp("surprise").alias("perplexity")))
    limits = checkpoint(found.join(trusted, "id", "left_semi").groupBy("lang")
                        .agg(F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")))
    if limits.count() <= BROADCAST_LANGUAGES:  # one number for each language
        limits = F.broadcast(limits)
    kept = F.col("perplexity").isNotNull() & (F.col("threshold").isNull() | (F.col("perplexity") <= F.col("threshold")))
    return found.join(limits, "lang", "left").select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), "perplexity", "threshold", kept.alias("kept"))
