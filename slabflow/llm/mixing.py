"""Mixing document sources to target weights.

A source's weight is its share of all tokens raised to an exponent, so small sources gain.
The exponent is found by bisection: the smallest one that keeps either the mixture's entropy
or the number of passes over any source within a limit. Each source then gets its part of a
token budget as whole passes over its documents and one partial pass. A source is dealt into
blocks by a keyed hash, every pass takes the blocks in an order of its own, and the partial
pass ends inside the block where its budget is spent: there every document is taken that
still fits, so a long one does not keep the shorter ones behind it out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabflow.session import checkpoint

BLOCK_TOKENS = 1_000_000
MAX_PASSES = 2.0
BROADCAST_SOURCES = 100_000


def token_count(text: Column) -> Column:
    """Tokens of a text, taken as its white space plus one; none for null or empty text.

    A text has at least a token for every eight bytes, so scripts without spaces count too.
    """
    spaces = F.length(text) - F.length(F.translate(text, " \t\r\n", ""))
    return F.when(F.length(text) > 0, F.greatest(spaces + 1, F.floor(F.octet_length(text) / 8))).otherwise(0).cast("bigint")


def find_exponent(shares: DataFrame, max_passes: float | None = MAX_PASSES, entropy: float | None = None) -> float:
    """The smallest exponent in [0, 1] that meets the target, from a table of source shares.

    ``max_passes`` bounds the passes over any source when every source is used at least
    once; ``entropy`` is the highest allowed entropy of the weights, in nats. The limit is
    always met at 1, where the weights are the shares, unless the sources' own entropy is
    higher already. Each round tries 32 exponents in one aggregation.
    """
    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * k / 32 for k in range(33)]
        power = F.pow("share", "a")
        sums = (shares.where("share > 0").select("share", F.explode(F.array(*map(F.lit, tried))).alias("a"))
                .groupBy("a").agg(F.sum(power), F.sum(power * F.log("share")),
                                  F.pow(F.max("share") / F.min("share"), 1 - F.first("a"))).collect())
        found = {row[0]: row[1:] for row in sums}
        if not found:
            return 1.0
        met = []
        for a in tried:
            total, logs, passes = found[a]
            spread = math.log(total) - a * logs / total
            met.append((max_passes is None or passes <= max_passes) and (entropy is None or spread <= entropy))
        at = next((k for k, ok in enumerate(met) if ok), 32)
        if at == 0:
            return tried[0]
        low, high = tried[at - 1], tried[at]
    return high


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_passes: float | None = MAX_PASSES, entropy: float | None = None, budget: int | None = None,
                seed: int = 7, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``docs`` repeated so that each source has its weight, with the place of each row.

    Added columns: ``pass_no`` (from 0), ``block_order`` and ``block_place``; rows sorted by
    these three form the mixed sequence. Without a ``budget`` in tokens, the mixture is the
    smallest that uses every document at least once, so none is lost. With one, sources may
    be cut. Rows without a source form a source of their own, and a source without any
    tokens is passed over once. Equal rows share their fate. Other columns come back
    unchanged, but for those named like an added one, which is returned instead.
    """
    key = [F.col(source_col).alias("source"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw")]
    tokens = checkpoint(docs.select(*key, token_count(F.col(text_col)).alias("tokens")))
    sources = checkpoint(tokens.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    shares = sources.select("source", "tokens", (F.col("tokens") / F.lit(float(max(total, 1)))).alias("share"))
    exponent = find_exponent(shares, max_passes, entropy)
    power = F.pow("share", F.lit(exponent))
    sums = shares.where("share > 0").agg(F.sum(power).alias("all"), F.max(F.pow("share", F.lit(1 - exponent))).alias("most")).first()
    weight_sum, most = sums["all"] or 1.0, sums["most"] or 1.0
    size = float(budget) if budget is not None else total * most * weight_sum
    passes = F.when(F.col("share") > 0, F.round(F.lit(size) * power / F.lit(weight_sum) / F.col("tokens"), 9)).otherwise(1.0)
    plan = shares.select("source", "tokens", F.ceil((F.col("tokens") + 1) / block_tokens).alias("blocks"),
                         F.floor(passes).cast("int").alias("whole"), (passes - F.floor(passes)).alias("part"))

    docs_by_source = tokens.join(plan.withColumnRenamed("tokens", "held").withColumnRenamed("source", "own"),
                                 F.col("source").eqNullSafe(F.col("own")))
    cuts = checkpoint(_partial_pass_ends(docs_by_source.where("part > 0"), seed))
    known = plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.own")), "left").select(
        "p.source", "blocks", "whole", "cut_order", "turns")
    if sources.count() <= BROADCAST_SOURCES:  # a few numbers for each source
        known = F.broadcast(known)
    # Each row travels as one value, so that no name of its columns meets one used here.
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("own"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
    joined = rows.join(known, F.col("own").eqNullSafe(F.col("source")))
    order, place = _places(seed, F.col("whole"), F.col("draw"), F.col("blocks"))
    in_part = (order < F.col("cut_order")) | ((order == F.col("cut_order")) & (F.size(F.filter("turns", lambda turn: turn <= place)) % 2 == 1))
    passes_taken = F.col("whole") + F.coalesce(in_part.cast("int"), F.lit(0))
    repeated = (joined.withColumn("taken", passes_taken).where("taken > 0")
                .withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.col("taken") - 1))))
    order, place = _places(seed, F.col("pass_no"), F.col("draw"), F.col("blocks"))
    added = {"pass_no": F.col("pass_no"), "block_order": order, "block_place": place}
    return repeated.select(*[F.col("row")[name].alias(name) for name in docs.columns if name not in added],
                           *[value.alias(name) for name, value in added.items()])


def _places(seed: int, pass_no: Column, draw: Column, blocks: Column) -> tuple[Column, Column]:
    """Where a pass puts a document: the order of its block and its place inside the block."""
    return F.xxhash64(F.lit(seed), pass_no, F.pmod(draw, blocks)), F.xxhash64(pass_no, draw)


def _partial_pass_ends(rows: DataFrame, seed: int) -> DataFrame:
    """Per source (own): the last block of its partial pass, and the places there at which
    taking documents starts, stops, starts again and so on.

    Blocks are summed first, so the running total has one row for each block; only the
    documents of a source's one last block are then ordered. Those without tokens need no
    room and follow the one before.
    """
    order, place = _places(seed, F.col("whole"), F.col("draw"), F.col("blocks"))
    dealt = rows.where("tokens > 0").select("own", "tokens", order.alias("order"), place.alias("place"), (F.col("part") * F.col("held")).alias("need"))
    total = F.sum("tokens")
    running = Window.partitionBy("own").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    last = (dealt.groupBy("own", "order", "need").agg(total.alias("tokens")).withColumn("upto", F.sum("tokens").over(running))
            .where("upto >= need AND upto - tokens < need")
            .select(F.col("own").alias("last_own"), F.col("order").alias("cut_order"), (F.col("need") - F.col("upto") + F.col("tokens")).alias("room")))
    inside = (dealt.join(last, F.col("own").eqNullSafe(F.col("last_own")) & (F.col("order") == F.col("cut_order")))
              .groupBy("own", "cut_order", "room", "place").agg(total.alias("tokens")))

    def take(state: Column, doc: Column) -> Column:
        fits = doc["tokens"] <= state["room"]
        return F.struct(F.when(fits, state["room"] - doc["tokens"]).otherwise(state["room"]).alias("room"), fits.alias("taking"),
                        F.when(fits != state["taking"], F.array_append(state["turns"], doc["place"])).otherwise(state["turns"]).alias("turns"))

    start = F.struct(F.col("room"), F.lit(False).alias("taking"), F.array().cast("array<bigint>").alias("turns"))
    return (inside.groupBy("own", "cut_order", "room").agg(F.sort_array(F.collect_list(F.struct("place", "tokens"))).alias("docs"))
            .select("own", "cut_order", F.aggregate("docs", start, take, lambda state: state["turns"]).alias("turns")))
