"""Thinning a large table before an exact join, without a shuffle of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK_BITS = 26


def with_likely_match(rows: DataFrame, wanted: DataFrame, key: str, name: str, mark_bits: int = MARK_BITS) -> DataFrame:
    """Add ``name``: false where ``key`` is surely not among those of ``wanted``, or null.

    Each wanted key sets one of 2**26 marks by its hash. The marks are sent to every task as at
    most 2**20 rows of 64 marks, whatever the size of ``wanted``. ``name`` is true if the key's
    mark is set, which others may have done, so an exact join has to follow where that matters.
    """
    place = F.shiftrightunsigned(F.xxhash64(key), 64 - mark_bits)
    bit = F.expr("shiftleft(1L, CAST(_place & 63 AS INT))")
    marks = (wanted.where(F.col(key).isNotNull()).select(place.alias("_place"))
             .groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_marks")))
    placed = rows.withColumn("_place", F.when(F.col(key).isNotNull(), place))
    return (placed.join(F.broadcast(marks), F.shiftright(placed["_place"], 6) == marks["_word"], "left")
            .withColumn(name, F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))).drop("_place", "_word", "_marks"))


def likely_matches(rows: DataFrame, wanted: DataFrame, key: str, mark_bits: int = MARK_BITS) -> DataFrame:
    """The ``rows`` whose ``key`` is among those of ``wanted``, and perhaps a few others."""
    return with_likely_match(rows, wanted, key, "_likely", mark_bits).where("_likely").drop("_likely")
