"""Global positions in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the
rows are range-partitioned and sorted on the order columns (Spark samples the key range,
so a hot key is spread over several tasks), each row gets its local index from
``monotonically_increasing_id`` (partition index in the upper bits), the table is
checkpointed so the partition assignment is fixed, and per-partition row counts, one
row per partition, give each partition its offset. Only that small table, bounded by
the number of partitions, is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabflow.session import checkpoint, shuffle_partitions

_LOCAL_BITS = 33


def with_position(df: DataFrame, order_cols: Sequence[str], name: str = "seq",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_cols`` order.

    The order columns must identify rows uniquely, or ties get an arbitrary order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = checkpoint(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: this window is over a table bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_off"),
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_off") + local).cast("bigint"))
        .drop("_mid", "_part", "_off")
    )


def with_running_total(df: DataFrame, order_cols: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before each one in ``order_cols`` order.

    Sums are taken in two levels: inside each range of the order columns, and over the ranges'
    totals, of which there are as many as shuffle partitions.
    """
    ranged = checkpoint(df.repartitionByRange(shuffle_partitions(df.sparkSession), *order_cols).withColumn("_part", F.spark_partition_id()))
    earlier = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint")
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_total"))
    offsets = totals.select("_part", earlier("_total", Window.orderBy("_part")).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + earlier(value, Window.partitionBy("_part").orderBy(*order_cols))).drop("_part", "_offset"))
