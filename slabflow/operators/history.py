"""What past runs of the catalog teach: its versions over time, the colours that trade names
stand for, and the rows that a partly failed load left out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCT_STATE = ("name", "stone_type", "color", "availability", "thickness", "thickness_deviation", "price", "image_url")
DETAILS = ("availability", "thickness", "thickness_deviation")
IMAGES = ("image_link", "image_url")


def _present(df: DataFrame, column: str) -> Column:
    """A column's value, NULL where it is '' or NaN."""
    value = F.col(column)
    return F.when(value != "", value) if isinstance(df.schema[column].dataType, T.StringType) else F.when(~F.isnan(value), value)


def catalog_versions(rows: DataFrame) -> DataFrame:
    """Validity intervals of every product: series of runs that show it unchanged.

    A product's state in a run is the largest value of each column there. ``valid_to`` is the
    run after the last one of the series, or NULL if there is none yet.
    """
    order = Window.orderBy("date_received")  # one row for each run
    runs = rows.select("date_received").distinct().select(
        "date_received", F.row_number().over(order).alias("run"), F.lead("date_received").over(order).alias("next_run"))
    # Reduced to one row for each run before the window, also for a product on a large share of rows.
    states = (rows.where("card_url <> ''").groupBy("card_url", "date_received").agg(*[F.max(_present(rows, c)).alias(c) for c in PRODUCT_STATE])
              .join(runs, "date_received").withColumn("state", F.struct(*PRODUCT_STATE)))
    by_run = Window.partitionBy("card_url").orderBy("run")
    goes_on = (F.lag("run").over(by_run) == F.col("run") - 1) & F.lag("state").over(by_run).eqNullSafe(F.col("state"))
    series = states.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn("series", F.sum("starts").over(by_run))
    return (series.groupBy("card_url", "series").agg(F.min("date_received").alias("valid_from"), F.max_by("next_run", "run").alias("valid_to"), F.first("state").alias("state"))
            .select("card_url", "valid_from", "valid_to", "state.*"))


def catalog_as_of(versions: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The products and their states as the latest run up to ``at`` showed them."""
    time = F.lit(at).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (time < F.col("valid_to")))).drop("valid_from", "valid_to")


def trade_name_colors(rows: DataFrame) -> DataFrame:
    """The colour that each trade name stands for most often, among coloured products.

    A trade name is one word of a product's name or two successive ones, in lower case.
    """
    words = F.transform(F.regexp_extract_all("name", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), lambda word: F.lower(word))
    pairs = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), lambda word, k: F.concat(word, F.lit(" "), F.get("words", k + 1)))
    named = (rows.where("card_url <> '' AND name <> '' AND color <> ''").select("card_url", "color", words.alias("words"))
             .select("card_url", "color", F.explode(F.array_distinct(F.concat("words", pairs))).alias("trade_name")))
    # A product counts once for each of its colours, of which it has few.
    products = named.groupBy("trade_name", "card_url").agg(F.collect_set("color").alias("colors"))
    votes = products.select("trade_name", F.explode("colors").alias("color")).groupBy("trade_name", "color").agg(F.count(F.lit(1)).alias("support"))
    best = votes.groupBy("trade_name").agg(F.min_by(F.struct("color", "support"), F.struct(-F.col("support"), F.col("color"))).alias("best"))
    counts = products.groupBy("trade_name").agg(F.count(F.lit(1)).alias("n_products"))
    return best.join(counts, "trade_name").select("trade_name", "best.color", "best.support", "n_products", (F.col("best.support") / F.col("n_products")).alias("share"))


def missing_rows(main: DataFrame, details: DataFrame, images: DataFrame, rows: DataFrame) -> DataFrame:
    """What a partly failed load left out of the details and images tables, and its repair.

    One row for each ID of ``main`` that a table lacks, with each table's state ('present',
    'restored' from the processed ``rows`` of the same link and run, or still 'missing') and the
    values after the repair. Of several source rows the greatest is taken.
    """
    lacking = (main.select("ID", "card_url", "date_received").join(details.withColumn("in_details", F.lit(True)), "ID", "left")
               .join(images.withColumn("in_images", F.lit(True)), "ID", "left").where("in_details IS NULL OR in_images IS NULL"))
    sources = rows.where("card_url <> ''").groupBy("card_url", "date_received").agg(
        *[F.max(F.struct(*[_present(rows, c).alias(c) for c in columns])).alias(name) for name, columns in (("from_details", DETAILS), ("from_images", IMAGES))])
    found = lacking.join(sources, ["card_url", "date_received"], "left")

    def state(table: str) -> Column:
        return F.when(F.col(f"in_{table}"), "present").when(F.col(f"from_{table}").isNotNull(), "restored").otherwise("missing").alias(f"{table}_state")

    def repaired(table: str, column: str) -> Column:
        return F.when(F.col(f"in_{table}"), F.col(column)).otherwise(F.col(f"from_{table}")[column]).alias(column)

    return found.select("ID", state("details"), state("images"), *[repaired("details", c) for c in DETAILS], *[repaired("images", c) for c in reversed(IMAGES)])


def with_restored(table: DataFrame, repairs: DataFrame, state: str) -> DataFrame:
    """A stored table with the rows that ``missing_rows`` restored to it."""
    return table.unionByName(repairs.where(F.col(state) == "restored").select(*table.columns))
