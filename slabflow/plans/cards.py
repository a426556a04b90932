"""Jobs over extracted cards: field rules, de-duplication, the cleaned catalog and its
colour fill, and reconciliation reports. Each job takes the folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabflow.functions import text
from slabflow.operators import cards as card_ops
from slabflow.operators import colors, reports
from slabflow.operators.cards import CARD_KEY
from slabflow.operators.sequence import with_position
from slabflow.profile import DEFAULT_PROFILE, DEFAULT_RUN_TS, Profile
from slabflow.session import checkpoint, read_table


def _cards(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return card_ops.distinct_cards(read_table(spark, tables_dir, "cards").select(*CARD_KEY, *cols))


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def classify_type(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Stone type of every card by the first dictionary keyword in its name."""
    df = _cards(spark, tables_dir, "name")
    return df.select(*CARD_KEY, "name", text.classify_type("name", profile).alias("stone_type"))


def classify_color(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Colour of every card by the first of the colour keywords in its name."""
    df = _cards(spark, tables_dir, "name")
    return df.select(*CARD_KEY, "name", text.classify_color("name", profile).alias("color"))


def absolute_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute card link: listing origin followed by href."""
    df = card_ops.with_card_url(_cards(spark, tables_dir, "href"), _listings(spark, tables_dir))
    return df.select(*CARD_KEY, "card_url")


def site_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site name cut from each card link."""
    df = card_ops.with_card_url(_cards(spark, tables_dir, "href"), _listings(spark, tables_dir))
    return df.select(*CARD_KEY, "card_url", text.site_name("card_url").alias("site_name"))


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric price from the raw price text."""
    df = _cards(spark, tables_dir, "price_raw")
    return df.select(*CARD_KEY, "price_raw", text.clean_number("price_raw").alias("price"))


def clean_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available area from the raw stock text."""
    df = _cards(spark, tables_dir, "stock_raw")
    return df.select(*CARD_KEY, "stock_raw", text.clean_number("stock_raw").alias("availability"))


def split_thickness(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Thickness and tolerance from the raw thickness text."""
    df = _cards(spark, tables_dir, "thickness_raw")
    t = text.split_thickness("thickness_raw", profile)
    return df.select(*CARD_KEY, "thickness_raw", t["thickness"].alias("thickness"),
                     t["thickness_deviation"].alias("thickness_deviation"))


def strip_label(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Thickness text without its label."""
    df = _cards(spark, tables_dir, "thickness_raw")
    return df.select(*CARD_KEY, text.strip_label("thickness_raw", profile).alias("thickness"))


def stamp_batch(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Every card stamped with the one run timestamp (a literal: equal on every task)."""
    df = _cards(spark, tables_dir)
    return df.select(*CARD_KEY, F.lit(run_ts).cast("timestamp_ntz").alias("date_received"))


def object_key(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Storage key and public link of each card's photo from its crawl position."""
    df = with_position(_cards(spark, tables_dir, "image_url"), list(CARD_KEY), "seq")
    key = F.when(F.col("image_url") != "", text.object_key("seq", profile))
    return df.select(*CARD_KEY, "seq", key.alias("object_key")).withColumn(
        "image_link", text.object_link("object_key", profile))


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First card per exact link in crawl order, with how many cards share the link."""
    return card_ops.dedup_first(read_table(spark, tables_dir, "cards"), _listings(spark, tables_dir))


def catalog_from_cards(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Clean, de-duplicated, classified catalog from extracted cards."""
    return card_ops.catalog_from_cards(read_table(spark, tables_dir, "cards"), _listings(spark, tables_dir),
                                       run_ts, profile)


def fill_color_from_image(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Card colours from names, completed from photo colours where the name has none."""
    return colors.fill_color_from_image(read_table(spark, tables_dir, "cards"),
                                        read_table(spark, tables_dir, "image_fetches"), profile)


def attach_image_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen photo bytes for every distinct image URL of the cards."""
    return colors.attach_image_bytes(read_table(spark, tables_dir, "cards"),
                                     read_table(spark, tables_dir, "image_fetches"))


def colored_catalog(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS,
                    profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The cards catalog with colour filled from photos and the colour's source."""
    # Materialized once: the fill reads it for the rows and for the photo URLs to decode.
    base = checkpoint(catalog_from_cards(spark, tables_dir, run_ts, profile).drop("color"))
    return colors.fill_color(base, read_table(spark, tables_dir, "image_fetches"), profile)


def catalog_with_image_colors(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The cards catalog's colours with their source: the name, the photo, or none."""
    return colored_catalog(spark, tables_dir, profile=profile).select(
        "seq", "card_url", "name", "image_url", "color", "color_source")


def control_totals(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row of reconciliation counts for a cards crawl."""
    catalog = colored_catalog(spark, tables_dir, profile=profile)
    return reports.control_totals(read_table(spark, tables_dir, "cards"), _listings(spark, tables_dir), catalog)


def duplicate_cards_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card links held by two or more cards, with their spread over listings and pages."""
    return reports.duplicate_cards_report(read_table(spark, tables_dir, "cards"), _listings(spark, tables_dir))


def color_source_breakdown(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Catalog rows per colour and colour source, with their share."""
    return reports.color_source_breakdown(colored_catalog(spark, tables_dir, profile=profile))


def learned_color_from_name(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """A learned colour for catalog rows that no keyword or photo could colour."""
    from slabflow.operators.learned import learned_color_from_name as learn
    return learn(colored_catalog(spark, tables_dir, profile=profile))
