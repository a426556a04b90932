"""Card-level operators: exact-copy removal, absolute links, crawl positions, first row
per link, and the cleaned and classified catalog columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabflow.functions import text
from slabflow.operators.sequence import with_position
from slabflow.profile import DEFAULT_PROFILE, DEFAULT_RUN_TS, Profile

CARD_KEY: tuple[str, ...] = ("listing_id", "page_no", "item_pos")


def distinct_cards(cards: DataFrame) -> DataFrame:
    """Drop repeated deliveries of the same card row (equal crawl keys are copies)."""
    return cards.dropDuplicates(list(CARD_KEY))


def with_card_url(cards: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``card_url``: the listing's origin followed by href ('' without href).

    ``listings`` has one row per listing; Spark broadcasts it when its size estimate is
    under the broadcast threshold and shuffles both sides otherwise.
    """
    origins = listings.select("listing_id", "origin")
    return (
        cards.join(origins, "listing_id", "left")
        .withColumn("card_url", text.absolute_url("origin", "href"))
        .drop("origin")
    )


def with_crawl_seq(cards: DataFrame, name: str = "seq") -> DataFrame:
    """Distinct cards with their 0-based position in crawl order."""
    return with_position(distinct_cards(cards), list(CARD_KEY), name)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                  count_name: str | None = None) -> DataFrame:
    """Keep, per key, the row with the smallest ``order``; optionally count rows per key.

    This is a grouped ``min`` over a struct led by the order columns: Spark combines it
    map-side before the shuffle, so a key carried by a large share of rows (a promoted
    product) is reduced in every task instead of landing whole in one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    aggs: list[Column] = [F.min(F.struct(*order, *rest)).alias("_first")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]]
    if count_name:
        cols.append(F.col(count_name))
    return out.select(*cols)


def dedup_first(cards: DataFrame, listings: DataFrame) -> DataFrame:
    """First card per exact link in crawl order, with the number of cards sharing it."""
    linked = with_card_url(distinct_cards(cards), listings)
    return first_per_key(linked.select("card_url", *CARD_KEY), "card_url", list(CARD_KEY), "n_rows")


def catalog_columns(df: DataFrame, run_ts: str = DEFAULT_RUN_TS, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Classified and cleaned catalog columns from raw card fields (one projection)."""
    thick = text.split_thickness("thickness_raw", profile)
    return df.withColumns({
        "date_received": F.lit(run_ts).cast("timestamp_ntz"),
        "site_name": text.site_name("card_url"),
        "stone_type": text.classify_type("name", profile),
        "color": text.classify_color("name", profile),
        "availability": text.clean_number("stock_raw"),
        "thickness": thick["thickness"],
        "thickness_deviation": thick["thickness_deviation"],
        "price": text.clean_number("price_raw"),
    })


CATALOG_FROM_CARDS_COLUMNS: tuple[str, ...] = (
    "seq", "date_received", "site_name", "name", "stone_type", "color", "availability",
    "thickness", "thickness_deviation", "price", "card_url", "image_url",
)


def first_cards(cards: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per card link: its first distinct card in crawl order, with that card's
    position among all distinct cards as ``seq``."""
    positioned = with_crawl_seq(cards)
    linked = with_card_url(positioned, listings)
    return first_per_key(linked, "card_url", ["seq"])


def catalog_from_cards(cards: DataFrame, listings: DataFrame, run_ts: str = DEFAULT_RUN_TS,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Clean, de-duplicated, classified catalog from extracted cards (no image colours)."""
    firsts = first_cards(
        cards.select(*CARD_KEY, "name", "price_raw", "stock_raw", "thickness_raw", "href", "image_url"),
        listings,
    )
    return catalog_columns(firsts, run_ts, profile).select(*CATALOG_FROM_CARDS_COLUMNS)
