"""Reconciliation and monitoring reports over crawled cards, fetched photos, processed
runs and the stored tables. Each is a grouped aggregation or join, combined map-side
before its shuffle; none holds a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabflow.functions.text import classify_color, missing_number
from slabflow.operators.cards import CARD_KEY, distinct_cards, with_card_url
from slabflow.operators.colors import usable_fetch
from slabflow.session import checkpoint
from slabflow.sources.images import decode_latest, summaries


def control_totals(cards: DataFrame, listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Input counts and, over the kept catalog rows (``catalog_with_image_colors``
    columns plus price, availability and stone_type), how many lack each field."""
    distinct = distinct_cards(cards.select(*CARD_KEY))
    inputs = distinct.agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("listing_id", "page_no").alias("pages"),
    )
    kept = catalog.agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("stone_type") == "").alias("no_type"),
        F.count_if(classify_color("name") == "").alias("no_color_name"),
        F.count_if(F.col("color") == "").alias("no_color_image"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("availability").isNull()).alias("null_availability"),
        F.coalesce(F.sum(F.col("price").cast("decimal(22,2)")), F.lit(0)).cast("decimal(22,2)").alias("price_sum"),
    )
    # Both sides are single aggregated rows, joined on a constant key.
    one = F.lit(1).alias("_one")
    return inputs.select("*", one).join(kept.select("*", one), "_one").select(
        *[F.col(c).cast("bigint").alias(c) for c in (
            "cards", "listings", "pages", "kept", "no_type", "no_color_name", "no_color_image",
            "null_price", "null_availability")],
        "price_sum",
    )


def duplicate_cards_report(cards: DataFrame, listings: DataFrame) -> DataFrame:
    """Card links held by two or more distinct card rows, with their spread."""
    linked = with_card_url(distinct_cards(cards.select(*CARD_KEY, "href")), listings)
    per_url = linked.groupBy("card_url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("listing_id").alias("n_listings"),
        F.count_distinct("listing_id", "page_no").alias("n_pages"),
    )
    total = linked.count()
    return per_url.filter(F.col("n_rows") >= 2).select(
        "card_url", "n_rows", F.col("n_listings").cast("bigint").alias("n_listings"),
        F.col("n_pages").cast("bigint").alias("n_pages"),
        (F.col("n_rows") / F.lit(float(total))).alias("share"),
    )


def image_fetch_report(fetches: DataFrame, size: int = 50) -> DataFrame:
    """Per fetched URL: the outcome that decides whether its photo is usable."""
    fetches = fetches.select("image_url", "status", "body", "fetched_at")
    per_url = fetches.groupBy("image_url").agg(
        F.count_distinct("fetched_at").alias("n_fetches"),
        F.max("fetched_at").alias("last_fetch"),
        F.max(F.col("status") == 200).alias("any_ok"),
        F.max(F.col("status").isNotNull()).alias("any_status"),
    )
    decoded = summaries(decode_latest(usable_fetch(fetches), size)).select("image_url", "decoded")
    outcome = (
        F.when(F.col("decoded"), "decoded")
        .when(F.col("decoded") == F.lit(False), "undecodable")
        .when(F.col("any_ok"), "empty")
        .when(F.col("any_status"), "http_error")
        .otherwise("request_error")
    )
    return per_url.join(decoded, "image_url", "left").select(
        "image_url", outcome.alias("outcome"), F.col("n_fetches").cast("bigint").alias("n_fetches"), "last_fetch")


def color_source_breakdown(colored: DataFrame) -> DataFrame:
    """Catalog rows per (color_source, color) with their share of all rows."""
    counts = checkpoint(colored.groupBy("color_source", "color").agg(F.count(F.lit(1)).alias("rows")))
    total = counts.agg(F.sum("rows")).first()[0] or 1
    return counts.withColumn("share", F.col("rows") / F.lit(float(total)))


def split_integrity_check(main: DataFrame, details: DataFrame, images: DataFrame) -> DataFrame:
    """IDs present in some but not all of the three stored tables."""
    ids = (
        main.select("ID", F.lit(1).alias("m"), F.lit(0).alias("d"), F.lit(0).alias("i"))
        .unionByName(details.select("ID", F.lit(0).alias("m"), F.lit(1).alias("d"), F.lit(0).alias("i")))
        .unionByName(images.select("ID", F.lit(0).alias("m"), F.lit(0).alias("d"), F.lit(1).alias("i")))
        .groupBy("ID").agg(F.max("m").alias("m"), F.max("d").alias("d"), F.max("i").alias("i"))
    )
    return ids.filter((F.col("m") + F.col("d") + F.col("i")) < 3).select(
        "ID", (F.col("m") == 1).alias("in_main"), (F.col("d") == 1).alias("in_details"),
        (F.col("i") == 1).alias("in_images"))


def orphan_objects(objects: DataFrame, images: DataFrame, link_prefix: str, key_prefix: str = "images/") -> DataFrame:
    """Stored photo objects under ``key_prefix`` that no stored image link points to."""
    linked = images.select("image_link")
    return (
        objects.filter(F.col("object_key").startswith(key_prefix))
        .withColumn("image_link", F.concat(F.lit(link_prefix), F.col("object_key")))
        .join(linked, "image_link", "left_anti")
        .select("object_key", "size_bytes", "last_modified")
    )


def stale_listing_report(listings: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Listings without a page fetched on the latest crawl day, and how many days they lag.

    The latest day is that of the newest page of any listing. A listing without stored
    pages is reported with NULL times.
    """
    newest = stored_pages.groupBy("listing_id").agg(F.max("fetched_at").alias("last_fetched"))
    latest_day = stored_pages.agg(F.max("fetched_at").cast("date")).first()[0]
    behind = F.datediff(F.lit(latest_day).cast("date"), F.col("last_fetched").cast("date"))
    return (listings.select("listing_id", "base_url").join(newest, "listing_id", "left")
            .withColumn("days_behind", behind).where("days_behind IS NULL OR days_behind > 0"))


def price_changes_between_runs(rows: DataFrame) -> DataFrame:
    """Each link's price per run next to its price in the previous run it appeared in.

    Rows are first reduced to one per (card_url, run), combined map-side; the previous
    run is then a ``lag`` over that reduced table, where a link has at most one row per
    run, so even a link on a large share of all rows is a small window partition.
    """
    per_run = (
        rows.filter(F.col("card_url").isNotNull() & (F.col("card_url") != ""))
        .groupBy("card_url", "date_received")
        .agg(F.max(F.when(~missing_number("price"), F.col("price"))).alias("price"))
    )
    w = Window.partitionBy("card_url").orderBy("date_received")
    return per_run.select(
        "card_url", "date_received", "price",
        F.lag("date_received").over(w).alias("prev_run"),
        F.lag("price").over(w).alias("prev_price"),
    ).withColumn("change", F.col("price") - F.col("prev_price"))


def card_history(rows: DataFrame) -> DataFrame:
    linked = F.col("image_link").isNotNull() & (F.col("image_link") != "")
    return rows.filter(F.col("card_url").isNotNull()).groupBy("card_url").agg(
        F.min("date_received").alias("first_seen"),
        F.max("date_received").alias("last_seen"),
        F.count_distinct("date_received").cast("bigint").alias("n_runs"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(linked).alias("n_linked"),
    )


def reload_duplicate_risk(rows: DataFrame, stored_main: DataFrame) -> DataFrame:
    incoming = (
        rows.filter(F.col("card_url").isNotNull() & (F.col("card_url") != ""))
        .groupBy("card_url").agg(F.count(F.lit(1)).alias("incoming_rows"))
    )
    stored = stored_main.filter(F.col("card_url").isNotNull()).groupBy("card_url").agg(
        F.count(F.lit(1)).alias("stored_rows"))
    return incoming.join(stored, "card_url", "left").select(
        "card_url", "incoming_rows", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        (F.coalesce("stored_rows", F.lit(0)) > 0).alias("in_store"))


def catalog_stats_by_type(rows: DataFrame) -> DataFrame:
    price = F.when(~missing_number("price"), F.col("price"))
    avail = F.when(~missing_number("availability"), F.col("availability"))
    return rows.groupBy(
        F.coalesce("stone_type", F.lit("")).alias("stone_type"), F.coalesce("color", F.lit("")).alias("color"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(price).alias("priced"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(price).alias("avg_price"),
        F.sum(avail).alias("total_availability"),
    )


def run_summary(rows: DataFrame) -> DataFrame:
    with_image = F.col("image_url").isNotNull() & (F.col("image_url") != "")
    linked = F.col("image_link").isNotNull() & (F.col("image_link") != "")
    return rows.groupBy("date_received").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("card_url").cast("bigint").alias("cards"),
        F.count_distinct(F.when(F.col("site_name") != "", F.col("site_name"))).cast("bigint").alias("sites"),
        F.count_if(with_image).alias("with_image"),
        F.count_if(linked).alias("linked"),
        F.count_if(with_image & F.col("image_link").isNull()).alias("unlinked"),
    )


def site_summary(rows: DataFrame) -> DataFrame:
    price = F.when(~missing_number("price"), F.col("price"))
    return rows.groupBy("site_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("card_url").cast("bigint").alias("cards"),
        F.count_distinct("date_received").cast("bigint").alias("runs"),
        F.avg(price).alias("avg_price"),
    )


def approx_distinct_cards_by_site(rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct links per site (relative standard error rsd)."""
    return rows.filter(F.col("site_name").isNotNull()).groupBy("site_name").agg(
        F.approx_count_distinct("card_url", rsd).alias("approx_cards"))


def approx_price_quantiles_by_type(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and median per stone type from mergeable quantile sketches
    (rank error about 1/accuracy of the group size)."""
    price = F.when(~missing_number("price"), F.col("price"))
    q = F.percentile_approx(price, [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy(F.coalesce("stone_type", F.lit("")).alias("stone_type"))
        .agg(F.count(price).alias("n"), q.alias("q"))
        .filter(F.col("n") > 0)
        .select("stone_type", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )



def photo_reuse_report(cards: DataFrame, fetches: DataFrame) -> DataFrame:
    """Photo contents served under more than one image URL.

    Each usable fetch body is hashed where it is read (SHA-256, map-side), so no photo
    bytes cross a shuffle: the latest hash per URL is a grouped ``max_by`` over narrow
    rows, and contents are then grouped by hash. ``n_cards`` counts the distinct card
    rows whose photo has that content.
    """
    hashed = usable_fetch(fetches.select("image_url", "status", "body", "fetched_at")).select(
        "image_url", "fetched_at", F.sha2("body", 256).alias("content_hash"), F.length("body").alias("size_bytes"))
    per_url = hashed.groupBy("image_url").agg(
        F.max_by(F.struct("content_hash", "size_bytes"), "fetched_at").alias("c")).select(
        "image_url", "c.content_hash", "c.size_bytes")
    card_counts = distinct_cards(cards.select(*CARD_KEY, "image_url")).groupBy("image_url").agg(
        F.count(F.lit(1)).alias("cards"))
    return (
        per_url.join(card_counts, "image_url", "left")
        .groupBy("content_hash")
        .agg(F.count(F.lit(1)).alias("n_urls"), F.min("image_url").alias("first_url"),
             F.coalesce(F.sum("cards"), F.lit(0)).cast("bigint").alias("n_cards"),
             F.max("size_bytes").cast("bigint").alias("size_bytes"))
        .filter(F.col("n_urls") >= 2)
    )


def price_outliers_by_type(rows: DataFrame, factor: float = 10.0, accuracy: int = 10000) -> DataFrame:
    """Rows whose price is at least ``factor`` times, or at most 1/``factor`` of, the
    median price of their (stone_type, color) group (NULL read as '').

    The cleaning rule keeps every digit, so a range such as '$30-45' becomes 3045; such
    rows stand out against their group. Medians come from mergeable quantile sketches
    (one small row per group); rows are then compared through a join on the group.
    """
    price = F.when(~missing_number("price"), F.col("price"))
    keyed = rows.withColumns({"stone_type": F.coalesce("stone_type", F.lit("")),
                              "color": F.coalesce("color", F.lit("")), "_price": price})
    medians = keyed.groupBy("stone_type", "color").agg(
        F.percentile_approx("_price", 0.5, accuracy).alias("group_median"))
    joined = keyed.filter(F.col("_price").isNotNull()).join(medians, ["stone_type", "color"])
    ratio = F.col("_price") / F.col("group_median")
    return joined.filter((F.col("group_median") > 0) & ((ratio >= factor) | (ratio <= 1 / factor))).select(
        "card_url", "date_received", "stone_type", "color", F.col("_price").alias("price"), "group_median",
        ratio.alias("ratio"))


FILL_FIELDS: tuple[str, ...] = ("name", "stone_type", "color", "availability", "thickness", "thickness_deviation",
                                "price", "card_url", "image_url", "image_link")


def field_fill_by_run(rows: DataFrame) -> DataFrame:
    """Per site, run and field: how many rows fill it, and its share in the site's run before."""
    def filled(name: str) -> Column:
        return F.col(name).isNotNull() & ~F.isnan(name) if dict(rows.dtypes)[name] == "double" else F.col(name) != ""
    counts = rows.groupBy(F.coalesce("site_name", F.lit("")).alias("site_name"), "date_received").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(filled(f)).alias(f) for f in FILL_FIELDS])
    long = counts.unpivot(["site_name", "date_received", "n_rows"], list(FILL_FIELDS), "field", "n_filled")
    before = Window.partitionBy("site_name", "field").orderBy("date_received")  # one row for each run
    return (long.withColumn("share", F.col("n_filled") / F.col("n_rows"))
            .withColumns({"prev_run": F.lag("date_received").over(before), "prev_share": F.lag("share").over(before)})
            .select("site_name", "date_received", "field", "n_rows", "n_filled", "share", "prev_run", "prev_share"))


def same_photo_offers(rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Links that show the same photo, byte for byte, with the latest price of each."""
    photos = (usable_fetch(fetches).select("image_url", "fetched_at", F.sha2("body", 256).alias("photo"))
              .groupBy("image_url").agg(F.max_by("photo", "fetched_at").alias("photo")))
    linked = rows.where("card_url <> ''")
    shown = linked.select("card_url", "image_url").distinct().join(photos, "image_url").select("photo", "card_url").distinct()
    prices = (linked.where(F.col("price").isNotNull() & ~F.isnan("price")).groupBy("card_url")
              .agg(F.max(F.struct("date_received", "price")).alias("last")))
    offers = shown.join(prices, "card_url", "left").select(
        "photo", "card_url", F.col("last.date_received").alias("price_run"), F.col("last.price").alias("price"))
    shared = offers.groupBy("photo").agg(F.count(F.lit(1)).alias("n_links"), F.min("price").alias("lowest_price")).where("n_links > 1")
    return offers.join(shared, "photo").select("photo", "card_url", "n_links", "price_run", "price", "lowest_price")
