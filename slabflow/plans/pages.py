"""Jobs over stored listing pages: page URLs, fetches, extraction, pagination, crawl
positions, crawl reports, and the full catalog build of one crawl run."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabflow.operators import cards as card_ops
from slabflow.operators import colors, pagination, reports
from slabflow.operators.cards import CARD_KEY
from slabflow.profile import DEFAULT_PROFILE, DEFAULT_RUN_TS, Profile
from slabflow.session import checkpoint, materialize_step, read_table
from slabflow.sources import fetch
from slabflow.sources.html import DEFAULT_SELECTORS, Selectors, explode_items, parse_pages


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def expand_pages(spark: SparkSession, tables_dir: str, max_pages: int = 5) -> DataFrame:
    """URLs of the first ``max_pages`` pages of every listing."""
    return fetch.expand_pages(read_table(spark, tables_dir, "listings"), max_pages)


def fetch_pages(spark: SparkSession, tables_dir: str, max_pages: int | None = None,
                fetcher: Callable | None = None) -> DataFrame:
    """Fetch the pages of every listing once each: status and body.

    With a ``fetcher`` pages 1 to ``max_pages`` are fetched live. Without one the stored
    crawl answers with its latest fetch: for pages 1 to ``max_pages``, a request error when
    never stored, or by default for the first page and every stored page.
    """
    listings = read_table(spark, tables_dir, "listings")
    if fetcher is not None:
        if max_pages is None:
            raise ValueError("a live fetch needs max_pages")
        return fetch.fetch_urls(fetch.expand_pages(listings, max_pages), fetcher).withColumnRenamed("body", "html")
    stored = _pages(spark, tables_dir)
    if max_pages is not None:
        return fetch.replay_pages(fetch.expand_pages(listings, max_pages), stored)
    numbers = stored.select("listing_id", "page_no").unionByName(listings.select("listing_id", F.lit(1).alias("page_no"))).distinct()
    urls = listings.select("listing_id", "base_url").join(numbers, "listing_id").select(
        "listing_id", "page_no", fetch.page_url("base_url", "page_no").alias("url"))
    return fetch.replay_pages(urls, stored)


def fetch_images(spark: SparkSession, tables_dir: str, fetcher: Callable | None = None) -> DataFrame:
    """Fetch every distinct non-empty image URL of the cards once: status and bytes
    (bytes only for status 200). Without a fetcher the stored fetch log answers."""
    urls = (
        read_table(spark, tables_dir, "cards").select("image_url")
        .filter(F.col("image_url") != "").distinct()
    )
    if fetcher is not None:
        fetched = fetch.fetch_urls(urls.withColumnRenamed("image_url", "url"), fetcher, binary=True)
        return fetched.select(F.col("url").alias("image_url"), "status",
                              F.when(F.col("status") == 200, F.col("body")).alias("body"))
    return fetch.replay_images(urls, read_table(spark, tables_dir, "image_fetches"))


def extract_items(spark: SparkSession, tables_dir: str, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """One raw card row per item of every stored status-200 page."""
    return pagination.extract_items(_pages(spark, tables_dir), sel)


def extract_text_fields(spark: SparkSession, tables_dir: str, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """Name, thickness, price and stock text of every item."""
    return extract_items(spark, tables_dir, sel).select(
        *CARD_KEY, "name", "thickness_raw", "price_raw", "stock_raw")


def extract_attr_fields(spark: SparkSession, tables_dir: str, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """Card link and lazy-loaded image URL of every item."""
    return extract_items(spark, tables_dir, sel).select(*CARD_KEY, "href", "image_url")


def page_item_counts(spark: SparkSession, tables_dir: str, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """Status, container presence and item count of every stored page."""
    return pagination.page_item_counts(_pages(spark, tables_dir), sel)


def valid_pages(spark: SparkSession, tables_dir: str, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """Whether each stored page is usable for the crawl."""
    return pagination.valid_pages(_pages(spark, tables_dir), sel)


def pagination_cutoff(spark: SparkSession, tables_dir: str, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """The pages the crawler keeps before it stops, per listing."""
    return pagination.pagination_cutoff(_pages(spark, tables_dir), sel)


def crawl_sequence(spark: SparkSession, tables_dir: str, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """Crawl-order position of every item on the kept pages, before de-duplication."""
    return pagination.crawl_items(_pages(spark, tables_dir), sel).select(*CARD_KEY, "seq")


def listing_crawl_report(spark: SparkSession, tables_dir: str, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """Per listing: pages stored and kept, items kept, and why the walk stopped."""
    counts = checkpoint(pagination.page_item_counts(_pages(spark, tables_dir), sel))
    return pagination.listing_crawl_report(read_table(spark, tables_dir, "listings"), counts)


def stale_listing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose stored pages are all older than the latest crawl day."""
    return reports.stale_listing_report(read_table(spark, tables_dir, "listings"), _pages(spark, tables_dir))


def paginate_by_waves(spark: SparkSession, tables_dir: str, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """The stored pages walked one page number per wave, with the wave that kept each page."""
    counts = pagination.page_item_counts(_pages(spark, tables_dir), sel)
    return pagination.paginate_by_waves(counts)


def crawl_in_waves(spark: SparkSession, tables_dir: str, fetcher: Callable | None = None,
                   max_pages: int | None = None, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """Crawl listings wave by wave: wave n fetches page n only for listings still active.

    A listing stops before a page that fails or has no items and after a page whose item
    count differs from the previous page's. With a ``fetcher`` each wave fetches and
    parses only that wave's pages, materialized each wave (a checkpoint, and a freshly
    written table every eighth wave); without one the stored crawl answers and is parsed once. The result
    holds the kept pages' items with the wave that kept them. A live crawl goes on until no
    listing is active; with ``max_pages``, listings active beyond it are an error.
    """
    listings = read_table(spark, tables_dir, "listings").select("listing_id", "base_url")
    stored = _pages(spark, tables_dir)
    if fetcher is None:
        return _replay_waves(listings, stored, sel)
    active = listings.withColumn("prev_items", F.lit(None).cast("int"))
    kept_parts: list[DataFrame] = []
    for wave in itertools.count(1):
        if max_pages is not None and wave > max_pages:
            if not active.isEmpty():
                raise RuntimeError(f"listings still have pages after page {max_pages}")
            break
        urls = fetch.expand_pages(active, wave, wave).join(active.select("listing_id", "prev_items"), "listing_id")
        # Fetched once per wave: the responses feed both the parse and the join below.
        fetched = materialize_step(fetch.fetch_urls(urls, fetcher).withColumnRenamed("body", "html"), wave,
                                   f"wave-{wave}-fetched")
        ok = fetched.filter((F.col("status") == 200) & F.col("html").isNotNull())
        parsed = parse_pages(ok, sel).join(ok.select("listing_id", "page_no", "prev_items"), ["listing_id", "page_no"])
        page = materialize_step(parsed.filter(F.col("has_container") & (F.col("n_items") > 0))
                                .withColumn("wave", F.lit(wave)), wave, f"wave-{wave}-pages")
        if page.isEmpty():
            break
        kept_parts.append(page.select("listing_id", "page_no", "wave", "items"))
        # Derived from this wave's materialized pages, so its lineage stays one wave long.
        active = (page.filter(F.col("prev_items").isNull() | (F.col("n_items") == F.col("prev_items")))
                  .select("listing_id", F.col("n_items").alias("prev_items"))
                  .join(listings, "listing_id"))
    if not kept_parts:
        return spark.createDataFrame([], "listing_id BIGINT, page_no INT, item_pos INT, wave INT, "
                                         "name STRING, price_raw STRING, stock_raw STRING, thickness_raw STRING, "
                                         "href STRING, image_url STRING")
    pages = kept_parts[0]
    for part in kept_parts[1:]:
        pages = pages.unionByName(part)
    return _with_wave_last(explode_items(pages, "wave"))


def _with_wave_last(items: DataFrame) -> DataFrame:
    return items.select(*[c for c in items.columns if c != "wave"], "wave")


def _replay_waves(listings: DataFrame, stored: DataFrame, sel: Selectors) -> DataFrame:
    """The wave walk answered by a stored crawl: the latest stored fetch of every page
    of the listings is parsed once, the waves walk the narrow item counts, and the kept
    pages' items are returned with their wave."""
    latest = fetch.latest_stored_pages(stored.join(listings.select("listing_id"), "listing_id", "left_semi"))
    ok = latest.filter((F.col("status") == 200) & F.col("html").isNotNull())
    parsed = checkpoint(parse_pages(ok, sel))
    counts = (
        latest.select("listing_id", "page_no", "status")
        .join(parsed.select("listing_id", "page_no", "has_container", "n_items"), ["listing_id", "page_no"], "left")
        .select("listing_id", "page_no", "status", F.coalesce("has_container", F.lit(False)).alias("has_container"),
                F.coalesce("n_items", F.lit(0)).alias("n_items"))
    )
    kept = pagination.paginate_by_waves(counts).select("listing_id", "page_no", "wave")
    # The hint keeps Spark from collecting the parsed pages, whose size it underrates, for a broadcast.
    return _with_wave_last(explode_items(parsed.join(kept.hint("shuffle_hash"), ["listing_id", "page_no"]), "wave"))


BUILD_COLUMNS: tuple[str, ...] = (
    "seq", "date_received", "site_name", "name", "stone_type", "color", "availability", "thickness",
    "thickness_deviation", "price", "card_url", "image_url", "image_bytes",
)


def build_catalog_from(pages: DataFrame, listings: DataFrame, fetches: DataFrame, run_ts: str = DEFAULT_RUN_TS,
                       profile: Profile = DEFAULT_PROFILE, sel: Selectors = DEFAULT_SELECTORS,
                       with_bytes: bool = True) -> DataFrame:
    """Typed, de-duplicated, classified catalog of one crawl run, with photo bytes.

    Stored pages are parsed once; the cutoff keeps the crawler's pages; every kept item
    gets its crawl position; the first item per card link is kept (a grouped minimum
    combined map-side); fields are cleaned by built-in expressions; colours missing
    from names come from the photos; photo bytes are shuffled once, to be attached last. ``with_bytes=False`` leaves them out.
    """
    linked = card_ops.with_card_url(pagination.crawl_items(pages, sel), listings)
    firsts = card_ops.first_per_key(linked, "card_url", ["seq"])
    # Read twice below, for rows with and without a colour of their own.
    cleaned = checkpoint(card_ops.catalog_columns(firsts, run_ts, profile).drop("color"))
    colored = colors.fill_color(cleaned, fetches, profile)
    if not with_bytes:
        return colored.select(*[c for c in BUILD_COLUMNS if c != "image_bytes"])
    bodies = colors.chosen_bodies(fetches).withColumnRenamed("body", "image_bytes").where("image_url <> ''")
    return colored.join(bodies, "image_url", "left").select(*BUILD_COLUMNS)


def build_catalog(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS,
                  profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The typed, de-duplicated, classified catalog of one crawl run of the stored pages."""
    return build_catalog_from(_pages(spark, tables_dir), read_table(spark, tables_dir, "listings"),
                              read_table(spark, tables_dir, "image_fetches"), run_ts, profile)
