"""Reports over processed catalog runs: prices across runs, link histories, reload
risk, per-type statistics, per-run and per-site summaries, approximate counts, versions of
the catalog, colours of trade names, and the repair of a partly failed load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slabflow.operators import history, reports
from slabflow.operators.tables import write_table
from slabflow.session import checkpoint, read_table, work_dir


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "linked_rows")


def price_changes_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link's price per run next to its price in the previous run it appeared in."""
    return reports.price_changes_between_runs(_rows(spark, tables_dir))


def card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link: first and last run seen, number of runs, rows and published photos."""
    return reports.card_history(_rows(spark, tables_dir))


def reload_duplicate_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming links already stored, which fresh random IDs would store a second time."""
    return reports.reload_duplicate_risk(_rows(spark, tables_dir), read_table(spark, tables_dir, "catalog_main"))


def catalog_stats_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and stock statistics per stone type and colour."""
    return reports.catalog_stats_by_type(_rows(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows, links, sites, rows with photos, and published and unpublished photos."""
    return reports.run_summary(_rows(spark, tables_dir))


def site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: rows, links, runs and average price."""
    return reports.site_summary(_rows(spark, tables_dir))


def approx_distinct_cards_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct links per site (HyperLogLog++)."""
    return reports.approx_distinct_cards_by_site(_rows(spark, tables_dir))


def approx_price_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated price quartiles and median per stone type."""
    return reports.approx_price_quantiles_by_type(_rows(spark, tables_dir))


def price_outliers_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows priced ten times above or below the median of their type and colour."""
    return reports.price_outliers_by_type(_rows(spark, tables_dir))


def field_fill_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each site's fields are filled per run, to catch selectors broken by changed pages."""
    return reports.field_fill_by_run(read_table(spark, tables_dir, "linked_rows"))


def same_photo_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slabs offered under several links with the same photo, and who asks least."""
    return reports.same_photo_offers(read_table(spark, tables_dir, "linked_rows"), read_table(spark, tables_dir, "image_fetches"))


def catalog_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's states over time; ``history.catalog_as_of`` looks up the catalog of any past run."""
    return history.catalog_versions(_rows(spark, tables_dir))


def trade_name_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The colour that each trade name stands for, as a dictionary for names without a colour keyword."""
    return history.trade_name_colors(_rows(spark, tables_dir))


def repair_partial_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete the stored details and images tables, written to a new folder; returns what was missing."""
    out_dir = out_dir or work_dir(spark, "repaired")
    main, details, images = (read_table(spark, tables_dir, f"catalog_{name}") for name in ("main", "details", "images"))
    repairs = checkpoint(history.missing_rows(main, details, images, _rows(spark, tables_dir)))
    write_table(history.with_restored(details, repairs, "details_state"), f"{out_dir}/details")
    write_table(history.with_restored(images, repairs, "images_state"), f"{out_dir}/images")
    return repairs
