"""Loading jobs: shaping the processed catalog, assigning IDs, splitting it into the
images, main and details tables and merging each into its stored table; CSV hand-over
and relational-database variants; the whole crawl-to-tables run.

Merged tables are written to new folders (never over the table being read) under the
``out_dir`` given, or a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from slabflow.operators import publish, reports, tables
from slabflow.operators.tables import SPLIT_REQUIRED
from slabflow.plans.pages import build_catalog_from
from slabflow.profile import CATALOG_COLUMNS, CATALOG_TYPES, DEFAULT_PROFILE, DEFAULT_RUN_TS, Profile
from slabflow.session import read_table, work_dir
from slabflow.sinks import jdbc
from slabflow.sinks.csv import write_csv as write_csv_folder
from slabflow.sinks.objects import ObjectStore
from slabflow.sources.csv import read_csv as read_csv_file

# Stored table of each split table.
STORED_TABLES: dict[str, str] = {"images": "catalog_images", "main": "catalog_main", "details": "catalog_details"}

# Column types of each split table.
SPLIT_TYPES: dict[str, dict[str, str]] = {
    name: {c: ("string" if c == "ID" else CATALOG_TYPES[c]) for c in cols}
    for name, cols in DEFAULT_PROFILE.table_split.items()
}


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "linked_rows")


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed catalog in canonical column order, without image bytes."""
    return tables.select_columns(_rows(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed catalog, checked to have every column the split needs."""
    return tables.require_columns(_rows(spark, tables_dir), SPLIT_REQUIRED)


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every processed catalog row with a fixed random UUID4."""
    return tables.assign_ids(_rows(spark, tables_dir))


def split_tables(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The main table of the split (the images and details tables share its IDs)."""
    return tables.split_tables(tables.assign_ids(_rows(spark, tables_dir)), profile)["main"]


def upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored main table merged with the change batch, written to a new folder."""
    out_dir = out_dir or work_dir(spark, "upsert")
    merged = tables.upsert(read_table(spark, tables_dir, "catalog_main"), read_table(spark, tables_dir, "main_updates"))
    return tables.write_table(merged, f"{out_dir}/catalog_main")


def load_rows(rows: DataFrame, stored: Mapping[str, DataFrame], out_dir: str,
              profile: Profile = DEFAULT_PROFILE) -> dict[str, DataFrame]:
    """Identify, split and merge processed rows into the stored tables.

    Required columns are checked first (nothing is written when any is missing); IDs
    are assigned once and materialized; empty text and NaN become NULL; each merged
    table is written, in load order, to its own new folder and read back.
    """
    tables.require_columns(rows, SPLIT_REQUIRED)
    identified = tables.assign_ids(tables.select_columns(rows))
    split = tables.split_tables(tables.clean_for_load(identified), profile)
    merged: dict[str, DataFrame] = {}
    for name in profile.load_order:
        merged[name] = tables.write_table(tables.merge_by_key(stored[name], split[name]), f"{out_dir}/{name}")
    return merged


def _stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, table) for name, table in STORED_TABLES.items()}


def load_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Processed catalog loaded into the three stored tables; returns the merged main."""
    out_dir = out_dir or work_dir(spark, "load")
    return load_rows(_rows(spark, tables_dir), _stored(spark, tables_dir), out_dir, profile)["main"]


def load_catalog_csv(spark: SparkSession, csv_path: str, stored: Mapping[str, DataFrame], out_dir: str,
                     profile: Profile = DEFAULT_PROFILE) -> dict[str, DataFrame]:
    """Load a processed-catalog CSV hand-over file (display headers) into the tables.

    A value that does not fit its column's type is an error, not a NULL.
    """
    rows = read_csv_file(spark, csv_path, CATALOG_TYPES, profile, strict=True)
    return load_rows(rows, stored, out_dir, profile)


def load_catalog_jdbc(rows: DataFrame, url: str, db_tables: Mapping[str, str] = STORED_TABLES,
                      properties: Mapping[str, str] | None = None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Upsert the split catalog into database tables, one transaction per table, in
    load order; returns the main table read back."""
    tables.require_columns(rows, SPLIT_REQUIRED)
    identified = tables.assign_ids(tables.select_columns(rows))
    split = tables.split_tables(tables.clean_for_load(identified), profile)
    for name in profile.load_order:
        jdbc.upsert_jdbc(split[name], url, db_tables[name], "ID", properties)
    return jdbc.read_jdbc(rows.sparkSession, url, db_tables["main"], properties)


def upsert_main_jdbc(batch: DataFrame, url: str, table: str = "catalog_main",
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """Apply a main-table change batch inside the database; returns the table read back."""
    jdbc.upsert_jdbc(tables.latest_per_key(batch), url, table, "ID", properties)
    return jdbc.read_jdbc(batch.sparkSession, url, table, properties)


def export_split_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Write the identified images, main and details tables as CSV folders; returns
    them read back and joined on ID."""
    out_dir = out_dir or work_dir(spark, "export")
    split = tables.split_tables(tables.assign_ids(_rows(spark, tables_dir)), profile)
    back = {}
    for name in profile.load_order:
        write_csv_folder(split[name], f"{out_dir}/{name}_table", None)
        back[name] = read_csv_file(spark, f"{out_dir}/{name}_table", SPLIT_TYPES[name], None)
    joined = back["images"].join(back["main"], "ID").join(back["details"], "ID")
    return joined.select("ID", *CATALOG_COLUMNS)


def write_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
              profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Write the processed catalog as a headered CSV folder; returns it read back."""
    out_dir = out_dir or work_dir(spark, "csv")
    path = f"{out_dir}/processed_data"
    write_csv_folder(tables.select_columns(_rows(spark, tables_dir)), path, profile)
    return read_csv_file(spark, path, CATALOG_TYPES, profile)


def split_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs missing from some of the three stored tables."""
    s = _stored(spark, tables_dir)
    return reports.split_integrity_check(s["main"], s["details"], s["images"])


def crawl_and_load(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS,
                   store: ObjectStore | None = None, out_dir: str | None = None,
                   profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Stored pages to the three merged tables in one job: build, publish, load.

    Each stage's result is materialized before the next starts, so an error stops the
    run before later stages write anything. Returns the merged images table.
    """
    from slabflow.plans.publishing import default_store
    from slabflow.session import checkpoint

    store = store or default_store(spark, profile)
    out_dir = out_dir or work_dir(spark, "crawl-load")
    fetches = read_table(spark, tables_dir, "image_fetches")
    catalog = checkpoint(build_catalog_from(
        read_table(spark, tables_dir, "listing_pages"), read_table(spark, tables_dir, "listings"),
        fetches, run_ts, profile, with_bytes=False))
    keyed = publish.with_object_keys(catalog, fetches, profile)
    published = checkpoint(publish.publish_keys(keyed, fetches, store, None, profile))
    linked = published.select(*[c for c in CATALOG_COLUMNS if c != "image_link"], "image_link")
    return load_rows(linked, _stored(spark, tables_dir), out_dir, profile)["images"].select(
        "ID", "image_url", "image_link")
