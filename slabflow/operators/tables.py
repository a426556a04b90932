"""Catalog table shaping and loading: column order, casts, header renames, required
columns, row IDs, the three-table split and merges by key."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slabflow.profile import CATALOG_COLUMNS, CATALOG_TYPES, DEFAULT_PROFILE, Profile
from slabflow.session import checkpoint


class MissingColumnsError(KeyError):
    """A table lacks columns the next stage needs."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"missing columns: {', '.join(self.missing)}")


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every required column that is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
    return df


SPLIT_REQUIRED: tuple[str, ...] = (
    "image_url", "image_link", "name", "stone_type", "color", "price", "card_url", "site_name",
    "date_received", "availability", "thickness", "thickness_deviation",
)


def select_columns(df: DataFrame, order: Sequence[str] = CATALOG_COLUMNS, drop: Sequence[str] = ("image_bytes",)) -> DataFrame:
    """Canonical column order; the image bytes column is dropped when present."""
    require_columns(df, [c for c in order if c not in drop])
    return df.select(*[c for c in order if c not in drop])


def cast_columns(df: DataFrame, types: Mapping[str, str] = CATALOG_TYPES, strict: bool = True) -> DataFrame:
    """Cast columns by a type map.

    strict: every mapped column must exist and every non-NULL value must cast; text that
    does not fails the job with an error naming the column. Otherwise absent columns are
    skipped (never added) and bad values become NULL.
    """
    if strict:
        require_columns(df, list(types))
    casts: dict[str, Column] = {}
    for name, type_name in types.items():
        if name not in df.columns:
            continue
        c = F.col(name)
        cast = c.try_cast(type_name)
        if strict:
            # Fails the job on text that does not cast, whatever the session's ANSI setting.
            cast = F.when(c.isNotNull() & cast.isNull(),
                          F.raise_error(F.concat(F.lit(f"cannot cast {name} to {type_name}: "), c.cast("string")))
                          ).otherwise(cast)
        casts[name] = cast
    return df.withColumns(casts)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by ``{old: new}``; absent names are ignored, other columns keep theirs."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def headers_to_names(profile: Profile = DEFAULT_PROFILE) -> dict[str, str]:
    return {header: name for name, header in profile.csv_headers}


def names_to_headers(profile: Profile = DEFAULT_PROFILE) -> dict[str, str]:
    return dict(profile.csv_headers)


def uuid4_text(seed_hex: Column) -> Column:
    """Format 32 hex digits as a lower-case version-4 UUID (variant 8, 9, a or b)."""
    h = F.lower(seed_hex)
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3),
        F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )


def assign_ids(df: DataFrame, name: str = "ID", salt: str | None = None, materialize: bool = True) -> DataFrame:
    """Add a random UUID4 per row that stays fixed wherever the row is used afterwards.

    The UUID is a SHA-256 of a per-run random salt and the row's position in its
    partition, so task retries regenerate the same values and two rows never share one
    (a 122-bit hash, unlike a per-partition pseudo-random stream). The result is then
    checkpointed, so every later read of the table sees exactly the IDs first assigned.
    """
    salt = salt or secrets.token_hex(16)
    digest = F.sha2(F.concat(F.lit(salt + ":"), F.monotonically_increasing_id().cast("string")), 256)
    out = df.select(uuid4_text(digest).alias(name), *df.columns)
    return checkpoint(out) if materialize else out


def clean_for_load(df: DataFrame) -> DataFrame:
    """Empty text and NaN become NULL, as the database should store them."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType) and field.name != "ID":
            c = F.when(c != "", c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def split_tables(identified: DataFrame, profile: Profile = DEFAULT_PROFILE) -> dict[str, DataFrame]:
    """The images, main and details tables, each a projection of the identified rows.

    ``identified`` should be materialized (``assign_ids`` checkpoints it), so the three
    projections share one set of IDs.
    """
    require_columns(identified, ["ID", *SPLIT_REQUIRED])
    return {name: identified.select(*cols) for name, cols in profile.table_split.items()}


def latest_per_key(batch: DataFrame, key: str = "ID", order: str = "batch_seq") -> DataFrame:
    """Per key, the row with the largest ``order``; the order column is dropped.

    A grouped ``max_by`` combined map-side, so a key repeated many times in the batch
    is reduced before the shuffle.
    """
    rest = [c for c in batch.columns if c not in (key, order)]
    return (
        batch.groupBy(key)
        .agg(F.max_by(F.struct(*rest), F.col(order)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in rest])
    )


def merge_by_key(target: DataFrame, source: DataFrame, key: str = "ID") -> DataFrame:
    """Insert new keys and replace matched rows whole (NULLs included); delete nothing.

    ``source`` must hold one row per key. Stored rows not in the source pass through the
    anti-join unchanged. The hint keeps Spark from collecting the keys for a broadcast: it
    estimates them by the size of compressed files, and they may be many times larger.
    """
    kept = target.join(source.select(key).hint("merge"), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert(target: DataFrame, batch: DataFrame, key: str = "ID", order: str = "batch_seq") -> DataFrame:
    """Apply a change batch: per key the row with the largest ``order`` wins."""
    return merge_by_key(target, latest_per_key(batch, key, order), key)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
