"""Photos stored under keys named by their content, so that equal photos share one object and
no later crawl can overwrite another product's photo."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabflow.functions.text import object_link
from slabflow.operators.colors import usable_fetch
from slabflow.operators.marks import likely_matches
from slabflow.operators.publish import payload
from slabflow.profile import DEFAULT_PROFILE, Profile
from slabflow.session import checkpoint
from slabflow.sinks.objects import ObjectStore, write_objects


def store_photos_once(images: DataFrame, fetches: DataFrame, store: ObjectStore, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """``images`` with links to content-named objects, and each row's ``status``.

    Every distinct photo is written once, unless the store has it. A row without photo bytes
    ('no_image'), or whose photo could not be written ('failed'), keeps its link.
    """
    # Photos are hashed where they are read; only digests are grouped.
    needed = likely_matches(usable_fetch(fetches), images.where("image_url <> ''").select("image_url"), "image_url")
    digests = needed.groupBy("image_url").agg(F.max_by(F.sha2("body", 256), "fetched_at").alias("digest"))
    key = F.concat(F.lit(profile.key_prefix), "digest", F.lit(profile.key_suffix))
    keyed = checkpoint(images.join(digests.select("image_url", key.alias("object_key")), "image_url", "left").select(*images.columns, "object_key"))
    photos = keyed.where("object_key IS NOT NULL").groupBy("object_key").agg(F.min("image_url").alias("image_url"))
    written = checkpoint(write_objects(payload(photos, fetches), store, profile.max_upload_attempts, overwrite=False))
    stored = F.col("status").isin("written", "existing")
    return keyed.join(written.drop("attempts"), "object_key", "left").select(
        *[F.when(stored, object_link("object_key", profile)).otherwise(F.col(c)).alias(c) if c == "image_link" else c for c in images.columns],
        F.coalesce("status", F.lit("no_image")).alias("status"))


def stale_keys(listing: DataFrame, before: DataFrame, after: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Listed objects that a link of ``before`` pointed to and none of ``after`` does."""
    linked = lambda images: images.select(F.col("image_link").alias("link")).where("link IS NOT NULL").distinct()
    return (listing.withColumn("link", object_link("object_key", profile)).join(linked(before), "link", "left_semi")
            .join(linked(after), "link", "left_anti").select("object_key"))
