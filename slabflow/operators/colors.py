"""Photo colours: the body chosen per image URL, its pixels, its dominant pixel, palette
names, and filling name-less card colours from photos.

Plan shape: photos are decoded where the fetch log is read, and only the small results are
grouped by URL, so no photo bytes cross a shuffle for a colour. Everything after that is
built-in expressions and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabflow.functions.palette import nearest_anchor
from slabflow.functions.text import classify_color
from slabflow.operators.cards import CARD_KEY, distinct_cards
from slabflow.operators.marks import likely_matches
from slabflow.profile import DEFAULT_PROFILE, Profile
from slabflow.session import spread_by
from slabflow.sources.images import decode_latest, distinct_colors, pixel_table, summaries


def usable_fetch(fetches: DataFrame) -> DataFrame:
    """Fetches that delivered a photo: status 200 and a non-empty body."""
    return fetches.filter((F.col("status") == 200) & F.col("body").isNotNull() & (F.length("body") > 0))


def chosen_bodies(fetches: DataFrame) -> DataFrame:
    """(image_url, body): the body of the latest usable fetch of each URL."""
    return (
        spread_by(usable_fetch(fetches.select("image_url", "status", "body", "fetched_at")), "image_url")
        .groupBy("image_url")
        .agg(F.max_by("body", "fetched_at").alias("body"))
    )


def attach_image_bytes(cards: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per distinct non-empty image URL of the cards: chosen bytes and fetch count."""
    urls = cards.select("image_url").filter(F.col("image_url") != "").distinct()
    fetch_counts = (
        fetches.select("image_url", "status", "content_type", "body", "fetched_at")
        .join(urls, "image_url", "left_semi")
        .groupBy("image_url")
        .agg(
            F.count_distinct("fetched_at").alias("n_fetches"),
            F.max_by(F.when((F.col("status") == 200) & (F.length("body") > 0), F.col("body")),
                     F.when((F.col("status") == 200) & (F.length("body") > 0), F.col("fetched_at"))).alias("image_bytes"),
        )
    )
    return (
        urls.join(fetch_counts, "image_url", "left")
        .select("image_url", "image_bytes", F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches"))
    )


def image_pixels(fetches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return pixel_table(decode_latest(usable_fetch(fetches), profile.image_size, whole=True))


def image_summaries(fetches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per URL with a usable fetch: decoded or not, and its dominant pixel."""
    return summaries(decode_latest(usable_fetch(fetches), profile.image_size))


def dominant_color(fetches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return image_summaries(fetches, profile).filter("decoded").select(
        "image_url", "r", "g", "b", "a", "n_pixels", "first_pos")


def nearest_color(fetches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every distinct RGB value of the decoded photos with its nearest palette label."""
    colors = distinct_colors(decode_latest(usable_fetch(fetches), profile.image_size, whole=True))
    best = nearest_anchor("r", "g", "b", profile)
    return colors.select("r", "g", "b", best["label"].alias("label"), best["dist"].alias("dist"))


def label_dominant(photos: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    best = nearest_anchor("r", "g", "b", profile)
    return photos.filter("decoded").select("image_url", "r", "g", "b", best["label"].alias("label"))


def image_colors(fetches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return label_dominant(image_summaries(fetches, profile), profile)


def fill_color(df: DataFrame, fetches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``name_color``, ``color`` and ``color_source`` to rows with name and image_url.

    A colour from the name is never replaced; otherwise the photo's label is used when
    the photo decodes; otherwise the colour stays ''. Only rows that need a photo's colour
    go through the join with the photos, and only their photos are decoded.
    """
    named = df.withColumn("name_color", classify_color("name", profile))
    open_rows = (F.col("name_color") == "") & (F.coalesce("image_url", F.lit("")) != "")
    needed = likely_matches(fetches, named.filter(open_rows).select("image_url"), "image_url")
    labels = image_colors(needed, profile).select("image_url", F.col("label").alias("color"))
    from_photo = named.filter(F.coalesce(open_rows, F.lit(False))).join(labels, "image_url", "left").withColumns({
        "color_source": F.when(F.col("color").isNotNull(), "image").otherwise("none"),
        "color": F.coalesce("color", F.lit("")),
    })
    from_name = named.filter(~F.coalesce(open_rows, F.lit(False))).withColumns({
        "color": F.coalesce("name_color", F.lit("")),
        "color_source": F.when(F.col("name_color") != "", "name").otherwise("none"),
    })
    return from_name.unionByName(from_photo)


def fill_color_from_image(cards: DataFrame, fetches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    rows = distinct_cards(cards.select(*CARD_KEY, "name", "image_url"))
    return fill_color(rows, fetches, profile).select(*CARD_KEY, "name_color", "color")
