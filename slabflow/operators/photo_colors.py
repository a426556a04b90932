"""Photos by colour: the photos closest in colour to each one, and palettes of several colours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabflow.functions.batches import small_batches
from slabflow.functions.palette import nearest_anchor
from slabflow.operators.colors import image_colors, usable_fetch
from slabflow.operators.sequence import with_position
from slabflow.profile import DEFAULT_PROFILE, Profile
from slabflow.session import checkpoint, ship_package
from slabflow.sources.images import decode_latest, unpack_grid

NEIGHBOURS = 10
PALETTE_COLORS = 5
_RGB = ["r", "g", "b"]


def similar_slab_colors(fetches: DataFrame, count: int = NEIGHBOURS, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The ``count`` other photos closest in colour to each photo, by rank.

    Photos are ranked by squared distance of their dominant colours, then by URL. The list
    depends on the colour alone, but for the photo itself, so it is made once for each colour.
    """
    photos = checkpoint(image_colors(fetches, profile).select("image_url", *_RGB))
    lists = nearest_by_color(photos, count + 1)
    others = F.slice(F.filter("nearest", lambda other: other["image_url"] != F.col("image_url")), 1, count)
    return (photos.join(lists, _RGB).select("image_url", F.posexplode(others).alias("at", "other"))
            .select("image_url", (F.col("at") + 1).alias("rank"), F.col("other.image_url").alias("similar_url"), F.col("other.dist").alias("dist")))


def nearest_by_color(photos: DataFrame, count: int) -> DataFrame:
    """(r, g, b, nearest): the ``count`` photos closest to each colour that occurs, the nearest first.

    Colours are looked up in their own and the neighbouring cells of a grid. All photos outside
    these are farther away than a cell is wide, so a colour is done once ``count`` photos are
    nearer. The cells double in width for the others. They are few by then: colours with hardly
    any photo around them can't lie close together. Of a colour held by many photos only the
    first ``count`` URLs take part.

    Colours meet, not photos: each brings at least one photo, so the ``count`` nearest colours,
    by distance and first URL, hold all of the ``count`` nearest photos. ``at`` stands for that
    URL's place among all of them. Known colours visit the cells around their own, so that all
    that one colour meets are ranked in the task that joins them.
    """
    first = Window.partitionBy(*_RGB).orderBy("image_url")
    few = photos.withColumn("k", F.row_number().over(first)).where(F.col("k") <= count)
    listed = few.groupBy(*_RGB).agg(F.sort_array(F.collect_list("image_url")).alias("urls")).withColumn("first_url", F.col("urls")[0])
    known = checkpoint(with_position(listed, ["first_url"], "at").drop("first_url"))
    left = known.select(*_RGB)
    colors = known.count()
    width = 1
    while width < 256 and colors * (2 * width)**3 < 256**3:  # less than one colour in a cell to begin with, as colours cluster
        width *= 2
    found = []
    while True:
        cell = dict(zip("xyz", [F.floor(F.col(c) / width).cast("int") for c in _RGB]))
        visits = known.select("at", *_RGB)
        for name, own in cell.items():
            visits = visits.withColumn(name, F.explode(F.sequence(own - 1, own + 1) if width < 256 else F.array(own)))
        visits = visits.withColumnsRenamed({c: f"o{c}" for c in _RGB})
        dist = sum((F.col(c) - F.col(f"o{c}")) * (F.col(c) - F.col(f"o{c}")) for c in _RGB)
        best = Window.partitionBy(*cell, *_RGB).orderBy("dist", "at")
        # Without the hint Spark would collect the visits, whose number it underrates, for a broadcast.
        ranked = (left.withColumns(cell).hint("shuffle_hash").join(visits, [*cell]).select(*cell, *_RGB, dist.cast("int").alias("dist"), "at")
                  .withColumn("k", F.row_number().over(best)).where(F.col("k") <= count).join(known.select("at", "urls"), "at"))
        held = F.transform("urls", lambda url: F.struct(F.col("dist"), url.alias("image_url")))
        lists = checkpoint(ranked.groupBy(*_RGB).agg(F.slice(F.sort_array(F.flatten(F.collect_list(held))), 1, count).alias("nearest")))
        if width >= 256:
            found.append(lists)
            break
        done = (F.size("nearest") == count) & (F.element_at("nearest", -1)["dist"] < (width + 1) ** 2)
        found.append(lists.where(done))
        left = lists.where(~done).select(*_RGB)
        if left.isEmpty():
            break
        width *= 2
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every


def median_cut(pixels: np.ndarray, colors: int = PALETTE_COLORS) -> list[tuple[int, int, int, int]]:
    """(r, g, b, pixels) of up to ``colors`` boxes that hold similar pixels.

    The box with most pixels is split at the median of its widest channel, as long as there
    are too few boxes and one holds several colours.
    """
    boxes = [pixels.astype(np.int64)]
    while len(boxes) < colors:
        mixed = [(-len(box), *box.min(axis=0).tolist(), k) for k, box in enumerate(boxes) if (box != box[0]).any()]
        if not mixed:
            break
        box = boxes.pop(min(mixed)[-1])
        values = box[:, np.argmax(np.ptp(box, axis=0))]
        middle = np.sort(values)[(len(values) + 1) // 2 - 1]
        low = values < middle if middle == values.max() else values <= middle
        boxes += [box[low], box[~low]]
    return [(*((2 * box.sum(axis=0) + len(box)) // (2 * len(box))).tolist(), len(box)) for box in boxes]


def _palettes(batches: Iterator[pa.RecordBatch], colors: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        photos = ((url, unpack_grid(grid)[:, :3]) for url, grid in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        rows = [(url, *color[:3], color[3] / len(pixels)) for url, pixels in photos for color in median_cut(pixels, colors)]
        url, r, g, b, share = zip(*rows) if rows else ((),) * 5
        yield pa.RecordBatch.from_arrays([pa.array(url, pa.string()), *(pa.array(c, pa.int32()) for c in (r, g, b)), pa.array(share, pa.float64())],
                                         ["image_url", *_RGB, "share"])


def photo_palettes(fetches: DataFrame, colors: int = PALETTE_COLORS, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Up to ``colors`` main colours of every decodable photo, with their shares and names."""
    ship_package(fetches.sparkSession)
    decoded = decode_latest(usable_fetch(fetches), profile.image_size, whole=True).where("grid IS NOT NULL").select("image_url", "grid")
    made = decoded.mapInArrow(lambda it: _palettes(it, colors), "image_url STRING, r INT, g INT, b INT, share DOUBLE")
    return made.select("*", nearest_anchor(*_RGB, profile)["label"].alias("label"))
