"""Photos linked by picture and by colour, against comparing all of them; palettes of small photos."""

import datetime as dt

import numpy as np
import pytest

from slabflow.operators import photo_colors
from slabflow.operators.colors import image_colors
from tests.test_images import make_png

T0 = dt.datetime(2026, 11, 2)


def fetched(spark, photos):
    rows = [(url, 200, make_png(photo.astype(np.uint8), 2), T0) for url, photo in photos.items()] + [("bad", 200, b"no photo", T0)]
    return spark.createDataFrame(rows + rows[:3], "image_url STRING, status INT, body BINARY, fetched_at TIMESTAMP_NTZ")


def test_nearest_colours_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    colors = [*rng.integers(0, 256, (40, 3)).tolist(), *rng.integers(100, 110, (40, 3)).tolist(), *[[7, 7, 7]] * 15, [255, 255, 255]]
    fetches = fetched(spark, {f"u{k}": np.full((50, 50, 3), color) for k, color in enumerate(colors)})
    own = {r["image_url"]: (r["r"], r["g"], r["b"]) for r in image_colors(fetches).collect()}
    got = {(r["image_url"], r["rank"]): (r["dist"], r["similar_url"]) for r in photo_colors.similar_slab_colors(fetches).collect()}
    want = {(url, k + 1): near for url, color in own.items() for k, near in enumerate(sorted(
        (sum((x - y) ** 2 for x, y in zip(color, other)), name) for name, other in own.items() if name != url)[:10])}
    assert got == want
    few = photo_colors.similar_slab_colors(fetches.where("image_url IN ('u1', 'u2')")).collect()
    assert sorted((r["image_url"], r["rank"], r["similar_url"]) for r in few) == [("u1", 1, "u2"), ("u2", 1, "u1")]


def test_palettes(spark):
    five = np.zeros((50, 50, 3), int)
    for k, (size, color) in enumerate([(30, (255, 0, 0)), (10, (0, 0, 255)), (5, (0, 255, 0)), (4, (9, 9, 9)), (1, (10, 9, 9))]):
        start = (0, 30, 40, 45, 49)[k]
        five[start:start + size] = color
    noise = np.random.default_rng(3).integers(0, 256, (50, 50, 3))
    got = photo_colors.photo_palettes(fetched(spark, {"five": five, "noise": noise})).collect()
    assert sorted((r["r"], r["g"], r["b"], r["share"], r["label"]) for r in got if r["image_url"] == "five") == [
        (0, 0, 255, 0.2, "Синий"), (0, 255, 0, 0.1, "Зеленый"), (9, 9, 9, 0.08, "Черный"), (10, 9, 9, 0.02, "Черный"), (255, 0, 0, 0.6, "Красный")]
    shares = [r["share"] for r in got if r["image_url"] == "noise"]
    assert len(shares) == 5 and sum(shares) == pytest.approx(1) and {r["image_url"] for r in got} == {"five", "noise"}


def test_median_cut_by_hand():
    # Channel r: 1 2 2 2 is cut below its median, which is also its maximum.
    pixels = np.array([[1, 0, 0], [2, 0, 0], [2, 1, 0], [2, 0, 0]])
    assert sorted(photo_colors.median_cut(pixels, 2)) == [(1, 0, 0, 1), (2, 0, 0, 3)]
    assert sorted(photo_colors.median_cut(pixels, 5)) == [(1, 0, 0, 1), (2, 0, 0, 2), (2, 1, 0, 1)]
