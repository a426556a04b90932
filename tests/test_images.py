"""Photo decoding, dominant pixel and palette labels on PNGs built in the test."""

import struct
import zlib

import numpy as np
import pytest

from slabflow.operators import colors
from slabflow.sources.images import decode_png, dominant_pixel, image_grid


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def _filter_rows(raw: np.ndarray, bpp: int, filters) -> bytes:
    """Encode rows with PNG filters (cycling through ``filters``)."""
    h = raw.shape[0]
    out = bytearray()
    prev = np.zeros(raw.shape[1], dtype=np.int32)
    for y in range(h):
        f = filters[y % len(filters)]
        line = raw[y].astype(np.int32)
        left = np.concatenate([np.zeros(bpp, dtype=np.int32), line[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, dtype=np.int32), prev[:-bpp]])
        if f == 0:
            enc = line
        elif f == 1:
            enc = line - left
        elif f == 2:
            enc = line - prev
        elif f == 3:
            enc = line - ((left + prev) >> 1)
        else:
            p = left + prev - upleft
            pa, pb, pc = np.abs(p - left), np.abs(p - prev), np.abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            enc = line - pred
        out.append(f)
        out += (enc & 0xFF).astype(np.uint8).tobytes()
        prev = line
    return bytes(out)


def make_png(pixels: np.ndarray, color_type: int, filters=(0,), palette=None, trns=None) -> bytes:
    h, w = pixels.shape[:2]
    ch = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[color_type]
    raw = pixels.reshape(h, w * ch).astype(np.uint8)
    body = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0))
    if palette is not None:
        body += _chunk(b"PLTE", bytes(np.asarray(palette, dtype=np.uint8).reshape(-1)))
    if trns is not None:
        body += _chunk(b"tRNS", bytes(trns))
    body += _chunk(b"IDAT", zlib.compress(_filter_rows(raw, ch, filters)))
    return body + _chunk(b"IEND", b"")


def test_rgb_all_filters_round_trip():
    rng = np.random.default_rng(1)
    px = rng.integers(0, 256, size=(50, 50, 3), dtype=np.uint8)
    for filters in [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)]:
        rgba, alpha = decode_png(make_png(px, 2, filters))
        assert not alpha
        assert np.array_equal(rgba[..., :3], px)


def test_grey_rgba_palette():
    grey = np.arange(2500, dtype=np.uint32).reshape(50, 50) % 256
    rgba, alpha = decode_png(make_png(grey[..., None], 0))
    assert not alpha and np.array_equal(rgba[..., 0], grey) and np.array_equal(rgba[..., 2], grey)
    px = np.zeros((50, 50, 4), dtype=np.uint8)
    px[..., 0], px[..., 3] = 10, 128
    rgba, alpha = decode_png(make_png(px, 6, (4,)))
    assert alpha and rgba[0, 0].tolist() == [10, 0, 0, 128]
    idx = (np.arange(2500) % 3).reshape(50, 50, 1)
    rgba, alpha = decode_png(make_png(idx, 3, palette=[(1, 2, 3), (4, 5, 6), (7, 8, 9)]))
    assert not alpha and rgba[0, 1].tolist() == [4, 5, 6, 255]


def test_undecodable_bodies():
    px = np.full((50, 50, 3), 7, dtype=np.uint8)
    png = make_png(px, 2)
    assert decode_png(png[: len(png) // 2]) is None
    assert decode_png(b"") is None
    assert decode_png(b"RIFF\x90\x01\x00\x00WEBPVP8 ") is None
    assert decode_png(b"<html>error</html>") is None
    broken = bytearray(png)
    broken[20] ^= 0xFF  # corrupt the header so its checksum fails
    assert decode_png(bytes(broken)) is None
    # A missing trailer after complete image data still decodes.
    assert decode_png(png[:-12]) is not None


def test_resize_keeps_one_colour():
    px = np.zeros((137, 301, 3), dtype=np.uint8)
    px[...] = (12, 200, 99)
    grid, alpha = image_grid(make_png(px, 2, (1,)))
    assert grid.shape == (2500, 4) and {tuple(p[:3]) for p in grid.tolist()} == {(12, 200, 99)}


def test_dominant_tie_takes_earliest():
    px = np.zeros((50, 50, 3), dtype=np.uint8)
    px[25:, :] = (255, 0, 0)  # exactly half red, half black: black appears first
    grid, alpha = image_grid(make_png(px, 2))
    assert dominant_pixel(grid, alpha) == (0, 0, 0, None, 1250, 0)
    px[:25, :] = (0, 0, 255)
    px[:, :1] = (255, 0, 0)
    grid, alpha = image_grid(make_png(px, 2))
    r, g, b, a, n, first = dominant_pixel(grid, alpha)
    assert (r, g, b, n, first) == (255, 0, 0, 1250 + 25, 0)


def test_alpha_takes_part_in_the_count():
    px = np.zeros((50, 50, 4), dtype=np.uint8)
    px[..., 3] = 255
    px[:20, :, 3] = 0  # 1000 transparent black, 1500 opaque black
    grid, alpha = image_grid(make_png(px, 6))
    assert dominant_pixel(grid, alpha) == (0, 0, 0, 255, 1500, 1000)


@pytest.fixture()
def fetch_rows(spark):
    def build(rows):
        return spark.createDataFrame(
            rows, "image_url STRING, status INT, content_type STRING, body BINARY, fetched_at TIMESTAMP_NTZ")
    return build


def test_latest_usable_fetch_wins(spark, fetch_rows):
    import datetime as dt
    white = make_png(np.full((50, 50, 3), 250, dtype=np.uint8), 2)
    red = make_png(np.full((50, 50, 3), (200, 30, 30), dtype=np.uint8), 2)
    t = [dt.datetime(2026, 11, d) for d in (2, 3, 4, 5)]
    rows = [("u1", 200, "image/png", white, t[0]), ("u1", 200, "image/png", red, t[1]),
            ("u1", 503, None, None, t[2]), ("u1", 200, "text/html", b"", t[3]),
            ("u2", 200, "image/jpeg", red[:40], t[0]), ("u3", None, None, None, t[0]),
            ("u4", 404, "text/html", b"<html>error</html>", t[0])]
    got = {r.image_url: (r.r, r.g, r.b, r.label) for r in colors.image_colors(fetch_rows(rows)).collect()}
    assert got == {"u1": (200, 30, 30, "Коричневый")}
    from slabflow.operators.reports import image_fetch_report
    outcome = {r.image_url: (r.outcome, r.n_fetches) for r in image_fetch_report(fetch_rows(rows)).collect()}
    assert outcome == {"u1": ("decoded", 4), "u2": ("undecodable", 1), "u3": ("request_error", 1),
                       "u4": ("http_error", 1)}


def _write_with_java(spark, path, fmt, rgb, size=(64, 40)):
    """Write a one-colour image file with the JVM's own encoder (JPEG needs no Python codec)."""
    jvm = spark.sparkContext._jvm
    img = jvm.java.awt.image.BufferedImage(size[0], size[1], 1)
    value = (rgb[0] << 16) | (rgb[1] << 8) | rgb[2]
    for y in range(size[1]):
        for x in range(size[0]):
            img.setRGB(x, y, value)
    jvm.javax.imageio.ImageIO.write(img, fmt, jvm.java.io.File(path))


def test_image_files_jpeg_and_png(spark):
    import os
    import tempfile
    from slabflow.sources.images import read_image_files
    from slabflow.operators.colors import label_dominant
    folder = tempfile.mkdtemp(prefix="photos-")
    _write_with_java(spark, os.path.join(folder, "red.jpg"), "jpg", (255, 0, 0))
    _write_with_java(spark, os.path.join(folder, "grey.png"), "png", (128, 128, 128))
    with open(os.path.join(folder, "broken.jpg"), "wb") as f:
        f.write(b"\xff\xd8\xff\xe0 made-up truncated data")
    got = {os.path.basename(r.image_url): r.label for r in label_dominant(read_image_files(spark, folder)).collect()}
    assert got == {"red.jpg": "Красный", "grey.png": "Серый"}


def test_photo_reuse_report(spark, fetch_rows):
    import datetime as dt
    from slabflow.operators.reports import photo_reuse_report
    a = make_png(np.full((50, 50, 3), 1, dtype=np.uint8), 2)
    b = make_png(np.full((50, 50, 3), 2, dtype=np.uint8), 2)
    t1, t2 = dt.datetime(2026, 11, 2), dt.datetime(2026, 11, 3)
    fetches = fetch_rows([("u1", 200, "image/png", a, t1), ("u2", 200, "image/jpeg", a, t1),
                          ("u3", 200, "image/png", a, t1), ("u3", 200, "image/png", b, t2),
                          ("u4", 200, "image/png", b, t1), ("u5", 404, "text/html", a, t2)])
    cards = spark.createDataFrame([(1, 1, i, u) for i, u in enumerate(["u1", "u1", "u2", "u4", "u9"])] + [(1, 1, 0, "u1")],
                                  "listing_id BIGINT, page_no INT, item_pos INT, image_url STRING")
    got = sorted((r.n_urls, r.first_url, r.n_cards, r.size_bytes) for r in photo_reuse_report(cards, fetches).collect())
    assert got == [(2, "u1", 3, len(a)), (2, "u3", 1, len(b))]


def test_jpeg_bodies_give_pixels_and_colours(spark, fetch_rows, tmp_path):
    import datetime as dt
    from slabflow.operators.reports import image_fetch_report
    _write_with_java(spark, str(tmp_path / "red.jpg"), "jpg", (255, 0, 0))
    jpeg = (tmp_path / "red.jpg").read_bytes()
    white = make_png(np.full((50, 50, 3), 250, dtype=np.uint8), 2)
    t1, t2 = dt.datetime(2026, 11, 2), dt.datetime(2026, 11, 3)
    # The truncated photo is made up for the test.
    fetches = fetch_rows([("u1", 200, "image/png", white, t1), ("u1", 200, "image/png", jpeg, t2), ("u2", 200, None, white, t2),
                          ("u2", 200, None, jpeg, t1), ("u3", 200, "image/jpeg", jpeg[:60], t1)])
    assert {r.image_url: r.label for r in colors.image_colors(fetches).collect()} == {"u1": "Красный", "u2": "Белый"}
    assert {r.image_url: r.outcome for r in image_fetch_report(fetches).collect()} == {
        "u1": "decoded", "u2": "decoded", "u3": "undecodable"}
    assert {r.image_url: r["count"] for r in colors.image_pixels(fetches).groupBy("image_url").count().collect()} == {
        "u1": 2500, "u2": 2500}


def test_interlaced_png_gives_pixels(spark, fetch_rows, tmp_path):
    import datetime as dt
    jvm, path = spark.sparkContext._jvm, str(tmp_path / "interlaced.png")
    image = jvm.java.awt.image.BufferedImage(50, 50, 1)
    for k in range(2500):
        image.setRGB(k % 50, k // 50, k)
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName("png").next()
    options = writer.getDefaultWriteParam()
    options.setProgressiveMode(1)
    stream = jvm.javax.imageio.ImageIO.createImageOutputStream(jvm.java.io.File(path))
    writer.setOutput(stream)
    writer.write(None, jvm.javax.imageio.IIOImage(image, None, None), options)
    stream.close()
    with open(path, "rb") as file:
        body = file.read()
    # The second photo is cut short for the test.
    fetches = fetch_rows([("u1", 200, None, body, dt.datetime(2026, 11, 2)), ("u2", 200, None, body[:300], dt.datetime(2026, 11, 2))])
    assert decode_png(body) is None
    got = {r.pos: (r.r, r.g, r.b, r.a) for r in colors.image_pixels(fetches).where("image_url = 'u1'").collect()}
    assert got == {k: (0, k >> 8, k & 255, None) for k in range(2500)}


def test_only_needed_rows_pass_the_marks(spark):
    from slabflow.operators.marks import likely_matches
    rows = spark.range(20_000).selectExpr("CASE WHEN id % 50 = 0 THEN NULL ELSE concat('u', id) END AS url", "id")
    wanted = rows.where("id % 10 = 3").select("url").unionByName(rows.select("url").limit(0)).unionByName(rows.where("id = 0").select("url"))
    got = {r["id"] for r in likely_matches(rows, wanted, "url").collect()}
    assert got >= set(range(3, 20_000, 10)) and len(got) < 2010 and likely_matches(rows, wanted.limit(0), "url").count() == 0


def test_colour_fill_uses_photos_only_where_the_name_has_none(spark, fetch_rows):
    import datetime as dt
    red = make_png(np.full((50, 50, 3), (255, 0, 0), dtype=np.uint8), 2)
    fetches = fetch_rows([("u1", 200, "image/png", red, dt.datetime(2026, 11, 2)), ("u2", 404, None, None, dt.datetime(2026, 11, 2))])
    rows = spark.createDataFrame([(1, "White Marble", "u1"), (2, "Marble", "u1"), (3, "Marble", "u2"), (4, "Marble", ""), (5, "Marble", "u9")],
                                 "k INT, name STRING, image_url STRING")
    got = {r.k: (r.color, r.color_source) for r in colors.fill_color(rows, fetches).collect()}
    assert got == {1: ("Белый", "name"), 2: ("Красный", "image"), 3: ("", "none"), 4: ("", "none"), 5: ("", "none")}


def test_paeth_photo_decodes_fast():
    import time
    photo = np.random.default_rng(3).integers(0, 256, (400, 600, 3)).astype(np.uint8)
    body = make_png(photo, 2, filters=(4,))
    started = time.process_time()
    decoded, _ = decode_png(body)
    assert time.process_time() - started < 1
    assert (decoded[..., :3] == photo).all()
