"""Photo decoding on the executors: fetched bodies to a 50x50 pixel grid.

PNG bodies are decoded with zlib and NumPy where the fetch log is read. JPEG bodies and
interlaced PNG bodies are written as files to the shared work folder and decoded by Spark's
``image`` source, which drops the alpha of interlaced grey photos. Each
image is bounded (at most 50x50 pixels after resizing), so its per-image reductions
(distinct colours, most frequent pixel) are done in the same task and no photo bytes cross
a shuffle. Decoding follows the content, never the URL or content type: a body that is
neither a complete PNG nor a readable JPEG gives no pixels.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabflow.functions.batches import small_batches
from slabflow.session import checkpoint, ship_package, work_dir
from slabflow.sinks.objects import ObjectStore, put_whole

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"

# Channels per PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray | None:
    """Scanline bytes with the row filters undone; None for an unknown filter."""
    data = np.frombuffer(raw, dtype=np.uint8, count=height * (stride + 1)).reshape(height, stride + 1)
    filters = data[:, 0]
    if filters.max() > 4:
        return None
    if not filters.any():
        return data[:, 1:].copy()
    if (filters == 2).all():
        return np.cumsum(data[:, 1:], axis=0, dtype=np.uint8)
    # A pixel depends on those to its left, above and above left, so all pixels of one
    # diagonal are restored together. One row and one column of zeros surround the image.
    width = stride // bpp
    padded = np.zeros((height + 1, width + 1, bpp), np.int16)
    padded[1:, 1:] = data[:, 1:].reshape(height, width, bpp)
    flat = padded.reshape(-1, bpp)
    for diagonal in range(height + width - 1):
        first, last = max(0, diagonal - width + 1), min(height - 1, diagonal)
        at = (first + 1) * (width + 1) + diagonal - first + 1
        span = (last - first) * width + 1

        def moved(back: int) -> np.ndarray:
            return flat[at - back:at - back + span:width]

        left, up, corner = moved(1), moved(width + 1), moved(width + 2)
        to_left, to_up, to_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(filters[first:last + 1, None], [np.int16(0), left, up, (left + up) >> 1, nearest])
        flat[at:at + span:width] = (moved(0) + guess) & 0xFF
    return padded[1:, 1:].astype(np.uint8).reshape(height, stride)


def decode_png(data: bytes | None) -> tuple[np.ndarray, bool] | None:
    """Decode PNG bytes to (H x W x 4 uint8 RGBA array, has_alpha), or None.

    Grey is expanded to r=g=b, palette images through their palette (and tRNS alpha),
    16-bit samples keep their high byte. Header chunks must pass their CRC; image data
    must inflate to every scanline (a missing trailer after the data is tolerated).
    """
    if not data or len(data) < 33 or data[:8] != PNG_SIGNATURE:
        return None
    pos = 8
    header = None
    palette = None
    trns = None
    idat: list[bytes] = []
    seen_idat = False
    n = len(data)
    while pos + 8 <= n:
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        crc = data[pos + 8 + length:pos + 12 + length]
        if ctype == b"IDAT":
            seen_idat = True
            idat.append(body)
        elif not seen_idat:
            if len(body) < length or len(crc) < 4:
                return None
            if zlib.crc32(ctype + body) & 0xFFFFFFFF != struct.unpack(">I", crc)[0]:
                return None
            if ctype == b"IHDR":
                if length != 13:
                    return None
                header = struct.unpack(">IIBBBBB", body)
            elif ctype == b"PLTE":
                if length % 3:
                    return None
                palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
            elif ctype == b"tRNS":
                trns = body
        elif ctype == b"IEND":
            break
        pos += 12 + length
    if header is None or not idat:
        return None
    width, height, depth, color, _, _, interlace = header
    if color not in _CHANNELS or width == 0 or height == 0 or interlace != 0:
        return None
    if depth not in (1, 2, 4, 8, 16) or (color in (2, 4, 6) and depth < 8) or (color == 3 and depth == 16):
        return None
    channels = _CHANNELS[color]
    stride = (width * channels * depth + 7) // 8
    needed = height * (stride + 1)
    try:
        raw = zlib.decompressobj().decompress(b"".join(idat), needed)
    except zlib.error:
        return None
    if len(raw) < needed:
        return None
    lines = _unfilter(raw, height, stride, max(1, channels * depth // 8))
    if lines is None:
        return None
    if depth == 16:
        samples = lines.reshape(height, width * channels, 2)[:, :, 0]
    elif depth == 8:
        samples = lines
    else:
        bits = np.unpackbits(lines, axis=1)
        per = bits.reshape(height, -1, depth)
        weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.int32)
        values = (per * weights).sum(axis=2)[:, :width]
        if color == 0:
            values = values * (255 // ((1 << depth) - 1))
        samples = values.astype(np.uint8)
    px = samples.reshape(height, width, channels)
    rgba = np.empty((height, width, 4), dtype=np.uint8)
    has_alpha = color in (4, 6)
    if color == 0:
        rgba[..., 0] = rgba[..., 1] = rgba[..., 2] = px[..., 0]
        rgba[..., 3] = 255
    elif color == 4:
        rgba[..., 0] = rgba[..., 1] = rgba[..., 2] = px[..., 0]
        rgba[..., 3] = px[..., 1]
    elif color == 2:
        rgba[..., :3] = px
        rgba[..., 3] = 255
    elif color == 6:
        rgba[...] = px
    else:
        if palette is None:
            return None
        idx = px[..., 0].astype(np.int64)
        if idx.max() >= len(palette):
            return None
        rgba[..., :3] = palette[idx]
        if trns:
            alpha = np.full(len(palette), 255, dtype=np.uint8)
            t = np.frombuffer(trns, dtype=np.uint8)[:len(palette)]
            alpha[:len(t)] = t
            rgba[..., 3] = alpha[idx]
            has_alpha = True
        else:
            rgba[..., 3] = 255
    return rgba, has_alpha


def needs_image_source(body: bytes | None) -> bool:
    """Whether a photo is of a kind that only Spark's image source decodes here."""
    return bool(body) and (body.startswith(JPEG_SIGNATURE) or body.startswith(PNG_SIGNATURE) and body[28:29] == b"\x01")


def _cubic(distance: np.ndarray) -> np.ndarray:
    """Keys' cubic convolution kernel with slope -1/2 at distance 1."""
    d = np.abs(distance)
    near = 1.5 * d**3 - 2.5 * d**2 + 1
    far = -0.5 * d**3 + 2.5 * d**2 - 4 * d + 2
    return np.select([d < 1, d < 2], [near, far], 0.0)


def _resample_matrix(src: int, dst: int) -> np.ndarray:
    """Rows of normalised bicubic weights (widened when shrinking, to average)."""
    scale = src / dst
    support = 2.0 * max(scale, 1.0)
    centers = (np.arange(dst) + 0.5) * scale
    pos = np.arange(src) + 0.5
    w = _cubic((pos[None, :] - centers[:, None]) / max(scale, 1.0))
    w[np.abs(pos[None, :] - centers[:, None]) >= support] = 0.0
    w /= w.sum(axis=1, keepdims=True)
    return w


def resize(rgba: np.ndarray, size: int) -> np.ndarray:
    """Bicubic resize to size x size; a one-colour image stays exactly that colour."""
    h, w, _ = rgba.shape
    if h == size and w == size:
        return rgba
    wy = _resample_matrix(h, size)
    wx = _resample_matrix(w, size)
    img = rgba.astype(np.float64)
    horiz = np.clip(np.rint(np.matmul(wx, img)), 0, 255)  # (h, size, c): rows resampled
    vert = np.clip(np.rint(wy @ horiz.reshape(h, -1)), 0, 255)  # columns resampled
    return vert.reshape(size, size, 4).astype(np.uint8)


def image_grid(body: bytes | None, size: int = 50) -> tuple[np.ndarray, bool] | None:
    """(size*size x 4 RGBA pixels in row-major order, has_alpha), or None."""
    decoded = decode_png(body)
    if decoded is None:
        return None
    rgba, has_alpha = decoded
    return resize(rgba, size).reshape(-1, 4), has_alpha


def dominant_pixel(pixels: np.ndarray, has_alpha: bool) -> tuple[int, int, int, int | None, int, int]:
    """(r, g, b, a, count, first position) of the most frequent exact pixel value.

    Among values tied on the count the one seen first wins. Alpha is part of the value
    only when the image has an alpha channel.
    """
    p = pixels.astype(np.int64)
    key = (p[:, 0] << 24) | (p[:, 1] << 16) | (p[:, 2] << 8) | (p[:, 3] if has_alpha else 0)
    values, first, counts = np.unique(key, return_index=True, return_counts=True)
    best = np.lexsort((first, -counts))[0]
    v = int(values[best])
    return ((v >> 24) & 0xFF, (v >> 16) & 0xFF, (v >> 8) & 0xFF,
            (v & 0xFF) if has_alpha else None, int(counts[best]), int(first[best]))


_TOP_TYPE = pa.struct([(c, pa.int32()) for c in ("r", "g", "b", "a", "n_pixels", "first_pos")])
_TOP_SCHEMA = "top STRUCT<r: INT, g: INT, b: INT, a: INT, n_pixels: INT, first_pos: INT>"
_DECODED_SCHEMA = f"file STRING, alpha BOOLEAN, grid BINARY, {_TOP_SCHEMA}"
PIXEL_SCHEMA = "image_url STRING, alpha BOOLEAN, pixels ARRAY<INT>"
COLORS_SCHEMA = "r INT, g INT, b INT"


def pack_grid(pixels: np.ndarray) -> bytes:
    """Pixels as compressed bytes, which take about as much room as a photo's file."""
    return zlib.compress(pixels.tobytes(), 1)


def unpack_grid(packed: bytes, channels: int = 4) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(-1, channels)


def _decoded(files: list[str | None], grids: list[tuple[np.ndarray, bool] | None], whole: bool) -> list[pa.Array]:
    """Columns of _DECODED_SCHEMA; the grid itself, packed, only when ``whole``."""
    tops = [g and dict(zip(_TOP_TYPE.names, dominant_pixel(*g))) for g in grids]
    return [pa.array(files, pa.string()), pa.array([g and g[1] for g in grids], pa.bool_()),
            pa.array([pack_grid(g[0]) if g and whole else None for g in grids], pa.binary()), pa.array(tops, _TOP_TYPE)]


def _fetched_batches(batches: Iterator[pa.RecordBatch], size: int, whole: bool, store: ObjectStore) -> Iterator[pa.RecordBatch]:
    """Decode PNG bodies and put those for Spark's image source into files named for their content."""
    fs, base = store.filesystem()
    for batch in small_batches(batches):
        files, grids = [], []
        for body in batch.column("body").to_pylist():
            name = None
            if needs_image_source(body):
                name = hashlib.sha256(body).hexdigest()
                fs.create_dir(base, recursive=True)
                put_whole(fs, f"{base}/{name}", body)
            files.append(name)
            grids.append(None if name else image_grid(body, size))
        yield pa.RecordBatch.from_arrays(
            [batch.column("image_url"), batch.column("fetched_at"), *_decoded(files, grids, whole)],
            names=["image_url", "fetched_at", "file", "alpha", "grid", "top"])


def _file_batches(batches: Iterator[pa.RecordBatch], size: int, whole: bool) -> Iterator[pa.RecordBatch]:
    """Pixel grids of rows of Spark's image source, which stores channels as B, G, R(, A)."""
    for batch in small_batches(batches):
        grids = []
        for h, w, channels, data in zip(*(batch.column(c).to_pylist() for c in ("height", "width", "nChannels", "data"))):
            raw = np.frombuffer(data, dtype=np.uint8).reshape(h, w, channels)
            rgba = np.full((h, w, 4), 255, dtype=np.uint8)
            rgba[..., :3] = raw if channels == 1 else raw[..., 2::-1]
            if channels == 4:
                rgba[..., 3] = raw[..., 3]
            grids.append((resize(rgba, size).reshape(-1, 4), channels == 4))
        yield pa.RecordBatch.from_arrays(_decoded(batch.column("origin").to_pylist(), grids, whole),
                                         names=["file", "alpha", "grid", "top"])


def decode_files(spark: SparkSession, path: str, size: int = 50, whole: bool = False) -> DataFrame:
    """(file, alpha, grid, top) of every readable photo file under ``path``."""
    ship_package(spark)
    images = (spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", "true").load(path)
              .select("image.origin", "image.height", "image.width", "image.nChannels", "image.data"))
    return images.mapInArrow(lambda it: _file_batches(it, size, whole), _DECODED_SCHEMA)


def decode_latest(fetches: DataFrame, size: int = 50, whole: bool = False) -> DataFrame:
    """(image_url, fetched_at, alpha, grid, top) of the latest fetch of each URL.

    ``fetches`` holds usable fetches: image_url, body and fetched_at. Bodies are decoded where
    they are read and only the results are grouped by URL. ``top`` is the dominant pixel,
    NULL when the body does not decode; ``grid`` is filled only when ``whole``, and packed, since
    the grouping sorts whole rows (see ``unpack_grid``). Files
    are read only when the latest fetch of some URL was put into one.
    """
    spark = fetches.sparkSession
    ship_package(spark)
    store = ObjectStore(work_dir(spark, "photos"), "files")
    time = fetches.schema["fetched_at"].dataType.simpleString()
    decoded = fetches.select("image_url", "fetched_at", "body").mapInArrow(
        lambda it: _fetched_batches(it, size, whole, store), f"image_url STRING, fetched_at {time}, {_DECODED_SCHEMA}")
    latest = checkpoint(decoded.groupBy("image_url").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by(F.struct("file", "alpha", "grid", "top"), "fetched_at").alias("p"))
        .select("image_url", "fetched_at", "p.*"))
    staged = latest.where("file IS NOT NULL")
    if staged.isEmpty():
        return latest.drop("file")
    read = decode_files(spark, store.uri(""), size, whole).withColumn("file", F.substring_index("file", "/", -1))
    from_files = staged.select("image_url", "fetched_at", "file").join(read, "file", "left").drop("file")
    return latest.where("file IS NULL").drop("file").unionByName(from_files)


def summaries(decoded: DataFrame) -> DataFrame:
    """Per photo: whether it decodes, and its dominant pixel."""
    return decoded.select("image_url", "fetched_at", F.col("top").isNotNull().alias("decoded"), "top.*")


def _pixel_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each photo's pixels as one array of integers, with r in the lowest byte and alpha in the highest."""
    for batch in small_batches(batches):
        grids = [unpack_grid(g) for g in batch.column("grid").to_pylist()]
        ends = np.cumsum([0, *map(len, grids)]).astype(np.int32)
        pixels = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(grids).view("<i4").ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("image_url"), batch.column("alpha"), pixels], names=["image_url", "alpha", "pixels"])


def _color_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        pixels = np.concatenate([unpack_grid(g) for g in batch.column("grid").to_pylist()]).astype(np.int32)
        found = np.unique(pixels[:, 0] << 16 | pixels[:, 1] << 8 | pixels[:, 2])
        yield pa.RecordBatch.from_arrays([pa.array(found >> k & 0xFF) for k in (16, 8, 0)], names=["r", "g", "b"])


def pixel_table(decoded: DataFrame) -> DataFrame:
    """One row per pixel of photos decoded ``whole``, in row-major order.

    Python returns one row per photo, so its URL isn't handed over again for every pixel.
    """
    photos = decoded.where("grid IS NOT NULL").select("image_url", "alpha", "grid").mapInArrow(_pixel_batches, PIXEL_SCHEMA)
    channel = lambda shift: F.shiftright("pixel", shift).bitwiseAND(0xFF)
    return photos.select("image_url", "alpha", F.posexplode("pixels").alias("pos", "pixel")).select(
        "image_url", "pos", *[channel(shift).alias(c) for c, shift in zip("rgb", (0, 8, 16))], F.when(F.col("alpha"), channel(24)).alias("a"))


def distinct_colors(decoded: DataFrame) -> DataFrame:
    """Distinct (r, g, b) of photos decoded ``whole``, reduced within each batch first."""
    return decoded.where("grid IS NOT NULL").select("grid").mapInArrow(_color_batches, COLORS_SCHEMA).distinct()


def read_image_files(spark: SparkSession, path: str, size: int = 50) -> DataFrame:
    """Dominant pixel of every photo file under ``path`` (PNG, JPEG, GIF, BMP). Files that do
    not decode are dropped; ``image_url`` is the file's path."""
    return decode_files(spark, path, size).select(F.col("file").alias("image_url"), F.lit(True).alias("decoded"), "top.*")
