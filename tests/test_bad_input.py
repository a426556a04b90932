"""Broken markup, palettes and oversized values, made up for these tests, affect only their own row."""

import struct
import zlib

from slabflow.operators.reports import orphan_objects
from slabflow.sources.html import DEFAULT_SELECTORS, parse_pages
from slabflow.sources.images import decode_png


def _names(spark, *bodies):
    pages = spark.createDataFrame([(1, k, f'<ul class="productlist"><li><div class="pname">{b}</div></li></ul>') for k, b in enumerate(bodies)],
                                  "listing_id BIGINT, page_no INT, html STRING")
    return [r["items"][0]["name"] for r in parse_pages(pages, DEFAULT_SELECTORS).orderBy("page_no").collect()]


def test_comments_end_a_text_node_and_odd_declarations_are_comments(spark):
    assert _names(spark, "Nero <!-- c --> Granite", "Nero<![foo[ x ]]>Granite", "Plain") == ["NeroGranite", "NeroGranite", "Plain"]


def test_broken_palette_is_undecodable():
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    head = struct.pack(">IIBBBBB", 1, 1, 8, 3, 0, 0, 0)
    png = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"PLTE", b"\0" * 4) + chunk(b"IDAT", zlib.compress(b"\0\0")) + chunk(b"IEND", b"")
    assert decode_png(png) is None


def test_orphans_are_keys_without_a_link(spark):
    objects = spark.createDataFrame([("images/1.jpg", 1, None), ("images/2.jpg", 1, None), ("tmp/3", 1, None)], "object_key STRING, size_bytes BIGINT, last_modified TIMESTAMP")
    images = spark.createDataFrame([("https://s.example/images/1.jpg",), (None,)], "image_link STRING")
    assert [r["object_key"] for r in orphan_objects(objects, images, "https://s.example/").collect()] == ["images/2.jpg"]
