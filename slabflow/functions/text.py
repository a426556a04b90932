"""Column rules for card text: keyword classes, site name, numbers, thickness, links.

All of them are built-in Spark expressions, so they run inside whole-stage codegen with
no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from slabflow.profile import DEFAULT_PROFILE, Profile

# Full-width digits and their ASCII forms.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# White space that Python's str.strip removes, for trimming number text the same way.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Digits-and-dots text that parses as a number: at least one digit, at most one dot.
DIGITS_AND_DOT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_keyword_label(name: Column | str, pairs: Sequence[tuple[str, str]]) -> Column:
    """Label of the first keyword (in dictionary order) that is a case-sensitive
    substring of ``name``; '' when none matches.

    The chain of ``CASE WHEN`` keeps dictionary priority, which a single alternation
    regex would not (it would prefer the leftmost match in the name).
    """
    name = _col(name)
    expr = None
    for keyword, label in pairs:
        cond = name.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("")) if expr is not None else F.lit("")


def classify_type(name: Column | str, profile: Profile = DEFAULT_PROFILE) -> Column:
    return first_keyword_label(name, profile.stone_types)


def classify_color(name: Column | str, profile: Profile = DEFAULT_PROFILE) -> Column:
    return first_keyword_label(name, profile.color_keywords)


def site_name(card_url: Column | str) -> Column:
    """Text between the first 'www.' and the first '.com' of a link.

    NULL for a NULL or empty link, '' when there is no '.com'. A missing 'www.' does not
    make it '': the slice then starts at the fourth character of the link.
    """
    s = _col(card_url)
    w = F.instr(s, "www.")
    c = F.instr(s, ".com")
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
        .when(c == 0, F.lit(""))
        .otherwise(F.substring(s, w + 4, F.greatest(c - w - 4, F.lit(0))))
    )


def clean_number(raw: Column | str) -> Column:
    """Keep digits and dots of a price or stock text and parse the rest as a number.

    Full-width digits count as digits; superscripts count as digits but make the text
    unparseable; everything else (signs, range dashes, units, commas) is dropped, so
    '$30-45' is 3045 and '120 m2' is 1202. NULL when nothing parseable is left.
    """
    s = F.translate(_col(raw), FULL_WIDTH_DIGITS, ASCII_DIGITS)
    kept = F.regexp_replace(s, r"[^0-9.¹²³]", "")
    return F.when(kept.rlike(DIGITS_AND_DOT), kept.cast("double"))


def strip_label(raw: Column | str, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Remove every occurrence of the thickness label (full-width colon only)."""
    return F.replace(_col(raw), F.lit(profile.thickness_label), F.lit(""))


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def split_thickness(raw: Column | str, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Split '18mm(±1mm)' into struct(thickness, thickness_deviation).

    The text is cut at every '('; piece 0 without 'mm' is the value (NULL when piece 0
    is empty), piece 1 without 'mm)' and '±' is the tolerance (NULL without piece 1).
    If a present piece is not a plain number, both are NULL.
    """
    text = strip_label(raw, profile)
    parts = F.split(text, r"\(", -1)
    p0 = F.get(parts, 0)
    p1 = F.get(parts, 1)
    v0 = _trim_ws(F.replace(_trim_ws(p0), F.lit("mm"), F.lit("")))
    v1 = _trim_ws(F.replace(F.replace(_trim_ws(p1), F.lit("mm)"), F.lit("")), F.lit("±"), F.lit("")))
    has0 = p0.isNotNull() & (p0 != "")
    has1 = p1.isNotNull()
    ok0 = ~has0 | v0.rlike(PLAIN_NUMBER)
    ok1 = ~has1 | v1.rlike(PLAIN_NUMBER)
    ok = ok0 & ok1
    thickness = F.when(ok & has0, v0.cast("double"))
    deviation = F.when(ok & has1, v1.cast("double"))
    return F.struct(thickness.alias("thickness"), deviation.alias("thickness_deviation"))


def absolute_url(origin: Column | str, href: Column | str) -> Column:
    """Origin followed directly by the relative link, with no URL resolution.

    '' when the item had no link, whether or not the origin is known; else NULL when the
    origin is unknown.
    """
    origin, href = _col(origin), _col(href)
    return F.when(href.isNull(), F.lit("")).otherwise(F.concat(origin, href))


def object_key(seq: Column | str, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Storage key 'images/{seq+1}.jpg' from a 0-based crawl position."""
    return F.concat(F.lit(profile.key_prefix), (_col(seq) + 1).cast("string"), F.lit(profile.key_suffix))


def object_link(key: Column | str, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Public link endpoint/bucket/key; NULL with the key."""
    return F.concat(F.lit(profile.link_prefix), _col(key))


def empty_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def missing_number(c: Column | str) -> Column:
    """True for NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)
