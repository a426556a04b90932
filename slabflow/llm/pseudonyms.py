"""Format-preserving pseudonyms for personal data in texts.

Payment card numbers, phone numbers, IPv4 addresses, e-mail addresses and dates are found by
pattern and validated. Cards in their usual groupings are looked for first and marked, so that
a number beside a card is not read as part of it. Each value is replaced by another of the same format: a keyed Feistel
network permutes its digits and letters, or its number among all addresses or days. The same
value always gets the same pseudonym, so documents that share it stay linked, and only the
key leads back. Everything is built-in expressions on one column, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
FIRST_DAY = "1900-01-01"
DAYS = (270, 271)  # 73,170 days, up to the year 2100, as a product of two halves

_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
_DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d]|[/.-]\d)"
_PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d(?:[ .-]?\d){7,14}(?!\d)|(?<![\w.-])\d{3}-\d{3}-\d{4}(?![\d-])"
_CARD = rf"(?<![\w.-])\d(?:\d|[ -](?!{_DATE})\d){{12,18}}(?![\w-])"
# Usual groupings, from every place where one may start, with the first digits that issuers use.
_BEFORE, _AFTER = r"(?:(?<![\w.-])|(?<=\d-))(?=[3-689]|2[2-7])", r"(?!\w|-(?!\d))"
_GROUPED = tuple(f"{_BEFORE}(?=({digits}){_AFTER})" for digits in (
    r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}"))
_OPEN, _CLOSE = "\ue000", "\ue001"
_MARKED = rf"{_OPEN}\d(?:[ -]?\d){{12,18}}{_CLOSE}"
PERSONAL = "|".join((_MARKED, _EMAIL, _ADDRESS, _DATE, _PHONE, _CARD))


def _draw(key: str, number: Column | int, value: Column, place: Column | int = 0) -> Column:
    """A keyed number from 0 to 2**32-1."""
    number = F.lit(number) if isinstance(number, int) else number
    place = F.lit(place) if isinstance(place, int) else place
    digest = F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), place.cast("string"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def permuted_number(number: Column, left: int, right: int, key: str) -> Column:
    """A keyed permutation of the numbers below ``left * right``."""
    start = F.struct(F.floor(number / right).cast("bigint").alias("a"), F.pmod(number, F.lit(right)).cast("bigint").alias("b"))

    def turn(s: Column, k: Column) -> Column:
        a = F.pmod(s["a"] + _draw(key, k, s["b"]), F.lit(left)).cast("bigint")
        return F.struct(a.alias("a"), F.pmod(s["b"] + _draw(key, -k, a), F.lit(right)).cast("bigint").alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * right + s["b"])


def _shifted(half: Column, other: Column, key: str, number: Column) -> Column:
    """Every letter and digit of ``half`` moved within its kind, by an amount that ``other`` sets."""
    def moved(c: Column, place: Column) -> Column:
        code, by = F.ascii(c), _draw(key, number, other, place)
        turn = lambda first, count: F.char(F.pmod(code - first + by, F.lit(count)) + first)
        return (F.when(code.between(48, 57), turn(48, 10)).when(code.between(97, 122), turn(97, 26))
                .when(code.between(65, 90), turn(65, 26)).otherwise(c))
    return F.array_join(F.transform(F.split(half, ""), moved), "")


def permuted_text(text: Column, key: str) -> Column:
    """A keyed permutation of the texts of one format: letters stay letters, digits digits."""
    cut = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), cut).alias("a"), F.substring(text, cut + 1, F.length(text)).alias("b"))

    def turn(s: Column, k: Column) -> Column:
        a = _shifted(s["a"], s["b"], key, k)
        return F.struct(a.alias("a"), _shifted(s["b"], a, key, -k).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def luhn_sum(digits: Column, from_right: int = 0) -> Column:
    """The Luhn sum; ``from_right`` 1 leaves room for a check digit still to come."""
    def value(d: Column, k: Column) -> Column:
        double = d.cast("int") * (1 + F.pmod(k + from_right, F.lit(2)))
        return F.when(double > 9, double - 9).otherwise(double)
    parts = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(parts, F.lit(0), lambda a, b: (a + b).cast("int"))


def _in_format(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    between = F.split(shape, "[0-9]", -1)
    filled = F.zip_with(between, F.concat(F.split(digits, ""), F.array(F.lit(""))), lambda a, b: F.concat(a, b))
    return F.array_join(filled, "")


def _is_card(value: Column) -> Column:
    return F.pmod(luhn_sum(F.regexp_replace(value, "[^0-9]", "")), F.lit(10)) == 0


def _with_marked_cards(text: Column) -> Column:
    """``text`` with marks around the valid cards in usual groupings; of two that overlap, the first."""
    read = F.concat(*[F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in _GROUPED])
    cards = F.filter(F.array_distinct(read), _is_card)
    mark = lambda t, card: F.regexp_replace(t, F.concat(F.lit(_BEFORE), card, F.lit(_AFTER)), F.lit(f"{_OPEN}$0{_CLOSE}"))
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}"), F.aggregate(cards, text, mark)).otherwise(text)


def _card(value: Column, key: str) -> Column:
    """A valid card loses its marks; a text's own characters of that kind stay."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = F.pmod(-luhn_sum(body, 1), F.lit(10)).cast("string")
    return F.when(_is_card(value), _in_format(F.translate(value, _OPEN + _CLOSE, ""), F.concat(body, check))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-])|\+\d|)", 1)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _in_format(rest, permuted_text(F.regexp_replace(rest, "[^0-9]", ""), key)))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("bigint"))
    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda a, b: a * 256 + b)
    new = permuted_number(number, 1 << 16, 1 << 16, key)
    shown = F.array_join(F.transform(F.array(*map(F.lit, (24, 16, 8, 0))), lambda k: F.floor(new / F.pow(F.lit(2.0), k)).cast("bigint").bitwiseAND(F.lit(255)).cast("string")), ".")
    return F.when(F.array_max(parts) < 256, shown).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Dates that do not exist, or lie outside the permuted range, stay. Month precedes day only where
    the date does not exist otherwise."""
    result = value
    for pattern, shape in (("yyyy-MM-dd", r"^\d{4}-"), ("MM/dd/yyyy", "/"), ("MM.dd.yyyy", r"\."), ("dd/MM/yyyy", "/"), ("dd.MM.yyyy", r"\.")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("bigint")
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(day, *DAYS, key).cast("int"))
        known = value.rlike(shape) & day.between(0, DAYS[0] * DAYS[1] - 1)
        result = F.when(known, F.date_format(new, pattern)).otherwise(result)
    return result


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that is not valid for its kind stays."""
    local = F.substring_index(value, "@", 1)
    return (F.when(value.contains("@"), F.concat(permuted_text(local, key), F.substring(value, F.length(local) + 1, F.length(value))))
            .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(value, key))
            .when(value.rlike(r"^(\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})$"), _date(value, key))
            .when(value.rlike(r"^[+(]|^\d{3}-\d{3}-\d{4}$"), _phone(value, key))
            .otherwise(_card(value, key)))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and ``n_replaced``.

    Null and empty texts stay as they are, with 0. All other columns and every row stay; only a
    column that is itself named ``n_replaced`` gives way to the new one.
    """
    text_name, found_name, new_name = _unused_names(docs, "text", "found", "new")
    text, found, new = F.col(text_name), F.col(found_name), F.col(new_name)
    marked = (docs.withColumn(text_name, _with_marked_cards(F.col(text_col)))
              .withColumn(found_name, F.when(text.rlike(PERSONAL), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))))
    marked = marked.withColumn(new_name, F.when(found.isNotNull(), F.transform(found, lambda v: pseudonym(v, key))))
    joined = F.array_join(F.zip_with(F.split(text, PERSONAL, -1), F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda differs: differs))
    return (marked.withColumn("n_replaced", F.when(found.isNotNull(), changed).otherwise(0))
            .withColumn(text_col, F.when(found.isNotNull(), joined).otherwise(F.col(text_col))).drop(text_name, found_name, new_name))


def _unused_names(docs: DataFrame, *names: str) -> list[str]:
    """``names`` behind so many underscores that no column of ``docs`` begins like them."""
    taken = max((len(name) - len(name.lstrip("_")) for name in docs.columns), default=0)
    return ["_" * (taken + 1) + name for name in names]
