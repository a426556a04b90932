"""Removal of repeated lines, equal or a few edits apart, across all documents.

An edit adds, drops or replaces one character of a line, or whole words of a longer one.

Two lines within one edit of each other begin or end alike: what lies before or after the edit
is the same. Few lines begin or end like any other, so that is matched first, by hashes, and
only lines with a match go on.

The place of the edit is then narrowed down. Two lines one edit apart are equal outside some
window of each line, so each line is cut into a few windows and keeps those outside of which
it equals another line. These are cut again until they hold one place; lines that are still
equal outside of it are one edit apart. That takes a number of steps that grows with the
logarithm of the longest line, and never compares pairs. Each step sends only the lines that
still have wider windows.

For more than one changed word, one part more than there are edits is matched first. Variants
then leave words out or blank them; two lines are as many edits apart as their equal variants
have words left out and places blanked.

Of each set of lines that are equal outside a place only the earliest is passed on, so a line
of a million near copies costs a million rows, not their pairs. Only built-in functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabflow.operators.marks import likely_matches
from slabflow.session import materialize

MIN_CHARS = 20
MAX_WORDS = 1
MIN_WORDS = 16
WINDOWS = 4


def _words(line: Column, count: int) -> Column:
    """The first ``count`` words of a line, or the last ones if it is negative."""
    return F.substring_index(line, " ", count)


def _parts(words: Column, edits: int) -> Column:
    """Hashes of a line's parts, also where they lie if it is the longer of two lines.

    Some part is the same in both lines with at most as many edits before it as there are
    parts before it, and at most as many after it as parts after it.
    """
    keys = []
    for longer in range(edits + 1):
        size = F.size(words) - longer
        for part in range(edits + 1):
            start, end = (F.floor(size * k / (edits + 1)).cast("int") for k in (part, part + 1))
            keys += [F.xxhash64(size, F.lit(part), F.slice(words, F.greatest(start + moved, F.lit(0)) + 1, end - start))
                     for moved in range(-part, part + 1) if abs(longer - moved) <= edits - part]
    return F.array_distinct(F.array(*keys))


def _word_hashes(line: str) -> Column:
    return F.transform(F.split(line, " ", -1), lambda word: F.xxhash64(word))


def _keys(min_chars: int, max_words: int, min_words: int) -> Column:
    """Hashes of which a ``line`` shares one with every line that it may repeat.

    An edit leaves the first or the last half of a line as it was, also of its words. So lines
    with enough words need no halves by characters, unless the other line may have a word less.
    Halves are rounded down, and those by words are of the shortest line's size, so that two
    lines have halves of one size. Where a line shorter by one has others, both are given. Some
    hashes are null.
    """
    line, size, fewest = F.col("line"), F.length("line"), max(min_words, 1)
    by_word = _words(line, fewest - 1) != line if max_words else F.lit(False)
    by_char = (size >= min_chars) & (_words(line, fewest) == line if max_words else F.lit(True))
    own, shorter = (half - F.when(half < 8, 0).otherwise(half % 4) for half in (F.shiftright(size, 1), F.shiftright(size - 1, 1)))
    keys = [F.when(wanted, F.xxhash64(F.lit(name), count, side)) for count, wanted in ((own, by_char), (shorter, by_char & (own != shorter)))
            for name, side in (("start", F.substring(line, F.lit(1), count)), ("end", F.right(line, count)))]
    keys.append(F.when(~by_char & ~by_word, F.xxhash64("line")))
    if max_words == 1:
        keys += [F.when(by_word, F.xxhash64(F.lit(name), _words(line, count))) for name, count in (("first words", fewest // 2), ("last words", -(fewest // 2)))]
    if max_words < 2:
        return F.array(*keys)
    return F.concat(F.array(*keys), F.when(by_word, _parts(_word_hashes("line"), max_words)).otherwise(F.array(F.lit(None).cast("bigint"))))


def _with_partner(keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` lines of different ``hash`` share. Most rows have none and are not sent again."""
    met = materialize(keys.groupBy("key").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("key"), "keys")
    return likely_matches(keys, met, "key").join(met, "key", "left_semi")


def _repeating(variants: DataFrame, *keys: str) -> DataFrame:
    """``hash`` of the lines that share ``keys`` with an earlier one."""
    earliest = variants.groupBy(*keys).agg(F.min("first").alias("earliest"), F.max("first").alias("latest")).where("earliest < latest")
    return variants.join(earliest, [*keys]).where("earliest < first").select("hash")


def _one_edit_apart(texts: DataFrame, by_word: bool, least: int) -> DataFrame:
    """Hashes of the lines one character or word apart from an earlier one, both of ``least`` or more.

    ``size`` is that of the shorter line. A replaced unit is looked for at ``size`` places, an
    added one at the ``size + 1`` places before, between and after the units.
    """
    if by_word:
        texts = materialize(texts.select("hash", "first", _word_hashes("line").alias("line")), "words")
    own = F.size("line") if by_word else F.length("line")
    roles = [F.struct((own - longer).alias("size"), F.lit(replaced).alias("replaced")) for longer, replaced in ((0, 1), (0, 0), (1, 0))]
    texts = texts.where(own >= least)
    windows = texts.select("hash", "first", "line", F.explode(F.array(*roles)).alias("role")).select("hash", "first", "line", "role.*").where(
        F.col("size") >= least).withColumn("low", F.lit(0)).withColumn("high", F.col("size") + 1 - F.col("replaced")).where("low < high")
    steps = []
    while True:
        step = F.ceil((F.col("high") - F.col("low")) / WINDOWS).cast("int")
        cut = windows.withColumn("step", step).withColumn("low", F.explode(F.sequence("low", F.col("high") - 1, "step"))).withColumn(
            "high", F.least("high", F.col("low") + F.col("step")))
        before, after = F.col("low"), F.col("size") + 1 - F.col("replaced") - F.col("high")
        place = ["size", "replaced", "low", "high"]
        outside = [F.slice("line", F.lit(1), before), F.slice("line", own - after + 1, after)] if by_word else [
            F.substring("line", F.lit(1), before), F.right(F.col("line"), after)]
        keys = cut.select("hash", "first", *place, F.xxhash64(*place, *outside).alias("key"))
        steps.append(materialize(_with_partner(keys), "windows"))
        wide = steps[-1].where("high - low > 1").drop("key")
        if wide.isEmpty():
            return _repeating(reduce(DataFrame.unionByName, [step.where("high - low = 1") for step in steps]), "key")
        # Few lines are still looked at, so the others are not sent again.
        windows = wide.join(likely_matches(texts.drop("first"), wide, "hash"), "hash")


def _words_apart(texts: DataFrame, edits: int, min_words: int) -> DataFrame:
    """Hashes of the lines that are at most ``edits`` words apart from an earlier one."""
    step = materialize(texts.select("hash", "first", _word_hashes("line").alias("words"), F.lit(0).alias("at"), F.lit(0).alias("blanks"), F.lit(0).alias("drops"))
                       .where(F.size("words") >= min_words), "words")
    steps = [step]
    for _ in range(edits):
        at, before = F.col("p"), F.slice("words", F.lit(1), F.col("p"))
        after = F.slice("words", at + 2, F.size("words"))
        blank = F.struct(F.concat(before, F.array(F.lit(0).cast("bigint")), after).alias("words"), (at + 1).alias("at"), (F.col("blanks") + 1).alias("blanks"), F.col("drops"))
        drop = F.struct(F.concat(before, after).alias("words"), at.alias("at"), F.col("blanks"), (F.col("drops") + 1).alias("drops"))
        step = (step.where(F.col("at") < F.size("words")).withColumn("p", F.explode(F.sequence("at", F.size("words") - 1)))
                .select("hash", "first", F.explode(F.array(blank, drop)).alias("new")).select("hash", "first", "new.*"))
        steps.append(step)
    variants = reduce(DataFrame.unionByName, [s.select("hash", "first", "blanks", "drops", F.xxhash64("words").alias("variant")) for s in steps])
    # Two lines share their blanks; what each leaves out adds up.
    others = variants.select("variant", "blanks", "first", F.explode(F.sequence(F.lit(0), F.lit(edits) - F.col("blanks") - F.col("drops"))).alias("drops"))
    earliest = others.groupBy("variant", "blanks", "drops").agg(F.min("first").alias("earliest"))
    return variants.join(earliest, ["variant", "blanks", "drops"]).where("earliest < first").select("hash")


def repeated_lines(lines: DataFrame, min_chars: int = MIN_CHARS, max_words: int = MAX_WORDS, min_words: int = MIN_WORDS) -> DataFrame:
    """(id, line_no) of the lines that an earlier one repeats, from rows (id, line_no, line).

    Earlier means a smaller (id, line_no). Lines shorter than ``min_chars`` repeat only equal
    ones, and empty lines nothing. Lines of ``min_words`` words or more also repeat those that
    are up to ``max_words`` added, dropped or replaced words apart; the work grows with that
    power of a line's words. A line goes even if the one it repeats goes as well.
    """
    lines = lines.where("line <> ''")
    keyed = materialize(lines.select("id", "line_no", F.xxhash64("line").alias("hash"), _keys(min_chars, max_words, min_words).alias("keys")), "lines")
    keys = keyed.select("id", "line_no", "hash", F.explode("keys").alias("key")).where("key IS NOT NULL")
    met = materialize(keys.groupBy("key").agg(F.count(F.lit(1)).alias("held"), (F.min("hash") < F.max("hash")).alias("near")).where("held > 1").drop("held"), "keys")
    shared = materialize(likely_matches(keys, met, "key").join(met, "key").groupBy("hash", "id", "line_no").agg(F.max("near").alias("near")), "shared")

    place = F.struct("id", "line_no")
    firsts = materialize(shared.groupBy("hash").agg(F.min(place).alias("first"), F.max("near").alias("near")), "firsts")
    near = firsts.where("near").select("hash", "first", "first.*", F.xxhash64("first.id", "first.line_no").alias("place"))
    # Rows of one id may hold different lines at one place.
    texts = materialize(likely_matches(lines.withColumn("place", F.xxhash64("id", "line_no")), near, "place").drop("place")
                        .join(near, ["id", "line_no"]).where(F.xxhash64("line") == F.col("hash")).select("hash", "first", "line").dropDuplicates(["hash"]), "texts")
    close = _one_edit_apart(texts, False, min_chars)
    if max_words == 1:
        close = close.unionByName(_one_edit_apart(texts, True, min_words))
    elif max_words > 1:
        close = close.unionByName(_words_apart(texts, max_words, min_words))
    again = firsts.join(close.distinct().withColumn("close", F.lit(True)), "hash", "left").select("hash", "first", F.coalesce("close", F.lit(False)).alias("close"))
    return shared.join(materialize(again, "again"), "hash").where(F.col("close") | (place > F.col("first"))).select("id", "line_no")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                        max_words: int = MAX_WORDS, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of the texts, and ``n_removed``.

    Every row stays, with null and empty texts as they are. Rows of one id share their
    fate: what goes from one of them goes from all. Other columns come back unchanged, whatever
    their names, but for one named ``n_removed``, which the count replaces.
    """
    lines = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n", -1)).alias("line_no", "line"))
    gone = repeated_lines(lines, min_chars, max_words, min_words).groupBy("id").agg(F.sort_array(F.collect_set("line_no")).alias("gone"))
    # Each row travels as one value, so that no name of its columns meets one used here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id")).join(gone, "id", "left").select(
        "row", "gone", F.when(F.col("gone").isNotNull(), F.split(F.col("row")[text_col], "\n", -1)).alias("lines"), F.concat(F.array(F.lit(-1)), "gone").alias("borders"))
    # The runs of lines between removed ones, so the work grows with the lines and not with their square.
    runs = F.transform("borders", lambda at, k: F.slice("lines", at + 2, F.coalesce(F.get("borders", k + 1), F.size("lines")) - at - 1))
    text = F.when(F.col("gone").isNotNull(), F.array_join(F.flatten(runs), "\n")).otherwise(F.col("row")[text_col])
    return rows.select(*[(text if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns if name != "n_removed"],
                       F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
