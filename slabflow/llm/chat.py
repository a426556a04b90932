"""Chat formatting: conversations stored as rows become one training text each.

The turns of a conversation are collected as structs and sorted. Adjacent turns of one role are
merged into a block, and the blocks are joined into the text, in pieces that say whether a
model is trained on them. A formatted conversation reads

    <turn>user<turn:text>Hello<turn:next>Are you there?</turn><turn>assistant<turn:text>Yes.</turn>

Texts may hold such marks themselves. In them, every ``<turn`` and ``</turn`` gets a backslash
after ``<``, in addition to those already there, so reading a text back gives exactly what went
in, and all other text stays as it is. Everything is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
OPEN, TEXT, NEXT, CLOSE = "<turn>", "<turn:text>", "<turn:next>", "</turn>"


def escape(text: Column) -> Column:
    """Text in which no mark of the template occurs."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_role: str = TRAINED_ROLE) -> DataFrame:
    """(id, segments): each conversation as the pieces (text, trained) of its training text.

    The texts of ``segments`` in a row are the formatted conversation; ``trained`` is its loss
    mask, true for the texts of ``trained_role`` alone. Rows are ordered by turn, those without
    a turn first; rows of equal turn by role, then text. A repeated row is a turn as often as
    it occurs. A null role or text is empty. A row without an id is a conversation of its own.
    Other columns are ignored, whatever their names. A conversation is one value, so it has to
    stay below 2 GB.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = turns.select(F.col(id_col).alias("id"), turn.alias("turn"))
    together = rows.where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    alone = rows.where("id IS NULL").select("id", F.array("turn").alias("turns"))

    # Where each block starts: at a turn whose role differs from that of the turn before.
    role = lambda place: F.get("turns", place)["role"]
    starts = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda at: (at == 1) | (role(at - 1) != role(at - 2)))
    end = lambda k: F.coalesce(F.get("starts", k + 1), F.size("turns") + 1)
    blocks = F.transform("starts", lambda start, k: F.slice("turns", start, end(k) - start))

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def pieces(turn: Column, k: Column) -> Column:
        mark = F.when(k == 0, F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT))
        return F.array(piece(mark, F.lit(False)), piece(escape(turn["text"]), turn["role"] == trained_role))

    def block(own: Column) -> Column:
        return F.concat(F.flatten(F.transform(own, pieces)), F.array(piece(F.lit(CLOSE), F.lit(False))))

    return (together.unionByName(alone).withColumn("starts", starts).withColumn("blocks", blocks)
            .select(F.col("id").alias(id_col), F.flatten(F.transform("blocks", block)).alias("segments")))


def formatted_text(segments: Column) -> Column:
    """A formatted conversation as one text."""
    return F.array_join(segments["text"], "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    def block(part: Column) -> Column:
        sides = F.split(F.left(part, F.length(part) - len(CLOSE)), TEXT, 2)
        return F.transform(F.split(sides[1], NEXT, -1), lambda text: F.struct(unescape(sides[0]).alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, OPEN, -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), block))


def read_loss(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda piece: piece["trained"]), lambda piece: unescape(piece["text"])), "")


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what formatted conversations hold, read back from them.

    ``turns_sha256`` covers role, line end, text and line end of every turn; ``loss_sha256`` the
    texts under the loss mask.
    """
    read = (formatted.select(id_col, formatted_text(F.col("segments")).alias("whole"), read_loss(F.col("segments")).alias("trained"))
            .select(id_col, F.length("whole").cast("bigint").alias("formatted_chars"), read_turns(F.col("whole")).alias("turns"), "trained"))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(id_col, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
