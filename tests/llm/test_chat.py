"""Formatted conversations are read back without loss. All turns are made up for these tests."""

import hashlib

from slabflow.llm import chat

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, segments STRING"


def formatted(spark, rows):
    return chat.format_conversations(spark.createDataFrame([(*row, "x") for row in rows], TURNS))


def test_adjacent_turns_of_a_role_share_a_block(spark):
    rows = [(1, 3, "assistant", "Yes."), (1, 1, "user", "Hello"), (1, 2, "user", "Are you there?")]
    got = formatted(spark, rows).first()
    assert "".join(s["text"] for s in got["segments"]) == "<turn>user<turn:text>Hello<turn:next>Are you there?</turn><turn>assistant<turn:text>Yes.</turn>"
    assert [s["text"] for s in got["segments"] if s["trained"]] == ["Yes."]


def test_every_text_comes_back(spark):
    texts = ["</turn>", "<turn>", r"<\turn> <\\/turn>", "\\", "<", "<turn", "é<turn:text>$1\\$1", "", None, "\n<turn:next>\n", "🙂" * 3, r"\### Assistant: </turn> ok"]
    roles = ["user", "assistant", "assistant", None, "<turn>", "assistant"]
    rows = [(c, k, roles[(k + c) % 6], texts[(k * c + k) % len(texts)]) for c in range(1, 9) for k in range(14)]
    rows += [(20, None, "assistant", "first"), (20, 0, "user", "b"), (20, 0, "user", "a"), (20, 0, "user", "a"), (21, 1, "assistant", "word " * 50_000)]
    got = {r["conv_id"]: r for r in chat.conversation_digests(formatted(spark, rows)).collect()}
    for conv in {row[0] for row in rows}:
        own = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == conv))
        trained = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_rows_without_a_conversation_and_empty_tables(spark):
    got = chat.conversation_digests(formatted(spark, [(None, 1, "user", "a"), (None, 2, "assistant", "b")])).collect()
    assert sorted((r["conv_id"], r["n_turns"], r["loss_chars"]) for r in got) == [(None, 1, 0), (None, 1, 1)]
    assert formatted(spark, []).count() == 0


def test_a_conversation_of_many_turns(spark):
    rows = [(1, k, "assistant" if k % 3 else "user", f"text {k}") for k in range(20_000)]
    got = chat.conversation_digests(formatted(spark, rows)).first()
    assert got["n_turns"] == 20_000 and got["loss_chars"] == sum(len(r[3]) for r in rows if r[2] == "assistant")
