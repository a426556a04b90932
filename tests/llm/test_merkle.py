"""Proofs and versions against a plain tree over the same rows, all made up for these tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from slabflow.llm import merkle

ROWS = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING, digest STRING, received BIGINT"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return h(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(nodes, at):
    """The last node left, and the nodes beside the path from ``at``."""
    beside = []
    while len(nodes) > 1:
        beside += [nodes[k] for k in range(at // 2 * 2, min(at // 2 * 2 + 2, len(nodes))) if k != at]
        nodes, at = [h(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)], at // 2
    return nodes[0], beside


def expected(rows, change=None):
    """Per row number: leaf, subroot, root and proof, after replacing one leaf."""
    groups = {}
    for k, (doc, source, lang, n, text, *_) in enumerate(rows):
        own = leaf(doc, source, lang, n, text)
        groups.setdefault(lang, []).append((doc is not None, doc or 0, own, k))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    leaves = {name: [(change or {}).get(k, own) for _, _, own, k in sorted(groups[name])] for name in names}
    tops = [climb(leaves[name], 0)[0] for name in names]
    out = {}
    for at, name in enumerate(names):
        for place, (*_, k) in enumerate(sorted(groups[name])):
            out[k] = (leaves[name][place], tops[at], climb(tops, at)[0], h(*climb(leaves[name], place)[1], *climb(tops, at)[1]))
    return out


@pytest.mark.parametrize("block_levels", [2, 12])
def test_proofs_equal_a_plain_tree(spark, block_levels):
    sizes = {"en": 37, "de": 17, None: 5, "": 1, "é": 16, "z": 4}
    rows = [(7 * k + len(sizes) * n, None if k % 5 == 0 else "s", lang, None if k % 6 == 0 else k, None if k % 7 == 0 else f"text é {k}", "x", None)
            for n, (lang, size) in enumerate(sizes.items()) for k in range(size)]
    rows = [(*r[:6], r[3] + 1 if r[3] is not None and r[0] % 3 == 0 else r[3]) for r in rows]
    rows += [rows[3]] * 2 + [(None, None, None, None, None, None, None), (900, "s", "en", 1, "long " * 100_000, "x", 1)]
    data = spark.createDataFrame(rows, ROWS)
    got = merkle.row_proofs(data, claimed={"n_chars": "received"}, block_levels=block_levels).collect()
    want = expected(rows)
    assert sorted((r["doc_id"] or -1, r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got) == sorted(
        (rows[k][0] or -1, *own) for k, own in want.items())
    changed = {k: leaf(*r[:3], r[6], r[4]) for k, r in enumerate(rows) if r[3] != r[6]}
    unique = {k for k in changed if sum(r == rows[k] for r in rows) == 1}
    roots = {r["doc_id"]: r["version"] for r in got if r["version"]}
    assert len(unique) > 5 and all(roots[rows[k][0]][0] == changed[k] for k in unique)
    assert all(roots[rows[k][0]][-1] == expected(rows, {k: changed[k]})[k][2] for k in unique)


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "a", "", 2)], ROWS)
    got = merkle.row_proofs(one, claimed={"n_chars": "received"}).first()
    assert got["leaf"] == got["subroot"] == got["root"] == leaf(1, "s", "en", 1, "a") and got["proof"] == h() and got["version"] == [leaf(1, "s", "en", 2, "a")]
    two = merkle.row_proofs(one.unionByName(one.withColumn("lang", F.lit("fr"))))
    assert {r["root"] for r in two.collect()} == {h(leaf(1, "s", "en", 1, "a"), leaf(1, "s", "fr", 1, "a"))}
    assert merkle.row_proofs(one.where("false")).count() == 0
