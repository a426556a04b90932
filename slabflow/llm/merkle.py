"""A Merkle manifest of a table: one digest for the whole, and a proof for every row.

Each row's columns are hashed into a leaf. The leaves of a group, in order of id, are hashed in
pairs, level by level, until one node is left, and the groups' nodes likewise give the root.

Trees are cut into aligned blocks of 4096 neighbouring nodes. A block is hashed in one task and
becomes one node of the tier above, so three tiers hold a group of 68 billion rows. On the way
back down each block receives the path from its own node to the root, once for all its rows.

The tree is persistent: a changed row doesn't touch it but creates a version. The version
copies only the nodes above its leaf, first those inside the row's block, then those of the
tiers above, and shares every other node. Its last node is the root that the change leads to.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabflow.operators.sequence import with_position
from slabflow.session import checkpoint, materialize, ship_package

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 12
BROADCAST_GROUPS = 100_000

_NODES = "tree BIGINT, place BIGINT, nodes BIGINT, digest STRING"
_PATHS = "tree BIGINT, place BIGINT, path ARRAY<STRUCT<left: STRING, right: STRING>>"
_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def node_digest(*parts: str) -> str:
    """Lower-case hexadecimal SHA-256 of the parts, one after the other."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: ``-`` for null, else the length in bytes, ``:`` and the value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(digests: list[str], nodes: int, block_levels: int) -> list[list[str]]:
    """All levels of a block, from its own nodes up, in a tree with ``nodes`` on their level."""
    levels = [digests]
    for _ in range(min(block_levels, (nodes - 1).bit_length())):
        below = levels[-1]
        levels.append([node_digest(*below[k:k + 2]) for k in range(0, len(below), 2)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> Iterator[dict[str, str | None]]:
    """For each level of a block, the node beside the path from ``place`` up, if there is one."""
    for level in levels[:-1]:
        if place & 1:
            yield {"left": level[place - 1], "right": None}
        else:
            yield {"left": None, "right": level[place + 1] if place + 1 < len(level) else None}
        place >>= 1


def copied_nodes(leaf: str, path: list[dict[str, str | None]]) -> list[str]:
    """The nodes that a version with another leaf has for itself, from the leaf up."""
    nodes = [leaf]
    for beside in path:
        nodes.append(node_digest(beside["left"] or "", nodes[-1], beside["right"] or ""))
    return nodes


def _sorted_block(block: pa.Table) -> pa.Table:
    return block.sort_by("place").combine_chunks()


def _tier_above(nodes: DataFrame, block_levels: int) -> DataFrame:
    """One node for each block of ``nodes``."""
    def root(key: tuple, block: pa.Table) -> pa.Table:
        count = block.column("nodes")[0].as_py()
        top, = _levels(_sorted_block(block).column("digest").to_pylist(), count, block_levels)[-1]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "nodes": [-(-count >> block_levels)], "digest": [top]})

    return nodes.groupBy("tree", F.shiftright("place", block_levels).alias("block")).applyInArrow(lambda key, block: root(key, block), _NODES)


def _with_paths(nodes: DataFrame, above: DataFrame, block_levels: int) -> DataFrame:
    """The path to the root of every node, given those of the tier above."""
    def paths(key: tuple, block: pa.Table, parent: pa.Table) -> pa.Table:
        block, rest = _sorted_block(block), parent.column("path")[0].as_py()
        levels = _levels(block.column("digest").to_pylist(), block.column("nodes")[0].as_py(), block_levels)
        return pa.table({"tree": block.column("tree"), "place": block.column("place"),
                         "path": pa.array([[*_siblings(levels, k), *rest] for k in range(len(block))], _PATH)})

    blocks = nodes.groupBy("tree", F.shiftright("place", block_levels))
    return blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(lambda key, block, parent: paths(key, block, parent), _PATHS)


def _tiers(nodes: DataFrame, most: int, block_levels: int) -> list[DataFrame]:
    """``nodes`` and the tiers above them, up to one node for each tree."""
    tiers = [nodes]
    while most > 1:
        tiers.append(checkpoint(_tier_above(tiers[-1], block_levels)))
        most = -(-most >> block_levels)
    return tiers


def row_proofs(rows: DataFrame, fields: Sequence[str] = FIELDS, group_col: str = "lang", id_col: str = "doc_id",
               claimed: Mapping[str, str] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(id, leaf, subroot, root, proof, version) of every row.

    ``proof`` hashes the nodes beside the row's path, from its leaf to the root. ``claimed``
    names columns with the values that another copy of the table holds for some fields. Where
    they differ from the row's own, ``version`` lists the nodes of the version that they
    create, leaf first and root last; elsewhere it is null, and the row leads to ``root``.

    Groups are ordered by name, null first. Rows of a group are ordered by id, null first, then
    by leaf, so the order of repeated ids doesn't depend on how the table is stored. An empty
    table has no rows and no root. Other columns are ignored.
    """
    ship_package(rows.sparkSession)
    own = [F.col(name) for name in fields]
    other = [F.col((claimed or {}).get(name, name)) for name in fields]
    same = F.lit(True)
    for a, b in zip(own, other):
        same = same & a.eqNullSafe(b)
    leaves = materialize(rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), leaf_digest(*own).alias("digest"),
                                     F.when(~same, leaf_digest(*other)).alias("changed")), "leaves")
    placed = with_position(leaves, ["group", "id", "digest"], "place")
    groups = placed.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("nodes"))
    groups = checkpoint(with_position(groups, ["group"], "tree"))
    trees, most = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("nodes"), F.lit(0))).first()
    names = groups.select(F.col("group").alias("name"), "first", "nodes", "tree")
    placed = placed.join(F.broadcast(names) if trees <= BROADCAST_GROUPS else names, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("place") - F.col("first")).alias("place"), "nodes", "digest", "id", "changed")

    inside = _tiers(placed, most, block_levels)
    subroots = inside[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(trees).cast("bigint").alias("nodes"), "digest")
    over = _tiers(subroots, trees, block_levels)
    root = over[-1].select("digest").first()
    paths = over[-1].select("tree", "place", F.expr("CAST(array() AS ARRAY<STRUCT<left: STRING, right: STRING>>)").alias("path"))
    for tier in reversed(over[:-1]):
        paths = _with_paths(tier, paths, block_levels)
    # From here on a path belongs to a tree inside a group, whose only node is at place 0.
    tops = subroots.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"))
    paths = checkpoint(paths.select(F.col("place").alias("tree"), F.lit(0).cast("bigint").alias("place"), "path"))
    for tier in reversed(inside[1:-1]):
        paths = _with_paths(tier, paths, block_levels)
    if len(inside) == 1:  # every group is a single row, so each leaf is its own block
        block_levels = 0
    return _proofs(placed, paths.join(tops, "tree"), root["digest"] if root else None, block_levels, rows.schema[id_col].dataType.simpleString(), id_col)


def _proofs(leaves: DataFrame, paths: DataFrame, root: str | None, block_levels: int, id_type: str, id_col: str) -> DataFrame:
    def prove(key: tuple, block: pa.Table, parent: pa.Table) -> pa.Table:
        block, rest, subroot = _sorted_block(block), parent.column("path")[0].as_py(), parent.column("subroot")[0].as_py()
        digests = block.column("digest").to_pylist()
        levels = _levels(digests, block.column("nodes")[0].as_py(), block_levels)
        shared = "".join((beside["left"] or "") + (beside["right"] or "") for beside in rest)
        proofs, versions = [], []
        for k, changed in enumerate(block.column("changed").to_pylist()):
            path = list(_siblings(levels, k))
            proofs.append(node_digest(*[beside["left"] or beside["right"] or "" for beside in path], shared))
            versions.append(copied_nodes(changed, path + rest) if changed else None)
        same = lambda value: pa.array([value] * len(block), pa.string())
        return pa.table({id_col: block.column("id"), "leaf": block.column("digest"), "subroot": same(subroot), "root": same(root),
                         "proof": proofs, "version": pa.array(versions, pa.list_(pa.string()))})

    blocks = leaves.groupBy("tree", F.shiftright("place", block_levels))
    return blocks.cogroup(paths.groupBy("tree", "place")).applyInArrow(
        lambda key, block, parent: prove(key, block, parent),
        f"`{id_col}` {id_type}, leaf STRING, subroot STRING, root STRING, proof STRING, version ARRAY<STRING>")
