"""A Merkle manifest of a dataset: one digest vouches for every record.

Eight consecutive nodes hash to their parent. A parent keeps a copy of its SHA-256 state
from before each child's slot, so folding a changed child resumes there and hashes only the
new child and its right siblings. Spark cuts each tree into blocks of 4,096 neighbouring
nodes; a block is built, and later folded, by one task, and its top is a node of the next round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_mapping
from ledgerline.operators.lineage import materialize
from ledgerline.operators.prefix import running_sum

FANOUT = 8

_PATHS = "tree string, position long, subroot string, root string, before array<string>, after array<string>"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 (lowercase hex) of a record: each value's UTF-8 length, a colon and the value; NULL is ``-``.

    The lengths keep values apart, so text can't be moved from one column to the next unseen.
    """
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Parent:
    """The hash of up to eight children (hex digests), with the state before each of their slots."""

    def __init__(self, children: Sequence[bytes]):
        self.children = children
        self.before = []
        state = hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        """The digests left and right of a slot, each joined."""
        return b"".join(self.children[:slot]), b"".join(self.children[slot + 1:])

    def fold(self, slot: int, child: bytes) -> bytes:
        """This parent's digest if ``child`` stood in ``slot``."""
        return resume(self.before[slot], child, self.siblings(slot)[1])


def resume(state, child: bytes, after: bytes) -> bytes:
    """Finish a kept state with a child and the siblings to its right; the state itself stays as it is."""
    state = state.copy()
    state.update(child + after)
    return state.hexdigest().encode()


def block_parents(nodes: Sequence[bytes], size: int, block_levels: int) -> list[list[Parent]]:
    """The parents above one block, lowest level first: ``block_levels`` of them, or as many as the tree has.

    ``size`` is the number of nodes in the whole tree: its last block may be small and still
    has as many levels as the others. A tree of one node has no parents.
    """
    levels = []
    while size > 1 and len(levels) < block_levels:
        parents = [Parent(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        levels.append(parents)
        nodes, size = [p.digest for p in parents], -(-size // FANOUT)
    return levels


def _digests(nodes: pa.Table) -> list[bytes]:
    return [d.encode() for d in nodes["digest"].to_pylist()]


def _top_of_block(nodes: pa.Table, block_levels: int) -> pa.Table:
    nodes = nodes.sort_by("position")
    digests, size = _digests(nodes), nodes["size"][0].as_py()
    levels = block_parents(digests, size, block_levels)
    top = levels[-1][0].digest if levels else digests[0]
    block = FANOUT ** block_levels
    return pa.table({"tree": nodes["tree"][:1], "position": [nodes["position"][0].as_py() // block],
                     "size": [-(-size // block)], "digest": [top.decode()]})


def _steps(levels: list[list[Parent]], at: int) -> Iterator[tuple[Parent, int]]:
    for parents in levels:
        at, slot = divmod(at, FANOUT)
        yield parents[at], slot


def _extend_paths(nodes: pa.Table, above: pa.Table, block_levels: int) -> pa.Table:
    """Siblings on the way from each node of a block to the root, given those of the block's top."""
    nodes = nodes.sort_by("position")
    levels = block_parents(_digests(nodes), nodes["size"][0].as_py(), block_levels)
    top = above.to_pylist()[0]
    rows = []
    for at, (tree, below, position) in enumerate(zip(*(nodes[c].to_pylist() for c in ("tree", "below", "position")))):
        sides = [parent.siblings(slot) for parent, slot in _steps(levels, at)]
        own = nodes["digest"][at].as_py()
        rows.append({"tree": tree if below is None else below, "position": position if below is None else 0,
                     "subroot": top["subroot"] if below is None else own, "root": top["root"],
                     "before": [left.decode() for left, _ in sides] + top["before"],
                     "after": [right.decode() for _, right in sides] + top["after"]})
    return pa.Table.from_pylist(rows, pa.schema([
        ("tree", pa.string()), ("position", pa.int64()), ("subroot", pa.string()), ("root", pa.string()),
        ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))]))


def _fold_block(nodes: pa.Table, above: pa.Table, block_levels: int) -> pa.Table:
    """Fold every record of a block with the digest it presents, up to the root."""
    nodes = nodes.sort_by("position")
    levels = block_parents(_digests(nodes), nodes["size"][0].as_py(), block_levels)
    top = above.to_pylist()[0]
    # What is left of the block on the higher levels is hashed once and resumed for each record.
    higher = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(top["before"], top["after"])]
    rest = "".join(left + right for left, right in zip(top["before"], top["after"])).encode()
    proofs, roots = [], []
    for at, digest in enumerate(nodes["presented"].to_pylist()):
        digest, proof = digest.encode(), hashlib.sha256()
        for parent, slot in _steps(levels, at):
            digest = parent.fold(slot, digest)
            proof.update(b"".join(parent.siblings(slot)))
        for state, right in higher:
            digest = resume(state, digest, right)
        proof.update(rest)
        proofs.append(proof.hexdigest())
        roots.append(digest.decode())
    count = len(nodes)
    return pa.table({"key": nodes["key"], "leaf": nodes["digest"], "subroot": [top["subroot"]] * count,
                     "root": [top["root"]] * count, "proof_sha256": proofs, "folded_root": roots})


def _block_of_node(block_levels: int) -> Column:
    return F.floor(F.col("position") / FANOUT ** block_levels).alias("block")


def _climb(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """``nodes`` and the block tops above them, round by round, until every tree is one node."""
    rounds = [nodes]
    while (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        nodes = materialize(
            nodes.select("tree", "position", "size", "digest").groupBy("tree", _block_of_node(block_levels))
            .applyInArrow(lambda block: _top_of_block(block, block_levels), "tree string, position long, size long, digest string"), "tree_tops")
        rounds.append(nodes)
    return rounds


def _with_paths(nodes: DataFrame, paths: DataFrame, function, block_levels: int, schema: str) -> DataFrame:
    return (nodes.groupBy("tree", _block_of_node(block_levels)).cogroup(paths.groupBy("tree", F.col("position").alias("block")))
            .applyInArrow(lambda block, above: function(block, above, block_levels), schema))


def audit_records(records: DataFrame, key: str, leaf: Column, presented: Column, group: Column,
                  block_levels: int = 4) -> DataFrame:
    """Seal ``records`` under one root and check, by each one's path, the digest it presents.

    ``leaf`` is a record's digest when the manifest is made and ``presented`` the one of the copy to be
    checked (see :func:`record_digest`). Each ``group`` has a tree of its own, its leaves ordered by
    ``key``; the groups' roots, ordered by group (NULL first, then by bytes), form the top tree.
    Returns the key, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all siblings on the way up, left to
    right), ``folded_root`` and ``verified``. Records may repeat, also their keys; a NULL key comes first.
    An empty table gives an empty result. Other columns are never looked at.
    Tasks work on blocks of eight to the power of ``block_levels`` nodes; the result doesn't depend on it.
    """
    # The sign in front tells an empty group from NULL and keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = records.select(F.col(key).alias("key"), tree.alias("tree"), leaf.alias("digest"), presented.alias("presented"),
                            F.lit(1).cast("long").alias("one"))
    numbered = running_sum(leaves, ["tree"], ["key", "digest", "presented"], "one", "number").drop("one")
    numbered = materialize(numbered.withColumn("position", F.col("number") - 1).drop("number"), "tree_leaves")
    sizes = materialize(numbered.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "tree_sizes")
    numbered = join_mapping(numbered, sizes, ["tree"])

    group_rounds = _climb(numbered, block_levels)
    subroots = group_rounds[-1].select(F.col("tree").alias("below"), "digest", F.lit("").alias("tree"), F.lit(1).cast("long").alias("one"))
    numbered_roots = running_sum(subroots, ["tree"], ["below"], "one", "number").drop("one")
    top = materialize(numbered_roots.withColumn("position", F.col("number") - 1)
                      .withColumn("size", F.lit(subroots.count()).cast("long")), "tree_roots")
    top_rounds = _climb(top, block_levels)

    no_steps = F.array().cast("array<string>")
    paths = top_rounds[-1].select("tree", "position", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                                  no_steps.alias("before"), no_steps.alias("after"))
    # A round of single nodes has nothing above it, but the top one also leads over to the groups.
    for nodes in [*reversed(top_rounds[:-1] or top_rounds), *reversed(group_rounds[1:-1])]:
        below = F.col("below") if "below" in nodes.columns else F.lit(None).cast("string")
        rows = nodes.select("tree", below.alias("below"), "position", "size", "digest")
        paths = materialize(_with_paths(rows, paths, _extend_paths, block_levels, _PATHS), "tree_paths")
    kind = records.schema[key].dataType.simpleString()
    folded = _with_paths(numbered.select("tree", "position", "size", "key", "digest", "presented"), paths, _fold_block, block_levels,
                         f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return folded.withColumnRenamed("key", key).withColumn("verified", F.col("folded_root") == F.col("root"))
