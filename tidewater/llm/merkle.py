"""A Merkle manifest of a dataset, whose parents keep the hash state before each child.

A leaf is the digest of a row's columns.  Every eight consecutive leaves of a
group have a parent, the digest of their digests, and so on up to one subroot
a group; the subroots, in order of their groups, likewise have one root.  A parent
copies its SHA-256 state before it takes in each child.  To check one row, the
state before its slot is resumed with the row's present digest and the siblings
to the right only; nothing to the left is hashed again.

States can't leave the process that made them, so up to 4,096 consecutive
leaves are raised and checked in one task, and the levels above come as short
paths of sibling digests.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import numbered, saved
from tidewater.session import work_dir

FANOUT = 8
#: Levels that one task raises, so FANOUT ** LEVELS nodes are in one task at most.
LEVELS = 4
BLOCK = FANOUT ** LEVELS


def row_digest(*columns: Column) -> Column:
    """The lowercase hex SHA-256 of a row: each value's UTF-8 length, a colon and the value; a null as a dash."""
    values = [F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*values), 256)


class Parent:
    """A node that keeps its hash state before each child."""

    def __init__(self, children: list[bytes]):
        self.children, self.states = children, []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot] + self.children[slot + 1:])

    def folded(self, slot: int, child: bytes) -> bytes:
        """The digest with another child at ``slot``."""
        state = self.states[slot].copy()
        state.update(child)
        state.update(b"".join(self.children[slot + 1:]))
        return state.hexdigest().encode()


def raised(nodes: list[bytes]) -> list[list[Parent]]:
    """The parents above consecutive nodes, level by level: up to one node, or ``LEVELS`` levels."""
    levels = []
    while len(nodes) > 1 and len(levels) < LEVELS:
        levels.append([Parent(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [p.digest for p in levels[-1]]
    return levels


def _full(nodes: list[bytes], alone: bool) -> list[list[Parent]]:
    """The parents of one block.  Where the group has more blocks, all levels exist, even above a single node."""
    levels = raised(nodes)
    while not alone and len(levels) < LEVELS:
        levels.append([Parent([p.digest for p in levels[-1]] if levels else nodes)])
    return levels


@dataclass
class _Path:
    """The way from a block's top to the root: each level's siblings, left and right of it."""
    levels: list[tuple[bytes, bytes]]

    def __post_init__(self):
        self.siblings = b"".join(left + right for left, right in self.levels)
        self.states = [hashlib.sha256(left) for left, _ in self.levels]

    def folded(self, node: bytes) -> bytes:
        for state, (_, right) in zip(self.states, self.levels, strict=True):
            resumed = state.copy()
            resumed.update(node)
            resumed.update(right)
            node = resumed.hexdigest().encode()
        return node


def _tops(table: pa.Table) -> pa.Table:
    """The top of one block of nodes."""
    nodes = table.sort_by("nth")
    digests = [d.encode() for d in nodes.column("digest").to_pylist()]
    levels = _full(digests, nodes.column("blocks")[0].as_py() == 1)
    top = levels[-1][0].digest if levels else digests[0]
    return pa.table({"grp": nodes.column("grp").slice(0, 1), "nth": nodes.column("block").slice(0, 1), "digest": [top.decode()]})


def _paths_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The path to the root of every node of a block, from the path of the block's top."""
    nodes = nodes.sort_by("nth")
    digests = [d.encode() for d in nodes.column("digest").to_pylist()]
    levels = _full(digests, nodes.column("blocks")[0].as_py() == 1)
    lefts, rights = above.column("lefts")[0].as_py(), above.column("rights")[0].as_py()
    own_lefts, own_rights = [], []
    for i in range(len(digests)):
        left, right, at = [], [], i
        for level in levels:
            parent, slot = level[at // FANOUT], at % FANOUT
            left.append(b"".join(parent.children[:slot]).decode())
            right.append(b"".join(parent.children[slot + 1:]).decode())
            at //= FANOUT
        own_lefts.append(left + lefts)
        own_rights.append(right + rights)
    texts = pa.list_(pa.string())
    return pa.table({"grp": nodes.column("grp"), "nth": nodes.column("nth"), "lefts": pa.array(own_lefts, texts), "rights": pa.array(own_rights, texts)})


def _checked(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Proofs of a block's leaves, and the roots that their present digests lead to."""
    leaves = leaves.sort_by("nth")
    digests = [d.encode() for d in leaves.column("digest").to_pylist()]
    levels = _full(digests, leaves.column("blocks")[0].as_py() == 1)
    path = _Path([(a.encode(), b.encode()) for a, b in zip(above.column("lefts")[0].as_py(), above.column("rights")[0].as_py(), strict=True)])
    root = path.folded(levels[-1][0].digest if levels else digests[0])
    common: dict[int, bytes] = {}  # siblings above a leaf's parent, which its neighbours share
    proofs, folded = [], []
    for i, (leaf, present) in enumerate(zip(digests, leaves.column("present").to_pylist(), strict=True)):
        parent = i // FANOUT
        if parent not in common:
            parts, at = [], parent
            for level in levels[1:]:
                parts.append(level[at // FANOUT].siblings(at % FANOUT))
                at //= FANOUT
            common[parent] = b"".join([*parts, path.siblings])
        proofs.append(hashlib.sha256((levels[0][parent].siblings(i % FANOUT) if levels else b"") + common[parent]).hexdigest())
        if present is None:
            folded.append(None)
        elif present.encode() == leaf:
            folded.append(root.decode())
        else:
            node, at = present.encode(), i
            for level in levels:
                node, at = level[at // FANOUT].folded(at % FANOUT, node), at // FANOUT
            folded.append(path.folded(node).decode())
    return pa.table({"id": leaves.column("id"), "grp": leaves.column("grp"), "leaf": leaves.column("digest"), "root": pa.array([root.decode()] * len(digests)),
                     "proof_sha256": proofs, "folded_root": pa.array(folded, pa.string())})


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Add each node's block, and the number of blocks of its group.

    Nodes meet that number by group and block, so the rows of a large group stay apart.
    """
    dealt = nodes.withColumn("block", F.expr(f"nth div {BLOCK}"))
    blocks = dealt.select("grp", "block").distinct()
    counts = blocks.groupBy("grp").agg(F.count("*").alias("blocks"))
    return dealt.join(blocks.join(counts, "grp"), ["grp", "block"]).select(*nodes.columns, "block", "blocks")


_NODES = "grp string, nth long, digest string"
_PATHS = "grp string, nth long, lefts array<string>, rights array<string>"


def _tree(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Raise each group's nodes to one: all levels of blocks, the lowest first, and (grp, nth, digest) of the last one."""
    floors = []
    while True:
        floors.append(_in_blocks(nodes))
        nodes = saved(floors[-1].groupBy("grp", "block").applyInArrow(_tops, _NODES), f"{folder}/{len(floors)}")
        if nodes.filter("nth > 0").isEmpty():
            return floors, nodes


def _descended(floors: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the blocks of the lowest level, from those of the highest tops."""
    for floor in reversed(floors[1:]):
        paths = floor.groupBy("grp", "block").cogroup(paths.groupBy("grp", "nth")).applyInArrow(_paths_down, _PATHS)
    return paths


def checked_rows(rows: DataFrame, order: str = "id", group: str = "grp", leaf: str = "leaf", present: str = "present") -> DataFrame:
    """One row per row: id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``rows`` has an id, a group, the digest ``leaf`` that the manifest is made
    of and the digest ``present`` of the row as it is now.  Leaves of a group
    ascend by id, those with equal ids by digest; a null id comes first and a null
    group is the first group.  ``proof_sha256`` is the digest of all siblings
    on the way to the root.  ``folded_root`` is the root that follows from
    ``present``, null if that is null; ``verified`` tells whether it is the
    root.  An empty table gives no rows.
    """
    folder = work_dir(rows.sparkSession, "merkle")
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null before all, also before the empty string
    leaves = numbered(rows.select(F.col(order).alias("id"), named.alias("grp"), F.col(leaf).alias("digest"), F.col(present).alias("present")),
                      ["id", "digest"], f"{folder}/rows", group="grp")
    leaves = saved(leaves, f"{folder}/leaves")
    floors, subroots = _tree(leaves.select("grp", "nth", "digest"), f"{folder}/groups")
    # The subroots are the leaves of one more tree.
    listed = saved(numbered(subroots.select("grp", "digest"), ["grp"], f"{folder}/subroots"), f"{folder}/listed")
    top_floors, _ = _tree(listed.select(F.lit("").alias("grp"), "nth", "digest"), f"{folder}/top")
    none = F.array().cast("array<string>")
    start = listed.filter("nth = 0").select(F.lit("").alias("grp"), F.lit(0).cast("long").alias("nth"), none.alias("lefts"), none.alias("rights"))
    paths = top_floors[0].groupBy("grp", "block").cogroup(_descended(top_floors, start).groupBy("grp", "nth")).applyInArrow(_paths_down, _PATHS)
    tops = listed.join(paths.drop("grp"), "nth").select("grp", F.lit(0).cast("long").alias("nth"), "lefts", "rights")
    kind = leaves.schema["id"].dataType.simpleString()
    out = (_in_blocks(leaves).groupBy("grp", "block").cogroup(_descended(floors, tops).groupBy("grp", "nth"))
           .applyInArrow(_checked, f"id {kind}, grp string, leaf string, root string, proof_sha256 string, folded_root string"))
    return (out.join(listed.select("grp", F.col("digest").alias("subroot")), "grp")
            .select("id", "leaf", "subroot", "root", "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))


def manifest_check(docs: DataFrame, now: DataFrame, id_col: str = "doc_id", group_col: str = "lang",
                   columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Check the rows of ``now`` against the manifest of ``docs``, matched by their ids, which must be unique.

    Columns are those of ``checked_rows``.  A row that ``now`` lacks is not verified.
    """
    digest = row_digest(*[F.col(c) for c in columns])
    old = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"), digest.alias("leaf"))
    new = now.select(F.col(id_col).alias("id"), digest.alias("present"))
    return checked_rows(old.join(new, "id", "left")).withColumnRenamed("id", id_col)
