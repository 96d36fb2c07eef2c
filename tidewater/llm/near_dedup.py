"""Near-duplicate documents by HyperMinHash sketches, banding and exact verification.

Every text becomes its set of distinct five-word shingles, and every set a
sketch of 160 registers.  A register keeps, for the smallest hash of its
bucket, the count of leading zeros and ten mantissa bits: 16 bits in all.
Sets that agree in one band of four registers are candidates; a Jaccard
estimate, corrected for registers that agree by chance, discards the hopeless
ones, and full shingle sets decide the rest.  Linked sets form components.

No step compares all pairs of a group.  Equal sets are merged first.  Then each
set is checked against one pivot of its bands, and only where a band still
holds several components are its members compared, in blocks and on sketches:
first each component's likeliest pairs, which join most of them, then all that
still lie in different components.  The last comparison reads full shingle sets
where the rows lie and gives only links, so failing pairs are never written.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.tables import saved, without_rows
from tidewater.session import work_dir

WORDS = 5
#: Links need 100 * intersection >= THRESHOLD * union.
THRESHOLD = 75
BANDS = 40
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Estimates this far below the threshold (over three standard errors) are not verified.
MARGIN = 0.16
#: Pairs that each component of a crowded band tries in the second comparison; the first tries one.
LIKELY = 4
#: Members of a crowded band are compared in blocks of about this many, with so many shingles at most.
BLOCK = 512
BLOCK_SHINGLES = 2_000_000
WORD_CACHE = 400_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


class _WordHashes(dict):
    """64-bit hashes of words; emptied when it holds ``WORD_CACHE`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are runs without ASCII white space, A-Z in lower case.  A text of
    fewer than five words has one shingle, one without words none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(w))
    h = np.full(len(w) - size + 1, size, np.uint64)
    for i in range(size):
        h = (h ^ w[i:i + len(h)]) * _PRIME
        h ^= h >> _SHIFT
    return np.unique(_mixed(h))


def _probe_order() -> np.ndarray:
    """For each bucket, all buckets in the order in which it borrows from them when it is empty."""
    rng = np.random.default_rng(20)
    order = np.array([rng.permutation(REGISTERS) for _ in range(REGISTERS)])
    own = np.arange(REGISTERS)[:, None]
    return np.concatenate([own, order[order != own].reshape(REGISTERS, -1)], axis=1)


_PROBES = _probe_order()


def hyper_minhash(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set: leading-zero count and mantissa of each bucket's smallest hash."""
    bucket = ((shingles >> _SHIFT) * np.uint64(REGISTERS)) >> _SHIFT  # rises with the sorted hashes
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    least = np.minimum.reduceat(_mixed(shingles ^ _PRIME), starts)
    fraction, exponent = np.frexp(least.astype(np.float64) + 1.0)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    codes = np.zeros(REGISTERS, np.uint16)
    filled = np.zeros(REGISTERS, bool)
    at = bucket[starts].astype(np.int64)
    codes[at] = (np.clip(64 - exponent, 0, 63).astype(np.uint16) << MANTISSA_BITS) | mantissa
    filled[at] = True
    if filled.all():
        return codes
    donor = filled[_PROBES].argmax(axis=1)
    return codes[_PROBES[np.arange(REGISTERS), donor]]


def _zero_shares(sizes: np.ndarray) -> np.ndarray:
    """For sets of these sizes: the chance of each leading-zero count in a register."""
    load = np.maximum(np.asarray(sizes, np.float64) / REGISTERS, 1.0)[:, None]
    edges = 0.5 ** np.arange(65)[None, :]
    return np.exp(-load * edges[:, 1:]) - np.exp(-load * edges[:, :-1])


def jaccard_estimate(matches: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the count of equal registers, less those expected to agree by chance."""
    return (matches / REGISTERS - chance) / (1 - chance)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        sizes, prints, registers = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), hashes)
            sizes.append(len(shingles))
            prints.append(xxhash.xxh128_digest(shingles.tobytes()) if len(shingles) else None)
            registers.append(hyper_minhash(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(registers, pa.binary())],
            names=["id", "n_shingles", "fingerprint", "registers"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            sets = [shingle_set(text.as_py(), hashes).tobytes() for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep candidate pairs whose estimated similarity is near the threshold or above."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
        shares = [_zero_shares(batch.column(c).to_numpy()) for c in ("size_a", "size_b")]
        chance = (shares[0] * shares[1]).sum(1) / (1 << MANTISSA_BITS)
        keep = jaccard_estimate((a == b).sum(1), chance) >= THRESHOLD / 100 - MARGIN
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each pair the size of its sets' intersection and union."""
    for batch in batches:
        common, either = [], []
        for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            common.append(len(np.intersect1d(x, y, assume_unique=True)))
            either.append(len(x) + len(y) - common[-1])
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(common, pa.int64()), pa.array(either, pa.int64())],
                                         names=["a", "b", "common", "either"])


@dataclass
class _Block:
    """Members of one band, or of two blocks of it: the rows that one comparison holds."""
    nodes: np.ndarray
    parts: np.ndarray
    sizes: np.ndarray
    registers: np.ndarray
    rows: pa.Table

    def __post_init__(self):
        self.shares = _zero_shares(self.sizes)

    def hopeful(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Later members of other components that row ``i`` may be linked with, and their estimated similarities."""
        others = np.flatnonzero(self.parts[i + 1:] != self.parts[i]) + i + 1
        near = others[np.minimum(self.sizes[others], self.sizes[i]) * 100 >= THRESHOLD * np.maximum(self.sizes[others], self.sizes[i])]
        chance = self.shares[near] @ self.shares[i] / (1 << MANTISSA_BITS)
        estimate = jaccard_estimate((self.registers[near] == self.registers[i]).sum(1), chance)
        keep = estimate >= THRESHOLD / 100 - MARGIN
        return near[keep], estimate[keep]


def _likely_pairs(most: int) -> Callable[[_Block], Iterator[tuple[int, int]]]:
    """Candidate pairs of a block, likeliest first, without those whose components both have ``most`` already."""
    def choose(block: _Block) -> Iterator[tuple[int, int]]:
        found = [(-e, i, j) for i in range(len(block.nodes) - 1) for j, e in zip(*(x.tolist() for x in block.hopeful(i)), strict=True)]
        given = Counter()
        for _, i, j in sorted(found):
            x, y = block.parts[i], block.parts[j]
            if min(given[x], given[y]) < most:
                given.update((x, y))
                yield block.nodes[i], block.nodes[j]
    return choose


def _linked_pairs(block: _Block) -> Iterator[tuple[int, int]]:
    """Links between components of a block, by full shingle sets: enough of them to join all that belong together."""
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block.rows.column("shingles")]
    band = block.rows.column("band")[0].as_py()
    bands = block.registers.view(np.uint64)  # a band's four registers as one number
    root = {p: p for p in block.parts.tolist()}

    def top(p: int) -> int:
        while root[p] != p:
            root[p] = p = root[root[p]]
        return p

    for i in range(len(sets) - 1):
        near, _ = block.hopeful(i)
        near = near[(bands[near] == bands[i]).argmax(1) == band]  # two sets are compared in the first band they share
        if not len(near):
            continue
        own, theirs = sets[i], np.concatenate([sets[j] for j in near])
        hits = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        common = np.add.reduceat(hits.astype(np.int64), np.r_[0, block.sizes[near].cumsum()[:-1]])
        for j in near[common * 100 >= THRESHOLD * (len(own) + block.sizes[near] - common)].tolist():
            x, y = top(block.parts[i]), top(block.parts[j])
            if x != y:
                root[x] = y
                yield block.nodes[i], block.nodes[j]


def _compared(pairs_of: Callable[[_Block], Iterator[tuple[int, int]]]):
    """A function over rows sorted by band key and blocks: the pairs of each group of rows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs(table: pa.Table) -> pa.RecordBatch:
            keys = np.stack([table.column(c).to_numpy() for c in ("key", "low", "high")])
            cuts = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1, table.num_rows]
            nodes, parts, sizes = (table.column(c).to_numpy() for c in ("node", "component", "n_shingles"))
            registers = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            out = {(int(min(p)), int(max(p))) for s, e in zip(cuts[:-1], cuts[1:], strict=True)
                   for p in pairs_of(_Block(nodes[s:e], parts[s:e], sizes[s:e], registers[s:e], table.slice(s, e - s)))}
            return pa.RecordBatch.from_arrays([pa.array([p[0] for p in out], pa.int64()), pa.array([p[1] for p in out], pa.int64())], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            last = tuple(batch.column(c)[-1].as_py() for c in ("key", "low", "high"))
            same = np.logical_and.reduce([batch.column(c).to_numpy() == v for c, v in zip(("key", "low", "high"), last, strict=True)])
            first = int(np.argmax(same))  # where the last, perhaps unfinished, group begins
            if first:
                yield pairs(pa.Table.from_batches([*held, batch.slice(0, first)]))
                held = []
            elif held and tuple(held[-1].column(c)[-1].as_py() for c in ("key", "low", "high")) != last:
                yield pairs(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(first))
        if held:
            yield pairs(pa.Table.from_batches(held))
    return compare


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for the nodes of undirected ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node tells its larger
    neighbours, then its smaller ones, the smallest node it knows.  Minima are
    combined before they are shuffled, so a node may have any number of edges.
    """
    now = saved(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct(), f"{folder}/0")
    seen, step = None, 0
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        told = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = told.groupBy("u").agg(F.min("v").alias("m"))
        step += 1
        now = saved(told.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                    .union(least.select("u", F.col("m").alias("v"))).filter("u != v").distinct(), f"{folder}/{step}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id reachable over links between documents
    whose shingle sets have a Jaccard similarity of at least 0.75; ``kept``
    marks the document whose own id that is.  Null texts and texts without
    words have no shingles and link with nothing.  Rows without an id are
    their own component (null) and are kept.  Rows that share an id count as
    one document.  Other columns are ignored.
    """
    folder = work_dir(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = saved(texts.mapInArrow(_sketches, "id long, n_shingles long, fingerprint binary, registers binary"), f"{folder}/sketches")

    sets = saved(sketches.filter("id is not null and n_shingles > 0").groupBy("fingerprint")
                 .agg(F.min("id").alias("node"), F.min_by("registers", "id").alias("registers"), F.first("n_shingles").alias("n_shingles")), f"{folder}/sets")
    width = 2 * BAND_REGISTERS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", 1 + width * i, width)) for i in range(BANDS)])
    members = sets.select("node", F.posexplode(bands).alias("band", "key"))
    pivots = members.groupBy("key").agg(F.min("node").alias("pivot"), F.count("*").alias("members")).filter("members > 1")
    crowded = saved(members.join(pivots, "key"), f"{folder}/crowded")

    needed = crowded.select("node").distinct()
    full = saved(texts.filter("id is not null").join(needed.withColumnRenamed("node", "id"), "id", "left_semi")
                 .mapInArrow(_full_sets, "node long, shingles binary"), f"{folder}/full")
    sketch = sets.select("node", "registers", "n_shingles")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(c).alias({"node": name, "n_shingles": f"size_{name}"}.get(c, f"{c}_{name}")) for c in df.columns])

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose full sets are similar enough, among all that are tried."""
        exact = (pairs.join(side(full, "a"), "a").join(side(full, "b"), "b")
                 .mapInArrow(_shared, "a long, b long, common long, either long"))
        return saved(exact, f"{folder}/{name}")

    passing = F.expr(f"100 * common >= {THRESHOLD} * either")
    star = (crowded.filter("node != pivot").groupBy("node", "pivot").count()
            .groupBy("node").agg(F.max_by("pivot", "count").alias("b")).select(F.col("node").alias("a"), "b"))
    hopeful = (star.join(side(sketch, "a"), "a").join(side(sketch, "b"), "b")
               .filter(f"least(size_a, size_b) * 100 >= {THRESHOLD} * greatest(size_a, size_b)").mapInArrow(_hopeful, "a long, b long"))
    tried = links(hopeful, "star")
    parts = connected_components(tried.filter(passing), f"{folder}/components-star")

    def blocks(parts: DataFrame, columns: list[str], facts: DataFrame) -> DataFrame:
        """The members of bands that hold several components, dealt to blocks; each two blocks of a band meet once."""
        named = crowded.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")).join(sets.select("node", "n_shingles"), "node")
        split = (named.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
                 .filter("x != y").withColumn("blocks", F.ceil(F.greatest(F.col("n") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))))
        others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("blocks") - 1, F.lit(1))), F.col("block"))
        return (named.join(split.select("key", "blocks"), "key").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
                .withColumn("other", F.explode(F.when(F.col("blocks") > 1, others).otherwise(F.array(F.lit(0).cast("long")))))
                .select("key", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "component", "n_shingles")
                .join(facts, "node").select("key", "low", "high", "node", "component", "n_shingles", *columns)
                .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"))

    registers = sets.select("node", "registers")
    for name, most in (("likeliest", 1), ("likely", LIKELY)):
        pairs = (blocks(parts, ["registers"], registers).mapInArrow(_compared(_likely_pairs(most)), "a long, b long").distinct()
                 .join(tried.select("a", "b").union(tried.select("b", "a")), ["a", "b"], "left_anti"))
        tried = tried.union(links(pairs, name))
        parts = connected_components(tried.filter(passing), f"{folder}/components-{name}")
    rest = saved(blocks(parts, ["band", "registers", "shingles"], registers.join(full, "node")).mapInArrow(_compared(_linked_pairs), "a long, b long"), f"{folder}/rest")
    if not rest.isEmpty():
        parts = connected_components(tried.filter(passing).select("a", "b").union(rest), f"{folder}/components-rest")

    labels = sets.join(parts, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (sketches.select("id", "n_shingles", "fingerprint").join(labels, "fingerprint", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay: one of each component, with all their columns.

    Rows that share an id are documents of their own here, and so are rows without one.
    """
    def dropped(rows: DataFrame, key: str) -> DataFrame:
        return near_duplicates(rows, key, text_col).filter("not kept").select(key)
    return without_rows(docs, dropped, id_col, text_col, f"{work_dir(docs.sparkSession, 'near-dedup')}/numbered")
