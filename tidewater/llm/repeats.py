"""Removing passages that occur before: a family of suffix arrays whose levels grow geometrically.

Only suffixes at anchors are indexed.  An anchor is the smallest hashed word of
24 bytes in some stretch of 100 bytes, so equal stretches have it at the same
place, and about one byte in 35 is one.  An entry orders its suffix by hashes:
``core`` of the bytes at the anchor, ``whole`` of all stretches whose anchor it
is.  Equal beginnings stay neighbours, which is all that a scan for long
matches needs, and an entry has the same size whatever the text.

A batch of documents gets its suffix array and is scanned together with the
levels of earlier batches in one sorted pass.  Levels no larger than the batch
are merged with it by the same pass, so every entry is rewritten a logarithmic
number of times.  Neighbours with equal ``whole`` are long matches; where only
``core`` agrees, a match may begin or end, and the bytes themselves decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import numbered, saved
from tidewater.session import work_dir

#: Bytes that must occur before for their removal.
LENGTH = 100
#: Bytes hashed at an anchor.
CORE = 24
#: Batches that a table is indexed in; each further one costs a pass over the levels that it meets.
BATCHES = 2
#: Stretches of an edge are compared in sections by their distance to the anchor; all of one section share LENGTH - SECTION + 1 bytes.
SECTION = 20
#: Bytes of text that are hashed at a time, and rows of contexts that are compared at a time.
BLOCK = 1 << 20
ROWS = 20_000

PLAIN, COPY, EDGE = 0, 1, 2
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(29)
_BYTES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)
_PLACE_BITS = np.uint64(24)  # more than BLOCK and LENGTH need


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of strings from hashes of their two parts."""
    h = a * _MIX[0] + b
    h ^= h >> _MIX[2]
    return h * _MIX[1]


def hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes at every place of a text, by doubling."""
    h, n = _BYTES[text], 1
    while 2 * n <= length:
        h, n = _joined(h[:-n], h[n:]), 2 * n
    return _joined(h[:n - length], h[length - n:]) if n < length else h


def anchors(text: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors of texts laid end to end: core, whole, place, first and last stretch that they are the anchor of.

    ``doc`` names each byte's text.  No stretch reaches into another text.
    """
    if len(text) < LENGTH:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    core = hashes(text, CORE)
    least = (core >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(core), dtype=np.uint64)  # the smallest names its place
    span, reach = LENGTH - CORE + 1, 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:reach - span], least[span - reach:]) if reach < span else least
    at = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    inside = doc[:len(at)] == doc[LENGTH - 1:]
    starts = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (inside[1:] != inside[:-1]) | (doc[1:len(at)] != doc[:len(at) - 1])])
    lasts = np.r_[starts[1:], len(at)] - 1
    first, last = starts[inside[starts]], lasts[inside[starts]]
    at = at[first]
    whole, end = core[first], last + LENGTH
    for place in (first + CORE, first + 2 * CORE, first + 3 * CORE, end - 4 * CORE, end - 3 * CORE, end - 2 * CORE, end - CORE):
        whole = _joined(whole, core[place])
    whole = _joined(whole, ((at - first) * LENGTH + last - first).astype(np.uint64))
    return core[at], whole, at, first, last


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts laid end to end in blocks: first text, its first byte here, bytes, and which text each byte is of.

    A long text spans several blocks, which overlap so that every stretch lies in one.
    """
    held, rows, size = [], [], 0
    for i, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.empty(0, np.uint8)
        if len(data) > BLOCK:
            for start in range(0, len(data) - LENGTH + 1, BLOCK):
                part = data[start:start + BLOCK + LENGTH - 1]
                yield i, start, part, np.zeros(len(part), np.int64)
            continue
        held.append(data)
        rows.append(i)
        size += len(data)
        if size > BLOCK:
            yield rows[0], 0, np.concatenate(held), np.repeat(np.array(rows) - rows[0], [len(d) for d in held])
            held, rows, size = [], [], 0
    if size:
        yield rows[0], 0, np.concatenate(held), np.repeat(np.array(rows) - rows[0], [len(d) for d in held])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index entries of texts: core, whole, doc, and place (of the first stretch, its distance to the anchor, further stretches)."""
    for batch in batches:
        ids = batch.column("doc").to_numpy()
        for row, start, text, doc in _blocks(batch.column("text")):
            core, whole, at, first, last = anchors(text, doc)
            if len(at):
                begins = np.searchsorted(doc, doc[first])  # where each entry's text begins in the block
                place = (first - begins + start) << 14 | (at - first) << 7 | (last - first)
                yield pa.RecordBatch.from_arrays([pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(ids[row + doc[first]]), pa.array(place)],
                                                 names=["core", "whole", "doc", "place"])


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark sorted entries: COPY after another with equal ``whole``, else EDGE if its neighbours share ``core``.

    Each batch of rows is judged alone.  Entries whose neighbours may lie in
    another one count as edges, so a group may be cut anywhere.
    """
    for batch in batches:
        if batch.num_rows:
            core, whole = batch.column("core").to_numpy(), batch.column("whole").to_numpy()
            follows = np.r_[False, core[1:] == core[:-1]]
            copy = follows & np.r_[False, whole[1:] == whole[:-1]]
            group = np.cumsum(~follows) - 1
            wholes = np.bincount(group, ~copy)
            edge = (wholes[group] > 1) | (group == 0) | (group == group[-1])
            mark = np.where(copy, COPY, np.where(edge, EDGE, PLAIN)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(mark)], names=["core", "whole", "doc", "place", "mark"])


class IndexFamily:
    """Suffix arrays of all batches so far.

    Documents must arrive in ascending order of their ids, which are unique.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.levels: list[tuple[int, DataFrame]] = []  # (batches held, entries), largest first
        self.added = 0

    def add(self, docs: DataFrame, last: bool = False) -> DataFrame:
        """Index documents (doc long, text string); return the entries that match others: doc, place, mark.

        An entry of an earlier batch may come back as an edge.  After the
        ``last`` batch no level is written.
        """
        held, absorbed = 1, []
        while self.levels and self.levels[-1][0] <= held:
            size, entries = self.levels.pop()
            held += size
            absorbed.append(entries)
        first = docs.agg(F.min("doc")).first()[0]
        for entries in absorbed:
            first = min(x for x in (first, entries.agg(F.min("doc")).first()[0]) if x is not None) if first is not None else None
        rows = docs.mapInArrow(_entries, "core long, whole long, doc long, place long")
        for entries in [*absorbed, *[level for _, level in self.levels]]:
            rows = rows.union(entries)
        order = ["core", "whole", "doc", "place"]
        scanned = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_scanned, "core long, whole long, doc long, place long, mark int"))
        self.added += 1
        if last:
            return saved(scanned.filter(F.col("mark") != PLAIN).select("doc", "place", "mark"), f"{self.folder}/{self.added}")
        # A copy's hashes are never looked at again.
        copy = F.col("mark") == COPY
        scanned = saved(scanned.select(F.when(~copy, F.col("core")).alias("core"), F.when(~copy, F.col("whole")).alias("whole"), "doc", "place", "mark"),
                        f"{self.folder}/{self.added}")
        new = F.lit(True) if first is None else F.col("doc") >= first
        self.levels.append((held, scanned.filter(~copy & new).select(*order)))
        return scanned.filter(F.col("mark") != PLAIN).select("doc", "place", "mark")


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all stretches of each edge, in sections; ``core`` hashes what a section's stretches share.

    A line shorter than that may be in any number of texts: what surrounds it tells its sections apart.
    """
    for batch in batches:
        cores, docs, starts, contexts = [], [], [], []
        for doc, text, places in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("places"), strict=True):
            if places.is_valid:
                data = memoryview(text.as_buffer())
                for place in places.as_py():
                    far = place >> 7 & 127
                    at, near = (place >> 14) + far, far - (place & 127)
                    for low in range(near - near % SECTION, far + 1, SECTION):
                        start = at - min(far, low + SECTION - 1)
                        cores.append(xxhash.xxh3_64_intdigest(data[at - low:at - low - SECTION + 1 + LENGTH]) - 2**63)
                        docs.append(doc)
                        starts.append(start)
                        contexts.append(bytes(data[start:at - max(near, low) + LENGTH]))
        yield pa.RecordBatch.from_arrays([pa.array(cores, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(contexts, pa.binary())],
                                         names=["core", "doc", "start", "context"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of stretches that an earlier row of the same core has; rows are sorted by core, doc and start.

    The first and last core of a batch may go on in another one: the stretches
    of these that are new here come back one by one, with their hash, to be
    compared across batches.
    """
    for whole_batch in batches:
        for offset in range(0, whole_batch.num_rows, ROWS):
            batch = whole_batch.slice(offset, ROWS)
            core, doc, start = (batch.column(c).to_numpy() for c in ("core", "doc", "start"))
            contexts = batch.column("context").to_pylist()
            sizes = np.array([len(c) for c in contexts])
            counts, begins = sizes - LENGTH + 1, np.r_[0, sizes.cumsum()[:-1]]
            row = np.repeat(np.arange(len(core)), counts)
            nth = np.arange(len(row)) - np.repeat(np.r_[0, counts.cumsum()[:-1]], counts)
            digest = hashes(np.frombuffer(b"".join(contexts), np.uint8), LENGTH)[begins[row] + nth]
            order = np.lexsort((digest, core[row]))  # stable: equal stretches stay in document order
            again = np.zeros(len(row), bool)
            again[order[1:]] = (digest[order[1:]] == digest[order[:-1]]) & (core[row[order[1:]]] == core[row[order[:-1]]])
            breaks = np.r_[True, (again[1:] != again[:-1]) | (row[1:] != row[:-1]), True]
            cuts = np.flatnonzero(breaks)
            left, right = cuts[:-1][again[cuts[:-1]]], cuts[1:][again[cuts[:-1]]] - 1
            open_ = np.flatnonzero(~again & ((core[row] == core[0]) | (core[row] == core[-1])))
            places = np.r_[left, open_]
            first = start[row[places]] + nth[places]
            end = np.r_[start[row[right]] + nth[right], first[len(left):]] + LENGTH
            # A settled span has a key of its own: it meets nothing when keys are compared.
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row[places]]), pa.array(first), pa.array(end), pa.array(np.arange(len(places)) < len(left)),
                 pa.array(np.r_[doc[row[left]], core[row[open_]]]), pa.array(np.r_[first[:len(left)], digest[open_].view(np.int64)])],
                names=["doc", "start", "end", "settled", "key", "digest"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's size, removed bytes and runs, and the digest of what is left."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data, runs = text.as_buffer() or b"", []
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([start, end])
            kept, at = hashlib.sha256(), 0
            for start, end in runs:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            rows.append((len(data), sum(e - s for s, e in runs), len(runs), kept.hexdigest(), [r[0] for r in runs], [r[1] for r in runs]))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                                         names=["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "starts", "ends"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, kept_sha256, starts, ends.

    A byte is removed if a string of 100 bytes that covers it also starts
    earlier: in a document with a smaller id, or before in the same one.
    Texts are UTF-8 bytes and are judged as they came.  ``starts`` and
    ``ends`` are the removed runs.  Null texts count as empty and lose
    nothing, like all texts under 100 bytes.  Rows without an id come before
    all others, rows that share an id are ordered by their text.  An empty
    table gives an empty result; other columns are ignored.
    """
    folder = work_dir(docs.sparkSession, "repeats")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    total, ids = rows.select(F.count("*"), F.count_distinct(F.col("id").cast("long"))).first()
    unique = total == ids
    # Repeated, missing and non-numeric ids: the documents are numbered in their order first.
    texts = rows.select(F.col("id").cast("long").alias("doc"), "text") if unique else numbered(rows, ["id", "text"], f"{folder}/numbered").withColumnRenamed("nth", "doc")
    cuts = texts.approxQuantile("doc", [k / batches for k in range(1, batches)], 0.01) if total and batches > 1 else []
    family, matches = IndexFamily(f"{folder}/index"), None
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        part = texts.filter((F.lit(True) if low is None else F.col("doc") > low) & (F.lit(True) if high is None else F.col("doc") <= high))
        found = family.add(part.select("doc", "text"), last=high is None)
        matches = found if matches is None else matches.union(found)

    # Both joins below read the texts from the same exchange.
    placed = texts.select("doc", "text").filter("doc is not null")
    edges = matches.filter(F.col("mark") == EDGE).groupBy("doc").agg(F.collect_set("place").alias("places"))
    contexts = placed.join(edges, "doc", "left").mapInArrow(_contexts, "core long, doc long, start long, context binary")
    order = ["core", "doc", "start"]
    spans = (contexts.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_compared, "doc long, start long, end long, settled boolean, key long, digest long")
             .withColumn("nth", F.row_number().over(Window.partitionBy("key", "digest", "settled").orderBy("doc", "start")))
             .filter("settled or nth > 1").select("doc", "start", "end"))
    first = F.shiftright("place", 14)
    copies = matches.filter(F.col("mark") == COPY).select("doc", first.alias("start"), (first + F.col("place").bitwiseAND(127) + LENGTH).alias("end"))
    held = spans.union(copies).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    out = placed.join(held, "doc", "left").mapInArrow(
        _removed, "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, starts array<long>, ends array<long>")
    if unique:
        return out.withColumn("doc", F.col("doc").cast(rows.schema["id"].dataType)).withColumnRenamed("doc", id_col)
    return out.join(texts.select("doc", "id"), "doc").select(F.col("id").alias(id_col), *out.columns[1:])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, texts without what occurs before; ids must be unique.

    A character of which only some bytes are removed goes as a whole.
    """
    spans = repeated_passages(docs, id_col, text_col).filter("n_spans > 0").select(id_col, F.arrays_zip("starts", "ends").alias("_removed_spans"))
    text = F.col(text_col)

    @F.pandas_udf("string")
    def kept(texts, removed):
        def cut(value, runs):
            data, at, parts = value.encode(), 0, []
            for run in runs:
                parts.append(data[at:run["starts"]])
                at = run["ends"]
            return b"".join([*parts, data[at:]]).decode(errors="ignore")
        return texts.combine(removed, lambda t, r: t if r is None else cut(t, r))

    cut = docs.join(spans, id_col, "left").withColumn(text_col, F.when(F.col("_removed_spans").isNull(), text).otherwise(kept(text, F.col("_removed_spans"))))
    return cut.select(*docs.columns)
