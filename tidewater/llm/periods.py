"""Periodic runs of words, such as a line pasted over and over, found through string synchronising sets.

At each dyadic scale a few places are selected by hashes of the words that
follow, so equal surroundings select equal places.  Inside a run, a selected
place comes again one period later: the next place with equal context proposes
the period, and the words themselves decide how far it reaches.  Stretches of
much smaller periods would select every place.  They are left out, since
direct comparison finds the smallest periods and earlier scales the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period at least this often and has at least so many words.
REPEATS = 4
LEAST = 6
#: Periods below the first scale are found by direct comparison.
FIRST_SCALE = 8
#: Words that are searched at a time; a longer text is searched alone.
BLOCK = 200_000

_PRIME = (1 << 31) - 1
_BASE = 1_103_515_245
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(29)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * _MIX[0] + b
    h ^= h >> _MIX[2]
    return h * _MIX[1]


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` neighbours."""
    reach = 1
    while 2 * reach <= span:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:reach - span], values[span - reach:]) if reach < span else values


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, same, False]))
    return edges[::2], edges[1::2]


class _Reach:
    """How far two places of a word sequence agree, to the right and to the left."""

    def __init__(self, words: np.ndarray):
        self.words = words
        power = np.ones(1, np.int64)
        factor = _BASE
        while len(power) <= len(words):
            power = np.r_[power, power * factor % _PRIME]
            factor = factor * factor % _PRIME
        self.power = power
        self.total = np.r_[0, np.cumsum((words * 2_654_435 + 12_345) % _PRIME * power[:len(words)] % _PRIME)]  # under 2**63 up to 2**32 words

    def _equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the words from a and from b > a agree over ``size`` words, by their hashes."""
        left = (self.total[a + size] - self.total[a]) % _PRIME * self.power[b - a] % _PRIME
        return left == (self.total[b + size] - self.total[b]) % _PRIME

    def right(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree from a and b on, at most ``most``."""
        found = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            fits = found + (1 << bit) <= most
            size = np.where(fits, 1 << bit, 0)
            found += np.where(fits & self._equal(a + found, b + found, size), size, 0)
        return found

    def left(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree before a and b, at most ``most``."""
        found = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            fits = found + (1 << bit) <= most
            size = np.where(fits, 1 << bit, 0)
            found += np.where(fits & self._equal(a - found - size, b - found - size, size), size, 0)
        return found


def runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The periodic runs of word sequences laid end to end: rows of (start, end, period), by start and period.

    ``words`` are numbers, equal for equal words; ``ends`` is the end of each sequence.
    """
    n = len(words)
    if n < LEAST:
        return np.empty((0, 3), np.int64)
    text = np.searchsorted(ends, np.arange(n), side="right")
    begin, end = np.r_[0, ends][text], ends[text]
    found = []
    for period in range(1, min(FIRST_SCALE, n)):
        start, stop = _stretches((words[:-period] == words[period:]) & (text[:-period] == text[period:]))
        long = stop + period - start >= REPEATS * period
        found.append(np.stack([start[long], stop[long] + period, np.full(long.sum(), period)], 1))
    longest = int(np.diff(np.r_[0, ends]).max())
    context, reach, scale = _joined(words.astype(np.uint64), words.astype(np.uint64)), None, 1
    while REPEATS * scale <= longest:
        if scale >= FIRST_SCALE:
            reach = reach or _Reach(words)
            found.append(_at_scale(words, text, begin, end, context, scale, np.concatenate(found), reach))
        context, scale = _joined(context[:-scale], context[scale:]), 2 * scale
    every = np.concatenate(found)
    every = every[every[:, 1] - every[:, 0] >= LEAST]
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    # The same stretch also repeats with multiples of its period.
    new = np.r_[True, (every[1:, :2] != every[:-1, :2]).any(1)] if len(every) else np.empty(0, bool)
    every = every[new]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _at_scale(words: np.ndarray, text: np.ndarray, begin: np.ndarray, end: np.ndarray, context: np.ndarray, scale: int,
              known: np.ndarray, reach: _Reach) -> np.ndarray:
    """Runs with periods from ``scale`` to twice that; ``context`` hashes the ``scale`` words from each place."""
    none = np.uint64(2**64 - 1)
    order = context.copy()
    covered = np.zeros(len(words) + 1, np.int64)  # places whose context has a far smaller period, in runs already known
    dense = known[(known[:, 2] * REPEATS <= scale) & (known[:, 1] - known[:, 0] >= scale)]
    np.add.at(covered, dense[:, 0], 1)
    np.add.at(covered, dense[:, 1] - scale + 1, -1)
    order[np.cumsum(covered)[:len(order)] > 0] = none
    if len(order) <= scale:
        return np.empty((0, 3), np.int64)
    least = _least(order, scale + 1)
    size = len(least)
    inside = np.arange(size) + 2 * scale <= end[:size]
    chosen = np.flatnonzero(inside & (least != none) & ((least == order[:size]) | (least == order[scale:scale + size])))
    key = _joined(context[chosen], context[chosen + scale])
    by = np.lexsort((chosen, key, text[chosen]))
    place, key = chosen[by], key[by]
    gap = place[1:] - place[:-1]
    pair = (key[1:] == key[:-1]) & (text[place[1:]] == text[place[:-1]]) & (gap >= scale) & (gap < 2 * scale)
    a, period = place[:-1][pair], gap[pair]
    if not len(a):
        return np.empty((0, 3), np.int64)
    start = a - reach.left(a, a + period, a - begin[a])
    stop = a + period + reach.right(a, a + period, end[a] - a - period)
    rows = np.unique(np.stack([start, stop, period], 1)[stop - start >= REPEATS * period], axis=0)
    return np.array([r for r in rows if _is_run(words, begin, end, *r)], np.int64).reshape(-1, 3)


def _is_run(words: np.ndarray, begin: np.ndarray, end: np.ndarray, start: int, stop: int, period: int) -> bool:
    """Check on the words what their hashes say."""
    return (bool((words[start:stop - period] == words[start + period:stop]).all())
            and (start == begin[start] or words[start - 1] != words[start - 1 + period])
            and (stop == end[start] or words[stop] != words[stop - period]))


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held, size, first = [], 0, 0
        for i, text in enumerate(batch.column("text")):
            held.append((text.as_buffer().to_pybytes() if text.is_valid else b"").split())
            size += len(held[-1])
            if size > BLOCK or i == batch.num_rows - 1:
                yield _block(batch.column("id").slice(first, len(held)), held, size)
                held, size, first = [], 0, i + 1


def _block(ids: pa.Array, texts: list[list[bytes]], size: int) -> pa.RecordBatch:
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for text in texts for w in text), np.int64, size)
    ends = np.cumsum([len(t) for t in texts])
    found = runs(words, ends)
    cuts = np.searchsorted(found[:, 0], np.r_[0, ends])
    rows, begin = [], 0
    for i, text in enumerate(texts):
        own = [(s - begin, e - s, p) for s, e, p in found[cuts[i]:cuts[i + 1]].tolist()]
        kept = text
        if own:
            repeated = np.zeros(len(text), bool)
            for start, length, period in own:
                repeated[start + period:start + length] = True
            kept = [text[k] for k in np.flatnonzero(~repeated)]
        rows.append((own, hashlib.sha256(b" ".join(kept)).hexdigest()))
        begin = int(ends[i])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    listed = pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own, _ in rows], kind)
    return pa.RecordBatch.from_arrays([ids, listed, pa.array([digest for _, digest in rows], pa.string())], names=["id", "runs", "collapsed_sha256"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, runs (start, length, period), collapsed_sha256.

    Words are split at ASCII white space and numbered from 0.  A run is a
    stretch of at least six words that repeats its smallest period four times
    or more and that neither neighbouring word continues.  Runs come by start,
    then period.  ``collapsed_sha256`` is of the text without repetitions: all
    words that no run holds after its first period, joined by single spaces.
    Null texts count as empty and have no runs.  Every row is searched by
    itself, so ids may be null or repeat.  An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(_searched, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed_sha256 string")
            .withColumnRenamed("id", id_col))


def run_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Summarise ``periodic_runs``: n_runs, the run with most repetitions, and a digest of all runs.

    Repetitions are compared exactly, as length over period; of equals the
    run that starts first counts, then the one with the smaller period.
    """
    # Cross-multiplied, so that no fraction is rounded.
    better = "r.length * best.period > best.length * r.period"
    best = F.expr(f"aggregate(runs, cast(null as struct<start:bigint,length:bigint,period:bigint>), (best, r) -> if(best is null or {better}, r, best))")
    lines = F.expr(r"concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')))")
    return (found.withColumn("best", best)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), "collapsed_sha256"))
