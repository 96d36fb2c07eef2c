"""Packing tokenised documents into fixed-length sequences by cutting-stock column generation.

Documents are cut into full sequences and a remainder.  The remainders are the
orders of a cutting-stock problem whose stock length is the sequence length.
A linear program over patterns of piece lengths is solved by column generation:
a knapsack dynamic program prices new patterns.  The rounded patterns are then
dealt to the pieces by their rank among pieces of like length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.tables import saved
from tidewater.session import work_dir

SEQUENCE = 1024
#: Piece lengths are rounded up to a multiple of this for the program, which then has SEQUENCE / STEP orders.
STEP = 4
#: The program ends when it is this close to its optimum, as a share of the sequences.
GAP = 0.002
#: Steps after which the program ends in any case, and after which its inverse is computed afresh.
MOST_STEPS = 4000
REFRESH = 500
END_ID = 0
#: How byte-level BPE tokenizers split a text before merging.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def encoder(tokenizer_path: str) -> Callable[[str], np.ndarray]:
    """A function from texts to token ids, for a byte-level BPE tokenizer file.

    tiktoken applies the file's merges several times faster than the tokenizers
    library and gives the same ids.  It cannot split texts with about a million
    white-space characters in a row; the tokenizers library encodes those.
    The file's added tokens, such as <|endoftext|>, keep their own ids in a text.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        saved_as = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in a vocabulary; the others follow from U+0100
    characters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    bytes_of = str.maketrans({c: chr(b) for b, c in characters.items()})
    added = {t["content"]: t["id"] for t in saved_as["added_tokens"]}
    ranks = {t.translate(bytes_of).encode("latin-1"): i for t, i in saved_as["model"]["vocab"].items() if t not in added}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=added)
    slower = cache(lambda: Tokenizer.from_file(tokenizer_path))

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the splitting expression ran out of stack
            return np.array(slower().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def _pieces(tokenizer_path: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, ranks = encoder(tokenizer_path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), END_ID).astype("<u4")
                for start in range(0, len(ids), SEQUENCE):
                    piece = ids[start:start + SEQUENCE]
                    size = -(-len(piece) // STEP)
                    rows.append((i, start, len(piece), zlib.crc32(piece), len(ids), part, size, ranks[size]))
                    ranks[size] += 1
            if rows:
                columns = [np.array(c, np.int64) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                                                 names=["id", "start", "length", "ids_crc32", "doc_tokens", "part", "size", "nth"])
    return cut


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes within the capacity, by dynamic programming."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if fits:
            totals = best[room - sizes[:fits]] + values[:fits]
            top = int(totals.argmax())
            if totals[top] > best[room] + 1e-12:
                best[room], choice[room] = totals[top], top
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(best[capacity]), counts


def inverse_of(matrix: np.ndarray) -> np.ndarray:
    """The inverse of a regular matrix by Gauss-Jordan steps with row pivots.

    Plain array arithmetic: threaded linear algebra routines can block for
    ever in a process that also runs a Spark session.
    """
    n = len(matrix)
    both = np.hstack([matrix.astype(np.float64), np.eye(n)])
    for k in range(n):
        pivot = k + int(np.abs(both[k:, k]).argmax())
        both[[k, pivot]] = both[[pivot, k]]
        both[k] /= both[k, k]
        rest = np.arange(n) != k
        both[rest] -= both[rest, k, None] * both[k]
    return both[:, n:]


def patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each size) and how often to use them, so that every piece is placed once.

    Solves the linear program over fractional uses with the revised simplex
    method, each new column coming from ``best_pattern`` at the current prices.
    Uses are rounded down; the pieces left over fill sequences largest first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), np.int64)
    if not len(sizes):
        return []
    need = np.array([demand[int(s)] for s in sizes], np.float64)
    columns = np.diag(capacity // sizes).astype(np.float64)
    inverse = np.diag(1 / np.diag(columns))
    whole, need = need, need + np.random.default_rng(0).uniform(0.01, 0.5, len(sizes))  # without ties the simplex method cannot run in circles
    uses, cost = inverse @ need, np.ones(len(sizes))
    # Prices stay near the best found so far, at first the sizes themselves: raw ones swing too widely to converge.
    centre, bound = sizes / capacity, float(need @ sizes / capacity)
    for turn in range(1, MOST_STEPS):
        if cost @ uses <= bound * (1 + GAP):
            break
        if turn % REFRESH == 0:
            inverse = inverse_of(columns)
            uses = np.maximum(inverse @ need, 0)
        prices = cost @ inverse
        low = int(prices.argmin())
        if prices[low] < -1e-9:  # pieces of this size are in excess: their surplus enters
            column, entering = -np.eye(len(sizes))[low], 0.0
        else:
            entering = 1.0
            for share in (0.1, 0.5, 1.0):
                tried = centre + share * (prices - centre)
                value, column = best_pattern(tried, sizes, capacity)
                if tried @ need / value > bound:
                    centre, bound = tried / value, float(tried @ need / value)
                if prices @ column > 1 + 1e-7:
                    break
            else:
                break
        step = inverse @ column
        ratios = np.divide(uses, step, out=np.full(len(uses), np.inf), where=step > 1e-9)
        out = int(ratios.argmin())
        uses = np.maximum(uses - ratios[out] * step, 0)
        uses[out], cost[out] = ratios[out], entering
        inverse[out] /= step[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(step[others], inverse[out])
        columns[:, out] = column
    left, plan = whole.astype(np.int64), []

    def use(pattern: np.ndarray, times: int) -> None:
        """Place pieces by the pattern, without those that are used up."""
        while times and (pattern := np.minimum(pattern, left)).any():
            held = np.flatnonzero(pattern)
            now = min(times, int((left[held] // pattern[held]).min()))
            plan.append(({int(sizes[i]): int(pattern[i]) for i in held}, now))
            left[held] -= now * pattern[held]
            times -= now

    for k in np.argsort(-uses):
        if cost[k]:
            use(columns[:, k].astype(np.int64), int(uses[k] + 1e-6))
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        use(pattern, int((left[pattern > 0] // pattern[pattern > 0]).min()))
    return plan


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every document is its token ids and an end id 0; null texts count as empty
    and still have that id.  Each id lies in exactly one piece; the pieces of a
    sequence follow each other without gaps from offset 0 and sum to at most
    1024.  Ids may be null or repeat: every row is a document of its own.  An
    empty table gives no pieces.

    Texts are tokenised once.  Only a histogram of piece lengths, which has a
    fixed number of entries, reaches the driver; a piece's rank in its length
    class comes from counts per task, so no class is gathered or sorted.
    """
    folder = work_dir(docs.sparkSession, "packing")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    pieces = saved(rows.mapInArrow(_pieces(tokenizer_path), f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, part long, size long, nth long"),
                   f"{folder}/pieces")
    counts = pieces.groupBy("size", "part").agg(F.count("*").alias("n")).persist()
    demand = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    dealt, given, sequence = [], Counter(), 0
    for pattern, times in patterns(demand, SEQUENCE // STEP):
        for size, each in pattern.items():
            dealt.append((size, given[size], given[size] + each * times, each, sequence))
            given[size] += each * times
        sequence += times
    shares = docs.sparkSession.createDataFrame(dealt, "size long, first long, last long, each long, base long")  # a few entries per length class
    rank = F.col("before") + F.col("nth")
    placed = (pieces.join(offsets, ["size", "part"]).withColumn("rank", rank).join(F.broadcast(shares), "size")
              .filter("rank >= first and rank < last")
              .withColumn("sequence_id", F.expr("base + (rank - first) div each")))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "size", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
