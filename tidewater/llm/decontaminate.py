"""Finding test items in training texts: n-gram seeds, then Smith-Waterman alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import saved, without_rows
from tidewater.session import work_dir

#: Seeds have three words, or more where more than so many items share them.
GRAM = 3
RARE = 16
LONGEST = 12
#: Alignment points: equal words, different words, a skipped word.
EQUAL, DIFFERENT, SKIPPED = 2, -2, -1
#: Share of an item's highest possible score from which a passage counts as a copy.
MIN_SCORE = 0.5
#: Equal words, less the edits between them, from which a passage is a copy whatever its share of the item; chance reaches about half.
PASSAGE_WORDS = 20
#: Shorter items can't be told from chance within a sentence: they are found where a line is nothing else.
MIN_WORDS = 6
#: Words of test items that one pass over the corpus searches; more items take more passes.
PASS_WORDS = 1_000_000

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words: each character is one.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")


def words_of(text: str) -> list[str]:
    lower = text.lower()
    return _WORD.findall(lower) if len(lower) == len(text) else [w.lower() for w in _WORD.findall(text)]


_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(31)


def _longer(codes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Codes of n-grams from those of their beginnings and the numbers of their last words."""
    h = codes * _MIX[0] + numbers.astype(np.uint64)
    h ^= h >> _MIX[2]
    return h * _MIX[1]


class Items:
    """Test items as word numbers, with seeds: n-grams that few items share.

    An n-gram of many items, such as a common opening, is no seed; it is made
    longer until few have it.
    """

    def __init__(self, items: list[tuple[object, list[str]]]):
        self.numbers: dict[str, int] = {}
        self.items = [(item, np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words])) for item, words in items]
        self.lines: dict[tuple[int, ...], list[int]] = {}
        for i, (_, words) in enumerate(self.items):
            if len(words) < MIN_WORDS:
                self.lines.setdefault(tuple(words.tolist()), []).append(i)
        #: For each length from GRAM on: sorted codes, and for each its items with the seed's place in them, or None if it is too common.
        self.levels: list[tuple[np.ndarray, list[list[tuple[int, int]] | None]]] = []
        open_ = [(i, o) for i, (_, words) in enumerate(self.items) if len(words) >= MIN_WORDS for o in range(len(words) - GRAM + 1)]
        codes = {i: self.codes(words) for i, (_, words) in enumerate(self.items) if len(words) >= MIN_WORDS}
        for length in range(GRAM, LONGEST + 1):
            found: dict[int, list[tuple[int, int]]] = {}
            for i, offset in open_:
                found.setdefault(int(codes[i][offset]), []).append((i, offset))
            order, open_ = sorted(found), []
            seeds: list[list[tuple[int, int]] | None] = []
            for code in order:
                held = found[code]
                common = len({i for i, _ in held}) > RARE and length < LONGEST
                # the last n-gram of an item can't grow: its longer neighbours before it stand for it
                open_ += [(i, o) for i, o in held if o + length < len(self.items[i][1])] if common else []
                seeds.append(None if common else held)
            self.levels.append((np.array(order, np.uint64), seeds))
            if not open_:
                break
            codes = {i: _longer(codes[i][:-1], self.items[i][1][length:]) for i in {i for i, _ in open_}}

    def codes(self, numbers: np.ndarray) -> np.ndarray:
        """A code for each shortest n-gram."""
        out = np.zeros(max(len(numbers) - GRAM + 1, 0), np.uint64)
        for i in range(GRAM):
            out = _longer(out, numbers[i:i + len(out)])
        return out

    def read(self, text: str | None) -> tuple[np.ndarray, list[tuple[int, list[tuple[int, int]]]]]:
        """A text's word numbers, and its places with a seed: the items that have it, and where."""
        words = words_of(text or "")
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        known = np.lib.stride_tricks.sliding_window_view(numbers, GRAM).all(1) if len(numbers) >= GRAM else np.zeros(0, bool)
        places, hits = np.flatnonzero(known), []
        codes = self.codes(numbers)[places]
        for length, (grams, seeds) in enumerate(self.levels, GRAM):
            if not len(places) or not len(grams):
                break
            at = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
            same = grams[at] == codes
            common = []
            for k in np.flatnonzero(same).tolist():
                if (held := seeds[at[k]]) is None:
                    common.append(k)
                else:
                    hits.append((int(places[k]), held))
            places, codes = places[common], codes[common]
            grows = places + length < len(numbers)
            places, codes = places[grows], codes[grows]
            codes = _longer(codes, numbers[places + length])
        return numbers, sorted(hits, key=lambda h: h[0])


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman: the best local alignment's points, and the place after its last word of ``text``."""
    steps = np.arange(len(text) + 1) * -SKIPPED
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + SKIPPED, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, EQUAL, DIFFERENT))
        row = np.maximum.accumulate(new + steps) - steps  # words of the text that the item skips
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def passages(items: Items, text: str | None) -> list[tuple[int, float, int, int]]:
    """Copies of items in a text: item number, score, first word, word after the last.

    Seeds of an item that would place it within half its length of each other
    share one alignment, which is repeated for as long as it finds a copy.
    """
    numbers, hits = items.read(text)
    out, aligned, unused = _whole_lines(items, text), set(), {}
    for place, held in hits:
        for i, offset in held:
            words = items.items[i][1]
            half = len(words) // 2
            near = (place - offset) // half
            if (i, near) in aligned or (i in unused and not unused[i][place]):
                continue
            aligned.add((i, near))
            low, high = max((near - 1) * half, 0), (near + 2) * half + len(words)
            enough = min(MIN_SCORE * len(words), PASSAGE_WORDS)
            while np.isin(words, rest := unused.get(i, numbers)[low:high]).sum() >= enough:  # else no alignment has the points
                points, end = align(words, rest)
                if points < EQUAL * enough:
                    break
                _, back = align(words[::-1], rest[:end][::-1])
                out.append((i, points / (EQUAL * len(words)), low + end - back, low + end))
                unused.setdefault(i, numbers.copy())[low + end - back:low + end] = 0
    return out


def _whole_lines(items: Items, text: str | None) -> list[tuple[int, float, int, int]]:
    """Items of few words that are the only words of a line."""
    out, at = [], 0
    for line in (text or "").split("\n") if items.lines else ():
        words = words_of(line)
        if 0 < len(words) < MIN_WORDS:
            out += [(i, 1.0, at, at + len(words)) for i in items.lines.get(tuple(items.numbers.get(w, 0) for w in words), ())]
        at += len(words)
    return out


def _item_slices(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, list[str]]]]:
    """The items in slices of bounded size."""
    held, size = [], 0
    for row in benchmark.select(item_col, text_col).filter(F.col(text_col).isNotNull()).distinct().toLocalIterator():
        words = words_of(row[1])
        if words:
            held.append((row[0], words))
            size += len(words)
        if size >= PASS_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per copy of a test item in a document: id, item_id, score, start, end.

    ``score`` is 1 for a verbatim copy and at least 0.5 for an edited one.  It
    is less for an excerpt, which counts from twenty equal words on.  Every
    copy has at least three words in a row as in the item.  ``start`` and
    ``end`` are character positions in the text.  Texts are read whole.  Null
    and empty texts and items match nothing.  Items of fewer than six words
    are found where a line has just these words.  Documents may repeat; each
    row is searched.

    The items are sent to all tasks in slices of bounded size, one pass over
    the corpus for each; a slice's copies are written before the next is sent.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter("text is not null")
    types = [rows.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()]
    schema = f"id {types[0]}, item {types[1]}, score double, start long, end long"
    found, folder = spark.createDataFrame([], schema), work_dir(spark, "leaks")
    for nth, held in enumerate( _item_slices(benchmark, item_col, item_text_col)):
        sent = spark.sparkContext.broadcast(Items(held))

        def search(batches: Iterator[pa.RecordBatch], items=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, out = [], []
                for i, text in enumerate(batch.column("text")):
                    copies = passages(items.value, text.as_py())
                    if copies:
                        spans = [m.span() for m in _WORD.finditer(text.as_py())]
                        at += [i] * len(copies)
                        out += [(items.value.items[n][0], score, spans[first][0], spans[last - 1][1]) for n, score, first, last in copies]
                if out:
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), *[pa.array(c) for c in zip(*out, strict=True)]],
                                                     names=["id", "item", "score", "start", "end"])

        found = found.union(saved(rows.mapInArrow(search, schema), f"{folder}/{nth}"))
        sent.unpersist()
    return found.select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "score", "start", "end")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no copy of a test item, with all their columns."""
    def dropped(rows: DataFrame, key: str) -> DataFrame:
        return contaminated(rows, benchmark, key, text_col).select(key).distinct()
    return without_rows(docs, dropped, id_col, text_col, f"{work_dir(docs.sparkSession, 'leaks')}/numbered")
