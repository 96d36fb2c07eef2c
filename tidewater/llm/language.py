"""Language identification: known words first, then ever shorter character n-grams.

A model holds the log frequency of words and of character n-grams in each
language.  A known word is scored by its own frequencies.  An unseen word is
read from left to right, each time by the longest n-gram that the model
knows, down to single characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Texts read per language for the model's counts, and the entries it keeps of each language.
SAMPLE = 4000
WORDS = 50_000
GRAMS = 20_000
LONGEST_GRAM = 5
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")
#: Scores a scorer keeps for unseen words, over all languages.
_CACHED_SCORES = 2_000_000


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            counts.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
        yield pd.DataFrame([(lang, word, n) for lang, c in counts.items() for word, n in c.items()], columns=["lang", "entry", "n"])


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, word, n in zip(batch["lang"], batch["entry"], batch["n"], strict=True):
            own = counts.setdefault(lang, Counter())
            for size in range(1, LONGEST_GRAM + 1):
                for i in range(len(word) - size + 1):
                    own[word[i:i + size]] += n
        yield pd.DataFrame([(lang, gram, n) for lang, c in counts.items() for gram, n in c.items()], columns=["lang", "entry", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """Rows of log frequencies by language, for known words and for n-grams."""
    languages: list[str]
    words: dict[str, int]
    word_rows: np.ndarray
    grams: dict[str, int]
    gram_rows: np.ndarray


class _Rows(dict):
    """Maps each word to a row of scores; unseen words get theirs from n-grams."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model = model
        self.spare = _CACHED_SCORES // len(model.languages)
        self.table = np.concatenate([model.word_rows, np.zeros((self.spare, len(model.languages)), np.float32)])
        self.size = len(model.words)

    def __missing__(self, word: str) -> int:
        row, self.size = self.size, self.size + 1
        self.table[row] = self.from_grams(word)
        self[word] = row
        return row

    def from_grams(self, word: str) -> np.ndarray | float:
        grams, at, found = self.model.grams, 0, []
        while at < len(word):
            for size in range(min(LONGEST_GRAM, len(word) - at), 0, -1):
                row = grams.get(word[at:at + size])
                if row is not None:
                    found.append(row)
                    break
            at += size
        return self.model.gram_rows[found].mean(0) if found else 0.0

    def trim(self, more: int) -> None:
        """Make room for ``more`` unseen words."""
        if self.size + more > len(self.table):
            self.clear()
            self.update(self.model.words)
            self.size = len(self.model.words)


class Scorer:
    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        self.rows = _Rows(model)

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall((text or "").lower())
        if not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        sums, fits = np.zeros(len(self.languages)), np.zeros(len(self.languages))
        for start in range(0, len(words), self.rows.spare):
            part = words[start:start + self.rows.spare]
            self.rows.trim(len(part))
            index = np.fromiter(map(self.rows.__getitem__, part), np.int64, len(part))
            scores = self.rows.table[index]
            sums += scores.sum(0)
            fits += ((scores >= scores.max(1, keepdims=True)) & (scores != 0)).sum(0)
        best = int(sums.argmax())
        return self.languages[best], float(fits[best] / len(words))


def _rows(entries: list, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Number the entries; log frequency of each in each language, with half a count for the unseen."""
    index: dict[str, int] = {}
    for e in entries:
        index.setdefault(e["entry"], len(index))
    counts = np.full((len(index), len(languages)), 0.5)
    for e in entries:
        counts[index[e["entry"]], languages.index(e["lang"])] += e["n"]
    return index, np.log(counts / counts.sum(0)).astype(np.float32)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the texts and languages of labelled rows; nulls are skipped.

    Counts come from up to ``SAMPLE`` texts per language, chosen by a hash of
    the text, and the model keeps the most frequent ``WORDS`` words and
    ``GRAMS`` n-grams of each, which bounds its size for any input.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and text is not null")
    picked = (rows.select("lang", F.xxhash64("text").alias("hash")).distinct()
              .withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))).filter(F.col("nth") <= SAMPLE))
    limits = {r["lang"]: r["last"] for r in picked.groupBy("lang").agg(F.max("hash").alias("last")).collect()}
    if not limits:
        return LanguageModel([], {}, np.zeros((0, 0), np.float32), {}, np.zeros((0, 0), np.float32))
    chosen = F.lit(False)
    for lang, last in limits.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.xxhash64("text") <= F.lit(last)))
    schema = "lang string, entry string, n long"

    def most_frequent(counts: DataFrame, most: int) -> list:
        nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "entry"))
        return counts.withColumn("nth", nth).filter(F.col("nth") <= most).select("lang", "entry", "n").collect()

    words = rows.filter(chosen).mapInPandas(_count_words, schema).groupBy("lang", "entry").agg(F.sum("n").alias("n")).persist()
    grams = words.mapInPandas(_count_grams, schema).groupBy("lang", "entry").agg(F.sum("n").alias("n"))
    languages = sorted(limits)
    model = LanguageModel(languages, *_rows(most_frequent(words, WORDS), languages), *_rows(most_frequent(grams, GRAMS), languages))
    words.unpersist()
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct (lang_pred, score) for each text.

    ``score`` is the share of the text's words that fit the language at least
    as well as any other.  Null texts and texts without a letter are ``und``,
    with score 0; so is every text if the model saw no labelled row.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model) if model.languages else lambda _: (UNDETERMINED, 0.0)
        for texts in batches:
            yield pd.DataFrame([scorer(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
