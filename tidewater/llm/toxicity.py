"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon transducer turns each word into a class: insult, threat, target,
negation, reporting verb or other.  Context transducers then relabel insults
and threats that are denied, reported or aimed at somebody.  Their composition
is one table.  A clause is read through it twice, from either end, since a
target or a report may also follow: "I will kill you", "... , he said".  That
gives its patterns, whose weights are learned from labelled texts, as are the
stems of insults.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts read for learning, chosen by a hash of the text.
SAMPLE = 30_000
#: Insult stems: their length in letters, the share of toxic texts among those that have them, and the strength of evidence (natural log of odds against chance).
STEM_LENGTHS = range(4, 13)
STEM_SHARE = 0.8
STEM_EVIDENCE = 12.0
MAX_STEMS = 5_000
#: A negation reaches over this many words; it only works forward.
REACH = 4

# Function words and verbs of the grammar, in English, German, French and Spanish.
TARGETS = "you your he she they them him her du dich ihr euch er sie tu toi vous il elle ils elles tú usted ustedes él ella ellos ellas".split()
NEGATIONS = "not no never nobody cannot nicht kein keine keinen keiner nie niemand ne pas jamais personne nunca nadie".split()
REPORTING = "said says say called calls wrote writes quoted sagte sagt nannte schrieb zitierte dit disait appelé écrit cité dijo dice llamó escribió citó".split()
#: Threats are known by these stems and any of the endings, so that inflected forms count.
THREATS = ("kill hurt beat destroy shoot stab strangl töt schlag verletz erschieß erschlag umbring tuer tuerai tuera frapp bless détrui étrangl "
           "matar mataré golpe herir destru estrangul").split()
ENDINGS = ["", *("s ed ing ting er e en t est st es ez ons ent ai as a ons rai ra re ir ar ear aré eré iré é ó ando iendo ren".split())]

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)
#: Words, clause ends, and the contracted "not" of English, which is a word of its own.
_TOKEN = re.compile(r"n['’]t\b|[^\W\d_]+?(?=n['’]t\b)|[^\W\d_]+|[.!?;:\n]+")
_CACHE = 500_000


def grammar() -> tuple[np.ndarray, np.ndarray, list[tuple[str, bool, bool, bool]]]:
    """The composed context transducers: next state and pattern for each state and word class.

    A state is the product of three small machines: words a negation still
    reaches, whether a reporting verb came before, and whether a target did.
    Pattern 0 is none.
    """
    states = list(product(range(REACH + 1), (False, True), (False, True)))
    patterns = [("", False, False, False), *product(("insult", "threat"), (False, True), (False, True), (False, True))]
    following, emitted = np.zeros((len(states), 7), np.int64), np.zeros((len(states), 7), np.int64)
    for s, (denied, reported, aimed) in enumerate(states):
        for word in range(7):
            after = (REACH if word == NEGATION else max(denied - 1, 0), reported or word == REPORT, aimed or word == TARGET)
            following[s, word] = 0 if word == END else states.index(after)
            if word in (INSULT, THREAT):
                emitted[s, word] = patterns.index(("insult" if word == INSULT else "threat", denied > 0, reported, aimed))
    return following, emitted, patterns


_NEXT, _PATTERN, PATTERNS = grammar()
#: A word's pattern from those read forward and backward: denied only by what came before, reported or aimed at somebody by either.
_BOTH = {(i, j): PATTERNS.index((kind, denied, reported or PATTERNS[j][2], aimed or PATTERNS[j][3]))
         for i, (kind, denied, reported, aimed) in enumerate(PATTERNS) if i for j in range(len(PATTERNS)) if PATTERNS[j][0] == kind}


class Lexicon(dict):
    """Word classes; a word is an insult if it begins with a learned stem."""

    def __init__(self, stems: frozenset[str]):
        super().__init__()
        self.stems = stems
        threats = [stem + ending for stem in THREATS for ending in ENDINGS]
        self.fixed = {w: c for c, words in ((THREAT, threats), (TARGET, TARGETS), (NEGATION, [*NEGATIONS, "n't", "n’t"]), (REPORT, REPORTING)) for w in words}

    def __missing__(self, token: str) -> int:
        if len(self) >= _CACHE:
            self.clear()
        if not token[0].isalpha():
            value = END
        elif token in self.fixed:
            value = self.fixed[token]
        elif any(token[:n] in self.stems for n in STEM_LENGTHS if n <= len(token)):
            value = INSULT
        else:
            value = OTHER
        self[token] = value
        return value


def clause_patterns(text: str | None, lexicon: Lexicon) -> np.ndarray:
    """How often each pattern occurs in the text's clauses."""
    counts = np.zeros(len(PATTERNS), np.int64)
    tokens = _TOKEN.findall((text or "").lower())
    classes = np.fromiter(map(lexicon.__getitem__, tokens), np.int8, len(tokens))
    ends = np.r_[-1, np.flatnonzero(classes == END), len(classes)]
    matched = np.flatnonzero((classes == INSULT) | (classes == THREAT))
    for clause in np.unique(np.searchsorted(ends, matched)):
        words = classes[ends[clause - 1] + 1:ends[clause]].tolist()
        before, after = _read(words), _read(words[::-1])[::-1]
        for one, other in zip(before, after, strict=True):
            if one:
                counts[_BOTH[one, other]] += 1
    return counts


def _read(words: list[int]) -> list[int]:
    """The pattern of each word, given those before it."""
    state, out = 0, []
    for word in words:
        out.append(int(_PATTERN[state, word]))
        state = _NEXT[state, word]
    return out


@dataclass(frozen=True)
class ToxicityModel:
    stems: frozenset[str]
    weights: np.ndarray

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(counts) @ self.weights, -30, 30)))


def features(counts: np.ndarray) -> np.ndarray:
    """A constant and the logarithms of the pattern counts."""
    x = np.log1p(np.atleast_2d(counts).astype(np.float64))
    x[:, 0] = 1
    return x


def fitted(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Logistic regression by Newton's method; n: how often each row occurs.

    The ridge draws each pattern's weight to the mean of all, so that rare patterns behave like the others.
    """
    spread = np.eye(x.shape[1]) - 1 / (x.shape[1] - 1)
    spread[0], spread[:, 0] = 0, 0
    penalty = ridge * (spread + 0.02 * np.eye(x.shape[1]))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (n * (y - p)) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = {w for w in _TOKEN.findall(text.lower()) if len(w) >= STEM_LENGTHS[0]}
            counts[bool(toxic)].update({w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)})
        yield pd.DataFrame([(stem, toxic, n) for toxic in (0, 1) for stem, n in counts[toxic].items()], columns=["stem", "toxic", "n"])


def _telling(counted: list[tuple[str, int, int]], base: float) -> list[str]:
    """Of stems that begin alike, the one that parts toxic from other texts best; the shorter of equals."""
    def gain(bad: int, texts: int) -> float:
        return sum(n * np.log(n / texts / share) for n, share in ((bad, base), (texts - bad, 1 - base)) if n)

    chosen: list[str] = []
    for stem, _, _ in sorted(counted, key=lambda c: (-gain(c[1], c[2]), len(c[0]), c[0])):
        if not any(stem.startswith(other) or other.startswith(stem) for other in chosen):
            chosen.append(stem)
    return chosen


def train(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic") -> ToxicityModel:
    """Learn insult stems and pattern weights from texts labelled 0 or 1; rows with nulls are skipped.

    Reads at most about ``SAMPLE`` distinct texts, chosen by a hash, which bounds the model.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(toxic_col).cast("int").alias("toxic")).filter("text is not null and toxic is not null")
    total = rows.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = rows.filter(F.xxhash64("text") <= F.lit(int(share * 2**53) * 2**11 - 2**63 - (share == 1))).dropDuplicates(["text"]).persist()
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        sample.unpersist()
        return ToxicityModel(frozenset(), np.r_[10.0 if n.get(1) else -10.0, np.zeros(len(PATTERNS) - 1)])
    base = n[1] / (n[0] + n[1])
    counted = sample.mapInPandas(_stems, "stem string, toxic int, n long").groupBy("stem").agg(
        F.sum(F.expr("if(toxic = 1, n, 0)")).alias("bad"), F.sum("n").alias("texts"))
    evidence = F.col("bad") * F.log(F.col("bad") / F.col("texts") / base)
    strong = (counted.filter(F.col("bad") / F.col("texts") >= STEM_SHARE).filter(evidence >= STEM_EVIDENCE)
              .orderBy(F.desc("bad"), F.length("stem"), "stem").limit(MAX_STEMS).collect())
    kept = frozenset(_telling([(r["stem"], r["bad"], r["texts"]) for r in strong], base))

    def patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(kept)
        for batch in batches:
            yield pd.DataFrame({"counts": [clause_patterns(t, lexicon).tolist() for t in batch["text"]], "toxic": batch["toxic"]})

    seen = sample.mapInPandas(patterns, "counts array<long>, toxic int").groupBy("counts", "toxic").count().collect()
    sample.unpersist()
    weights = fitted(features(np.array([r["counts"] for r in seen])), np.array([r["toxic"] for r in seen], float), np.array([r["count"] for r in seen], float))
    return ToxicityModel(kept, weights)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for each text, higher for toxic ones; null and empty texts have the score of a text without a match."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(model.stems)
        for texts in batches:
            yield pd.Series(model.score(np.array([clause_patterns(t, lexicon) for t in texts]).reshape(-1, len(PATTERNS))))
    return score(text)
