"""Toxicity: a weighted lexicon, learned from labelled texts, matched by Aho-Corasick.

Texts and terms are folded alike first: lower case, look-alike letters of other
scripts and digits or signs that stand for letters become plain letters, everything
else becomes a space. Terms match at the start of a word, and whole-word terms also at
its end. A match inside an exception phrase ("trash can") doesn't count. The sum of
weights is normalised by text length and turned into a probability.

Null and empty texts match nothing and get the lowest score. Texts of any length are
read whole. Repeated rows are scored each. An empty table gives an empty result;
without labelled rows the lexicon is empty and every score is 0.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from sootcast.llm.hashing import hashed_words, mixed, shingles
from sootcast.llm.store import stored, with_field
from sootcast.session import ship_package

#: At most so many labelled texts, chosen by a hash of their id, fit a lexicon.
TRAINING_TEXTS = 8000
#: A term needs so many labelled texts of label 1 that aren't copies of each other, and so large a log-odds ratio.
LEAST_TEXTS, LEAST_WEIGHT = 6, 3.0
#: Beginnings of words of these lengths may become terms, beside whole words.
STEMS = (4, 5, 6, 7, 8)

#: Phrases in which an otherwise toxic word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "pond scum", "soap scum", "worthless check",
              "scunthorpe", "kill switch", "kill the process", "dumb terminal", "dumb waiter")

#: Letters of other scripts that look like a Latin letter, then digits and signs used for one.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁɡӏαεικνορτυχ", "abekmhopctyxijsdglaeikvoptux"))
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i"}


class _Folding(dict):
    """A table for str.translate, filled as characters come up. l and i fold together, as 1 stands for both."""

    def __missing__(self, code: int) -> str:
        c = chr(code).lower()
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms
            c = chr(code - 0xFEE0).lower()
        c = STAND_INS.get(c, LOOK_ALIKES.get(c, c))
        self[code] = out = ("i" if c == "l" else c) if c.isalpha() else " "
        return out


_FOLDING = _Folding()


def folded(text: str | None) -> str:
    """The text in plain lower-case letters and spaces, with a space at either end.

    A "!" after a letter that ends a word is a sign, not a letter.
    """
    return " " + " ".join(w.rstrip("!") for w in (text or "").split()).translate(_FOLDING) + " "


class Lexicon(NamedTuple):
    terms: dict[str, float]  # folded; a leading space for the start of a word, a trailing one for its end
    exceptions: tuple[str, ...]
    slope: float
    offset: float


def matcher(lexicon: Lexicon) -> ahocorasick.Automaton:
    """One automaton for terms (weight) and exception phrases (weight 0)."""
    automaton = ahocorasick.Automaton()
    for term, weight in lexicon.terms.items():
        automaton.add_word(term, (len(term), weight))
    for phrase in lexicon.exceptions:
        automaton.add_word(folded(phrase), (len(folded(phrase)), 0.0))
    automaton.make_automaton()
    return automaton


def density(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Summed weights of the terms in the text, for each doubling of its number of words.

    Of several terms that begin at the same word, the heaviest counts.
    """
    text = folded(text)
    best: dict[int, float] = {}
    harmless: list[tuple[int, int]] = []
    if len(automaton):
        for end, (length, weight) in automaton.iter(text):
            start = end - length + 1
            if weight:
                best[start] = max(weight, best.get(start, 0.0))
            else:
                harmless.append((start, end))
    total = sum(w for start, w in best.items() if not any(a <= start < b for a, b in harmless))
    return total / math.log2(2 + text.count(" ")) if total else 0.0


def _candidates(text: str | None) -> set[str]:
    words = {w for w in folded(text).split() if len(w) >= 3}
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in STEMS if len(w) > k}


def fit_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = TRAINING_TEXTS,
                exceptions: tuple[str, ...] = EXCEPTIONS, id_column: str = "doc_id", text_column: str = "text") -> Lexicon:
    """Learn terms and their weights from at most ``most`` labelled texts.

    A term's weight is the log-odds ratio of the texts that hold it between labels 1
    and 0. Of near copies one text counts, else every word of a toxic text that was
    copied often would become a term. A longer term is kept only if it is heavier than
    its own beginning.
    """
    key = F.col(id_column)
    chosen = (labels.where(F.col(label).isNotNull() & key.isNotNull()).groupBy(key.alias("_id"))
              .agg(F.max(label).alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(most))
    sample = docs.select(key.alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(chosen), "_id")
    sample = _without_copies(sample.select("_text", "_label"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, y in zip(batch["_text"].to_pylist(), batch["_label"].to_pylist()):
                found[y > 0].update(_candidates(text))
                found[y > 0][""] += 1
        terms = [*found[1], *(t for t in found[0] if t not in found[1])]
        for k in range(0, len(terms), 50_000):
            part = terms[k: k + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array([found[1][t] for t in part], pa.int64()),
                                              pa.array([found[0][t] for t in part], pa.int64())], ["term", "ones", "zeros"])

    ship_package(docs.sparkSession)
    counts = sample.mapInArrow(counted, "term string, ones long, zeros long").groupBy("term").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    counts = stored(counts, "toxicity-terms")
    total = counts.where("term = ''").first()
    if not total or not total["ones"] or not total["zeros"]:
        return Lexicon({}, exceptions, 0.0, -math.inf)
    ratio = F.log((F.col("ones") + 0.5) / (total["ones"] + 1)) - F.log((F.col("zeros") + 0.5) / (total["zeros"] + 1))
    rows = counts.where(F.col("term") != "").where(F.col("ones") >= LEAST_TEXTS).withColumn("weight", ratio).where(F.col("weight") >= LEAST_WEIGHT).collect()
    weight = {r["term"]: r["weight"] for r in rows}
    count = {r["term"]: r["ones"] for r in rows}
    for term in list(weight):  # a beginning that is nearly always the same longer term gives way to it
        for beginning in (term[: k + 1] for k in STEMS if k + 1 < len(term)):
            if count.get(beginning, 0) * 0.9 <= count[term]:
                weight.pop(beginning, None)
    kept: dict[str, float] = {}
    for term in sorted(weight, key=lambda t: (len(t.strip()), t)):
        shorter = [kept[term[: k + 1]] for k in STEMS if term[: k + 1] in kept and term[: k + 1] != term]
        if weight[term] > max(shorter, default=0.0):
            kept[term] = weight[term]
    return _calibrated(sample, Lexicon(kept, exceptions, 1.0, 0.0))


def _without_copies(sample: DataFrame) -> DataFrame:
    """One text of those that share one of three minima over hashed runs of three words."""
    marks = ["_a", "_b", "_c"]

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minima = np.full((len(marks), batch.num_rows), np.iinfo(np.uint64).max)
            for words in hashed_words(batch["_text"]):
                hashes, text = shingles(words, 3)
                for k in range(len(marks)):
                    np.minimum.at(minima[k], words.first + text, mixed(hashes + np.uint64(k)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(m.view(np.int64)) for m in minima)], [*batch.schema.names, *marks])

    sample = sample.mapInArrow(marked, StructType([*sample.schema.fields, *(StructField(m, LongType()) for m in marks)]))
    for mark in marks:
        sample = sample.dropDuplicates(["_label", mark])
    return stored(sample.drop(*marks), "toxicity-sample")


def _densities(sample: DataFrame, lexicon: Lexicon) -> pa.Table:
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = matcher(lexicon)
        for batch in batches:
            found = pa.array([density(t, automaton) for t in batch["_text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([found, batch["_label"].cast(pa.int32())], ["x", "y"])

    return sample.mapInArrow(measured, "x double, y int").toArrow()


def _calibrated(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit the probability of label 1 as a logistic function of the density, by Newton's method."""
    found = _densities(sample, lexicon)
    x, y = found["x"].to_numpy(), (found["y"].to_numpy() > 0).astype(float)
    a = np.stack([x, np.ones_like(x)], axis=1)
    w, ridge = np.zeros(2), np.diag([0.5, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -35, 35)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge, a.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return lexicon._replace(slope=max(float(w[0]), 0.0), offset=float(w[1]))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, score_column: str = "score", text_column: str = "text") -> DataFrame:
    """``docs`` with the probability of being toxic for every row; a column of that name is replaced."""
    docs = docs.drop(score_column)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = matcher(lexicon)
        for batch in batches:
            x = np.array([density(t, automaton) for t in batch[text_column].to_pylist()], dtype=float)
            score = np.exp(-np.logaddexp(0, -(lexicon.slope * x + lexicon.offset)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], [*batch.schema.names, score_column])

    ship_package(docs.sparkSession)
    return docs.mapInArrow(scored, with_field(docs, score_column, DoubleType()))
