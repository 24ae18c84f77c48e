"""Text quality: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

A text is the bag of its hashed word pairs and words, and of runs of one to three
word forms (length, case, punctuation, repetition), so that junk made of unseen
words is still recognised. Every feature counts by its share of the text; a score
is one sparse dot product over the whole text.

Null and empty texts have no features and get the score of the bias alone. Texts of
any length are read whole. Repeated rows are scored each. An empty table gives an
empty result; without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sootcast.llm.hashing import Words, hashed_words, mixed
from sootcast.llm.store import with_field
from sootcast.session import ship_package

#: Weight slots, a power of two; features of all kinds share them.
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS

#: At most so many labelled texts, chosen by a hash of their id, fit a model.
TRAINING_TEXTS = 2500
#: They have at most so many characters together.
TRAINING_CHARACTERS = 30_000_000

_PUNCTUATION = np.zeros(256, dtype=np.uint8)
_PUNCTUATION[[ord(c) for c in "\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"]] = 3
_PUNCTUATION[ord("!")], _PUNCTUATION[ord(".")], _PUNCTUATION[ord(",")] = 4, 1, 2
_LENGTHS = np.array([2, 4, 8, 16, 32, 64, 128])
_SPREAD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


class Model(NamedTuple):
    weights: np.ndarray
    bias: float  # the log-odds of label 1 among the training texts


def _counts_between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[ends] - sums[starts]


def _repeats(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether the same hash stood earlier in the same text."""
    if not len(hashes):
        return np.zeros(0, dtype=bool)
    place = np.uint64(len(hashes) - 1).item().bit_length()
    keys = mixed(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(place)
    keys = np.sort((keys << np.uint64(place)) | np.arange(len(hashes), dtype=np.uint64))
    same = (keys[1:] >> np.uint64(place)) == (keys[:-1] >> np.uint64(place))
    again = np.zeros(len(hashes), dtype=bool)
    again[(keys[1:][same] & np.uint64((1 << place) - 1)).astype(np.int64)] = True
    return again


def word_forms(words: Words, pairs: np.ndarray) -> np.ndarray:
    """A small number for each word's looks: length, capitals, digits, last sign, and repetition."""
    data, starts, ends = words.data, words.starts, words.ends
    length = ends - starts
    capitals = _counts_between((data >= 65) & (data <= 90), starts, ends)
    digits = _counts_between((data >= 48) & (data <= 57), starts, ends)
    form = np.searchsorted(_LENGTHS, length, side="right")
    form = form * 3 + np.where(capitals * 2 > length, 2, capitals > 0)
    form = form * 2 + (digits > 0)
    form = form * 5 + _PUNCTUATION[data[ends - 1]]
    return (form * 2 + _repeats(pairs, words.texts)).astype(np.uint64)


def slots(words: Words) -> np.ndarray:
    """Weight slots of the features that begin at each word, one row for each kind of feature."""
    n = len(words.hashes)
    last = np.zeros(n + 1, dtype=bool)
    last[words.bounds] = True
    last = last[1:]
    after = lambda values: np.where(last, np.uint64(1), np.concatenate((values[1:], values[:1]))) if n else values
    pairs = words.hashes * np.uint64(0x9E3779B97F4A7C15) + after(words.hashes)
    forms = word_forms(words, pairs)
    two = forms * np.uint64(4096) + after(forms)
    three = forms * np.uint64(1 << 24) + after(two)
    kinds = [words.hashes, pairs, forms, two, three]
    return np.stack([((k + np.uint64(1)) * c) >> np.uint64(64 - SLOT_BITS) for k, c in zip(kinds, _SPREAD)]).astype(np.int64)


def margins(texts: pa.Array, model: Model) -> np.ndarray:
    """The log-odds of label 1 for every text."""
    out = np.full(len(texts), model.bias)
    for words in hashed_words(texts):
        values = np.concatenate(([0.0], np.cumsum(model.weights[slots(words)].sum(axis=0))))
        sums, counts = values[words.bounds[1:]] - values[words.bounds[:-1]], np.diff(words.bounds)
        out[words.first: words.first + len(counts)] += sums / np.maximum(counts, 1)
    return out


def _example(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    found = [np.zeros(0, dtype=np.int64)] + [slots(w).ravel() for w in hashed_words(pa.array([text], pa.string()))]
    index, count = np.unique(np.concatenate(found), return_counts=True)
    return index, count / max(count.sum() / 5, 1)


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 2,
                      alpha: float = 4.0, beta: float = 1.0, l1: float = 2e-4, l2: float = 1e-3) -> Model:
    """Per-coordinate follow-the-regularised-leader (proximal) over the examples, in a fixed shuffled order.

    The bias stays at the log-odds of the labels, so a text without features gets their mean.
    """
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)
    mean = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(mean / (1 - mean)))

    def leader(z: np.ndarray, root: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + root) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            i, x = examples[k]
            zi, ni = z[i], n[i]
            root = np.sqrt(ni)
            w = leader(zi, root)
            g = (1 / (1 + np.exp(-np.clip(w @ x + bias, -35, 35))) - labels[k]) * x
            ni += g * g
            z[i] = zi + g - (np.sqrt(ni) - root) / alpha * w
            n[i] = ni
    return Model(leader(z, np.sqrt(n)).astype(np.float32), bias)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_TEXTS, most_characters: int = TRAINING_CHARACTERS,
                id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Fit on at most ``most`` labelled texts, those with the smallest hash of their id.

    They have at most ``most_characters`` together, and none has a tenth of that alone.

    ``labels`` has one row for each id with a 0/1 label; rows without a label don't count.
    """
    key = F.col(id_column)
    chosen = (labels.where(F.col(label).isNotNull() & key.isNotNull()).groupBy(key.alias("_id"))
              .agg(F.max(label).alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(most))
    texts = docs.select(key.alias("_id"), F.col(text_column).alias("_text"))
    sizes = (texts.join(F.broadcast(chosen), "_id").groupBy("_id", "_label").agg(F.sum(F.coalesce(F.length("_text"), F.lit(0))).alias("_size"))
             .where(F.col("_size") < most_characters / 10))  # at most ``most`` rows, so the window stays small
    upto = F.sum("_size").over(Window.orderBy(F.xxhash64("_id"), "_id").rowsBetween(Window.unboundedPreceding, 0))
    chosen = sizes.withColumn("_upto", upto).where(F.col("_upto") <= most_characters).select("_id", "_label")
    sample = texts.join(F.broadcast(chosen), "_id")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_example(t) for t in batch["_text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], batch["_label"].cast(pa.int32()), pa.array([i.astype("<i4").tobytes() for i, _ in found], pa.binary()),
                 pa.array([x.astype("<f4").tobytes() for _, x in found], pa.binary())], ["_id", "_label", "i", "x"])

    ship_package(docs.sparkSession)
    rows = sample.mapInArrow(featured, f"_id {docs.schema[id_column].dataType.simpleString()}, _label int, i binary, x binary").toArrow()
    rows = rows.sort_by([("_id", "ascending"), ("i", "ascending")])
    examples = [(np.frombuffer(i.as_py(), "<i4"), np.frombuffer(x.as_py(), "<f4")) for i, x in zip(rows["i"], rows["x"])]
    return follow_the_leader(examples, rows["_label"].to_numpy())


def score_quality(docs: DataFrame, model: Model, score_column: str = "score", text_column: str = "text") -> DataFrame:
    """``docs`` with the probability of label 1 for every row; a column of that name is replaced."""
    docs = docs.drop(score_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = 1 / (1 + np.exp(-margins(batch[text_column], shared.value)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], [*batch.schema.names, score_column])

    ship_package(docs.sparkSession)
    return docs.mapInArrow(scored, with_field(docs, score_column, DoubleType()))
