"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters, letters and word
gaps) by rank. A text takes the language whose profile is nearest by the out-of-place
distance: over the text's own most frequent n-grams, the summed difference of ranks,
where an n-gram that a profile lacks counts as the profile's length.

A null text and one without any letter get language ``und`` and score 0. Texts of any
length are read whole; equal counts are ranked by the n-gram's code. Repeated rows are
judged each. An empty table gives an empty result; without training rows every text is
``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sootcast.session import ship_package

#: N-grams in a profile.
RANKS = 300
#: About so many texts of each language at most, chosen by a hash of their id, make up its profile.
TRAINING_TEXTS = 8000
#: The language of a text that has no letters.
UNDETERMINED = "und"

_CHARACTER_BITS = 21
_PIECE = 1 << 20


class _Letters(dict):
    """A table for str.translate: letters stay, everything else becomes a space."""

    def __missing__(self, code: int) -> int:
        self[code] = out = code if chr(code).isalpha() else 32
        return out


_LETTERS = _Letters()


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the text's n-grams; nothing for a text without letters."""
    letters = " ".join((text or "").lower().translate(_LETTERS).split())
    if not letters:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    c = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for k in range(0, len(c), _PIECE):  # a very long text is counted in pieces that overlap by two characters
        p = c[k: k + _PIECE + 2]
        pairs = (p[:-1] << _CHARACTER_BITS) | p[1:]
        triples = (pairs[:-1] << _CHARACTER_BITS) | p[2:]
        found, n = np.unique(np.concatenate((p[:_PIECE], pairs[:_PIECE], triples[:_PIECE])), return_counts=True)
        found, back = np.unique(np.concatenate((codes, found)), return_inverse=True)
        codes, counts = found, np.bincount(back, np.concatenate((counts, n))).astype(np.int64)
    kept = codes != 32
    return codes[kept], counts[kept]


def ranked(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first."""
    if len(codes) > RANKS:
        least = np.partition(counts, len(counts) - RANKS)[len(counts) - RANKS]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))][:RANKS]


class Profiles(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # ascending, of all profiles
    ranks: np.ndarray  # by language and code; RANKS where a profile lacks the code


def nearest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The text's language and how near its profile is, from 0 to 1."""
    own = ranked(*ngram_counts(text))
    if not len(own) or not profiles.languages:
        return UNDETERMINED, 0.0
    place = np.minimum(np.searchsorted(profiles.codes, own), len(profiles.codes) - 1)
    known = profiles.codes[place] == own
    ranks = np.where(known, profiles.ranks[:, place], RANKS)
    distance = np.where(ranks < RANKS, np.abs(ranks - np.arange(len(own))), RANKS).sum(axis=1)
    best = int(distance.argmin())
    return profiles.languages[best], 1 - float(distance[best]) / (RANKS * len(own))


def fit_profiles(docs: DataFrame, most: int = TRAINING_TEXTS, id_column: str = "doc_id", text_column: str = "text",
                 language_column: str = "lang") -> Profiles:
    """Profiles of all languages that texts are labelled with, each from about ``most`` of its texts, or all if it has fewer."""
    language, text = F.col(language_column), F.col(text_column)
    known = docs.where(language.isNotNull() & text.isNotNull() & F.col(id_column).isNotNull())
    known = known.select(F.col(id_column).alias("_id"), text.alias("_text"), language.alias("_language"))
    shares = known.groupBy("_language").agg((most / F.approx_count_distinct("_id")).alias("_share"))
    place = F.pmod(F.xxhash64("_id"), F.lit(1 << 40)) / (1 << 40)
    sample = known.join(F.broadcast(shares), "_language").where(place < F.col("_share")).select("_text", "_language")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, languages = batch["_text"].to_pylist(), np.array(batch["_language"].to_pylist(), dtype=object)
            for name in sorted(set(languages)):
                found = [ngram_counts(texts[k]) for k in np.flatnonzero(languages == name)]
                codes, back = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                counts = np.bincount(back, np.concatenate([n for _, n in found]), minlength=len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes), pa.string()), pa.array(codes), pa.array(counts)],
                                                 ["language", "code", "n"])

    ship_package(docs.sparkSession)
    counts = sample.mapInArrow(counted, "language string, code long, n long").groupBy("language", "code").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "code")) - 1
    rows = counts.withColumn("rank", rank).where(F.col("rank") < RANKS).select("language", "code", "rank").collect()
    languages, codes = sorted({r["language"] for r in rows}), np.array(sorted({r["code"] for r in rows}), dtype=np.int64)
    ranks = np.full((len(languages), len(codes)), RANKS)
    for r in rows:
        ranks[languages.index(r["language"]), np.searchsorted(codes, r["code"])] = r["rank"]
    return Profiles(languages, codes, ranks)


def identify_language(docs: DataFrame, profiles: Profiles, language_column: str = "lang_pred", score_column: str = "score",
                      text_column: str = "text") -> DataFrame:
    """``docs`` with each text's language and score; columns of those names are replaced."""
    docs = docs.drop(language_column, score_column)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(t, profiles) for t in batch[text_column].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                [*batch.schema.names, language_column, score_column])

    ship_package(docs.sparkSession)
    return docs.mapInArrow(judged, StructType([*docs.schema.fields, StructField(language_column, StringType()), StructField(score_column, DoubleType())]))
