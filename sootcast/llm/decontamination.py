"""Find passages of benchmark items in training texts, exact, edited or paraphrased.

Runs of three words that are rare in the corpus seed the search: where a text holds a
seed of an item, the stretch of the text around it is aligned with the item by Smith and
Waterman's algorithm over words. How rare a run is follows from the counts of its words in
the whole corpus, so an item that leaked into many texts keeps its seeds; every item keeps
its rarest ones in any case. A short item must be there nearly whole, and in words that are
unlikely to meet by chance in a corpus of this size. Case (A-Z) and ASCII punctuation don't matter.

Null and empty texts or items match nothing. An item with fewer than three words is a
single seed. Texts of any length are read whole. Of items or texts with the same id each
row is compared, and a pair of ids is reported once, with its best score. Empty tables
give an empty result. Columns other than ids and texts are not read.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sootcast.llm.hashing import SPACE_AND_SIGNS, hashed_words
from sootcast.session import ship_package

SEED_WORDS = 3
#: A seed may be expected by chance once in so many words of the corpus, at most.
RARE = 10_000_000
#: The seeds that every item keeps, however common.
KEPT_SEEDS = 8
MATCH, MISMATCH, GAP = 2, -1, -1
#: Of a longer item, an alignment of so many words counts as whole.
WHOLE_WORDS = 50
#: Items of up to SHORT_WORDS words need a share of SHORT_SHARE; from there to LONG_WORDS words it falls to the common least share.
SHORT_WORDS, LONG_WORDS, SHORT_SHARE = 8, 15, 0.9
#: The words found of an item below LONG_WORDS may be expected to meet by chance so many times in the corpus, at most.
CHANCE = 0.01
#: Items are sent to the tasks in parts of at most so many characters; each part is one more pass over the texts.
PART_CHARACTERS = 1 << 25


def _word_counts(docs: DataFrame, text_column: str, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each hashed word of the vocabulary stands in the corpus, and the number of all its words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            for words in hashed_words(batch[text_column], SPACE_AND_SIGNS):
                place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                counts += np.bincount(place[vocabulary[place] == words.hashes], minlength=len(vocabulary))
                total += len(words.hashes)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(counts[found], total))], ["word", "n"])

    rows = docs.select(text_column).mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary) + 1, dtype=np.int64)
    counts[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return counts[:-1], int(counts[-1])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score and the place after its last word in the passage."""
    before, best, end = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0
    slope = -GAP * np.arange(len(passage) + 1)
    for word in item:
        now = np.maximum(before + GAP, 0)
        now[1:] = np.maximum(now[1:], before[:-1] + np.where(passage == word, MATCH, MISMATCH))
        before = np.maximum.accumulate(now + slope) - slope  # gaps along the passage
        k = int(before.argmax())
        if before[k] > best:
            best, end = int(before[k]), k
    return best, end


def _stretches(places: list[tuple[int, int]], length: int) -> Iterator[tuple[int, int]]:
    """Stretches of the text where the item may stand, from (text place, item place) of its seeds."""
    slack = length // 4 + 4
    diagonals = sorted({place - at for place, at in places})
    first = last = diagonals[0]
    for d in diagonals[1:]:
        if d - last > slack:
            yield max(first - slack, 0), last + length + slack
            first = d
        last = d
    yield max(first - slack, 0), last + length + slack


class _Items:
    """Benchmark items by seed."""

    def __init__(self, ids: list, words: list[np.ndarray]):
        self.ids, self.words = ids, words
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))

    def choose_seeds(self, counts: np.ndarray, total: int) -> None:
        self.rarity = rarity = -np.log((counts + 0.5) / (total + 1.0))
        self.least_rarity = math.log((total + 1.0) / CHANCE)
        by_seed: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, words in enumerate(self.words):
            if not len(words):
                continue
            width = min(SEED_WORDS, len(words))
            own = rarity[np.searchsorted(self.vocabulary, words)]
            rare = np.convolve(own, np.ones(width), "valid")
            least = min(math.log(RARE), float(np.sort(rare)[-KEPT_SEEDS:][0]))
            seeds = run_hashes(words, width)
            for at in np.flatnonzero(rare >= least):
                by_seed[int(seeds[at])].append((item, int(at)))
        self.seeds = np.array(sorted(by_seed), dtype=np.uint64)
        self.places = [by_seed[int(s)] for s in self.seeds]

    def by_chance(self, item: int, passage: np.ndarray) -> bool:
        """Whether the item is short and the words that it shares with the passage are common enough to meet by chance."""
        shared = passage[np.isin(passage, self.words[item])]
        return len(self.words[item]) < LONG_WORDS and self.rarity[np.searchsorted(self.vocabulary, shared)].sum() < self.least_rarity


def needed_share(length: int, least_share: float) -> float:
    """The share of an item of so many words that a text must hold."""
    return max(least_share, float(np.interp(length, (SHORT_WORDS, LONG_WORDS), (SHORT_SHARE, least_share))))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    h = np.full(max(len(words) - width + 1, 0), width, dtype=np.uint64)
    for k in range(width):
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k: k + len(h)]
    return h


def _contaminated(docs: DataFrame, items: _Items, least_share: float, id_column: str, text_column: str, item_schema) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    short = sorted({len(w) for w in items.words if 0 < len(w) < SEED_WORDS})

    def hits(runs: np.ndarray, seeds: np.ndarray) -> Iterator[tuple[int, int]]:
        place = np.minimum(np.searchsorted(seeds, runs), len(seeds) - 1)
        for at in np.flatnonzero(seeds[place] == runs):
            yield int(at), int(place[at])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            rows: list[tuple[int, int, float, int, int]] = []
            for words in hashed_words(batch[text_column], SPACE_AND_SIGNS):
                if not len(words.hashes) or not len(items.seeds):
                    continue
                texts = words.texts
                places: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
                for width in (*short, SEED_WORDS):
                    for at, seed in hits(run_hashes(words.hashes, width), items.seeds):
                        if texts[at] == texts[at + width - 1]:
                            for item, place in items.places[seed]:
                                places[int(texts[at]), item].append((at - int(words.bounds[texts[at]]), place))
                for (text, item), seeds in places.items():
                    own, wanted = words.hashes[words.bounds[text]: words.bounds[text + 1]], items.words[item]
                    best = (0, 0, 0)
                    for a, b in _stretches(seeds, len(wanted)):
                        score, end = align(wanted, own[a:b])
                        if score > best[0]:
                            best = (score, a, a + end)
                    share = min(best[0] / (MATCH * min(len(wanted), WHOLE_WORDS)), 1.0)
                    if share >= needed_share(len(wanted), least_share):
                        _, back = align(wanted[::-1], own[best[1]: best[2]][::-1])
                        if not items.by_chance(item, own[best[2] - back: best[2]]):
                            rows.append((words.first + text, item, share, best[2] - back, best[2]))
            text, item, share, start, end = (list(x) for x in zip(*rows)) if rows else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch[id_column].take(pa.array(text, pa.int64())), pa.array([items.ids[k] for k in item], item_schema[1]), pa.array(share, pa.float64()),
                 pa.array(start, pa.int64()), pa.array(end, pa.int64())], [id_column, item_schema[0].name, "score", "start_word", "end_word"])

    schema = StructType([docs.schema[id_column], item_schema[0], *StructType.fromDDL("score double, start_word long, end_word long").fields])
    return docs.select(id_column, text_column).mapInArrow(found, schema)


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.4, id_column: str = "doc_id", text_column: str = "text",
                          item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row for each text and benchmark item of which it holds a passage.

    ``score`` is the alignment's share (0 to 1) of what the whole item, or WHOLE_WORDS
    words of it, would score; rows below ``least_share``, or the higher share that a short
    item needs, are left out. ``start_word`` and
    ``end_word`` bound the passage among the text's words.
    """
    ship_package(docs.sparkSession)
    size = benchmark.agg(F.sum(F.length(item_text_column))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_CHARACTERS))
    out = None
    for part in range(parts):
        table = benchmark.where(F.pmod(F.xxhash64(item_text_column), F.lit(parts)) == part).select(item_column, item_text_column).toArrow()
        texts = table[item_text_column].combine_chunks()
        words = [w.hashes[a:b] for w in hashed_words(texts, SPACE_AND_SIGNS) for a, b in zip(w.bounds, w.bounds[1:])]
        items = _Items(table[item_column].to_pylist(), words)
        counts, total = _word_counts(docs, text_column, items.vocabulary) if len(items.vocabulary) else (np.zeros(0, np.int64), 0)
        items.choose_seeds(counts, total)
        found = _contaminated(docs, items, least_share, id_column, text_column, (benchmark.schema[item_column], table.schema.field(item_column).type))
        out = found if out is None else out.unionByName(found)
    best = F.max_by(F.struct("score", "start_word", "end_word"), F.struct("score", "start_word")).alias("best")
    return out.groupBy(id_column, item_column).agg(best).select(id_column, item_column, "best.*")
