"""Clusters, shards and token links against plain versions of themselves."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sootcast.llm import centroids, sharding, token_links
from sootcast.llm.queries import vocabulary


def plain_clusters(rows, dimension, k, rounds):
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest() if p[0] is not None else "~"
    places = [p for _, p in sorted(points, key=lambda p: (digest(p), p[1]))[:k]]
    apart = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    assign = lambda: [min(range(len(places)), key=lambda c: (apart(p, places[c]), c)) for _, p in points]
    for _ in range(rounds):
        label = assign()
        for c in set(label):
            own = [p for (_, p), at in zip(points, label) if at == c]
            places[c] = [sum(x) // len(own) for x in zip(*own)]
    return sorted(((i, c, apart(p, places[c]), places[c]) for (i, p), c in zip(points, assign())), key=str)


@pytest.mark.parametrize("dimension, k", [(1, 3), (3, 40), (8, 16)])
def test_clusters_are_those_of_a_full_search(spark, dimension, k):
    rng = random.Random(dimension)
    rows = [(i, [rng.choice([-1.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(dimension)]) for i in range(150)]
    rows += [rows[0], rows[1], (None, rows[2][1]), (900, None), (901, []), (902, [0.5] * (dimension + 1)), (903, [math.nan] * dimension),
             (904, [math.inf] * dimension), (905, [None] * dimension)] + [(1000 + i, [0.3] * dimension) for i in range(80)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, distance string").repartition(3)
    got = centroids.cluster_vectors(table, dimension, k).collect()
    assert sorted(((r.vec_id, r.cluster, r.distance, r.centroid) for r in got), key=str) == plain_clusters(rows, dimension, k, 3)
    total = defaultdict(int)
    for r in got:
        total[r.cluster] += r.distance
    assert all(r.cluster_inertia == total[r.cluster] and r.inertia == sum(total.values()) for r in got)


def test_clusters_of_few_and_far_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema), 2).count() == 0
    got = centroids.cluster_vectors(spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 5.0])], schema), 2, 16).collect()
    assert sorted((r.vec_id, r.distance) for r in got) == [(1, 0), (2, 0)]


def test_the_walk_stops_before_all_centroids_are_met():
    """Points near one of many distant centroids need few distances, and ties go to the smaller number."""
    places = np.array([[10_000 * k, 10_000 * k] for k in range(100)])
    label, distance = centroids.nearest(np.array([[30_001, 29_999], [35_000, 35_000], [-7, 0]]), places)
    assert label.tolist() == [3, 3, 0] and distance.tolist() == [2, 50_000_000, 49]


def test_shards_are_even_and_numbered(spark):
    rows = [(i, f"t{i}", "x", 5) for i in range(6000)] + [(None, None, "x", 5)] * 3 + [(7, "again", "x", 5)] * 4000
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, _n int").repartition(5)
    got = sharding.shard_records(docs, dict.fromkeys(range(6), 1.0)).collect()
    assert sorted(map(str, ((r.doc_id, r.text, r._n) for r in got))) == sorted(map(str, ((i, t, n) for i, t, _, n in rows)))
    slots, shard = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shard[r.doc_id].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shard.values())
    share = Counter(s for found in shard.values() for s in found)
    assert set(share) == set(range(6)) and all(abs(n - 1000) < 130 for n in share.values())
    assert sharding.shard_records(docs.limit(0), {0: 1.0}).count() == 0


def test_shards_keep_their_records_when_others_come_and_go(spark):
    ids = spark.range(20_000)
    of = lambda weights: [r[0] for r in ids.select(sharding.winning_shard(ids["id"], weights)).collect()]
    before, grown, shrunk = of({0: 1, 1: 1, 2: 2}), of({0: 1, 1: 1, 2: 2, 3: 1}), of({0: 1, 2: 2})
    assert all(b == a or b == 3 for a, b in zip(before, grown)) and all(b == a or a == 1 for a, b in zip(before, shrunk))
    assert abs(before.count(2) - 10_000) < 400 and abs(grown.count(3) - 4000) < 300


def test_shard_files_hold_consecutive_slots(spark, tmp_path):
    found = sharding.shard_records(spark.range(500).withColumnRenamed("id", "doc_id"), {0: 1.0, 5: 1.0})
    sharding.write_shards(found, f"{tmp_path}/shards", rows_per_file=100)
    files = defaultdict(list)
    for r in spark.read.parquet(f"{tmp_path}/shards").selectExpr("shard", "slot", "doc_id", "input_file_name() AS file").collect():
        files[r.file].append(r.slot)
    assert sum(map(len, files.values())) == 500 and all(max(s) - min(s) == len(s) - 1 < 100 for s in files.values())


TEXTS = [None, "", " ", "one", "one", "The tokens, of two tokenizers!", "  two  spaces \n\n\n and lines\n", "tabs\tand\r\nreturns; \r\n x();\r\n}", "é ﬁ ① 日本語 🙂 x　y z",
         "a▁b", "x" * 3000, " " * 50, "=" * 999 + " " + "=" * 41, "<|endoftext|> <s> <0x0A> </s>", "it's we'll \x1c odd\x00\x85 end ", "word, " * 700]


def plain_links(texts):
    """Per text the groups of ids, by whole texts and byte positions alone."""
    one = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    names = {i: len(t) for t, i in one.get_vocab().items()}
    piece = lambda i: bytes([int(other.id_to_piece(i)[1:-1], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        if b"".join(map(piece, b)) != (" " + text if text else "").encode():
            a = b = []
        ends = lambda ids, size: np.cumsum([size(i) for i in ids]).tolist()
        x, y = ends(a, names.get), ends(b, lambda i: len(piece(i)))
        groups, last = [], 0
        for end in sorted({*x} & {*y}):
            groups.append(([i for i, e in zip(a, x) if last < e <= end], [i for i, e in zip(b, y) if last < e <= end]))
            last = end
        found.append(groups)
    return found


@pytest.mark.parametrize("block_tokens", [token_links.BLOCK_TOKENS, 800])
def test_token_links_are_those_of_all_tokens(spark, block_tokens):
    """With small blocks, long texts are aligned in parts and documents spread over blocks."""
    docs = spark.createDataFrame([(i, t, 3, "x") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, pair int, groups string").coalesce(1)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        found = token_links.index_links(docs, vocabulary("byte_bpe_50k.json"), file.read(), block_tokens=block_tokens)
    want = plain_links(TEXTS) * 3
    links = [Counter(pair for a, b in groups for pair in product(a, b)) for groups in want]
    documents = Counter(pair for counts in links for pair in counts)
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    ids = lambda x: ",".join(map(str, x))
    rows = [(i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), n.total(), sum(m for p, m in n.items() if documents[p] == most[p[0]]),
             sum(m * documents[p] for p, m in n.items()), ";".join(f"{ids(a)}|{ids(b)}" for a, b in g)) for i, (g, n) in enumerate(zip(want, links))]
    assert sorted(map(tuple, token_links.document_scores(found).collect())) == rows
    assert {(r.a, r.b): (r.documents, r.links) for r in token_links.pair_counts(found).collect()} == {
        p: (n, sum(c[p] for c in links)) for p, n in documents.items()}
    assert rows[9][1:] == (0, 0, 0, 0, 0, 0, "") and rows[5][1] > 5


def test_no_texts_have_no_links(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        index = token_links.index_links(spark.createDataFrame([], "doc_id long, text string"), vocabulary("byte_bpe_50k.json"), file.read())
    assert token_links.document_scores(index).count() == token_links.pair_counts(index).count() == 0


def test_bitmaps_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2047, 2048, 30_000, token_links.BLOCK_DOCS):
        places = np.sort(rng.choice(token_links.BLOCK_DOCS, n, replace=False))
        assert token_links.places_in(token_links.bitmap(places)).tolist() == places.tolist()
        assert len(token_links.bitmap(places)) <= token_links.FULL_BITMAP
