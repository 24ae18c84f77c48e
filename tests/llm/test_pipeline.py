"""The corpus pipeline, stage by stage, on a small made-up corpus."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parents[2]))
import corpus_pipeline

PARTS = "th er on an re he in ed nd ha at en es of".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice(PARTS) for _ in range(rng.randint(1, 4))) for _ in range(n))
    good = [text(120) for _ in range(120)]
    item = text(40)
    texts = good + ["!! ".join(text(60).upper().split()) for _ in range(60)] + [good[0], good[1] + " end", good[2] + " " + item, good[3][:300] + " write to ann.lee@example.org", None, ""]
    path = tmp_path_factory.mktemp("corpus")
    docs = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)] + [(5, good[5], "en", "src", len(good[5]))]
    for name, rows, schema in (("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
                               ("labels", [(i, int(i < 120), 0) for i in range(20, 170)], "doc_id long, quality int, toxic int"),
                               ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = docs.checkpoint()
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    clean = [*range(120)]
    assert ids[0] == sorted([*clean, 5, *range(180, 186)])
    assert ids[1] == [*clean, *range(182, 186)]
    assert ids[2] == ids[3] == [*clean, 183, 184, 185]
    text = docs.where("doc_id = 183").first().text
    assert "ann.lee" not in text and text.endswith("@example.org")


def test_near_copies_are_dropped_by_row(spark, folder):
    """Null and repeated ids cost no text."""
    rows = [(None, "one text without an id"), (None, "another text without an id at all"), (7, "the first text of this id"), (7, "some other words under the same id"),
            (None, "the first text of this id"), (8, "the first text of this id"), (None, "one text without an id"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_near_copies(spark, docs, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted([*rows[:4], rows[7]], key=str)


def test_leaks_are_dropped_by_row(spark, folder):
    """A leaked text without an id goes; a clean one that shares the id of a leaked one stays, with all its columns."""
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    rows = [(None, f"see here {item} there", 1, 0.5), (7, f"again {item}", 2, 0.5), (7, "a clean text of the same id", 3, 0.5), (None, "another clean text", 4, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int, _quality double")
    assert sorted(r._row for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()) == [3, 4]
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.keep_one_of_near_copies):
        assert stage(spark, docs, folder).columns == docs.columns


def test_run_returns_whole_sequences(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len({r.doc_id for r in rows}) == 123 and sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())


def test_empty_corpus(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
