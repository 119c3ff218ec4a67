"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from tessera.session import shared_dir
from tessera.sources.tables import written


def _kept(spark, stage, rows, data_dir=""):
    docs = written(spark.createDataFrame(rows, "doc_id long, text string, row string"), "docs")
    out = stage(spark, docs, data_dir)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=repr)


def test_stages_decide_by_row(spark, tmp_path):
    # Made-up texts and labels.
    text = lambda k, *new: " ".join([f"w{k}x{i}" for i in range(60)] + [f"n{k}x{i}" for i in new])
    rows = [(5, text(1), "a"), (5, text(1), "b"), (None, text(1), "c"), (5, text(2), "d"), (4, text(3), "e"), (3, text(3), "f"),
            (None, text(4), "g"), (None, text(4), "h")]
    want = sorted([(5, text(1)), (5, text(2)), (3, text(3)), (None, text(4))], key=repr)
    assert _kept(spark, corpus_pipeline.distinct_documents, rows) == want
    assert _kept(spark, corpus_pipeline.dissimilar_documents, rows + [(7, text(2, 1), "i"), (None, text(3, 1), "j")]) == want

    spark.createDataFrame([(1, text(9))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "so " + text(9), "a"), (1, text(1), "b"), (None, text(9), "c"), (None, text(2), "d")]
    assert _kept(spark, corpus_pipeline.uncontaminated_documents, rows, str(tmp_path)) == sorted([(1, text(1)), (None, text(2))], key=repr)

    good, bad = "calm clear words", "vile nasty words"
    labels = [(k, k % 2, 1 - k % 2) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(k, good if k % 2 else bad, "") for k in range(200)] + [(None, bad, ""), (None, good, ""), (0, good, ""), (1, bad, "")]
    got = _kept(spark, corpus_pipeline.good_documents, rows, str(tmp_path))
    assert got == sorted(((d, t) for d, t, _ in rows if t == good), key=repr)


def _tables(spark, folder, docs):
    """Made-up labels and a benchmark beside the given documents."""
    spark.createDataFrame(docs, "doc_id long, text string, row string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "what is the colour of the seventh gate of the city")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, k % 2, 1 - k % 2) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return str(folder)


def test_all_stages(spark, tmp_path):
    # Made-up texts: 50 good ones, 50 bad ones, copies, a near copy, a leak, and odd rows.
    good = {k: "calm clear words " + " ".join(f"w{k}x{i}" for i in range(60)) for k in range(1, 100, 2)}
    bad = [(k, "vile nasty words " + " ".join(f"w{k}x{i}" for i in range(60)), "") for k in range(0, 100, 2)]
    more = [(201, good[1], "copy"), (202, good[3].replace(" ", " \n"), "copy"), (203, good[5] + " more", "near"),
            (204, good[7][:60] + " what is the COLOUR of the sevnth gate of the city " + "clear calm words", "leak"), (None, good[9], "no id")]
    folder = _tables(spark, tmp_path, [(k, t, "") for k, t in good.items()] + bad + more)
    before = set(os.listdir(f"{shared_dir(spark)}/tessera"))
    tokens = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in tokens.collect()) == sorted(good)
    left = Counter(f.rsplit("-", 1)[0] for f in set(os.listdir(f"{shared_dir(spark)}/tessera")) - before)
    assert left == {f"pipeline-{name.replace(' ', '-')}": 1 for name, _ in corpus_pipeline.STAGES}


@pytest.mark.parametrize("rows", [[], [(1, None, "x"), (2, "", "y"), (None, " ", None), (2, "", "y")]])
def test_stages_take_empty_tables_and_texts(spark, tmp_path, rows):
    folder = _tables(spark, tmp_path, rows)
    docs = written(spark.read.parquet(f"{folder}/documents.parquet"), "docs")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.count() <= len(rows) and (name == "tokens" or out.columns == docs.columns)
