"""The stages of the corpus pipeline, one after another, on small invented documents."""

from __future__ import annotations

import os
import random

import pytest
from test_text_filters import prose

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder")


def stored(spark, folder, texts, labels):
    # All texts and labels are made up for the test.
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    clean = [prose(i) for i in range(160)]
    shabby = [prose(1000 + i).replace(" ", "## ") for i in range(80)]
    noise = "".join(random.Random(1).choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/ ") for _ in range(3000))
    passage = prose(5000, 60)
    near = clean[3].rsplit(" ", 2)[0] + " changed ending"
    planted = [noise, "again and again " * 200, None, "", clean[7], near, f"{prose(6000)} {passage}", f"{prose(6001)} {passage}"]
    texts = clean + shabby + planted
    folder = stored(spark, tmp_path, texts, [(i, int(i < 160), 0) for i in range(240)])

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == columns
        kept.append({r.doc_id: r for r in docs.collect()})
    by_rules, by_classifier, different, cut = kept
    assert not by_rules.keys() & {240, 241, 242, 243} and by_rules.keys() >= set(range(160)) | {244, 245, 246, 247}
    assert by_classifier.keys() == set(range(160)) | {244, 245, 246, 247}
    assert different.keys() == by_classifier.keys() - {244, 245}
    assert cut.keys() == different.keys()
    assert passage in cut[246].text and passage[:50] not in cut[247].text
    assert all(r.n_chars == len(r.text) for r in cut.values())

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == cut.keys()
    whole = corpus_pipeline.run(spark, folder)
    assert sorted((r.doc_id, r.start, r.length) for r in whole.collect()) == sorted((r.doc_id, r.start, r.length) for r in packed)


def test_no_documents_give_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path, [], [])).count() == 0
