"""Quality rules, the quality classifier and the license scan on small invented texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tabclass.llm.license_scan import scan_licenses
from tabclass.llm.quality_classifier import drop_low_scores, fit_quality
from tabclass.llm.quality_rules import drop_low_quality, quality_measures

# All texts here are made up for the tests.
SYLLABLES = "ri ver sto ne win dow gar den qui et mar ket yel low let ter sea son bri dge pa per sil mor ning en gine is land cot".split()


def prose(seed: int, n: int = 200) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) + draw.choice(["", "", "", "."]) for _ in range(n)).capitalize()


def documents(spark, texts, **extra):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, kept string")


def test_rules_reject_loops_noise_and_scraps_but_keep_prose(spark):
    noise = "".join(random.Random(1).choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/ ") for _ in range(3000))
    docs = documents(spark, [prose(1), "again and again " * 200, noise, None, "", "two words", prose(2), prose(1), prose(3, 40_000)])
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 6, 7, 8]
    assert drop_low_quality(docs.where("false")).count() == 0


def test_counts_are_exact(spark):
    text = "a b\na b\n \n# $x\n" + "one two three four five six seven eight " * 2
    row = documents(spark, [text]).select(quality_measures("text").alias("m")).select("m.*").first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (22, 71, 2, 1, 16)


def test_classifier_separates_labelled_texts_it_has_not_seen(spark):
    texts = [prose(i) if i % 3 else prose(i).replace(" ", "## ") for i in range(240)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)] + [(500, None)], "doc_id long, quality int")
    docs = documents(spark, texts)
    model = fit_quality(docs, labels)
    scored = {r.doc_id: r.s for r in docs.select("doc_id", model.score("text").alias("s")).collect()}
    assert all((scored[i] >= 0.7) == (i % 3 > 0) for i in range(240))
    assert all(0 <= s <= 1 for s in scored.values())
    assert drop_low_scores(docs, model).columns == docs.columns
    no_labels = fit_quality(docs, labels.where("false"))
    assert {r.s for r in docs.select(no_labels.score("text").alias("s")).collect()} == {0.5}
    assert drop_low_scores(docs, no_labels).count() == len(texts)
    assert docs.where("false").select(model.score("text")).count() == 0


def test_license_phrases_and_templates(spark):
    texts = [
        "Under the MIT  License!\nunder the mit license under the mit license",
        "CC BY-NC and xcc by nc",
        "This work is licensed under the GNU General Public License, version 3.",
        "This work is licensed under the rules.",
        None,
        "",
        "summit licensed " * 5000,
    ]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    first = rows[0]
    assert (first.n_words, first.n_base, first.first_word, first.last_word, first.base_labels) == (12, 3, 0, 8, "mit")
    assert (rows[1].n_base, rows[1].labels, rows[1].score) == (1, "cc-by-nc", 1.0)
    assert (rows[2].base_labels, rows[2].labels, rows[2].score) == ("", "gpl-3", 1.0)
    assert [(rows[i].labels, rows[i].score, rows[i].first_word) for i in (3, 4, 5, 6)] == [("", 0.0, None)] * 4
    assert [rows[i].n_words for i in (4, 5, 6)] == [0, 0, 10_000]
    assert scan_licenses(documents(spark, texts).where(F.lit(False))).count() == 0


def test_license_phrases_are_placed_after_any_line_separator(spark):
    texts = [f"one{c}two under the mit license and under the mit license" for c in "\n\r\u0085\u2028\u2029"]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    # The last three characters belong to words here, so they join the two around them.
    assert [(r.n_base, r.first_word, r.last_word) for r in rows] == [(2, 2, 7), (2, 2, 7), (2, 1, 6), (2, 1, 6), (2, 1, 6)]


def test_license_notices_count_when_wrapped_but_not_when_scattered(spark):
    texts = [
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe",
        prose(4, 37) + "\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        f"all {prose(5, 300)} rights {prose(6, 300)} reserved",
        prose(7, 301) + " All rights\nreserved. " + prose(8, 50),
    ]
    labels = {r.doc_id: r.labels for r in scan_licenses(documents(spark, texts)).collect()}
    assert labels == {0: "gpl", 1: "bsd", 2: "", 3: "all-rights-reserved"}
