"""License scan: find texts that carry the wording of a license notice.

A text block matches a notice template when it holds at least a given share of
the template's different words.  Blocks are overlapping runs of words, whatever
the line breaks, so that wrapped notices count and words scattered over a long
text don't.  A template is sought in blocks of two to four times its length,
and a notice with no more words than half a block lies in one of them.
Comparing every block with every template is avoided by an exact
set-similarity join:

* words are ordered by how often they occur in all blocks, rarest first;
* a block and a template that overlap enough must share a word within their
  first few words in that order (the prefixes), so only those are joined;
* a block with too few template words for any template is dropped (length);
* a shared word leaves room for only so many more after it (position);
* the remaining pairs are counted exactly.

Words that no template holds can't add to an overlap and are left out from
the start.  Literal phrases, found as consecutive words, add labels of their
own.  Everything is expressed with DataFrame functions.  The templates are
the only broadcast side; their number does not depend on the documents.

Null and empty texts have no words and no labels.  Repeated rows are scanned
one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.sources.tables import read_table
from tabclass.sources.workspace import materialize

#: Phrases that name a license, with the label each gives.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: Notice wordings of common licenses, with the label each gives.
TEMPLATES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("you may not use this file except in compliance with the license", "apache-2"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("creative commons attribution noncommercial 4 0 international license", "cc-by-nc"),
    ("creative commons attribution sharealike 4 0 international license", "cc-by-sa"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    ("redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("all rights reserved", "all-rights-reserved"),
)
CONTAINMENT = 0.85
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all ASCII but digits and small letters


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, phrase: str) -> Column:
    """How often a phrase stands in blank-surrounded words, and its first and last start in words."""
    place = rf"(?<= ){phrase}(?= )"
    before_first = F.substring_index(words, f" {phrase} ", 1)
    before_last = F.regexp_extract(words, f"(?s)^(.*) {phrase} ", 1)
    found = F.struct(
        F.regexp_count(words, F.lit(place)).cast("long").alias("n"),
        _spaces(before_first).cast("long").alias("first"),
        _spaces(before_last).cast("long").alias("last"),
    )
    return F.when(F.contains(words, F.lit(f" {phrase} ")), found)


def _step(template: str) -> int:
    """How many words apart the blocks for a template begin; each is twice as long."""
    return 1 << len(template.split()).bit_length()


def _needed(template: str, containment: float) -> int:
    return ceil(containment * len(set(template.split())) - 1e-9)


def _least(templates: Sequence[tuple[str, str]], containment: float) -> dict[int, int]:
    """For each step the fewest words that one of its templates needs."""
    steps = {_step(text) for text, _ in templates}
    return {step: min(_needed(text, containment) for text, _ in templates if _step(text) == step) for step in sorted(steps)}


def _blocks(known: str, step: int, least: int) -> Column:
    """The different template words of each block with enough of them; ``known`` holds null for all other words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(known) - step, F.lit(1)), F.lit(step))
    tokens = F.transform(starts, lambda at: F.array_distinct(F.array_compact(F.slice(known, at, 2 * step))))
    return F.transform(F.filter(tokens, lambda t: F.size(t) >= least), lambda t: F.struct(F.lit(step).alias("step"), t.alias("tokens")))


def _scan(docs: DataFrame, text_col: str, phrases: Sequence[tuple[str, str]], templates: Sequence[tuple[str, str]], containment: float) -> DataFrame:
    """One row for each document: word count, phrase places, and the template words of each block."""
    small = F.translate(F.coalesce(F.col(text_col), F.lit("")), CAPITALS, CAPITALS.lower())
    vocabulary = sorted({w for text, _ in templates for w in text.split()})
    return (
        docs.select("*", F.concat(F.lit(" "), F.trim(F.regexp_replace(small, NOT_WORD, " ")), F.lit(" ")).alias("words"))
        .select("*", F.transform(F.split(F.trim("words"), " "), lambda w: F.when(w.isin(vocabulary), w)).alias("known"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            F.col("id"),
            F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
            F.array(*[_places(F.col("words"), p) for p, _ in phrases]).alias("places"),
            F.concat(*[_blocks("known", step, least) for step, least in _least(templates, containment).items()]).alias("blocks"),
        )
    )


def contained_templates(blocks: DataFrame, templates: Sequence[tuple[str, str]], containment: float) -> DataFrame:
    """(row, label, share) for each template of which a block holds the required share of words.

    ``blocks`` has ``row``, ``step``, and ``tokens``, the different template words of one block.
    A template is only compared with the blocks of its own step.
    """
    spark = blocks.sparkSession
    needed = [(_step(text), i, label, sorted(set(text.split())), _needed(text, containment)) for i, (text, label) in enumerate(templates)]
    least = F.coalesce(*[F.when(F.col("step") == step, n) for step, n in _least(templates, containment).items()])
    blocks = blocks.where(F.size("tokens") >= least)
    # One row per template word at most: small whatever the documents are.
    counts = dict(blocks.select(F.explode("tokens").alias("w")).groupBy("w").count().collect())

    def rare_first(words) -> list[str]:
        return sorted(words, key=lambda w: (counts.get(w, 0), w))

    order = F.array(*[F.lit(w) for w in rare_first({w for *_, words, _ in needed for w in words})])
    ordered = blocks.select("row", "step", F.array_intersect(order, "tokens").alias("tokens"))
    prefix = F.slice("tokens", F.lit(1), F.size("tokens") - (least - 1))
    block_side = ordered.select("row", "step", "tokens", F.posexplode(prefix).alias("at", "word"))
    index = [
        (word, step, at, i, label, rare_first(words), n)
        for step, i, label, words, n in needed
        for at, word in enumerate(rare_first(words)[: len(words) - n + 1])
    ]
    template_side = spark.createDataFrame(
        index, "word string, step int, template_at int, template int, label string, template_words array<string>, needed int"
    )
    after = F.least(F.size("tokens") - F.col("at"), F.size("template_words") - F.col("template_at"))
    overlap = F.size(F.array_intersect("tokens", "template_words"))
    return (
        block_side.join(F.broadcast(template_side), ["word", "step"])
        .where((F.size("tokens") >= F.col("needed")) & (F.least("at", "template_at") + after >= F.col("needed")))
        .where(overlap >= F.col("needed"))
        .groupBy("row", "label")
        .agg(F.max(overlap / F.size("template_words")).alias("share"))
    )


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row for each document with the license labels found in it.

    ``score`` is 1 where a phrase stands, else the largest share of a
    matching template's words that one block holds, else 0.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scanned = materialize(_scan(source, "text", phrases, templates, containment))
    blocks = scanned.select("row", F.inline("blocks"))
    matches = (
        contained_templates(blocks, templates, containment)
        .groupBy("row")
        .agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))  # at most one entry per label
    )
    names = F.array(*[F.when(F.col("places")[i].isNotNull(), F.lit(label)) for i, (_, label) in enumerate(phrases)])
    base = F.array_sort(F.array_distinct(F.array_compact(names)))
    places = F.array_compact("places")
    return (
        scanned.drop("blocks")
        .join(matches, "row", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.aggregate(places, F.lit(0).cast("long"), lambda a, p: a + p["n"]).alias("n_base"),
            F.array_min(F.transform(places, lambda p: p["first"])).alias("first_word"),
            F.array_max(F.transform(places, lambda p: p["last"])).alias("last_word"),
            F.array_join(base, ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", F.array()))), ",").alias("labels"),
            F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels and phrase places of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
