"""Near duplicates and repeated passages against brute force on small invented texts."""

from __future__ import annotations

import random

from tabclass.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tabclass.llm.repeated_passages import drop_repeats, remove_repeats


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdeéo") for _ in range(draw.randint(1, 7))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "c") for i, t in texts], "doc_id long, text string, id string")


def test_near_duplicates_match_brute_force(spark):
    texts = []
    for family in range(12):
        base = words(family, 120)
        for copy in range(5):
            text = list(base)
            if copy > 1:
                text[10 * copy] = "changed"
            texts.append(" ".join(text))
    # Many different texts that share a passage fall into common buckets without being alike.
    passage = words(99, 14)
    texts += [" ".join(passage + words(1000 + i, 20)) for i in range(60)]
    texts += [None, "", "one two", "one two", "ONE two"]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, enumerate(texts))).collect()}
    expected = {i: i - i % 5 if i < 60 else i for i in range(120)} | {120: 120, 121: 120, 122: 122, 123: 122, 124: 122}
    assert classes == expected
    kept = drop_near_duplicates(documents(spark, enumerate(texts)))
    assert kept.columns == ["doc_id", "text", "id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_near_duplicates_are_found_in_a_crowd_that_shares_a_passage(spark):
    # Made-up texts: any two have a similarity of about 0.7, those of a pair slightly over 0.8.
    passage, texts = words(1, 120), []
    for pair in range(300):
        own = words(5000 + pair, 26)
        texts += [" ".join(passage + own), " ".join(passage + own[:14] + words(9000 + pair, 12))]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, enumerate(texts))).collect()}
    assert classes == {i: i - i % 2 for i in range(600)}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicate_classes(documents(spark, [(1, "a")]).where("false")).count() == 0


def without_repeats(rows, length=50):
    """Byte by byte, as the definition says."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            s = data[k : k + length]
            first[s] = min(first.get(s, i), i)
    result = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < i:
                gone[k : k + length] = b"x" * length
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        result.append((i, len(data), sum(g > 0 for g in gone), spans, bytes(d for d, g in zip(data, gone) if not g)))
    return sorted(result)


def test_repeated_passages_match_brute_force(spark):
    draw = random.Random(5)
    passages = [" ".join(words(i, 12)) for i in range(6)]
    rows = []
    for i in range(60):
        parts = [" ".join(words(100 + i * 7 + k, draw.randint(0, 15))) for k in range(3)]
        parts.insert(1, draw.choice(passages)[draw.randint(0, 9) :])
        rows.append((i, " ".join(parts)))
    rows += [(60, rows[3][1]), (61, None), (62, ""), (63, "a" * 500), (64, "a" * 49), (65, "b" + "a" * 60), (60, rows[4][1]), (63, "a" * 500)]
    removed = remove_repeats(documents(spark, rows), render=lambda data: data.hex())
    got = sorted((r.row.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes.fromhex(r.kept)) for r in removed.collect())
    assert got == without_repeats(rows)
    cleaned = drop_repeats(documents(spark, rows))
    assert cleaned.columns == ["doc_id", "text", "id"]
    assert drop_repeats(documents(spark, rows).where("false")).count() == 0
