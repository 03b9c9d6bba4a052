"""Exact nearest neighbours: tie rules, and every strategy against a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline

from tabclass.functions.blocks import Packing
from tabclass.functions.cells import fit_cells
from tabclass.functions.nearest import Search, nearest_rows, rows_within
from tabclass.operators import neighbors
from tabclass.operators.models import NearestNeighborClassifier
from tabclass.operators.neighbors import (
    BlockOptions,
    cross_pair_distances,
    knn_classify,
    nearest_neighbors,
    neighbor_votes,
    pairs_within,
    stored_training,
)

STRATEGIES = [
    ("blocked", None),
    ("blocked", BlockOptions(min_pairs=7, max_block_rows=9)),
    ("cross", None),
]


@pytest.fixture(scope="module")
def ties(spark):
    train = spark.createDataFrame(
        [(1, 1, 0, "Midfielder"), (2, 0, 1, "Forward"), (3, 2, 0, "Defender"), (4, 0, 2, "Forward")],
        "id bigint, x int, y int, label string",
    )
    query = spark.createDataFrame([(100, 0, 0)], "qid bigint, x int, y int")
    return query, train


@pytest.mark.parametrize("strategy,options", STRATEGIES)
@pytest.mark.parametrize("k,want", [(1, "Midfielder"), (3, "Defender"), (4, "Forward"), (10, "Forward")])
def test_tie_rules(ties, strategy, options, k, want):
    query, train = ties
    out = knn_classify(query, train, ["x", "y"], "label", ["id", "label"], k=k, strategy=strategy, options=options)
    assert [r["prediction"] for r in out.collect()] == [want]


def brute_force(q, t, tie_keys, k):
    d = ((q[:, None, :] - t[None, :, :]) ** 2).sum(-1)
    out = []
    for row in d:
        order = sorted(range(len(t)), key=lambda j: (row[j], tie_keys[j]))[:k]
        out.append([(tie_keys[j], row[j]) for j in order])
    return out


@pytest.fixture(scope="module")
def random_sets(spark):
    rng = np.random.default_rng(7)
    train = rng.integers(0, 6, size=(120, 4))
    train[10:20] = train[0]  # repeated training vectors
    train[30:34] = train[30]  # exact repeats: same vector, key and label below
    queries = rng.integers(0, 6, size=(45, 4))
    queries[5:9] = queries[0]  # repeated queries
    labels = [["a", "b", "c"][i % 3] for i in range(len(train))]
    labels[30:34] = ["a"] * 4
    tdf = spark.createDataFrame(
        [(int(i // 2) if not 30 <= i < 34 else 15, *map(int, v), labels[i]) for i, v in enumerate(train)],
        "pid bigint, f0 int, f1 int, f2 int, f3 int, label string",
    )
    qdf = spark.createDataFrame(
        [(int(i), *map(int, v)) for i, v in enumerate(queries)], "qid bigint, f0 int, f1 int, f2 int, f3 int"
    )
    keys = [(int(i // 2) if not 30 <= i < 34 else 15, labels[i]) for i in range(len(train))]
    return qdf, tdf, queries, train, keys


@pytest.mark.parametrize("strategy,options", STRATEGIES)
def test_neighbours_equal_brute_force(random_sets, strategy, options):
    qdf, tdf, queries, train, keys = random_sets
    feats = ["f0", "f1", "f2", "f3"]
    out = nearest_neighbors(qdf, tdf, feats, ["pid", "label"], k=3, strategy=strategy, options=options)
    got = {}
    for r in out.collect():
        got.setdefault(r["qid"], []).append((r["rank"], (r["neighbor_pid"], r["neighbor_label"]), r["squared_distance"]))
    want = brute_force(queries, train, keys, 3)
    for qid, expected in enumerate(want):
        ranked = [(key, dist) for _, key, dist in sorted(got[qid])]
        assert ranked == [(key, int(dist)) for key, dist in expected]


@pytest.mark.parametrize("options", [None, BlockOptions(min_block_rows=20, max_block_rows=30)])
def test_stored_training_rows_are_searched_in_place(random_sets, options):
    qdf, tdf, *_ = random_sets
    feats, ties = ["f0", "f1", "f2", "f3"], ["pid", "label"]
    with stored_training(tdf, feats, ties, options) as stored:
        for batch in (qdf.where("qid < 40"), qdf.where("qid >= 40"), qdf.where("qid > 1000")):
            found = nearest_neighbors(batch, stored, feats, ties, k=3, options=options)
            before_scan, scan = found._jdf.queryExecution().executedPlan().toString().split("FileScan parquet", 1)
            assert "Bucketed: true" in scan
            # What lies between the scan of the queries and that of the training rows leads to the latter alone.
            assert "Exchange" not in before_scan.rsplit("ExistingRDD", 1)[1]
            assert sorted(found.collect()) == sorted(nearest_neighbors(batch, tdf, feats, ties, k=3).collect())
        with pytest.raises(ValueError, match="stored with"):
            nearest_neighbors(qdf, stored, feats, ["label", "pid"], k=3)
    assert not [t for t in qdf.sparkSession.catalog.listTables() if t.name.startswith("training_blocks")]


def test_votes_sum_to_k(random_sets):
    qdf, tdf, *_ = random_sets
    votes = neighbor_votes(qdf, tdf, ["f0", "f1", "f2", "f3"], "label", ["pid", "label"], k=3)
    per_query = {}
    for r in votes.collect():
        per_query[r["qid"]] = per_query.get(r["qid"], 0) + r["votes"]
    assert set(per_query.values()) == {3}
    assert len(per_query) == qdf.count()


def test_float_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    train = rng.normal(size=(80, 6))
    queries = rng.normal(size=(20, 6))
    cols = [f"e{i}" for i in range(6)]
    tdf = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(train)], ["tid", *cols])
    qdf = spark.createDataFrame([(100 + i, *map(float, v)) for i, v in enumerate(queries)], ["qid", *cols])
    out = nearest_neighbors(qdf, tdf, cols, ["tid"], k=3, dtype="double",
                            options=BlockOptions(min_pairs=300, max_block_rows=30))
    got = {}
    for r in out.collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["neighbor_tid"]))
    d = ((queries[:, None, :] - train[None, :, :]) ** 2).sum(-1)
    for i, row in enumerate(d):
        assert [t for _, t in sorted(got[100 + i])] == list(np.argsort(row, kind="stable")[:3])


def test_fewer_training_rows_than_k(spark):
    train = spark.createDataFrame([(1, 0, "a"), (2, 5, "b")], "id bigint, x int, label string")
    query = spark.createDataFrame([(9, 1)], "qid bigint, x int")
    out = nearest_neighbors(query, train, ["x"], ["id", "label"], k=3)
    assert [(r["rank"], r["neighbor_id"]) for r in out.orderBy("rank").collect()] == [(1, 1), (2, 2)]


def test_classifier_stands_in_a_pipeline(ties):
    query, train = ties
    stage = NearestNeighborClassifier(inputCols=["x", "y"], labelCol="label", tieCols=["id", "label"], k=3)
    model = Pipeline(stages=[stage]).fit(train)
    assert [r["prediction"] for r in model.transform(query).collect()] == ["Defender"]
    assert [r["prediction"] for r in stage.copy({stage.k: 1}).fit(train).transform(query).collect()] == ["Midfielder"]


@pytest.mark.parametrize("strategy", ["blocked", "cross"])
def test_rows_of_one_group_are_never_neighbours(spark, strategy):
    draw = np.random.default_rng(8)
    x = draw.integers(0, 9, size=(150, 3))
    group = [None if i % 25 == 0 else int(g) for i, g in enumerate(draw.integers(0, 4, 150))]
    rows = [(i, g, *map(int, v)) for i, (g, v) in enumerate(zip(group, x, strict=True))]
    table = spark.createDataFrame(rows, "id bigint, fold int, a int, b int, c int")
    options = BlockOptions(min_pairs=500, max_block_rows=60)
    out = nearest_neighbors(table, table, ["a", "b", "c"], ["id"], k=5, strategy=strategy, options=options, apart_col="fold")
    got = {}
    for r in out.orderBy("id", "rank").collect():
        got.setdefault(r["id"], []).append((r["squared_distance"], r["neighbor_id"]))
    for i, v in enumerate(x):
        others = [j for j in range(150) if group[i] is None or group[j] != group[i]]
        assert got[i] == sorted((int(((v - x[j]) ** 2).sum()), j) for j in others)[:5]


@pytest.mark.parametrize("size,d", [(3000, 5), (2500, 1)])
def test_skipped_boxes_hold_no_neighbour(size, d):
    draw = np.random.default_rng(9)
    rows = (draw.normal(size=(size, d)) * 40).round()
    queries = (draw.normal(size=(700, d)) * 60).round()
    search = Search(queries.astype(np.float32), rows.astype(np.float32), exact=True)
    links = nearest_rows(search, 4)
    full = ((queries[:, None] - rows[None]) ** 2).sum(axis=2)
    assert (links.row.reshape(-1, 4) == np.argsort(full, axis=1, kind="stable")[:, :4]).all()
    assert search.compared < full.size
    near = rows_within(Search(queries, rows, exact=True), 30)
    assert list(zip(near.query, near.row, strict=True)) == sorted(zip(*np.nonzero(full <= 30), strict=True), key=lambda x: (x[0], full[x], x[1]))


def test_pairs_within_a_distance_equal_the_cross_join(spark):
    draw = np.random.default_rng(10)
    rows = [(int(i) // 2, *map(int, v)) for i, v in enumerate(draw.integers(0, 12, size=(200, 4)))]
    table = spark.createDataFrame([*rows, rows[0]], "id bigint, a int, b int, c int, d int")
    features = ["a", "b", "c", "d"]
    out = pairs_within(table, table, features, 12, ["id"], apart_col="id", options=BlockOptions(min_pairs=2000, max_block_rows=90))
    other = table.withColumnRenamed("id", "other")
    want = cross_pair_distances(table, other, features).where("squared_distance <= 12 AND id <> other").distinct()
    assert {tuple(r) for r in out.collect()} == {tuple(r) for r in want.collect()}
    assert pairs_within(table.where("id < 0"), table, features, 12, ["id"]).collect() == []


def test_far_cells_are_never_visited_and_near_ones_always():
    draw = np.random.default_rng(11)
    rows = np.concatenate([draw.normal(size=(400, 3)) * 3 + centre for centre in (0, 50, 100, 150)]).round()
    cells = fit_cells(rows[::4], 8)
    home = cells.cell_of(rows)
    assert np.bincount(home, minlength=len(cells.low)).max() < 400
    near = cells.within(rows, np.full(len(rows), 25.0))
    query, row = np.nonzero(((rows[:, None] - rows[None]) ** 2).sum(axis=2) <= 25)
    assert near[query, home[row]].all()
    assert near.mean() < 0.3


def test_training_rows_of_several_blocks_are_not_copied_to_all_queries(spark, monkeypatch):
    draw = np.random.default_rng(12)
    rows = [(i, *map(int, draw.normal(size=2) * 5 + 100 * (i % 8))) for i in range(800)]
    table = spark.createDataFrame(rows, "id bigint, a int, b int")
    met = []
    pairs = neighbors._cell_pairs

    def counted(queries, train, opts):
        met.append(queries.join(train, "_cell").count())
        return pairs(queries, train, opts)

    monkeypatch.setattr(neighbors, "_cell_pairs", counted)
    out = nearest_neighbors(table, table, ["a", "b"], ["id"], k=2, options=BlockOptions(min_pairs=1000, max_block_rows=100))
    cross = nearest_neighbors(table, table, ["a", "b"], ["id"], k=2, strategy="cross")
    assert sorted(out.collect()) == sorted(cross.collect())
    assert sum(met) < len(rows) ** 2 / 3


def test_blocks_of_long_vectors_have_fewer_rows():
    assert BlockOptions().for_length(27).max_block_rows == 200_000
    assert BlockOptions().for_length(1024).max_block_rows * 1024 <= BlockOptions().max_block_values
    assert BlockOptions(max_block_rows=9).for_length(4).max_block_rows == 9


def test_queries_that_visit_many_cells_take_turns(spark, monkeypatch):
    points = np.random.default_rng(5).integers(0, 9, size=(400, 6))
    table = spark.createDataFrame([(i, *map(int, p)) for i, p in enumerate(points)], "id long, a int, b int, c int, d int, e int, f int")
    sent, pairs = [], neighbors._cell_pairs
    monkeypatch.setattr(neighbors, "_cell_pairs", lambda queries, *rest: sent.append(queries.count()) or pairs(queries, *rest))
    features = list("abcdef")
    found, expected = (
        nearest_neighbors(table, table, features, ["id"], k=3, strategy=strategy, options=BlockOptions(max_block_rows=50))
        for strategy in ("blocked", "cross")
    )
    assert sorted(found.collect()) == sorted(expected.collect())
    # Each query visits several of 16 cells; what is sent at once stays near the number of rows.
    assert sum(sent) > 1600 and max(sent) < 1600


@pytest.mark.parametrize("largest", [0, 1, 99, 2**15, 2**25])
def test_packed_vectors_come_back_whole(spark, largest):
    entries = np.random.default_rng(3).integers(-largest, largest, size=(50, 27), endpoint=True)
    names = neighbors.query_names(27)
    table = spark.createDataFrame(entries.tolist(), ", ".join(f"{n} int" for n in names))
    packing = Packing(27, largest)
    packed = neighbors._packed(table, neighbors.query_names, packing)
    assert len(packed.columns) < 27
    words = np.array([list(r) for r in packed.collect()], np.int64)
    assert (packing.unpack(words, np.float64) == entries).all()


def test_ratings_are_shuffled_in_few_columns(spark, monkeypatch):
    rows = np.random.default_rng(4).integers(0, 99, size=(60, 27)).tolist()
    features = [f"f{i}" for i in range(27)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], ", ".join(["id long", *(f"{f} int" for f in features)]))
    sent, pairs = [], neighbors._block_pairs
    monkeypatch.setattr(neighbors, "_block_pairs", lambda queries, train, *rest: sent.extend([queries, train]) or pairs(queries, train, *rest))
    found, expected = (nearest_neighbors(table, table, features, ["id"], k=2, strategy=s) for s in ("blocked", "cross"))
    assert sorted(found.collect()) == sorted(expected.collect())
    assert all(len(side.columns) < 10 for side in sent)
