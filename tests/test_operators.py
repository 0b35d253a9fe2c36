"""Hand-worked cases and properties of individual operators on small rows built here."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from foldwise.operators import encode as E
from foldwise.operators import games as G
from foldwise.operators import images as I
from foldwise.operators import metrics as M
from foldwise.operators import profile as PR
from foldwise.operators import splits as S
from foldwise.operators.rank import global_position, hash_rank_within


def test_constant_columns_null_counts_as_value(spark):
    df = spark.createDataFrame(
        [(7, None, 7.0), (7, None, None), (7, None, 7.0)], "a int, b string, c double"
    )
    assert sorted(PR.constant_columns(df, ())) == ["a", "b"]


def test_standardize_then_fill(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "id long, x double")
    out = E.fill_numeric(E.standardize(df, ["x"]), ["x"], -999.0).orderBy("id")
    assert [r.x for r in out.collect()] == [-1.0, 0.0, 1.0, -999.0]


def test_first_appearance_codes(spark):
    df = spark.createDataFrame(
        [(1, 0, "b"), (2, 0, "a"), (3, 0, None), (4, 0, "b"), (5, 1, "c")], "id long, part int, x string"
    )
    codes = E.first_appearance_codes(df, ["x"], ["part", "id"])
    coded = E.apply_codes(df, codes, ["x"]).orderBy("id")
    assert [r.x for r in coded.collect()] == [0, 1, -1, 0, 2]


def test_dummy_encode_order(spark):
    df = spark.createDataFrame([(1, "a", "u"), (2, None, "v"), (3, "b", "u")], "id long, x string, y string")
    levels = E.dummy_levels(df, ["x", "y"], nulls_first=True)
    assert [r.dummy_column for r in levels.orderBy("position").collect()] == ["x_a", "x_b", "y_v"]
    long = E.dummies_long(df, "id", ["x", "y"], levels).orderBy("dummy_column", "id").collect()
    assert [r.value for r in long] == [1, 0, 0, 0, 0, 1, 0, 1, 0]
    signed = E.dummies_long(df, "id", ["x", "y"], levels, signed=True).where("dummy_column = 'x_a'").orderBy("id")
    assert [r.value for r in signed.collect()] == [1, -1, -1]


def test_one_hot_keeps_any_number_of_levels(spark):
    n = 30_000
    df = spark.range(n).selectExpr("id", "CASE WHEN id % 3 > 0 THEN lpad(CAST(id AS STRING), 6, '0') END AS code", "CAST(id % 2 AS STRING) AS odd")
    assert E.dummy_levels(df, ["code", "odd"], dummy_na=True).count() == 20_000 + 2 + 2
    rows = {r.id: (r.code_levels, r["odd_levels"]) for r in E.one_hot_vectors(df, "id", ["code", "odd"]).where("id < 6").collect()}
    assert {k: (v.size, int(v.indices[0]), float(v.values[0])) for k, (v, _) in rows.items()} == {k: (20_001, 0 if k % 3 == 0 else k - k // 3, 1.0) for k in range(6)}
    assert {k: int(v.indices[0]) for k, (_, v) in rows.items()} == {k: 1 + k % 2 for k in range(6)}


def test_frequent_levels_of_many(spark):
    n = 200_000
    df = spark.range(n).selectExpr("CASE WHEN id % 4 = 0 THEN 'a' WHEN id % 4 = 1 THEN CAST(id % 40 AS STRING) WHEN id % 4 = 2 THEN CAST(id AS STRING) END AS v")
    found = PR.top_levels(df, "v", 11).collect()
    assert [r["rank"] for r in found] == list(range(1, 12))
    assert (found[0].level, {r.level for r in found[1:]}) == ("a", {str(k) for k in range(1, 40, 4)})
    assert all(abs(r.approx_count - (n / 4 if r.level == "a" else n / 40)) <= n / 1000 for r in found)


def test_char_codes(spark):
    df = spark.createDataFrame([("AB",), (None,), ("ABCDE",)], "v22 string")
    rows = df.select(*E.char_codes("v22")).collect()
    assert [tuple(r) for r in rows] == [(64, 64, 65, 66), (64, 64, 64, 64), (65, 66, 67, 68)]


def test_class_weights(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 0)], "id long, target int")
    w = {r.id: r.weight for r in S.class_weights(df, "target").collect()}
    assert w[1] == pytest.approx(2 / 3) and w[4] == pytest.approx(2.0)


def test_stratified_holdout_exact_and_repeatable(spark):
    rows = [(i, 1) for i in range(70)] + [(100 + i, 0) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, target int")
    a = S.stratified_holdout(df, "id", "target", 0.3)
    counts = {r.target: r.n for r in a.where("is_test").groupBy("target").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 21, 0: 9}
    b = S.stratified_holdout(df.repartition(7), "id", "target", 0.3)
    assert sorted(a.where("is_test").select("id").collect()) == sorted(b.where("is_test").select("id").collect())


def test_random_holdout_uses_exact_decimal_share(spark):
    df = spark.range(300).withColumnRenamed("id", "id")
    assert S.random_holdout(df, "id", 0.33).where("is_test").count() == 99


def test_folds_balanced(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(31)], "id long, target int")
    f = S.stratified_folds(df, "id", "target", 3)
    sizes = f.groupBy("target", "fold").count().collect()
    by_class = {}
    for r in sizes:
        by_class.setdefault(r.target, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_class.values())


def test_global_position_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"p{i:03d}",) for i in range(50)], "path string")
    a = global_position(df.repartition(5), ["path"]).orderBy("i").collect()
    assert [r.i for r in a] == list(range(50)) and [r.path for r in a] == sorted(r.path for r in a)


def test_metrics_hand_worked(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8), (1, 0.35), (0, 0.7)]
    df = spark.createDataFrame([("m", y, p) for y, p in rows], "model string, label int, p double")
    m = M.binary_metrics(df, ["model"]).first()
    assert m.acc == pytest.approx(0.5)
    assert m.acc_1s == pytest.approx(1 / 3) and m.acc_0s == pytest.approx(2 / 3)
    assert m.ll == pytest.approx(0.668236, abs=1e-6)
    assert m.roc_auc == pytest.approx(11 / 18)
    assert m.avg_p == pytest.approx(0.458333, abs=1e-6)
    flipped = df.withColumn("p", 1 - F.col("p"))
    assert M.exact_auc(flipped, ["model"]).first().roc_auc == pytest.approx(1 - 11 / 18)
    assert M.approx_auc(df, ["model"]).first().approx_auc == pytest.approx(11 / 18, abs=0.005)


def test_fold_summary_spread(spark):
    per_fold = spark.createDataFrame(
        [("m", a, 0.5, 0.5, 0.5, 0.5, 0.5) for a in (0.7, 0.8, 0.9)],
        "model string, acc double, ll double, roc_auc double, acc_1s double, acc_0s double, avg_p double",
    )
    r = M.fold_summary(per_fold, ["model"]).first()
    assert r.acc == pytest.approx(0.8) and r.acc_2sd == pytest.approx(0.163299, abs=1e-6)


def test_win_ratios_undefeated_is_one(spark):
    games = spark.createDataFrame(
        [(1, 2010, 1, 2, 70, 60), (2, 2010, 1, 3, 70, 60), (3, 2010, 2, 3, 70, 60), (4, 2011, 4, 1, 70, 60),
         (4, 2011, 4, 1, 70, 60), (5, 2011, 5, 5, 70, 60), (6, 2011, 6, None, 70, 60)],
        "game_id long, season int, wteam int, lteam int, wscore int, lscore int",
    )
    valid = G.valid_games(games)
    panel = {(r.season, r.team): r.win_ratio for r in G.filled_panel(valid).collect()}
    assert [panel[(2010, t)] for t in (1, 2, 3, 4)] == [1.0, 0.5, 0.0, 0.5]
    pairs = spark.createDataFrame([(2011, 4, 1)], "season int, team1 int, team2 int")
    diff = G.add_ratio_differences(pairs, G.filled_panel(valid), lags=2).first()
    assert diff.wr_diff_0 == pytest.approx(1.0) and diff.wr_diff_1 == pytest.approx(-0.5)


def test_parse_pair_ids(spark):
    # Made-up request ids covering the accepted and rejected shapes.
    df = spark.createDataFrame([("2016_1112_1114",), ("2016__1112_1114",), ("2016_1112",), (" 2016_1_2 ",)], "id string")
    got = {r.id: (r.ok, r.season, r.team1, r.team2) for r in G.parse_pair_ids(df).collect()}
    assert got["2016_1112_1114"] == (True, 2016, 1112, 1114)
    assert got["2016__1112_1114"] == (True, 2016, 1112, 1114)
    assert got["2016_1112"] == (False, None, None, None)
    assert got[" 2016_1_2 "] == (True, 2016, 1, 2)


def test_pixel_kernels():
    assert I.resize_bilinear(np.array([[0, 10], [20, 30]]), 1, 1)[0, 0] == pytest.approx(15)
    img = np.arange(48).reshape(6, 8)
    assert (I.round_pixels(I.rotate_bilinear(img, 0.0)) == img).all()
    same = np.full((2, 2, 3), 77, dtype=np.uint8)
    assert (I.gray_pixels(same.tobytes(), 2, 2, 3) == 77).all()


def test_scale_pixels_rejects_out_of_range(spark):
    df = spark.createDataFrame([("a", [0, 51, 255])], "origin string, pixels array<int>")
    assert I.scale_pixels(df).first().pixels == pytest.approx([0.0, 0.2, 1.0])
    bad = spark.createDataFrame([("a", [0, 300])], "origin string, pixels array<int>")
    with pytest.raises(Exception):
        I.scale_pixels(bad).collect()


def test_global_position_on_many_partitions(spark):
    """A payload column keeps Spark from reusing one exchange for totals and rows."""
    n = 300_000
    df = spark.range(n).select(F.xxhash64("id").alias("k"), F.sha1(F.col("id").cast("string")).alias("payload")).repartition(15)
    got = global_position(df, ["k"])
    w = Window.orderBy("k")
    steps = got.select("i", "k", F.lag("k").over(Window.orderBy("i")).alias("before"))
    assert got.select("i").distinct().count() == n
    assert got.agg(F.min("i"), F.max("i")).first() == (0, n - 1)
    assert steps.where("before >= k").count() == 0


def test_ranks_and_auc_over_many_buckets(spark):
    rows = [(i, None if i % 5 == 0 else i % 3, (i * 7919 % 1000) / 1000) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, label int, u double")
    got = hash_rank_within(df, ["label"], "u", "id").collect()
    by_label = {}
    for i, label, u in sorted(rows, key=lambda r: (r[2], r[0])):
        by_label.setdefault(label, []).append(i)
    assert {r.id: (r["rank"], r._group_n) for r in got} == {
        i: (k + 1, len(ids)) for ids in by_label.values() for k, i in enumerate(ids)
    }

    scores = [(i % 2, int(i * i % 7 > 2), (i * 31 % 997) * 1e-9 if i % 4 else 0.0) for i in range(4000)]
    df = spark.createDataFrame(scores, "model int, label int, p double")
    exact = {r.model: r.roc_auc for r in M.exact_auc(df, ["model"]).collect()}
    for model, auc in exact.items():
        own = [(p, y) for m, y, p in scores if m == model]
        good, bad = ([p for p, y in own if y == k] for k in (1, 0))
        assert auc == pytest.approx(sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad))
    for r in M.approx_auc(df, ["model"]).collect():
        assert r.approx_auc == pytest.approx(exact[r.model], abs=0.005)
