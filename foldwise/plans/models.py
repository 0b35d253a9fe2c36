"""Model jobs: fit the contest classifiers on prepared rows, score holdouts,
evaluate by holdout and by folds, search grids, persist and restore models,
refit and export, and stack member scores.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models import boosting as B
from foldwise.models import classifiers as C
from foldwise.models.ensemble import Ensemble, fit_member, in_parallel, out_of_fold_scores
from foldwise.models.linear_groups import LinearGroups
from foldwise.operators import metrics as M
from foldwise.operators import splits as S
from foldwise.plans import bank as BK
from foldwise.plans import mixed as MX
from foldwise.plans.claims import feature_columns
from foldwise.session import ensure_checkpoint_dir, scratch_path
from foldwise.sources.tables import read_table
from foldwise.sources.writers import resolve_path, write_headed_csv

# Contest presets with small tree and round counts; 30 is the deepest tree that MLlib grows.
LOGISTIC_BALANCED = C.Preset("logistic", {"penalty": "l2", "C": 0.1})
LOGISTIC_L1 = C.Preset("logistic", {"penalty": "l1", "C": 0.1, "missing": MX.FILL})
ELASTIC_NET = C.Preset("elastic_net", {"alpha": 0.001, "l1_ratio": 0.1, "missing": MX.FILL})
RANDOM_FOREST = C.Preset("random_forest", {"n_estimators": 20, "max_features": 50, "max_depth": 30})
EXTRA_TREES = C.Preset("extra_trees", {"n_estimators": 20, "max_features": 50, "max_depth": 30})
BOOSTED = C.Preset(
    "boosted", {"rounds": 10, "rate": 0.01, "max_depth": 9, "subsample": 0.96, "colsample": 0.45}
)
BOOSTED_CV_CAP = C.Preset(
    "boosted", {"rounds": 12, "rate": 0.1, "max_depth": 5, "subsample": 0.96, "colsample": 0.45, "cv_stop": True}
)
STACK_BOOSTED = C.Preset(
    "boosted", {"rounds": 12, "rate": 0.01, "max_depth": 9, "subsample": 0.96, "colsample": 0.45, "cv_stop": True}
)
STACK_EXTRA_TREES = C.Preset("extra_trees", {"n_estimators": 30, "max_features": 4})
HOLDOUT_SHARE = 0.3


# --- prepared inputs ------------------------------------------------------------------


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of prepared rows before iterative fits.

    Iterative learners run one job per iteration; without this each one
    would recompute the preparation.  The rows are written once to the
    session's checkpoint folder (``spark.checkpoint.dir``, shared storage on
    a cluster) and read back from there, so a lost executor does not force
    recomputing the preparation either.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.persist(StorageLevel.MEMORY_AND_DISK).checkpoint(eager=True)


def bank_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    wide, kept = BK.prepare_numeric_wide(
        read_table(spark, data_dir, "bank_train"), read_table(spark, data_dir, "bank_test")
    )
    return materialize(wide), feature_columns(kept, ())


def claims_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Prepared claims rows with a stratified 30% ``holdout`` flag on training rows."""
    wide, feats = MX.prepared_mixed(spark, data_dir)
    train = S.stratified_holdout(wide.where("is_train"), "id", "target", HOLDOUT_SHARE, 1)
    train = train.withColumnRenamed("is_test", "holdout")
    test = wide.where("NOT is_train").withColumn("holdout", F.lit(None).cast("boolean"))
    return materialize(train.unionByName(test)), feature_columns(feats, ())


def _weighted(df: DataFrame) -> DataFrame:
    return S.class_weights(df, "target")


def _holdout_scores(rows: DataFrame, feats, preset: C.Preset, balanced: bool = False) -> DataFrame:
    train = rows.where("is_train AND NOT holdout")
    test = rows.where("is_train AND holdout")
    if balanced:
        train = _weighted(train)
    model, _ = C.fit(preset, train, feats, "target", "weight" if balanced else None)
    return C.score(model, test, feats, ["id", F.col("target").alias("label")])


# --- single models on a holdout --------------------------------------------------------


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic model (C 0.1) fitted on evaluation-train bank rows, holdout scored."""
    rows, feats = bank_rows(spark, data_dir)
    return _holdout_scores(rows, feats, LOGISTIC_BALANCED, balanced=True)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees with row and column sampling, holdout bank rows scored."""
    rows, feats = bank_rows(spark, data_dir)
    return _holdout_scores(rows, feats, BOOSTED)


def svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel-approximated linear SVM with a Platt calibration, holdout bank rows scored."""
    rows, feats = bank_rows(spark, data_dir)
    models = C.fit_svm(rows.where("is_train AND NOT holdout"), feats, "target")
    return C.score_svm(models, rows.where("is_train AND holdout"), feats,
                       ["id", F.col("target").alias("label")])


def elastic_net_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net logistic loss on prepared claims rows, holdout scored."""
    rows, feats = claims_rows(spark, data_dir)
    return _holdout_scores(rows, feats, ELASTIC_NET)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrapped entropy forest on prepared claims rows, holdout scored."""
    rows, feats = claims_rows(spark, data_dir)
    return _holdout_scores(rows, feats, RANDOM_FOREST)


def extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy forest without bootstrap on prepared claims rows, holdout scored."""
    rows, feats = claims_rows(spark, data_dir)
    return _holdout_scores(rows, feats, EXTRA_TREES)


def boosted_trees_cv(spark: SparkSession, data_dir: str, curve_path: str | None = None) -> DataFrame:
    """Boosting with the round count chosen by 3-fold CV and early stopping, refitted, holdout scored."""
    curve_path = curve_path or scratch_path(spark, "boosted_trees_cv")
    rows, feats = claims_rows(spark, data_dir)
    fitting = rows.where("is_train AND NOT holdout")
    model, best, curve = B.fit_cv_boosting(fitting, feats, "target", "id", BOOSTED_CV_CAP)
    B.curve_table(spark, curve).write.mode("overwrite").parquet(curve_path)
    scored = C.score(model, rows.where("is_train AND holdout"), feats, ["id", F.col("target").alias("label")])
    return scored.withColumn("best_rounds", F.lit(best).cast("int"))


# --- linear model details ---------------------------------------------------------------


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature of the fitted logistic model with its coefficient, plus the intercept."""
    rows, feats = bank_rows(spark, data_dir)
    train = _weighted(rows.where("is_train AND NOT holdout"))
    model, _ = C.fit(LOGISTIC_BALANCED, train, feats, "target", "weight")
    coefs = [(f, float(c)) for f, c in zip(feats, model.coefficients.toArray())]
    coefs.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(coefs, "feature string, coefficient double")


# --- evaluation -------------------------------------------------------------------------

SIX = ["acc", "ll", "roc_auc", "acc_1s", "acc_0s", "avg_p"]


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit once on evaluation-train bank rows; six metrics on the holdout."""
    scored = logistic_regression(spark, data_dir)
    m = M.binary_metrics(scored, [])
    return m.select(F.col("n").cast("bigint").alias("n_test"), *SIX)


def kfold_scores(rows: DataFrame, feats, preset: C.Preset, balanced: bool, k: int = 3) -> DataFrame:
    """Held-out scores of k stratified folds, each fold scored by a fit on its complement."""
    part = S.stratified_folds(rows, "id", "target", k, 1).cache()
    outs = []
    for f in range(k):
        train, held = S.fold_complement(part, "fold", f)
        if balanced:
            train = _weighted(train)
        model, _ = C.fit(preset, train, feats, "target", "weight" if balanced else None)
        outs.append(C.score(model, held, feats, ["id", "fold", F.col("target").alias("label")]))
    return reduce(DataFrame.unionByName, outs)


def kfold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six metrics on each of three stratified folds of the evaluation-train bank rows."""
    rows, feats = bank_rows(spark, data_dir)
    scored = kfold_scores(rows.where("is_train AND NOT holdout"), feats, LOGISTIC_BALANCED, True)
    m = M.binary_metrics(scored, ["fold"])
    return m.select("fold", F.col("n").cast("bigint"), *SIX)


def save_run(model, preset: C.Preset, metrics: dict, path: str) -> None:
    """Save a fitted model and its run record (type, parameters, metrics) under ``path``."""
    spark = SparkSession.getActiveSession()
    PipelineModel([model]).write().overwrite().save(os.path.join(path, "model"))
    write_record(spark, preset.kind, {k: str(v) for k, v in preset.params.items()}, metrics, path)


def write_record(spark: SparkSession, kind: str, params: dict[str, str], metrics: dict, path: str) -> None:
    """Write a run's model type, parameters and metrics under ``path``."""
    record = spark.createDataFrame(
        [(kind, params, {k: float(v) for k, v in metrics.items() if v is not None})],
        "model_type string, params map<string,string>, metrics map<string,double>",
    )
    record.write.mode("overwrite").parquet(os.path.join(path, "run"))


def load_run(spark: SparkSession, path: str):
    """The model and the run record that ``save_run`` wrote, whatever kind of model it is."""
    return PipelineModel.load(os.path.join(path, "model")).stages[0], spark.read.parquet(os.path.join(path, "run"))


def require_same_scores(model, restored, rows: DataFrame, feats) -> None:
    """Raise if a restored model scores any of ``rows`` (id, features) in another way."""
    before, after = C.score(model, rows, feats, ["id"]), C.score(restored, rows, feats, ["id"]).withColumnRenamed("p", "q")
    if not before.join(after, "id").where("p != q").isEmpty():
        raise RuntimeError("the restored model predicts something else")


def model_run_roundtrip(spark: SparkSession, data_dir: str, path: str = "logistic_run") -> DataFrame:
    """Save the fitted balanced logistic model with its run record, restore both, and compare their predictions."""
    rows, feats = bank_rows(spark, data_dir)
    train = _weighted(rows.where("is_train AND NOT holdout"))
    model, _ = C.fit(LOGISTIC_BALANCED, train, feats, "target", "weight")
    preset = C.Preset("logistic", {"C": 0.1, "penalty": "l2", "class_weight": "balanced"})
    target = resolve_path(rows, path)
    holdout = rows.where("is_train AND holdout")
    labelled = ["id", F.col("target").alias("label")]
    metrics = M.binary_metrics(C.score(model, holdout, feats, labelled), []).first().asDict()
    save_run(model, preset, metrics, target)
    restored, record = load_run(spark, target)
    require_same_scores(model, restored, rows.where("NOT is_train"), feats)
    return record.select("model_type", F.explode("params").alias("param", "value"))


def train_validate_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate, score the holdout, save and reload, refit on all labelled rows, export.

    Written under ``out_dir``, by default a new folder of the run: per-fold metrics, their summary, the holdout metrics,
    the saved model with its run record and the headed CSV ``ID,PredictedProb``.
    """
    out_dir = out_dir or scratch_path(spark, "train_validate_export")
    rows, feats = bank_rows(spark, data_dir)
    eval_train = rows.where("is_train AND NOT holdout")
    per_fold = M.binary_metrics(kfold_scores(eval_train, feats, LOGISTIC_BALANCED, True), ["fold"])
    per_fold.write.mode("overwrite").parquet(os.path.join(out_dir, "fold_metrics"))
    M.fold_summary(per_fold.withColumn("_all", F.lit(0)), ["_all"]).drop("_all").write.mode(
        "overwrite"
    ).parquet(os.path.join(out_dir, "fold_summary"))
    model, _ = C.fit(LOGISTIC_BALANCED, _weighted(eval_train), feats, "target", "weight")
    held = C.score(model, rows.where("is_train AND holdout"), feats, ["id", F.col("target").alias("label")])
    hm = M.binary_metrics(held, []).first().asDict()
    spark.createDataFrame([hm]).write.mode("overwrite").parquet(os.path.join(out_dir, "holdout_metrics"))
    save_run(model, LOGISTIC_BALANCED, {k: hm[k] for k in SIX}, os.path.join(out_dir, "run"))
    restored, _ = load_run(spark, os.path.join(out_dir, "run"))
    require_same_scores(model, restored, rows.where("is_train AND holdout"), feats)
    full, _ = C.fit(LOGISTIC_BALANCED, _weighted(rows.where("is_train")), feats, "target", "weight")
    out = C.score(full, rows.where("NOT is_train"), feats, [F.col("id").alias("ID")]).withColumnRenamed(
        "p", "PredictedProb"
    )
    write_headed_csv(out, os.path.join(out_dir, "submission"))
    return out


def grid_presets(grids: Sequence[tuple[str, dict[str, list]]]) -> dict[str, C.Preset]:
    """All combinations of each (model kind, grid), by their parameters as JSON; several kinds are told apart there."""
    several = len({kind for kind, _ in grids}) > 1
    presets = {}
    for kind, grid in grids:
        names = sorted(grid)
        for values in product(*(grid[name] for name in names)):
            params = dict(zip(names, values))
            presets[json.dumps({**params, **({"model": kind} if several else {})}, sort_keys=True)] = C.Preset(kind, params)
    return presets


def search_grids(rows: DataFrame, features: list[str], label: str, key: str, grids: Sequence[tuple[str, dict[str, list]]], folds: int = 3) -> DataFrame:
    """(params, fold, log_loss) for every combination of ``grids`` and every fold, with some fits at a time."""
    part = S.stratified_folds(rows, key, label, folds, 1).persist()

    def trial(params: str, preset: C.Preset, fold: int) -> tuple[str, int, float]:
        train, held = S.fold_complement(part, "fold", fold)
        model, _ = fit_member(preset, train, features, label, key)
        scored = C.score(model, held, features, [F.col(label).alias("label")])
        return params, fold, float(scored.agg(M.binary_metric_aggs()[4]).first()[0])

    trials = in_parallel((lambda args=(params, preset, fold): trial(*args)) for params, preset in grid_presets(grids).items() for fold in range(folds))
    part.unpersist()
    return rows.sparkSession.createDataFrame(trials, "params string, fold int, log_loss double")


def grid_search(
    spark: SparkSession,
    data_dir: str,
    grids: Sequence[tuple[str, dict[str, list]]] = (("logistic", {"C": [0.01, 0.1, 1], "penalty": ["l1", "l2"]}),),
    out_dir: str | None = None,
) -> DataFrame:
    """Every combination of ``grids`` by 3-fold CV on evaluation-train bank rows.

    A grid names a model kind and lists values per parameter.  The lowest mean held-out log
    loss wins (ties to grid order), is refitted on the whole part and saved as ``best``
    under ``out_dir``, beside the ``trials`` table.
    """
    out_dir = out_dir or scratch_path(spark, "grid_search")
    rows, feats = bank_rows(spark, data_dir)
    part = rows.where("is_train AND NOT holdout")
    trials = search_grids(part, feats, "target", "id", grids)
    trials.write.mode("overwrite").parquet(os.path.join(out_dir, "trials"))
    # One row per combination, from a table that the driver made.
    means = {row.params: row.ll for row in trials.groupBy("params").agg(F.avg("log_loss").alias("ll")).collect()}
    presets = grid_presets(grids)
    best = min(presets, key=means.__getitem__)
    refitted, used = fit_member(presets[best], part, feats, "target", "id")
    save_run(refitted, used, {"ll": means[best]}, os.path.join(out_dir, "best"))
    return spark.createDataFrame([(params, means[params], params == best) for params in presets], "params string, mean_log_loss double, best boolean")


# --- refit, export, importance ------------------------------------------------------------


def refit_and_score(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """Random forest refitted on every labelled claims row, scoring every unlabelled row."""
    csv_path = csv_path or scratch_path(spark, "refit_and_score")
    rows, feats = claims_rows(spark, data_dir)
    model, _ = C.fit(RANDOM_FOREST, rows.where("is_train"), feats, "target")
    out = C.score(model, rows.where("NOT is_train"), feats, ["id"])
    write_headed_csv(
        out.select(F.col("id").alias("ID"), F.col("p").alias("PredictedProb")), csv_path
    )
    return out


def split_counts(spark: SparkSession, model, feats, path: str) -> DataFrame:
    """Internal-node split counts per feature, read from the saved forest's node table."""
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(os.path.join(path, "data"))
    internal = nodes.where(F.col("nodeData.split.featureIndex") >= 0).where(
        F.col("nodeData.leftChild") >= 0
    )
    names = spark.createDataFrame(list(enumerate(feats)), "idx int, feature string")
    counts = internal.groupBy(F.col("nodeData.split.featureIndex").alias("idx")).agg(
        F.count(F.lit(1)).alias("split_count")
    )
    return counts.join(F.broadcast(names), "idx").select("feature", "split_count")


def top_features(spark: SparkSession, data_dir: str, k: int = 50, path: str = "forest_model") -> DataFrame:
    """The k features most used as split features in the fitted forest."""
    from pyspark.sql import Window

    rows, feats = claims_rows(spark, data_dir)
    model, _ = C.fit(RANDOM_FOREST, rows.where("is_train"), feats, "target")
    counts = split_counts(spark, model, feats, resolve_path(rows, path))
    ranked = counts.orderBy(F.desc("split_count"), "feature").limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("split_count"), "feature")).cast("int").alias("rank"),
        "feature",
        F.col("split_count").cast("bigint"),
    )


# --- ensembles ----------------------------------------------------------------------------

MEMBER_PRESETS = {
    "logistic": LOGISTIC_L1,
    "boosted_cv": BOOSTED_CV_CAP,
    "extra_trees": EXTRA_TREES,
    "random_forest": RANDOM_FOREST,
}


def member_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member fitted on all training claims rows; one probability column per member."""
    rows, feats = claims_rows(spark, data_dir)
    fitted = in_parallel((lambda preset=preset: fit_member(preset, rows.where("is_train"), feats, "target", "id")[0]) for preset in MEMBER_PRESETS.values())
    return Ensemble(feats, dict(zip(MEMBER_PRESETS, fitted))).member_scores(rows.where("NOT is_train"), ["id"])


def stacking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, label, p_<member>...) for rows with every member's probability present."""
    scores = read_table(spark, data_dir, "model_scores")
    members = list(MEMBER_PRESETS)
    wide = scores.groupBy("row_id").pivot("model", members).agg(F.first("p"))
    labels = scores.groupBy("row_id").agg(F.first("label").alias("label"))
    cond = reduce(lambda a, b: a & b, [F.col(m).isNotNull() for m in members])
    return wide.join(labels, "row_id").where(cond).select(
        "row_id", "label", *[F.col(m).alias(f"p_{m}") for m in members]
    )


def _stack(spark: SparkSession, data_dir: str, preset: C.Preset) -> DataFrame:
    rows = stacking_rows(spark, data_dir).withColumnRenamed("label", "target").cache()
    feats = [f"p_{m}" for m in MEMBER_PRESETS]
    model, _ = fit_member(preset, rows, feats, "target", "row_id")
    out = C.score(model, rows, feats, ["row_id", F.col("target").alias("label")])
    return out.withColumnRenamed("p", "p_stack")


def stack_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 logistic top model (C 0.1) on the four members' stored probabilities, in-sample.

    ``fit_candidates`` makes the members' probabilities itself, out of fold.
    """
    return _stack(spark, data_dir, LOGISTIC_L1)


def stack_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra-trees top model on all four member probabilities per split."""
    return _stack(spark, data_dir, STACK_EXTRA_TREES)


def stack_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """CV-stopped boosting top model (depth 9) on the member probabilities."""
    return _stack(spark, data_dir, STACK_BOOSTED)


# --- the best of many candidates --------------------------------------------------------

TOP_PRESETS = {"stack_logistic": LOGISTIC_L1, "stack_extra_trees": STACK_EXTRA_TREES, "stack_boosted": STACK_BOOSTED}


def fit_candidates(rows: DataFrame, features: list[str], names: Sequence[str], presets: dict[str, C.Preset] = MEMBER_PRESETS) -> dict[str, Ensemble]:
    """Fit the named candidates on ``rows`` (id, target, features): members, ``average`` or the stacks of ``TOP_PRESETS``.

    Members are fitted once for all candidates.  Top models learn from out-of-fold
    scores, so that no row is scored by a member that saw it.
    """
    stacks = [name for name in names if name in TOP_PRESETS]
    needed = [name for name in presets if name in names or stacks or "average" in names]
    fitted = dict(zip(needed, in_parallel((lambda name=name: fit_member(presets[name], rows, features, "target", "id")) for name in needed)))
    members = {name: model for name, (model, _) in fitted.items()}
    tops = {}
    if stacks:
        # Folds repeat the fits with the number of rounds that was found on all rows.
        scores = materialize(out_of_fold_scores(rows, features, "target", "id", {name: preset for name, (_, preset) in fitted.items()}))
        columns = [f"p_{name}" for name in members]
        tops = dict(zip(stacks, in_parallel((lambda name=name: fit_member(TOP_PRESETS[name], scores, columns, "target", "id")[0]) for name in stacks)))
    return {name: Ensemble(features, {name: members[name]} if name in presets else members, tops.get(name)) for name in names}


def claims_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None, presets: dict[str, C.Preset] = MEMBER_PRESETS) -> DataFrame:
    """P(target = 1) for every claims test row by the candidate that does best on held-out rows.

    Candidates are the four members, their average and three stacks.  A third of the training
    ids is held out from all fits, those of the linear groups included, until one has the
    lowest log loss there.  It is then refitted on all training rows.  Under
    ``out_dir``, by default a new folder of the run, are the holdout metrics of each candidate, the
    saved model with its run record, and the headed CSV ``ID,PredictedProb``.
    """
    out_dir = out_dir or scratch_path(spark, "claims_predictions")
    encoded, plain = MX.encode_mixed(read_table(spark, data_dir, "claims_train"), read_table(spark, data_dir, "claims_test"))
    encoded = materialize(encoded)
    labelled = materialize(S.random_holdout(encoded.where("is_train"), "id", 0.33, 1))
    groups = MX.fit_linear_groups(labelled.where("NOT is_test"), plain)
    features = feature_columns(plain + groups.getOrDefault("outputCols"), ())
    flagged = materialize(groups.transform(labelled))
    candidates = fit_candidates(flagged.where("NOT is_test"), features, [*presets, "average", *TOP_PRESETS], presets)
    held = flagged.where("is_test")
    scored = [model.score(held, ["id", "target"]).select(F.lit(name).alias("candidate"), F.col("target").alias("label"), "p") for name, model in candidates.items()]
    metrics = M.binary_metrics(materialize(reduce(DataFrame.unionByName, scored)), ["candidate"])
    metrics.write.mode("overwrite").parquet(os.path.join(out_dir, "holdout_metrics"))
    best = spark.read.parquet(os.path.join(out_dir, "holdout_metrics")).orderBy("ll", "candidate").first()

    groups = LinearGroups(groups=groups.getOrDefault("members")).fit(encoded.where("is_train"))
    rows = materialize(groups.transform(encoded))
    model = fit_candidates(rows.where("is_train"), features, [best.candidate], presets)[best.candidate]
    model.save(os.path.join(out_dir, "model"))
    groups.write().overwrite().save(os.path.join(out_dir, "groups"))
    used = {f"{name}.{key}": str(value) for name in model.members for key, value in presets[name].params.items()}
    write_record(spark, best.candidate, used, {name: best[name] for name in SIX}, out_dir)
    out = materialize(Ensemble.load(os.path.join(out_dir, "model")).score(rows.where("NOT is_train"), ["id"])).select(F.col("id").alias("ID"), F.col("p").alias("PredictedProb"))
    write_headed_csv(out, os.path.join(out_dir, "submission"))
    return out


# --- head-to-head pairs -----------------------------------------------------------------

PAIR_FEATURES = [f"wr_diff_{i}" for i in range(6)]
PAIR_MODEL = C.Preset("logistic", {"penalty": "l1", "C": 0.01})


def pair_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Balanced L1 logistic model on half the labelled pairs; P(team1 wins) for every request.

    Written under ``out_dir``, by default a new folder of the run: the holdout accuracy, the coefficient table and the
    headed CSV ``Id,Pred``.  The model is not refitted on the held-out half.
    """
    out_dir = out_dir or scratch_path(spark, "pair_predictions")
    from foldwise.plans import pairs as PA

    games = read_table(spark, data_dir, "season_games")
    train_set, _ = PA.build_pair_training_set(games)
    flagged = materialize(S.random_holdout(train_set, "game_id", 0.5, 1).withColumnRenamed("result", "target"))
    fit_part = _weighted(flagged.where("NOT is_test"))
    model, _ = C.fit(PAIR_MODEL, fit_part, PAIR_FEATURES, "target", "weight")
    requests, _ = PA.build_pair_scoring_set(games, read_table(spark, data_dir, "pair_requests"))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in PAIR_FEATURES])
    scored = C.score(model, requests, PAIR_FEATURES, ["Id", complete.alias("_complete")])
    out = scored.select("Id", F.when(F.col("_complete"), F.col("p")).alias("Pred"))
    held = C.score(model, flagged.where("is_test"), PAIR_FEATURES, [F.col("target").alias("label")])
    held.agg(*M.binary_metric_aggs()[:2]).write.mode("overwrite").parquet(
        os.path.join(out_dir, "holdout_accuracy")
    )
    coefs = [(f, float(c)) for f, c in zip(PAIR_FEATURES, model.coefficients.toArray())]
    spark.createDataFrame(coefs + [("intercept", float(model.intercept))],
                          "feature string, coefficient double").write.mode("overwrite").parquet(
        os.path.join(out_dir, "coefficients"))
    write_headed_csv(out, os.path.join(out_dir, "submission"))
    return out
