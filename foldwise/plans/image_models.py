"""Jobs that train image classifiers on held-out subjects and combine their predictions."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models import image_classifier as IC
from foldwise.operators import splits as S
from foldwise.operators.ensembles import export_classes, fold_mean
from foldwise.operators.metrics import multiclass_metrics
from foldwise.plans.images import GROUP_FOLDS, GROUP_SHARE, SPLIT_SEED, encode_labels, prepared_images
from foldwise.session import Scratch, scratch_path
from foldwise.sources.tables import read_table

FOLD_TABLE = "fold int, n long, subjects long, best_epoch int, cross_entropy double, accuracy double, leaking boolean"


def image_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(img, subject, label, features) of labelled training images, and (img, features) of test images."""
    tables = Scratch(spark, "image-features")
    prepared = prepared_images(read_table(spark, data_dir, "image_files"))
    rows = tables.table(IC.features(prepared.select("img", "split", "pixels")), keep=True)
    subjects = read_table(spark, data_dir, "driver_images").select("img", "subject").dropDuplicates(["img"])
    labels = encode_labels(spark, data_dir).select("img", F.col("class_index").alias("label")).dropDuplicates(["img"])
    train = rows.where("split = 'train'").drop("split").join(subjects, "img").join(labels, "img")
    return tables.table(train, keep=True), rows.where("split = 'test'").drop("split")


def image_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class probabilities of the images of held-out subjects.

    The per-epoch ``log`` and the best epoch's ``model`` are saved under
    ``out_dir``, by default a new folder of the run.
    """
    out_dir = out_dir or scratch_path(spark, "image-classifier")
    rows, _ = image_rows(spark, data_dir)
    # Written once: every epoch reads the rows again.
    rows = Scratch(spark, "image-holdout").table(rows.join(S.group_holdout(rows, "subject", GROUP_SHARE, SPLIT_SEED), "subject"), keep=True)
    held_out = rows.where("is_test")
    fit = IC.train(rows.where("NOT is_test"), held_out)
    spark.createDataFrame(fit.epochs, "epoch int, val_loss double, accuracy double").write.parquet(f"{out_dir}/log")
    fit.model.save(f"{out_dir}/model")
    return IC.classify(fit.model, held_out).select("img", F.col("label").cast("int").alias("label"), "probs")


def fold_models(spark: SparkSession, rows: DataFrame, out_dir: str, k: int = GROUP_FOLDS, warm_start: bool = False) -> tuple[list[IC.Fit], DataFrame]:
    """One model per subject fold, trained on the other folds, and a row of metrics for each.

    With ``warm_start`` a fold starts from the weights of the fold before and
    stops at the first epoch without improvement.  Those weights have seen the
    fold's subjects, so its metrics are marked as leaking.  The models and the
    table ``folds`` are saved under ``out_dir``.
    """
    # Written once: every epoch of every fold reads the rows again.
    rows = Scratch(spark, "image-folds").table(rows.join(S.group_folds(rows, "subject", k, SPLIT_SEED), "subject"), keep=True)
    fits, found, start = [], [], None
    for fold in sorted(r.fold for r in rows.select("fold").distinct().collect()):
        held_out = rows.where(F.col("fold") == fold)
        fit = IC.train(rows.where(F.col("fold") != fold), held_out, start, patience=0 if warm_start else IC.PATIENCE)
        start = fit.model.weights if warm_start else None
        fit.model.save(f"{out_dir}/model-{fold}")
        scored = multiclass_metrics(IC.classify(fit.model, held_out)).first()
        subjects = held_out.select("subject").distinct().count()
        fits.append(fit)
        found.append((fold, scored.n, subjects, fit.best_epoch, scored.cross_entropy, scored.accuracy, warm_start))
    spark.createDataFrame(found, FOLD_TABLE).write.parquet(f"{out_dir}/folds")
    return fits, spark.read.schema(FOLD_TABLE).parquet(f"{out_dir}/folds")


def group_cv_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well a model for each subject fold does on the subjects that it hasn't seen."""
    return fold_models(spark, image_rows(spark, data_dir)[0], out_dir or scratch_path(spark, "image-folds"))[1].drop("leaking")


def _averaged(spark: SparkSession, data_dir: str, out_dir: str, warm_start: bool) -> DataFrame:
    rows, test = image_rows(spark, data_dir)
    fits, _ = fold_models(spark, rows, out_dir, warm_start=warm_start)
    return fold_mean(reduce(DataFrame.unionByName, [IC.classify(fit.model, test) for fit in fits]), "img")


def image_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten class probabilities per test image, averaged over the fold models and exported as CSV."""
    out_dir = out_dir or scratch_path(spark, "image-predictions")
    export_classes(_averaged(spark, data_dir, out_dir, False), f"{out_dir}/predictions", now := datetime.now())
    names = ", ".join(f"c{k} double" for k in range(10))
    table = spark.read.schema(f"{names}, img string").option("header", True).csv(f"{out_dir}/predictions_{now:%Y-%m-%d-%H-%M}")
    return table.select("img", *[f"c{k}" for k in range(10)])


def warm_start_average(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As ``image_predictions``, but each fold model starts from the weights of the one before."""
    return _averaged(spark, data_dir, out_dir or scratch_path(spark, "warm-folds"), True)
