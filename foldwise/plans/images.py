"""Image-contest jobs: manifest and file reconciliation, labels, subject
splits and folds, and the pixel preparation chain (grey, rotate, resize,
scale) that yields numbered 64 x 64 arrays.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.random import uniform_hash_sql
from foldwise.operators import images as I
from foldwise.operators import splits as S
from foldwise.operators.rank import global_position, position_within
from foldwise.session import scratch_path
from foldwise.sources.schemas import DRIVER_IMAGES, IMAGE_FILES
from foldwise.sources.tables import read_table
from foldwise.sources.writers import overwrite_roundtrip

SPLIT_SEED = 1
GROUP_SHARE = 0.3
GROUP_FOLDS = 26


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "driver_images", DRIVER_IMAGES)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files", IMAGE_FILES)


# --- SQL building blocks ----------------------------------------------------------

_MANIFEST_CTE = """
manifest AS (SELECT DISTINCT subject, lower(trim(classname)) AS classname, img FROM driver_images),
by_img AS (SELECT img, min(subject) AS subject, min(classname) AS classname FROM manifest GROUP BY img),
files AS (
  SELECT origin, height, width, height > 0 AS ok,
         string_split(origin, '/')[2] AS split,
         CASE WHEN string_split(origin, '/')[2] = 'train' THEN string_split(origin, '/')[3] END AS class_folder,
         string_split(origin, '/')[-1] AS img
  FROM image_files)
"""

IMAGE_PATHS_SQL = """
SELECT origin, split, class_folder, img,
       CASE WHEN contains(img, '.') THEN regexp_extract(img, '^(.*)\\.[^.]*$', 1) ELSE img END AS stem,
       CASE WHEN split = 'train' THEN class_folder || '/' || img END AS class_path
FROM (SELECT origin, string_split(origin, '/')[2] AS split,
             CASE WHEN string_split(origin, '/')[2] = 'train' THEN string_split(origin, '/')[3] END AS class_folder,
             string_split(origin, '/')[-1] AS img
      FROM image_files)
"""


def image_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, class folder, base name, stem and class path of every image origin."""
    return I.with_path_parts(_files(spark, data_dir)).select(
        "origin", "split", "class_folder", "img", "stem", "class_path"
    )


ORDERED_MANIFEST_SQL = f"""
WITH {_MANIFEST_CTE}
SELECT CAST(row_number() OVER (ORDER BY path) - 1 AS BIGINT) AS i, path
FROM (SELECT DISTINCT classname || '/' || img AS path FROM manifest)
"""


def ordered_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct class/img paths of the manifest, numbered from 0 in sorted order."""
    paths = I.normalized_manifest(_manifest(spark, data_dir)).select(
        F.concat_ws("/", "classname", "img").alias("path")
    ).distinct()
    return global_position(paths, ["path"], "i").select("i", "path")


def numbered_train_files(files: DataFrame) -> DataFrame:
    """Readable training files numbered from 0 by ascending origin."""
    train = I.with_path_parts(files).where(I.readable(files) & (F.col("split") == "train"))
    return global_position(train.select("origin", "img", "height", "width"), ["origin"], "i")


ATTACH_LABELS_SQL = f"""
WITH {_MANIFEST_CTE}
SELECT CAST(row_number() OVER (ORDER BY f.origin) - 1 AS BIGINT) AS i, f.img, b.subject, b.classname
FROM files f LEFT JOIN by_img b ON b.img = f.img
WHERE f.ok AND f.split = 'train'
"""


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject and class from the manifest on each numbered readable training file."""
    numbered = numbered_train_files(_files(spark, data_dir))
    labels = I.manifest_by_img(_manifest(spark, data_dir))
    return numbered.join(labels, "img", "left").select("i", "img", "subject", "classname")


ENCODE_LABELS_SQL = f"""
WITH {_MANIFEST_CTE}
SELECT img, min(CAST(substr(classname, 2) AS INTEGER)) AS class_index,
       list_transform(range(10), lambda k: CASE WHEN k = min(CAST(substr(classname, 2) AS INTEGER)) THEN 1 ELSE 0 END) AS one_hot
FROM manifest GROUP BY img
"""


def label_indices(manifest: DataFrame) -> DataFrame:
    """(img, class_index, one_hot) per listed img; an unknown class name fails the job."""
    m = I.normalized_manifest(manifest)
    idx = I.class_index(F.col("classname"))
    checked = F.when(
        idx.isNull(), F.raise_error(F.concat(F.lit("unknown class name: "), F.col("classname")))
    ).otherwise(idx)
    per = m.select("img", checked.alias("class_index")).groupBy("img").agg(
        F.min("class_index").alias("class_index")
    )
    return per.select("img", "class_index", I.one_hot(F.col("class_index")).alias("one_hot"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index and ten-long one-hot vector for each training image."""
    return label_indices(_manifest(spark, data_dir))


READ_IMAGES_SQL = f"""
WITH {_MANIFEST_CTE},
tf AS (SELECT img, bool_or(ok) AS any_ok, max(CASE WHEN ok THEN height END) AS h,
              max(CASE WHEN ok THEN width END) AS w
       FROM files WHERE split = 'train' GROUP BY img)
SELECT b.img, b.subject, b.classname,
       CASE WHEN tf.any_ok THEN 'ok' WHEN tf.img IS NOT NULL THEN 'unreadable' ELSE 'absent' END AS status,
       CASE WHEN tf.any_ok THEN tf.h END AS height, CASE WHEN tf.any_ok THEN tf.w END AS width
FROM by_img b LEFT JOIN tf ON tf.img = b.img
"""


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed training image resolved to its decoded file: ok, unreadable or absent."""
    files = I.with_path_parts(_files(spark, data_dir)).where(F.col("split") == "train")
    per_img = files.groupBy("img").agg(
        F.bool_or(I.readable(files)).alias("_ok"),
        F.max(F.when(I.readable(files), F.col("height"))).alias("_h"),
        F.max(F.when(I.readable(files), F.col("width"))).alias("_w"),
    )
    listed = I.manifest_by_img(_manifest(spark, data_dir))
    j = listed.join(per_img, "img", "left")
    status = (
        F.when(F.col("_ok"), F.lit("ok"))
        .when(F.col("_ok").isNotNull(), F.lit("unreadable"))
        .otherwise(F.lit("absent"))
    )
    return j.select(
        "img", "subject", "classname", status.alias("status"),
        F.when(F.col("_ok"), F.col("_h")).alias("height"),
        F.when(F.col("_ok"), F.col("_w")).alias("width"),
    )


IMAGE_SET_AUDIT_SQL = f"""
WITH {_MANIFEST_CTE},
usable AS (SELECT DISTINCT img FROM files WHERE ok AND split = 'train'),
per AS (SELECT m.subject, m.classname, count(DISTINCT m.img) AS listed,
               count(DISTINCT CASE WHEN u.img IS NOT NULL THEN m.img END) AS usable
        FROM (SELECT DISTINCT ON (img) subject, classname, img FROM manifest ORDER BY img, subject, classname) m
        LEFT JOIN usable u ON u.img = m.img GROUP BY m.subject, m.classname)
SELECT subject, classname, CAST(listed AS BIGINT) AS listed, CAST(usable AS BIGINT) AS usable,
       CASE WHEN sum(usable) OVER (PARTITION BY subject) > 0
            THEN usable / sum(usable) OVER (PARTITION BY subject) END AS share_of_subject
FROM per
"""


def image_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed and usable labelled images per subject and class, with each class's share."""
    listed = I.manifest_by_img(_manifest(spark, data_dir))
    files = I.with_path_parts(_files(spark, data_dir))
    usable = files.where(I.readable(files) & (F.col("split") == "train")).select("img").distinct()
    flagged = listed.join(usable.withColumn("_u", F.lit(1)), "img", "left")
    per = flagged.groupBy("subject", "classname").agg(
        F.count(F.lit(1)).alias("listed"), F.count("_u").alias("usable")
    )
    per_subject = per.groupBy("subject").agg(F.sum("usable").alias("_su"))
    return per.join(per_subject, "subject").select(
        "subject",
        "classname",
        F.col("listed").cast("bigint").alias("listed"),
        F.col("usable").cast("bigint").alias("usable"),
        F.when(F.col("_su") > 0, F.col("usable") / F.col("_su")).alias("share_of_subject"),
    )


GROUP_COUNTS_SQL = """
SELECT subject, count(*) AS n_rows, count(DISTINCT img) AS n_images
FROM driver_images GROUP BY subject ORDER BY subject
"""


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored manifest rows and distinct images per subject, ordered by subject."""
    return (
        _manifest(spark, data_dir)
        .groupBy("subject")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("img").alias("n_images"))
        .orderBy("subject")
    )


GROUP_SPLIT_SQL = f"""
WITH s AS (SELECT DISTINCT subject FROM driver_images),
r AS (SELECT subject, row_number() OVER (ORDER BY {uniform_hash_sql(SPLIT_SEED, "subject")}, subject) AS rk,
             count(*) OVER () AS n FROM s)
SELECT m.img, m.subject, r.rk <= ceil({GROUP_SHARE} * r.n) AS is_test
FROM (SELECT DISTINCT img, subject FROM driver_images) m JOIN r USING (subject)
"""


def group_split(spark: SparkSession, data_dir: str, share: float = GROUP_SHARE) -> DataFrame:
    """Held-out subjects: no subject's images fall on both sides."""
    manifest = _manifest(spark, data_dir).select("img", "subject").distinct()
    held = S.group_holdout(manifest, "subject", share, SPLIT_SEED)
    return manifest.join(held, "subject").select("img", "subject", "is_test")


GROUP_FOLDS_SQL = f"""
WITH s AS (SELECT DISTINCT subject FROM driver_images),
r AS (SELECT subject, row_number() OVER (ORDER BY {uniform_hash_sql(SPLIT_SEED, "subject")}, subject) AS rk,
             count(*) OVER () AS n FROM s)
SELECT subject, CAST((rk - 1) % least({GROUP_FOLDS}, n) AS INTEGER) AS fold FROM r
"""


def group_folds(spark: SparkSession, data_dir: str, k: int = GROUP_FOLDS) -> DataFrame:
    """Whole subjects in k shuffled folds balanced by subject count."""
    return S.group_folds(_manifest(spark, data_dir), "subject", k, SPLIT_SEED)


FILTER_BY_GROUPS_SQL = """
SELECT subject, classname, img FROM driver_images
WHERE regexp_matches(subject, '[13579]$')
"""


def filter_by_groups(
    spark: SparkSession, data_dir: str, subjects: list[str] | None = None
) -> DataFrame:
    """Manifest rows whose subject is in the given set (default: codes ending in an odd digit)."""
    manifest = _manifest(spark, data_dir)
    if subjects is None:
        keep = manifest.select("subject").where(F.col("subject").rlike("[13579]$"))
    else:
        keep = spark.createDataFrame([(s,) for s in subjects], "subject string")
    return S.keep_groups(manifest, keep, "subject").select("subject", "classname", "img")


INGEST_IMAGE_FILES_SQL = f"""
WITH {_MANIFEST_CTE},
listed AS (SELECT DISTINCT img FROM manifest),
per_split AS (
  SELECT split, count(*) AS files, count(*) FILTER (WHERE NOT ok) AS unreadable FROM files GROUP BY split),
train_checks AS (
  SELECT
    (SELECT count(*) FROM listed l WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.split = 'train' AND f.img = l.img)) AS listed_missing,
    (SELECT count(*) FROM files f WHERE f.split = 'train' AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.img = f.img)) AS unlisted,
    (SELECT count(*) FROM files f JOIN by_img b ON b.img = f.img WHERE f.split = 'train' AND f.class_folder <> b.classname) AS class_mismatch,
    (SELECT count(*) FROM driver_images) - (SELECT count(DISTINCT img) FROM driver_images) AS repeated_manifest_rows)
SELECT p.split, CAST(p.files AS BIGINT) AS files, CAST(p.unreadable AS BIGINT) AS unreadable,
       CAST(CASE WHEN p.split = 'train' THEN t.listed_missing ELSE 0 END AS BIGINT) AS listed_missing,
       CAST(CASE WHEN p.split = 'train' THEN t.unlisted ELSE 0 END AS BIGINT) AS unlisted,
       CAST(CASE WHEN p.split = 'train' THEN t.class_mismatch ELSE 0 END AS BIGINT) AS class_mismatch,
       CAST(CASE WHEN p.split = 'train' THEN t.repeated_manifest_rows ELSE 0 END AS BIGINT) AS repeated_manifest_rows
FROM per_split p CROSS JOIN train_checks t
"""


def ingest_image_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile manifest and decoded files; report problems per split.

    Under ``out_dir``, by default a new folder of the run, it writes the unreadable files (quarantine, with origin)
    and the reconciled table of readable, labelled training images.
    """
    out_dir = out_dir or scratch_path(spark, "ingest_image_files")
    manifest = _manifest(spark, data_dir)
    files = I.with_path_parts(_files(spark, data_dir))
    listed = I.normalized_manifest(manifest).select("img").distinct()
    by_img = I.manifest_by_img(manifest)
    train = files.where(F.col("split") == "train")
    listed_missing = listed.join(train.select("img"), "img", "left_anti").agg(
        F.count(F.lit(1)).alias("listed_missing")
    )
    unlisted = train.join(listed, "img", "left_anti").agg(F.count(F.lit(1)).alias("unlisted"))
    mismatch = (
        train.join(by_img, "img")
        .where(F.col("class_folder") != F.col("classname"))
        .agg(F.count(F.lit(1)).alias("class_mismatch"))
    )
    repeated = manifest.agg(
        (F.count(F.lit(1)) - F.count_distinct("img")).alias("repeated_manifest_rows")
    )
    checks = listed_missing.crossJoin(unlisted).crossJoin(mismatch).crossJoin(repeated)
    per_split = files.groupBy("split").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(~I.readable(files)).alias("unreadable")
    )
    is_train = F.col("split") == "train"
    out = per_split.crossJoin(F.broadcast(checks)).select(
        "split",
        F.col("files").cast("bigint"),
        F.col("unreadable").cast("bigint"),
        *[
            F.when(is_train, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c)
            for c in ("listed_missing", "unlisted", "class_mismatch", "repeated_manifest_rows")
        ],
    )
    files.where(~I.readable(files)).select("origin", "split", "img").write.mode(
        "overwrite"
    ).parquet(os.path.join(out_dir, "quarantine"))
    train.where(I.readable(files)).join(by_img, "img").write.mode("overwrite").parquet(
        os.path.join(out_dir, "train_images")
    )
    return out


# --- pixel chain -----------------------------------------------------------------------


def grayscale_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable image as one grey channel."""
    return I.grayscale(_files(spark, data_dir))


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable grey image resized to 64 x 64."""
    return I.resize(I.grayscale(_files(spark, data_dir)))


def rotate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable grey training image rotated by its repeatable small angle."""
    files = I.with_path_parts(_files(spark, data_dir)).where(F.col("split") == "train")
    gray = I.grayscale(files.drop("split", "class_folder", "img", "stem", "class_path"))
    rotated = I.rotate(gray.withColumn("angle", I.rotation_angle(F.col("origin"))))
    return rotated.select("origin", "angle", F.col("gray").alias("pixels"))


def scale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resized grey pixels scaled to floats in [0, 1]."""
    return I.scale_pixels(I.resize(I.grayscale(_files(spark, data_dir))))


def refuse_nan(df: DataFrame, col: str = "pixels") -> None:
    """Fail when any array in ``col`` holds a NaN."""
    bad = df.where(F.exists(F.col(col), lambda v: F.isnan(v))).limit(1).count()
    if bad:
        raise ValueError(f"refusing to write: NaN values in {col}")


def without_nan(pixels: Column) -> Column:
    """``pixels`` as they are; a row with a NaN fails the job that reads it."""
    has_nan = F.exists(pixels, lambda v: F.isnan(v))
    return F.when(has_nan, F.raise_error(F.lit("refusing to write: NaN values in pixels"))).otherwise(pixels)


def tensor_roundtrip(spark: SparkSession, data_dir: str, path: str = "image_tensors") -> DataFrame:
    """Store keyed (1, 64, 64) pixel arrays with their shape and read them back."""
    scaled = I.scale_pixels(I.resize(I.grayscale(_files(spark, data_dir))))
    table = scaled.select(
        "origin",
        F.lit(1).alias("channels"),
        F.lit(I.TARGET_SIZE).alias("height"),
        F.lit(I.TARGET_SIZE).alias("width"),
        "pixels",
    )
    refuse_nan(table)
    return overwrite_roundtrip(table, path)


def prepared_images(files: DataFrame, rotate_train: bool = True) -> DataFrame:
    """(img, split, i, pixels): readable images grey, train ones rotated, 64 x 64, in [0, 1].

    Only the finished pixels are shuffled, to meet their number ``i``.
    """
    gray = I.with_path_parts(I.grayscale(files))
    angle = F.when(F.col("split") == "train", I.rotation_angle(F.col("origin"))).otherwise(0.0)
    rotated = I.rotate(gray.withColumn("angle", angle if rotate_train else F.lit(0.0)))
    scaled = I.scale_pixels(I.resize(rotated))
    names = I.with_path_parts(files.where(I.readable(files)).select("origin")).select("origin", "img", "split").distinct()
    numbered = position_within(names, "split", ["origin"], "i")
    return scaled.join(numbered, "origin").select("img", "split", "i", "pixels")


def prepare_images(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numbered 64 x 64 grey pixel arrays for readable train and test images.

    Under ``out_dir``, by default a new folder of the run, it writes ``images`` (with
    their shape, 1 x 64 x 64) and ``quarantine``: the files that can't be read, with
    their origin.  A NaN among the pixels fails the write, which then leaves no table.
    """
    out_dir = out_dir or scratch_path(spark, "prepare_images")
    files = _files(spark, data_dir)
    unreadable = files.where(~F.coalesce(I.readable(files), F.lit(False)))
    I.with_path_parts(unreadable.select("origin", "height", "width")).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    shape = [F.lit(1).alias("channels"), F.lit(I.TARGET_SIZE).alias("height"), F.lit(I.TARGET_SIZE).alias("width")]
    table = prepared_images(files).select("img", "split", "i", *shape, without_nan(F.col("pixels")).alias("pixels"))
    path = os.path.join(out_dir, "images")
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path).select("img", "split", "i", "pixels")
