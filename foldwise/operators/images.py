"""Decoded-image tables and per-image pixel transforms.

An image table has one row per decoded file: ``origin`` path, ``height``,
``width``, ``n_channels``, ``mode`` and ``data``, the row-major
height x width x channels bytes in B, G, R(, A) order.  An unreadable file
has height -1.  Path parsing and reconciliation with the manifest are plain
DataFrame expressions and joins; the pixel kernels (grey, rotate, resize)
are numpy functions applied per image inside ``mapInArrow``, so Spark
partitions the images and each task holds the results of a few at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.random import uniform_hash

TARGET_SIZE = 64
MAX_ANGLE = 10.0
ROTATION_SEED = 2
N_CLASSES = 10
SLICE_IMAGES = 16


# --- paths and manifest ---------------------------------------------------------


def path_parts(origin: Column) -> dict[str, Column]:
    """split, class_folder, img, stem and class_path of an image origin."""
    pieces = F.split(origin, "/")
    split = F.get(pieces, 1)
    img = F.element_at(pieces, -1)
    is_train = split == "train"
    folder = F.when(is_train, F.get(pieces, 2))
    stem = F.when(F.instr(img, ".") > 0, F.regexp_extract(img, r"^(.*)\.[^.]*$", 1)).otherwise(img)
    return {
        "split": split,
        "class_folder": folder,
        "img": img,
        "stem": stem,
        "class_path": F.when(is_train, F.concat_ws("/", folder, img)),
    }


def with_path_parts(files: DataFrame) -> DataFrame:
    parts = path_parts(F.col("origin"))
    return files.select("*", *[v.alias(k) for k, v in parts.items()])


def readable(files: DataFrame) -> Column:
    return F.col("height") > 0


def normalized_manifest(manifest: DataFrame) -> DataFrame:
    """Manifest rows with classname trimmed and lower-cased, repeated rows once."""
    return manifest.select(
        "subject", F.lower(F.trim(F.col("classname"))).alias("classname"), "img"
    ).distinct()


def manifest_by_img(manifest: DataFrame) -> DataFrame:
    """One row per listed img: the smallest subject and classname among its rows."""
    return normalized_manifest(manifest).groupBy("img").agg(
        F.min("subject").alias("subject"), F.min("classname").alias("classname")
    )


def class_index(classname: Column) -> Column:
    """c0..c9 to 0..9; anything else NULL."""
    return F.when(classname.rlike("^c[0-9]$"), F.substring(classname, 2, 1).cast("int"))


def one_hot(index: Column, n: int = N_CLASSES) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: (k == index).cast("int"))


# --- pixel kernels (numpy, one image at a time) ------------------------------------


def gray_pixels(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """One grey channel: the byte itself, or round(0.299 R + 0.587 G + 0.114 B) from B, G, R(, A)."""
    arr = np.frombuffer(data, dtype=np.uint8)
    if channels == 1:
        return arr.reshape(height, width).astype(np.int32)
    px = arr.reshape(height, width, channels).astype(np.float64)
    g = 0.114 * px[..., 0] + 0.587 * px[..., 1] + 0.299 * px[..., 2]
    return np.floor(g + 0.5).astype(np.int32)


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres; sample points clamped to the source."""
    h, w = img.shape
    src = img.astype(np.float64)
    xs = np.clip((np.arange(out_w) + 0.5) * w / out_w - 0.5, 0, w - 1)
    ys = np.clip((np.arange(out_h) + 0.5) * h / out_h - 0.5, 0, h - 1)
    x0 = np.floor(xs).astype(int)
    y0 = np.floor(ys).astype(int)
    x1 = np.minimum(x0 + 1, w - 1)
    y1 = np.minimum(y0 + 1, h - 1)
    fx = (xs - x0)[None, :]
    fy = (ys - y0)[:, None]
    top = src[y0][:, x0] * (1 - fx) + src[y0][:, x1] * fx
    bottom = src[y1][:, x0] * (1 - fx) + src[y1][:, x1] * fx
    return top * (1 - fy) + bottom * fy


def rotate_bilinear(img: np.ndarray, angle_deg: float) -> np.ndarray:
    """Rotate about (w/2, h/2) keeping the size; bilinear, black outside the source."""
    h, w = img.shape
    src = img.astype(np.float64)
    t = np.deg2rad(angle_deg)
    c, s = np.cos(t), np.sin(t)
    cx, cy = w / 2.0, h / 2.0
    yy, xx = np.mgrid[0:h, 0:w].astype(np.float64)
    dx, dy = xx - cx, yy - cy
    sx = cx + c * dx + s * dy
    sy = cy - s * dx + c * dy
    x0 = np.floor(sx).astype(int)
    y0 = np.floor(sy).astype(int)
    fx = sx - x0
    fy = sy - y0

    def at(yi, xi):
        inside = (yi >= 0) & (yi < h) & (xi >= 0) & (xi < w)
        out = np.zeros_like(sx)
        out[inside] = src[yi[inside], xi[inside]]
        return out

    top = at(y0, x0) * (1 - fx) + at(y0, x0 + 1) * fx
    bottom = at(y0 + 1, x0) * (1 - fx) + at(y0 + 1, x0 + 1) * fx
    return top * (1 - fy) + bottom * fy


def round_pixels(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(x + 0.5), 0, 255).astype(np.int32)


# --- DataFrame wrappers ---------------------------------------------------------------


def map_pixels(images: DataFrame, kernel: Callable[..., np.ndarray], inputs: Sequence[str], keep: Sequence[str], out: str) -> DataFrame:
    """The columns ``keep`` and ``out``, the row-major ints that ``kernel`` makes of each row's ``inputs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_IMAGES):
                few = batch.slice(start, SLICE_IMAGES)
                rows = zip(*(few.column(name).to_pandas() for name in inputs))
                pixels = pa.array([kernel(*row).ravel() for row in rows], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*(few.column(name) for name in keep), pixels], [*keep, out])

    schema = T.StructType([images.schema[name] for name in keep]).add(out, T.ArrayType(T.IntegerType()))
    return images.select(*dict.fromkeys([*keep, *inputs])).mapInArrow(run, schema)


def grayscale(files: DataFrame) -> DataFrame:
    """Readable images as (origin, height, width, gray) with gray row-major ints 0..255."""
    return map_pixels(files.where(readable(files)), gray_pixels, ["data", "height", "width", "n_channels"], ["origin", "height", "width"], "gray")


def rotation_angle(key: Column, seed: int = ROTATION_SEED, max_angle: float = MAX_ANGLE) -> Column:
    """Repeatable angle in [-max_angle, max_angle] degrees per key."""
    return (uniform_hash(seed, key) * 2.0 - 1.0) * max_angle


def rotate(gray: DataFrame, angle_col: str = "angle") -> DataFrame:
    """Rotate each grey image by its ``angle_col`` degrees; size kept, values rounded."""

    def turned(pixels: np.ndarray, height: int, width: int, angle: float) -> np.ndarray:
        return round_pixels(rotate_bilinear(pixels.reshape(height, width), angle))

    return map_pixels(gray, turned, ["gray", "height", "width", angle_col], ["origin", "height", "width", angle_col], "gray")


def resize(gray: DataFrame, size: int = TARGET_SIZE) -> DataFrame:
    """Resize each grey image to size x size (bilinear, half-pixel centres), rounded ints."""

    def resized(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
        return round_pixels(resize_bilinear(pixels.reshape(height, width), size, size))

    return map_pixels(gray, resized, ["gray", "height", "width"], ["origin"], "pixels")


def scale_pixels(resized: DataFrame, col: str = "pixels") -> DataFrame:
    """0..255 ints to floats in [0, 1]; a value outside 0..255 fails the job."""
    bad = F.exists(F.col(col), lambda v: (v < 0) | (v > 255))
    checked = F.when(bad, F.raise_error(F.lit("pixel value outside 0..255"))).otherwise(
        F.transform(F.col(col), lambda v: (v / F.lit(255.0)).cast("float"))
    )
    return resized.withColumn(col, checked)
