import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators.images import SLICE_IMAGES, map_pixels
from foldwise.plans.images import prepare_images, without_nan

SCHEMA = "origin string, height int, width int, n_channels int, mode int, data binary"


def test_unreadable_files_are_set_apart(spark, tmp_path):
    flat = [(f"imgs/{part}/img_{i}.jpg", 80, 96, 1, 0, bytes([40 * i + 20]) * 80 * 96) for i in range(3) for part in ("train/c0", "test")]
    broken = [("imgs/test/img_8.jpg", 0, 0, 0, 0, None), ("imgs/train/c1/img_9.jpg", None, None, None, None, None)]
    spark.createDataFrame([*flat[::-1], *broken], SCHEMA).write.parquet(f"{tmp_path}/image_files.parquet")
    rows = prepare_images(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((r.split, r.i, r.img) for r in rows) == [(split, i, f"img_{i}.jpg") for split in ("test", "train") for i in range(3)]
    for row in rows:
        assert len(row.pixels) == 4096 and row.pixels[32 * 64 + 32] == pytest.approx((40 * row.i + 20) / 255, abs=1e-6)
        assert row.split == "train" or min(row.pixels) == max(row.pixels)
    assert {r.origin for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()} == {b[0] for b in broken}
    stored = spark.read.parquet(f"{tmp_path}/out/images")
    assert stored.select("channels", "height", "width").distinct().collect() == [(1, 64, 64)]


def test_every_readable_file_is_prepared(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/image_files.parquet").filter("height > 0")
    found = prepare_images(spark, small_dir)
    assert found.count() == files.count() == found.select("img").distinct().count()
    assert found.filter(F.exists("pixels", lambda v: (v < 0) | (v > 1))).count() == 0


def test_nan_fails_the_job(spark):
    rows = spark.createDataFrame([([0.5, float("nan")],)], "pixels array<float>")
    with pytest.raises(Exception, match="NaN values in pixels"):
        rows.select(without_nan(F.col("pixels"))).collect()


def test_few_results_are_held_at_a_time(spark):
    made = []

    def held(key):
        pixels = np.zeros(1, np.int32)
        made.append(weakref.ref(pixels))
        pixels[0] = sum(one() is not None for one in made)
        return pixels

    rows = map_pixels(spark.range(0, 500, 1, 1), held, ["id"], ["id"], "pixels").collect()
    assert [row.id for row in rows] == list(range(500))
    assert max(row.pixels[0] for row in rows) <= 2 * SLICE_IMAGES
