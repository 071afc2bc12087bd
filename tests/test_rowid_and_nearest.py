"""Gap-free ids and exact nearest-site attribution."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from stormlake.operators.geo import nearest, nearest_brute_force
from stormlake.operators.rowid import sort_key, with_row_id
from stormlake.plans import marts
from stormlake.plans.layers import SilverLayer
from stormlake.session import pin

KEY = ["mcc", "net", "area", "cell", "unit"]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_row_ids_are_one_to_n_in_sort_order(spark, parts):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("k"), F.when(F.col("id") % 9 == 0, None).otherwise(F.col("id") % 5).alias("g"))
    out = with_row_id(df, sort_key("g", "k"), "rid", partitions=parts).orderBy("rid").collect()
    assert [r.rid for r in out] == list(range(1, 501))
    keys = [(r.g is None, r.g, r.k) for r in out]
    assert keys == sorted(keys)


def test_row_ids_of_an_empty_frame(spark):
    df = spark.range(0).select(F.col("id").alias("k"))
    assert with_row_id(df, sort_key("k"), "rid").count() == 0


def sites(spark, rows):
    return spark.createDataFrame(rows, "mcc int, net int, area int, cell int, unit bigint, lat double, lon double")


def test_ties_go_to_the_lowest_key_and_points_without_gps_do_not_match(spark):
    # made-up towers: two masts at one position and a farther one
    s = sites(spark, [(268, 1, 10, 7, 0, 39.70, -8.80), (268, 1, 10, 5, 0, 39.70, -8.80), (268, 1, 10, 1, 0, 39.80, -8.80)])
    p = spark.createDataFrame([(1, 39.71, -8.80), (2, None, -8.80)], "pid long, latitude double, longitude double")
    got = nearest(p, s, "pid", KEY).collect()
    assert [(r.pid, r.cell) for r in got] == [(1, 5)]
    assert abs(got[0].distance_m - 1111.95) < 0.01


def test_far_points_fall_back_to_the_exact_answer(spark):
    # made-up sites spread over the globe and points far from all of them
    rows = [(1, 1, 1, i, 0, lat, lon) for i, (lat, lon) in enumerate([(39.7, -8.8), (-33.9, 151.2), (64.1, -21.9), (0.0, 179.9), (89.5, 10.0)])]
    s = sites(spark, rows)
    pts = spark.createDataFrame(
        [(i, lat, lon) for i, (lat, lon) in enumerate([(39.71, -8.79), (10.0, 60.0), (0.0, -179.9), (-80.0, -100.0), (89.9, -170.0), (45.0, 5.0)])],
        "pid long, latitude double, longitude double",
    )
    grid = {r.pid: (r.cell, r.distance_m) for r in nearest(pts, s, "pid", KEY).collect()}
    brute = {r.pid: (r.cell, r.distance_m) for r in nearest_brute_force(pts, s, "pid", KEY).collect()}
    assert grid.keys() == brute.keys() == set(range(6))
    for k in grid:
        assert grid[k][0] == brute[k][0]
        assert math.isclose(grid[k][1], brute[k][1], rel_tol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_grid_attribution_equals_brute_force_on_landed_data(spark, data_dir, scale):
    layer = SilverLayer(spark, f"{data_dir}/{scale}")
    latest = marts.latest_tower_positions(layer.towers)
    grid = nearest(layer.logs, latest, "silver_row_id", KEY).select("silver_row_id", *KEY)
    brute = nearest_brute_force(layer.logs, latest, "silver_row_id", KEY).select("silver_row_id", *KEY)
    assert grid.count() == layer.logs.count()
    assert grid.exceptAll(brute).count() == 0 and brute.exceptAll(grid).count() == 0


def test_points_between_dense_groups_of_sites_find_the_closest_that_is_usable(spark):
    # made-up towns full of towers around empty land; towers work on even or on odd days
    rng = random.Random(3)
    towns = [(39.5, -9.0), (39.5, -8.6), (39.9, -9.0), (39.9, -8.6), (39.72, -8.6)]
    rows = [(i, lat + rng.gauss(0, 0.004), lon + rng.gauss(0, 0.004), i % 2) for i in range(200) for lat, lon in towns]
    s = spark.createDataFrame([(n, *r[1:]) for n, r in enumerate(rows)], "cell int, lat double, lon double, odd int")
    pts = spark.createDataFrame([(i, rng.uniform(39.4, 40.0), rng.uniform(-9.1, -8.5), i // 2 % 2) for i in range(400)], "pid long, latitude double, longitude double, day int")
    how = {"carry": ("day",), "usable": ("odd", lambda odd: odd == F.col("day"))}
    grid, brute = (sorted((r.pid, r.cell) for r in f(pts, s, "pid", ["cell"], **how).collect()) for f in (nearest, nearest_brute_force))
    assert grid == brute and len(grid) == 400


def test_a_single_site_is_nearest_to_all_points(spark):
    s = sites(spark, [(268, 1, 10, 7, None, 39.70, -8.80)])
    p = spark.createDataFrame([(1, 39.71, -8.80), (2, -39.71, 100.0)], "pid long, latitude double, longitude double")
    assert sorted((r.pid, r.cell) for r in nearest(p, s, "pid", KEY).collect()) == [(1, 7), (2, 7)]


def test_pinned_rows_are_stored_compactly(spark):
    wide = spark.range(200_000).select(*[(F.col("id") % 3).alias(f"c{i}") for i in range(10)])
    pinned = pin(wide)
    assert pinned.count() == 200_000
    assert sum(os.path.getsize(f.removeprefix("file:")) for f in pinned.inputFiles()) < 1_000_000 and pinned.inputFiles()
