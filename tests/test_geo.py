"""Point-in-polygon country assignment: edges, holes, overlaps, cell sizes."""

import math
import os
import random

from pyspark.sql import functions as F

from lodestar.operators.geo import assign_country, count_pieces, saved_cells, shape_cells
from lodestar.sources.schemas import SHAPE_SCHEMA


def _ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"lon": float(x), "lat": float(y)} for x, y in pts]


def _shapes(spark):
    rows = [
        # Two boxes sharing the edge x = 10; BBB has a square hole; CCC is an enclave filling it.
        (1, "AAA", [_ring((0, 0), (10, 0), (10, 10), (0, 10))]),
        (2, "BBB", [_ring((10, 0), (20, 0), (20, 10), (10, 10)), _ring((14, 4), (16, 4), (16, 6), (14, 6))]),
        (3, "CCC", [_ring((14, 4), (16, 4), (16, 6), (14, 6))]),
        # A triangle overlapping AAA (disputed area) and a concave L-shape.
        (4, "ABA", [_ring((2, 2), (6, 2), (2, 6))]),
        (5, "LLL", [_ring((30, 0), (40, 0), (40, 4), (34, 4), (34, 10), (30, 10))]),
    ]
    return spark.createDataFrame(rows, SHAPE_SCHEMA)


POINTS = [
    (1, 10.0, 5.0, "AAA"),   # shared edge -> smaller code
    (2, 15.0, 5.0, "CCC"),   # inside the hole: only the enclave
    (3, 14.0, 5.0, "BBB"),   # on the hole's edge: BBB still contains it (and CCC's border)
    (4, 3.0, 3.0, "AAA"),    # overlap of AAA and ABA -> smallest code
    (5, 25.0, 5.0, None),    # outside everything
    (6, 37.0, 7.0, None),    # in the notch of the concave shape
    (7, 37.0, 2.0, "LLL"),
    (8, 5.0, -1.0, None),    # latitude sentinel
    (9, None, 5.0, None),    # missing coordinate
    (10, 0.0, 0.0, "AAA"),   # corner vertex
    (11, 34.0, 7.0, "LLL"),  # on the inner concave edge
    (12, -1.0, 5.0, None),   # longitude -1 is a real position (outside here)
]


def test_assign_country_cases(spark):
    shapes = _shapes(spark)
    pts = spark.createDataFrame([p[:3] for p in POINTS], "photo_id BIGINT, longitude FLOAT, latitude FLOAT")
    want = {p[0]: p[3] for p in POINTS}
    want[3] = "BBB"
    for cell in (1.0, 3.7, 50.0):
        got = {r["photo_id"]: r["country"] for r in assign_country(pts, shapes, cell_degrees=cell).collect()}
        assert got == want, cell


def test_assign_country_keeps_every_row(spark):
    shapes = _shapes(spark)
    rows = [(i, 3.0, 3.0) for i in range(5)] * 3
    pts = spark.createDataFrame(rows, "photo_id BIGINT, longitude FLOAT, latitude FLOAT")
    assert assign_country(pts, shapes).count() == 15


def test_saved_cells_give_the_same_countries_and_are_reused(spark, scratch_dir):
    shapes = _shapes(spark)
    pts = spark.createDataFrame([p[:3] for p in POINTS], "photo_id BIGINT, longitude FLOAT, latitude FLOAT")
    folder = os.path.join(scratch_dir, "cells")
    first = saved_cells(shapes, folder)
    direct = {r["photo_id"]: r["country"] for r in assign_country(pts, shapes).collect()}
    stored = {r["photo_id"]: r["country"] for r in assign_country(pts, cells=first).collect()}
    assert stored == direct
    written = sorted(os.listdir(folder))
    # A second call reads the stored table and leaves the folder as it was.
    again = saved_cells(shapes.limit(0), folder)
    assert sorted(os.listdir(folder)) == written
    assert again.count() == first.count() > 0


def test_saved_cells_skip_a_folder_left_incomplete(spark, scratch_dir):
    shapes = _shapes(spark)
    pts = spark.createDataFrame([p[:3] for p in POINTS], "photo_id BIGINT, longitude FLOAT, latitude FLOAT")
    folder = os.path.join(scratch_dir, "cells")
    # An interrupted write: a folder with a data file but no commit marker.
    os.makedirs(folder)
    shapes.limit(1).select("shape_id").write.parquet(os.path.join(scratch_dir, "partial"))
    part = next(f for f in os.listdir(os.path.join(scratch_dir, "partial")) if f.endswith(".parquet"))
    os.link(os.path.join(scratch_dir, "partial", part), os.path.join(folder, part))
    cells = saved_cells(shapes, folder)
    got = {r["photo_id"]: r["country"] for r in assign_country(pts, cells=cells).collect()}
    assert got == {r["photo_id"]: r["country"] for r in assign_country(pts, shapes).collect()}
    assert sorted(os.listdir(folder)) == [part]


def _contains(ring, x, y):
    """Plain ray casting over the whole ring."""
    odd = False
    for a, b in zip(ring, ring[1:]):
        if (a["lat"] > y) != (b["lat"] > y) and x < a["lon"] + (b["lon"] - a["lon"]) * (y - a["lat"]) / (b["lat"] - a["lat"]):
            odd = not odd
    return odd


def test_jagged_borders_match_ray_casting_over_whole_rings(spark):
    rng = random.Random(3)

    def jagged(n, low, high):
        turns = [(2 * math.pi * i / n, rng.uniform(low, high)) for i in range(n)]
        return _ring(*[(round(r * math.cos(t), 1), round(r * math.sin(t), 1)) for t, r in turns])

    outer, hole = jagged(900, 6, 12), jagged(200, 1.2, 5)
    shapes = spark.createDataFrame([(1, "AAA", [outer, hole])], SHAPE_SCHEMA)
    points = [(i, rng.uniform(-13, 13), rng.uniform(-13, 13)) for i in range(3000)]
    points += [(3000 + i, float(rng.randrange(-12, 13)), rng.uniform(-12, 12)) for i in range(500)]
    want = {i: "AAA" if _contains(outer, x, y) and not _contains(hole, x, y) else None for i, x, y in points}
    table = spark.createDataFrame(points, "photo_id BIGINT, longitude DOUBLE, latitude DOUBLE")
    for cell in (0.5, 3.0):
        got = {r.photo_id: r.country for r in assign_country(table, shapes, cell_degrees=cell).collect()}
        assert got == want
    cells = shape_cells(shapes, 0.5)
    total, most = cells.agg(F.sum("pieces"), F.max("pieces")).first()
    assert most < 60 and 1100 < total <= count_pieces(shapes, 0.5)
