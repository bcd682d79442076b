import math
import random

import pytest

from quay.functions.spatial_sql import register_spatial_functions


def test_spatial_functions_in_sql(spark):
    register_spatial_functions(spark)
    ring = "array({})".format(", ".join(f"named_struct('x', {x}D, 'y', {y}D)" for x, y in ((0, 0), (4, 0), (4, 3), (0, 3), (0, 0))))
    hole = "array({})".format(", ".join(f"named_struct('x', {x}D, 'y', {y}D)" for x, y in ((1, 1), (2, 1), (2, 2), (1, 2), (1, 1))))
    shape = lambda kind, *parts: f"named_struct('type', '{kind}', 'parts', array({', '.join(parts)}))"
    polygon, line = shape("Polygon", ring, hole), shape("LineString", ring)
    cases = {
        "st_x(st_point(1D, 2D))": 1.0,
        "st_y(st_point(1D, 2D))": 2.0,
        "st_distance(st_point(0D, 0D), st_point(3D, 4D))": 5.0,
        f"st_area({polygon})": 11.0,
        f"st_length({line})": 14.0,
        f"st_geometrytype({line})": "LineString",
        f"st_contains({polygon}, st_point(3D, 1D))": True,
        f"st_contains({polygon}, st_point(1.5D, 1.5D))": False,
        f"st_contains({polygon}, st_point(4D, 1D))": True,
        f"st_contains({polygon}, st_point(5D, 1D))": False,
        f"st_envelope({line}).xmax": 4.0,
        "st_astext(st_point(1D, 2D))": "POINT (1.0 2.0)",
        f"st_x({line})": None,
    }
    got = spark.sql("SELECT " + ", ".join(f"{c} AS c{i}" for i, c in enumerate(cases))).first()
    assert list(got) == list(cases.values())
