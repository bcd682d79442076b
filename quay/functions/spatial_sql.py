"""Planar spatial functions for SQL, over the geometry struct of ``quay.operators.spatial``.

Each has a body in SQL, so queries that call them stay on the JVM.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quay.operators.spatial import GEOMETRY_DDL
from quay.operators.udfs import register_sql_function

_LENGTH = """aggregate(transform(g.parts, p -> IF(size(p) < 2, 0D, aggregate(sequence(2, size(p)), 0D,
    (sum, i) -> sum + sqrt(power(element_at(p, i).x - element_at(p, i - 1).x, 2) + power(element_at(p, i).y - element_at(p, i - 1).y, 2))))),
    0D, (sum, part) -> sum + part)"""
# The outer ring less its holes; the edge from the last vertex to the first counts.
_AREA = """aggregate(transform(g.parts, (p, n) -> IF(n = 0, 1, -1) * abs(aggregate(sequence(1, size(p)), 0D,
    (sum, i) -> sum + element_at(p, i).x * element_at(p, i % size(p) + 1).y - element_at(p, i % size(p) + 1).x * element_at(p, i).y)) / 2),
    0D, (sum, part) -> sum + part)"""
_EDGES = "flatten(transform(g.parts, r -> transform(r, (a, i) -> named_struct('a', a, 'b', element_at(r, (i + 1) % size(r) + 1)))))"
_INSIDE = f"""exists({_EDGES}, e -> (e.b.x - e.a.x) * (p.parts[0][0].y - e.a.y) = (e.b.y - e.a.y) * (p.parts[0][0].x - e.a.x)
    AND p.parts[0][0].x BETWEEN least(e.a.x, e.b.x) AND greatest(e.a.x, e.b.x)
    AND p.parts[0][0].y BETWEEN least(e.a.y, e.b.y) AND greatest(e.a.y, e.b.y))
  OR size(filter({_EDGES}, e -> (e.a.y > p.parts[0][0].y) != (e.b.y > p.parts[0][0].y)
    AND p.parts[0][0].x < e.a.x + (p.parts[0][0].y - e.a.y) * try_divide(e.b.x - e.a.x, e.b.y - e.a.y))) % 2 = 1"""
_TEXT = """concat(upper(g.type), ' ', CASE
    WHEN g.type = 'Polygon' THEN concat('(', array_join(transform(g.parts, r -> concat('(', array_join(transform(r, v -> concat(v.x, ' ', v.y)), ', '), ')')), ', '), ')')
    ELSE concat('(', array_join(transform(flatten(g.parts), v -> concat(v.x, ' ', v.y)), ', '), ')') END)"""

#: Name, parameters, type and body.
FUNCTIONS = [
    ("st_point", "x DOUBLE, y DOUBLE", GEOMETRY_DDL, "named_struct('type', 'Point', 'parts', array(array(named_struct('x', x, 'y', y))))"),
    ("st_x", f"g {GEOMETRY_DDL}", "DOUBLE", "IF(g.type = 'Point', g.parts[0][0].x, NULL)"),
    ("st_y", f"g {GEOMETRY_DDL}", "DOUBLE", "IF(g.type = 'Point', g.parts[0][0].y, NULL)"),
    ("st_geometrytype", f"g {GEOMETRY_DDL}", "STRING", "g.type"),
    ("st_astext", f"g {GEOMETRY_DDL}", "STRING", _TEXT),
    (
        "st_envelope",
        f"g {GEOMETRY_DDL}",
        "STRUCT<xmin: DOUBLE, ymin: DOUBLE, xmax: DOUBLE, ymax: DOUBLE>",
        "named_struct('xmin', array_min(flatten(g.parts).x), 'ymin', array_min(flatten(g.parts).y), 'xmax', array_max(flatten(g.parts).x), 'ymax', array_max(flatten(g.parts).y))",
    ),
    ("st_length", f"g {GEOMETRY_DDL}", "DOUBLE", f"IF(g.type = 'LineString', {_LENGTH}, 0D)"),
    ("st_area", f"g {GEOMETRY_DDL}", "DOUBLE", f"IF(g.type = 'Polygon', {_AREA}, 0D)"),
    (
        "st_distance",
        f"a {GEOMETRY_DDL}, b {GEOMETRY_DDL}",
        "DOUBLE",
        "IF(a.type = 'Point' AND b.type = 'Point', sqrt(power(a.parts[0][0].x - b.parts[0][0].x, 2) + power(a.parts[0][0].y - b.parts[0][0].y, 2)), NULL)",
    ),
    ("st_contains", f"g {GEOMETRY_DDL}, p {GEOMETRY_DDL}", "BOOLEAN", f"IF(g.type = 'Polygon' AND p.type = 'Point', {_INSIDE}, NULL)"),
]


def register_spatial_functions(spark: SparkSession) -> None:
    """Offer the ``ST_`` functions to this session's SQL.

    Distances take two points and ``ST_Contains`` a polygon, its edge included, and a point;
    other types give NULL.  Lengths are those of lines, areas those of polygons, others are 0.
    """
    for function in FUNCTIONS:
        register_sql_function(spark, *function)
