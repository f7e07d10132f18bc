"""Single-linkage clustering of geographic points with a distance threshold.

Points are converted to 3D Cartesian coordinates, which avoids special cases at the poles and the antimeridian,
and bucketed into grid cells small enough that all points in a cell are within the threshold. Cells are then
compared by their bounding boxes. Inconclusive box pairs are subdivided and compared again, so the result is
exact without generating all pairs of points in dense areas.
"""

from functools import reduce
from itertools import count
from math import pi, sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.operators.components import connected_components
from gridgap.operators.joins import lookup_join
from gridgap.scratch import scratch_table

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# Coordinates are measured in cell widths, and the distance threshold equals the cell diagonal.
_SQUARED_STEP = 3
# Number of subdivisions per axis for unresolved boxes.
_SPLIT = 4


def assign_proximity_groups(locations: DataFrame, step_km: float) -> DataFrame:
    """Add a ``group`` label shared by ``lat``/``lon`` points connected through hops of at most ``step_km``."""
    if step_km <= 0:
        raise ValueError("step_km must be positive")
    radius = sqrt(_SQUARED_STEP) / (2 * sin(min(step_km / EARTH_RADIUS_KM, pi) / 2))
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    points = locations.withColumns(
        {axis: radius * coordinate for axis, coordinate in zip(_AXES, unit_vector)}
    )
    components = connected_components(scratch_table(_get_connected_cell_pairs(points)))
    labelled_points = lookup_join(
        points.withColumn("node", _box_id(0)), components, ["node"]
    )
    return labelled_points.select(
        *locations.columns, F.coalesce("component", "node").alias("group")
    )


def _get_connected_cell_pairs(points: DataFrame) -> DataFrame:
    edges_by_level = []
    candidates = _find_neighbour_cell_pairs(_compute_bounding_boxes(points, 0))
    for level in count(1):
        pairs = scratch_table(_filter_pairs_within_distance(candidates))
        edges_by_level.append(pairs.where("is_certain").select("left", "right"))
        unresolved_pairs = pairs.where("NOT is_certain").join(
            edges_by_level[-1], ["left", "right"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            break
        child_boxes = _compute_bounding_boxes(points, level)
        candidates = unresolved_pairs.join(
            child_boxes.toDF("a"), F.col("a.parent") == F.col("left_box")
        ).join(child_boxes.toDF("b"), F.col("b.parent") == F.col("right_box"))
    return reduce(DataFrame.union, edges_by_level).distinct()


def _box_id(level: int) -> Column:
    return F.concat_ws(
        " ", *(F.floor(F.col(axis) * float(_SPLIT**level)) for axis in _AXES)
    )


def _compute_bounding_boxes(points: DataFrame, level: int) -> DataFrame:
    """Compute the bounding box of the points in each cell after ``level`` rounds of subdivision."""
    ids = (
        _box_id(0).alias("cell"),
        _box_id(max(level - 1, 0)).alias("parent"),
        _box_id(level).alias("id"),
    )
    bounds = [
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in _AXES
        for bound in ("min", "max")
    ]
    return points.groupBy(*ids).agg(*bounds).select(F.struct("*"))


def _find_neighbour_cell_pairs(cells: DataFrame) -> DataFrame:
    """Find nearby cell pairs by self-joining on 4 x 4 x 4 blocks. The distance threshold is under 2 cell widths."""
    left_cells = cells.toDF("a")
    right_cells = cells.toDF("b")
    for axis in _AXES:
        block_range = (
            f"sequence(floor((a.min_{axis} - 2) / 4), floor((a.max_{axis} + 2) / 4))"
        )
        left_cells = left_cells.withColumn(axis, F.explode(F.expr(block_range)))
        right_cells = right_cells.withColumn(axis, F.floor(F.col(f"b.min_{axis}") / 4))
    return left_cells.join(right_cells, list(_AXES)).where("a.cell < b.cell")


def _filter_pairs_within_distance(pairs: DataFrame) -> DataFrame:
    """Keep box pairs whose minimum distance is within the threshold. Set ``is_certain`` if the maximum is too."""
    min_dist_sq = " + ".join(
        f"pow(greatest(a.min_{k} - b.max_{k}, b.min_{k} - a.max_{k}, 0), 2)"
        for k in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest(a.max_{k} - b.min_{k}, b.max_{k} - a.min_{k}), 2)" for k in _AXES
    )
    return pairs.where(f"{min_dist_sq} <= {_SQUARED_STEP}").selectExpr(
        "a.cell AS left",
        "b.cell AS right",
        "a.id AS left_box",
        "b.id AS right_box",
        f"{max_dist_sq} <= {_SQUARED_STEP} AS is_certain",
    )
