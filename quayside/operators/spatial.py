"""Point-in-polygon lookup as a single equi-join on a grid index.

Shapes are indexed by grid cell. A cell fully inside a polygon needs no further test. A boundary cell stores only the
edges that a ray cast eastward from within it can intersect. The index has one row per cell, so the join causes no
fan-out and needs no regrouping, and a small index avoids shuffling the points at all. Coordinates are planar.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline_outer,
    struct,
    when,
)

from quayside.functions.geometry import extract_polygons
from quayside.functions.names import column_named
from quayside.functions.numbers import is_finite
from quayside.operators.broadcasts import fits_broadcast
from quayside.operators.columns import with_computed_columns
from quayside.operators.joins import salted_join
from quayside.session import cached, checkpoint_rows, get_shuffle_partitions

CELLS_PER_SHAPE_SIDE = 6

_CELL_KEY = ["_column", "_row"]

# Extract the edges of every ring, closing open rings and orienting each edge upward (y1 <= y2).
_EDGES_SQL = """
filter(
    flatten(transform(rings, ring -> zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)), (a, b) ->
        if(get(a, 1) <= get(b, 1),
           named_struct('x1', get(a, 0), 'y1', get(a, 1), 'x2', get(b, 0), 'y2', get(b, 1)),
           named_struct('x1', get(b, 0), 'y1', get(b, 1), 'x2', get(a, 0), 'y2', get(a, 1)))))),
    edge -> abs(edge.x1 + edge.y1 + edge.x2 + edge.y2) < double('infinity'))
"""
_MIN_X_SQL = "array_min(concat(edges.x1, edges.x2))"
_MAX_X_SQL = "array_max(concat(edges.x1, edges.x2))"


def _point_in_polygon_sql(edges: str, x: str, y: str) -> str:
    """Build SQL for the even-odd rule. The state is 0 outside, 1 inside and 2 on an edge, which counts as inside."""
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    return f"""aggregate({edges}, 0, (so_far, e) -> CASE
        WHEN so_far = 2 OR {y} < e.y1 OR {y} > e.y2 THEN so_far
        WHEN {cross_product} = 0 AND {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2) THEN 2
        WHEN {cross_product} > 0 AND {y} < e.y2 THEN 1 - so_far
        ELSE so_far END) > 0"""


def _extract_polygon_edges(shapes_df: DataFrame) -> DataFrame:
    """Return one row per polygon with its ``edges`` and a ``shape`` struct of attributes, ``shape_id`` first."""
    attributes = [
        column_named(name)
        for name in shapes_df.columns
        if name not in ("shape_id", "geometry")
    ]
    rings = explode(extract_polygons(col("geometry"))).alias("rings")
    # Deduplicate geometries to keep each cell's candidate list small; only the lowest id can be returned anyway.
    deduplicated_df = shapes_df.groupBy("geometry").agg(
        F.min(struct("shape_id", *attributes)).alias("shape")
    )
    # Shapes are few but expensive to process, so repartition them evenly before parsing.
    polygons_df = deduplicated_df.repartition(
        get_shuffle_partitions(shapes_df.sparkSession)
    ).select("shape", rings)
    return with_computed_columns(polygons_df, edges=expr(_EDGES_SQL)).drop("rings")


def _cell_size(edges_df: DataFrame) -> float:
    """Derive a power-of-two cell size from the RMS extent, keeping the cell count proportional to the polygon count."""
    extent = f"greatest({_MAX_X_SQL} - {_MIN_X_SQL}, array_max(edges.y2) - array_min(edges.y1))"
    ((rms_extent,),) = edges_df.selectExpr(f"sqrt(avg(pow({extent}, 2)))").collect()
    return (
        2.0 ** math.floor(math.log2(rms_extent / CELLS_PER_SHAPE_SIDE))
        if rms_extent
        else 1.0
    )


def _build_grid_index(edges_df: DataFrame, cell_size: float) -> DataFrame:
    """Return one row per cell that overlaps a polygon, with its ``_candidates``. Edges are null for interior cells."""
    size_sql = f"double({cell_size!r})"

    def to_cell(ordinate: str) -> str:
        return f"floor({ordinate} / {size_sql})"

    grid_rows_df = edges_df.selectExpr(
        "shape",
        f"""inline(transform(sequence({to_cell("array_min(edges.y1)")}, {to_cell("array_max(edges.y2)")}), n ->
            named_struct('_row', n, 'edges', filter(edges, e -> {to_cell("e.y1")} <= n AND n <= {to_cell("e.y2")}))))""",
    )
    cells_df = grid_rows_df.selectExpr(
        "shape",
        "_row",
        f"""inline(transform(sequence({to_cell(_MIN_X_SQL)}, {to_cell(_MAX_X_SQL)}), n ->
            named_struct('_column', n, 'edges', filter(edges, e -> {to_cell("greatest(e.x1, e.x2)")} >= n))))""",
    )
    on_boundary = f"{to_cell(_MIN_X_SQL)} <= _column"
    centre_inside = _point_in_polygon_sql(
        "edges", f"(_column + 0.5d) * {size_sql}", f"(_row + 0.5d) * {size_sql}"
    )
    candidate = expr(
        f"named_struct('shape', shape, 'edges', if({on_boundary}, edges, NULL))"
    )
    overlapping_df = cells_df.where(f"{on_boundary} OR {centre_inside}")
    return overlapping_df.groupBy(*_CELL_KEY).agg(
        collect_list(candidate).alias("_candidates")
    )


class ShapeIndex:
    """A reusable spatial index over shapes, each with a ``shape_id`` and a ``geometry``.

    The index is broadcast if its measured size allows. Otherwise lookups use a shuffle join that salts skewed cells.
    """

    def __init__(self, shapes_df: DataFrame, cell_size: float | None = None):
        with cached(_extract_polygon_edges(shapes_df)) as edges_df:
            self._cell_size = cell_size or _cell_size(edges_df)
            self._cells = checkpoint_rows(_build_grid_index(edges_df, self._cell_size))
        self._is_small = fits_broadcast(self._cells)

    def locate(
        self, points_df: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        """Enrich each point with the columns of the shape that contains it, choosing the lowest id if several do.

        Points on edges and vertices, including those of holes, count as inside. The added columns are null if no shape
        contains the point, or if a coordinate is null or not finite.
        """
        ordinates = {
            alias: column_named(name).try_cast("double")
            for alias, name in (("_x", x), ("_y", y))
        }
        keyed_df = points_df.withColumns(
            {alias: when(is_finite(value), value) for alias, value in ordinates.items()}
        )
        cell_key = {
            name: floor(col(axis) / self._cell_size)
            for name, axis in zip(_CELL_KEY, ordinates)
        }
        keyed_df = keyed_df.withColumns(cell_key)
        if self._is_small:
            joined_df = keyed_df.join(broadcast(self._cells), _CELL_KEY, "left")
        else:
            joined_df = salted_join(keyed_df, self._cells, _CELL_KEY)
        matches_sql = f"filter(_candidates, c -> c.edges IS NULL OR {_point_in_polygon_sql('c.edges', '_x', '_y')})"
        lowest_id_shape = inline_outer(expr(f"array(array_min({matches_sql}.shape))"))
        return joined_df.select(*map(column_named, points_df.columns), lowest_id_shape)


def locate_points(
    points_df: DataFrame,
    shapes_df: DataFrame,
    x: str = "longitude",
    y: str = "latitude",
) -> DataFrame:
    """Build an index and run a single ``ShapeIndex.locate`` lookup."""
    return ShapeIndex(shapes_df).locate(points_df, x, y)
