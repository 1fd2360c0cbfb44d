"""Point-in-polygon country assignment as a grid-indexed join.

Country borders are a small dimension table of polygons (outer ring plus holes), which
is cut into grid cells. A point looks up its one cell with an equi-join (broadcast when
the cell table is small), so points aren't shuffled. A cell holds only the border pieces
that touch it, so the cost of a point doesn't depend on the size of the polygons around
it; cells without a piece lie wholly inside or outside and need no geometry at all. The
test runs inside the JVM with higher-order functions:

* a point on any edge of the outer ring is inside;
* otherwise it is inside when a ray to +x crosses the outer ring an odd number of times;
* a point strictly inside a hole ring (odd crossings, not on the hole's edge) is outside;
* when several countries contain the point, the smallest code (code-point order) wins.

The ray leaves the cell, but the ring beyond needn't be stored. It consists of chains that
start and end at a vertex to the right of the cell, and a chain crosses the ray an odd number
of times exactly when one of those two vertices lies above the ray and the other doesn't. The edge that
leads to such a vertex passes the cell's column: as a piece of this cell, which keeps the
vertex's latitude; or further up, which counts for every point of the cell and is summed
once; or further down, which never counts.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.photos import LATITUDE_SENTINEL
from lodestar.session import is_committed, path_exists

DEFAULT_CELL_DEGREES = 1.0
# The cell table is broadcast only while it holds at most this many border pieces.
MAX_BROADCAST_PIECES = 4_000_000


def _crossings(ring: str, x: str, y: str) -> str:
    """How often a ray from (x, y) to +x crosses a ring, up to an even number."""
    return (
        f"({ring}.above + size(filter({ring}.pieces, e -> ((e.y1 > {y}) <> (e.y2 > {y})) AND "
        f"({x} < e.x1 + try_divide((e.x2 - e.x1) * ({y} - e.y1), (e.y2 - e.y1))))) + "
        f"size(filter({ring}.pieces, e -> e.right_y > {y})))"
    )


def _on_edge(ring: str, x: str, y: str) -> str:
    return (
        f"exists({ring}.pieces, e -> "
        f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)) = 0 AND "
        f"{x} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) AND "
        f"{y} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))"
    )


def contains_expr(candidate: str, x: str, y: str) -> str:
    """SQL predicate: the polygon of a cell's ``candidate`` contains point (x, y) of that cell."""
    outer = f"{candidate}.border"
    return (
        f"(({_on_edge(outer, x, y)} OR {_crossings(outer, x, y)} % 2 = 1) AND "
        f"NOT exists({candidate}.holes, h -> {_crossings('h', x, y)} % 2 = 1 AND NOT {_on_edge('h', x, y)}))"
    )


def border_edges(shapes: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """One row per edge of every ring, with the grid columns and rows of its ends."""
    c = F.lit(float(cell_degrees))
    rings = shapes.where(F.col("country").isNotNull() & (F.size("rings") > 0)).select(
        "country",
        # A content id (not a row counter) so the table also joins inside streaming
        # plans; identical polygons of a country count once.
        F.xxhash64("country", "rings").alias("shape"),
        "rings",
    )
    ring = rings.dropDuplicates(["shape"]).select("country", "shape", F.posexplode("rings").alias("ring", "r"))
    ends = F.zip_with(
        F.slice("r", 1, F.greatest(F.size("r") - 1, F.lit(0))),
        F.slice("r", 2, F.greatest(F.size("r") - 1, F.lit(0))),
        lambda a, b: F.struct(a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"), b["lat"].alias("y2")),
    )
    return ring.select("country", "shape", "ring", F.inline(ends)).select(
        "*", *[F.floor(F.col(v) / c).alias(f"c{v}") for v in ("x1", "x2", "y1", "y2")]
    )


def shape_cells(shapes: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Grid cells that polygons reach into, one row ``(cx, cy, pieces, candidates)`` per cell.

    Every candidate polygon has its ``border`` and ``holes`` as far as they touch the cell.
    Candidates that cover the whole cell are marked ``full`` and hold no pieces; those that
    leave it out are dropped. ``pieces`` counts the border pieces of the row. Rings must be closed.
    """
    edges = border_edges(shapes, cell_degrees)
    key = ["country", "shape", "ring", "cx", "cy"]
    low, high = F.least("cy1", "cy2"), F.greatest("cy1", "cy2")
    right_y = F.when((F.col("cx1") > F.col("cx")) & (F.col("cx2") <= F.col("cx")), F.col("y1")).when(
        (F.col("cx2") > F.col("cx")) & (F.col("cx1") <= F.col("cx")), F.col("y2")
    )
    touched = (
        edges.select("*", F.explode(F.sequence(F.least("cx1", "cx2"), F.greatest("cx1", "cx2"))).alias("cx"))
        .select("*", right_y.alias("right_y"), low.alias("low"), F.explode(F.sequence(low, high)).alias("cy"))
        .groupBy(key)
        .agg(
            F.collect_list(F.struct("x1", "y1", "x2", "y2", "right_y")).alias("pieces"),
            F.count(F.when(F.col("right_y").isNotNull() & (F.col("low") == F.col("cy")), 1)).alias("starts"),
        )
    )
    boxes = edges.groupBy("country", "shape", "ring").agg(
        F.min(F.least("cx1", "cx2")).alias("x_low"), F.max(F.greatest("cx1", "cx2")).alias("x_high"),
        F.min(low).alias("y_low"), F.max(high).alias("y_high"),
    )
    cells = boxes.select("country", "shape", "ring", F.explode(F.sequence("x_low", "x_high")).alias("cx"), "y_low", "y_high").select(
        "country", "shape", "ring", "cx", F.explode(F.sequence("y_low", "y_high")).alias("cy")
    )
    # Pieces that start in a higher row of the same column lie above every point of the cell.
    higher = Window.partitionBy(key[:-1]).orderBy(F.desc("cy")).rowsBetween(Window.unboundedPreceding, -1)
    rings = (
        cells.join(touched, key, "left")
        .withColumn("above", F.coalesce(F.sum("starts").over(higher), F.lit(0)) % 2)
        .withColumn("pieces", F.coalesce("pieces", F.array()))
        .where((F.col("above") == 1) | (F.size("pieces") > 0))
    )
    part = F.struct("above", "pieces")
    polygons = rings.groupBy("country", "shape", "cx", "cy").agg(
        F.first(F.when(F.col("ring") == 0, part), ignorenulls=True).alias("border"),
        F.collect_list(F.when(F.col("ring") > 0, part)).alias("holes"),
        F.sum(F.size("pieces")).alias("pieces"),
    )
    within_hole = F.exists("holes", lambda h: F.size(h["pieces"]) == 0)
    full = (F.col("pieces") == 0).alias("full")
    return (
        polygons.where(F.col("border").isNotNull() & ~within_hole)
        .groupBy("cx", "cy")
        .agg(F.sum("pieces").alias("pieces"), F.collect_list(F.struct("country", full, "border", "holes")).alias("candidates"))
    )


def saved_cells(shapes: DataFrame, folder: str, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """The cell table of ``shapes``, built once and kept as Parquet in ``folder``.

    ``folder`` should name the shapes' content (see ``lodestar.session.fingerprint``)
    and the cell size, so a changed border table gets a new table. Later calls read
    the saved table, a plain scan whose size is known; streaming jobs join each
    micro-batch with it instead of rebuilding the cells every batch. Only a folder
    whose write committed (it holds Spark's ``_SUCCESS`` marker) is reused. An
    existing folder is never replaced: when another job writes it first, its table
    is used, and next to a folder left incomplete the table is built under a new name.
    """
    spark = shapes.sparkSession
    if is_committed(spark, folder):
        return spark.read.parquet(folder)
    target = f"{folder}-{uuid.uuid4().hex[:12]}" if path_exists(spark, folder) else folder
    try:
        shape_cells(shapes, cell_degrees).write.mode("errorifexists").parquet(target)
    except AnalysisException:
        pass
    return spark.read.parquet(target)


def count_pieces(shapes: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> int:
    """At most how many border pieces the cell table holds, from one pass over the edges."""
    columns, rows = (F.abs(F.col(f"c{v}1") - F.col(f"c{v}2")) + 1 for v in "xy")
    return int(border_edges(shapes, cell_degrees).agg(F.coalesce(F.sum(columns * rows), F.lit(0))).first()[0])


def assign_country(
    points: DataFrame,
    shapes: DataFrame | None = None,
    lon: str = "longitude",
    lat: str = "latitude",
    out: str = "country",
    cell_degrees: float = DEFAULT_CELL_DEGREES,
    cells: DataFrame | None = None,
    inside_only: bool = False,
) -> DataFrame:
    """Add column ``out``: the country whose polygon contains (lon, lat), or NULL.

    Coordinates are read as doubles. Rows with latitude -1 or a NULL or NaN coordinate
    get NULL. Every input row yields exactly one output row: the cell table has one row
    per cell, so the left join never multiplies points. Pass either the border
    ``shapes`` or their prepared ``cells`` (from :func:`saved_cells`, built with the
    same ``cell_degrees``). ``inside_only`` leaves out rows without a country; unlike a
    filter on the result, it tests each point once.
    """
    c = float(cell_degrees)
    if cells is None:
        cells = shape_cells(shapes, c)
        pieces = count_pieces(shapes, c)
    else:
        pieces = cells.agg(F.coalesce(F.sum("pieces"), F.lit(0))).first()[0]
    cells = cells.select(F.col("cx").alias("__gx"), F.col("cy").alias("__gy"), F.col("candidates").alias("__cand"))
    if pieces <= MAX_BROADCAST_PIECES:
        cells = F.broadcast(cells)
    x = F.col(lon).cast("double")
    y = F.col(lat).cast("double")
    valid = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & (y != F.lit(LATITUDE_SENTINEL))
    pts = points.withColumn("__px", F.when(valid, x)).withColumn("__py", F.when(valid, y))
    pts = pts.withColumn("__cx", F.floor(F.col("__px") / F.lit(c))).withColumn(
        "__cy", F.floor(F.col("__py") / F.lit(c))
    )
    joined = pts.join(
        cells,
        (F.col("__cx") == F.col("__gx")) & (F.col("__cy") == F.col("__gy")),
        "left",
    )
    countries = "transform(filter(__cand, s -> s.full OR " + contains_expr("s", "__px", "__py") + "), s -> s.country)"
    country = F.expr(f"explode(slice(array_sort({countries}), 1, 1))" if inside_only else f"array_min({countries})")
    return joined.withColumn(out, country).drop("__px", "__py", "__cx", "__cy", "__gx", "__gy", "__cand")
