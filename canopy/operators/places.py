"""Nearest points and dense clusters on a plane, exact to the digit.

Coordinates count as written: they are compared as decimals, to a millionth of a unit, so equal
distances tie and a distance at the limit is within it. Points are looked up by square cells and
their neighbours. Points at one place are one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.components import connected_components


_TILE = 64  # cells along the side of a tile, whose links are followed in one go


def as_written(col: str) -> Column:
    """A coordinate as a decimal; null if it is missing, infinite or not a number."""
    finite = F.abs(F.col(col)) < 1e10
    return F.when(finite & ~F.isnan(col), F.col(col).cast("decimal(16,6)"))


def squared(x: str, y: str, u: str, v: str) -> Column:
    """Exact squared distance of ``(x, y)`` and ``(u, v)``."""
    return (F.col(x) - F.col(u)) * (F.col(x) - F.col(u)) + (F.col(y) - F.col(v)) * (F.col(y) - F.col(v))


def _in_reach(within: float) -> Column:
    """Whether ``(x, y)`` and ``(u, v)`` are at most ``within`` apart: exact, but decimals are only
    multiplied where doubles leave a doubt."""
    across, up = (F.col("x") - F.col("u")).cast("double"), (F.col("y") - F.col("v")).cast("double")
    about, limit = across * across + up * up, F.lit(within).cast("decimal(16,6)")
    return (
        F.when(about < within * within * (1 - 1e-6) - 1e-3, True).when(about > within * within * (1 + 1e-6) + 1e-3, False)
        .otherwise(squared("x", "y", "u", "v") <= limit * limit)
    )


def _cell(col: str, side: float) -> Column:
    return F.floor(F.col(col).cast("double") / side)


def _around(df: DataFrame, reach: int) -> DataFrame:
    """Each row once for its own cell ``(cx, cy)`` and every cell up to ``reach`` away."""
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(-reach, reach + 1) for j in range(-reach, reach + 1)])
    return df.withColumn("_step", F.explode(steps)).withColumns(
        {"cx": F.col("cx") + F.col("_step.i"), "cy": F.col("cy") + F.col("_step.j")}
    ).drop("_step")


def _fitting_side(points: DataFrame, side: float, most: int) -> float:
    """``side``, or less where points are dense: a point then shares its cell with ``most`` on average."""
    while side > 1:
        cells = points.groupBy(_cell("x", side), _cell("y", side)).agg(F.count("*").cast("double").alias("n"))
        inside = cells.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0]
        if not inside or inside <= 2 * most:
            break
        side = max(1.0, side * (most / inside) ** 0.5)
    return side


def nearest_points(queries: DataFrame, points: DataFrame, k: int = 5, side: float = 50.0) -> DataFrame:
    """``(x, y, rank, id, distance)``: the ``k`` nearest of ``points (id, x, y)`` to each distinct place
    of ``queries (x, y)``; equal distances go to the least id. Coordinates are decimals.

    Cells of ``side``, or narrower ones if those would hold many points, are searched with their neighbours first. A place is done when its ``k``-th
    point is no further than a cell is wide, as nothing nearer can lie outside; the others try cells
    four times as wide, until one cell and its neighbours hold all points. Few points are near in dense areas,
    and few places are left for wide cells.
    """
    at_place = Window.partitionBy("x", "y").orderBy("id")  # more than k points of one place never count
    points = points.withColumn("_n", F.row_number().over(at_place)).where(F.col("_n") <= k).drop("_n").checkpoint()
    left = queries.select("x", "y").distinct().checkpoint()
    both = points.select("x", "y").unionByName(left)
    edges = both.agg(*[f(c).cast("double").alias(f"{f.__name__}_{c}") for c in "xy" for f in (F.min, F.max)]).first()
    side = _fitting_side(points, side, k)
    extent = max((edges[f"max_{c}"] or 0) - (edges[f"min_{c}"] or 0) for c in "xy")
    order = Window.partitionBy("x", "y").orderBy("squared", "id")
    done = []
    while True:
        last = side > extent
        cells = {"cx": _cell("x", side), "cy": _cell("y", side)}
        near = points.select("id", F.col("x").alias("u"), F.col("y").alias("v")).withColumns({"cx": _cell("u", side), "cy": _cell("v", side)})
        found = (
            _around(left.withColumns(cells), 1).join(near, ["cx", "cy"])
            .select("x", "y", "id", squared("x", "y", "u", "v").alias("squared"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .checkpoint()
        )
        if last:
            done.append(found)
            break
        full = found.where((F.col("rank") == k) & (F.col("squared") <= F.lit(side * side))).select("x", "y")
        done.append(found.join(full, ["x", "y"], "left_semi"))
        left = left.join(full, ["x", "y"], "left_anti").checkpoint()
        if left.isEmpty():
            break
        side *= 4
    every = done[0]
    for some in done[1:]:
        every = every.unionByName(some)
    return every.select("x", "y", "rank", "id", F.sqrt(F.col("squared").cast("double")).alias("distance"))


def _joined(links: pa.Table) -> pa.Table:
    """``(g, tx, ty, at, label)``: for each linked cell of a tile, the first cell connected with it."""
    a, b = (links.column(c).to_numpy() for c in "ab")
    label = np.arange(_TILE * _TILE)
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        for ends in (label[a], label[b]):
            np.minimum.at(label, ends, least)
        label = label[label]
    at = np.unique(np.concatenate([a, b]))
    while (label != label[label]).any():
        label = label[label]
    tile = links.select(["g", "tx", "ty"]).slice(0, 1).take(np.zeros(len(at), np.int64))
    return tile.append_column("at", pa.array(at)).append_column("label", pa.array(label[at]))


def _connected_cells(cells: DataFrame, links: DataFrame) -> DataFrame:
    """``(g, cx, cy, spot)``: ``cells (g, cx, cy)`` with a name that all connected ones share.

    ``links`` has the structs ``src`` and ``dst``. The cells of a tile are connected first, so only
    the parts of clusters that cross tiles are left to follow.
    """

    def tile(cell: str) -> list[Column]:
        return [F.col(f"{cell}g").alias("g"), *[F.floor(F.col(f"{cell}c{c}") / _TILE).alias(f"t{c}") for c in "xy"]]

    def place(cell: str) -> Column:
        return F.pmod(F.col(f"{cell}cx"), F.lit(_TILE)) * _TILE + F.pmod(F.col(f"{cell}cy"), F.lit(_TILE))

    within = F.struct(*tile("src.")) == F.struct(*tile("dst."))
    kind = cells.schema["g"].dataType.simpleString()
    local = (
        links.where(within).select(*tile("src."), place("src.").alias("a"), place("dst.").alias("b"))
        .groupBy("g", "tx", "ty").applyInArrow(_joined, f"g {kind}, tx long, ty long, at long, label long")
    )
    parts = (
        cells.select("g", "cx", "cy", *tile("")[1:], place("").alias("at")).join(local, ["g", "tx", "ty", "at"], "left")
        .select(F.struct("g", "cx", "cy").alias("cell"), F.struct("g", "tx", "ty", F.coalesce("label", "at").alias("at")).alias("part"))
        .checkpoint()
    )
    across = (
        links.where(~within)
        .join(parts.select(F.col("cell").alias("src"), F.col("part").alias("a")), "src")
        .join(parts.select(F.col("cell").alias("dst"), F.col("part").alias("b")), "dst")
        .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct().checkpoint()
    )
    ends = across.select(F.col("src").alias("part")).unionByName(across.select(F.col("dst").alias("part")))
    spots = connected_components(ends.withColumnRenamed("part", "node"), across).withColumnRenamed("node", "part")
    return parts.join(spots, "part", "left").select("cell.*", F.coalesce("component", "part").alias("spot"))


def _linked_cells(dense: DataFrame, within: float, side: float) -> DataFrame:
    """``(g, cx, cy, spot)``: cells of the points ``dense (g, cx, cy, x, y)`` with a name shared by all
    cells that are connected by points in reach of each other.

    The outermost points of neighbouring cells are compared first, four a cell, which connects nearly
    all there is to connect where points are many. All points are compared only for neighbours that
    are still apart, and of those only points in reach of the other cell.
    """
    key, node, near = ["g", "cx", "cy"], F.struct("g", "cx", "cy"), _in_reach(within)
    by_x, by_y = F.struct("x", "y"), F.struct("y", "x")
    ends = dense.groupBy(*key).agg(F.min(by_x).alias("a"), F.max(by_x).alias("b"), F.min(by_y).alias("c"), F.max(by_y).alias("d"))
    outer = ends.select(
        *key, F.explode(F.array_distinct(F.array(*[F.struct(f"{c}.x", f"{c}.y") for c in "abcd"]))).alias("p")
    ).select(*key, "p.x", "p.y").checkpoint()
    other = outer.select(*key, F.col("x").alias("u"), F.col("y").alias("v"), node.alias("dst"))
    links = (
        _around(outer.withColumn("src", node), 2).join(other, key).where(F.col("src") < F.col("dst")).where(near)
        .select("src", "dst").distinct().checkpoint()
    )
    spots = _connected_cells(outer.select(*key).distinct(), links).checkpoint()

    def reaches(cell: str) -> Column:
        """Whether a point is near enough to the square of ``cell`` to reach a point in it."""
        gaps = [
            F.greatest(F.col(f"{cell}.c{c}") * side - F.col(c).cast("double"), F.col(c).cast("double") - (F.col(f"{cell}.c{c}") + 1) * side, F.lit(0.0))
            for c in "xy"
        ]
        return gaps[0] * gaps[0] + gaps[1] * gaps[1] <= (within + 0.01) ** 2

    apart = (
        _around(spots.withColumns({"src": node, "a": F.col("spot")}).drop("spot"), 2)
        .join(spots.withColumns({"dst": node, "b": F.col("spot")}).drop("spot"), key)
        .where((F.col("src") < F.col("dst")) & (F.col("a") != F.col("b"))).select("src", "dst", "a", "b").checkpoint()
    )
    points = dense.select(node.alias("cell"), "x", "y")
    first = apart.join(points.withColumnRenamed("cell", "src"), "src").where(reaches("dst"))
    second = apart.join(points.withColumnRenamed("cell", "dst"), "dst").where(reaches("src"))
    joined = (
        first.join(second.select("src", "dst", F.col("x").alias("u"), F.col("y").alias("v")), ["src", "dst"]).where(near)
        .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct().checkpoint()
    )
    if joined.isEmpty():
        return spots
    named = connected_components(joined.select(F.col("src").alias("node")).unionByName(joined.select(F.col("dst").alias("node"))), joined)
    return spots.join(named.withColumnRenamed("node", "spot"), "spot", "left").select(*key, F.coalesce("component", "spot").alias("spot"))


def dense_clusters(points: DataFrame, within: float, least: int, group: str = "group") -> DataFrame:
    """``(group, cluster, dense, points, x, y)``: clusters of ``points (group, id, x, y)``.

    A point is dense if ``least`` points of its group, itself included, lie ``within`` reach. Dense
    points in reach of each other share a cluster, transitively. ``cluster`` is the least id of its
    dense points, ``dense`` their number, ``points`` that of all points in reach of one of them, and
    ``x, y`` the dense points' mean.

    All points of a cell are in reach of each other. So a cell with ``least`` points is dense without
    a look at its neighbours, and dense points of a cell are linked from the start.
    """
    side = within * 0.7
    places = (
        points.groupBy(F.col(group).alias("g"), "x", "y").agg(F.count("*").alias("n"), F.min("id").alias("id"))
        .withColumns({"cx": _cell("x", side), "cy": _cell("y", side)})
    )
    cells = places.groupBy("g", "cx", "cy").agg(F.sum("n").alias("inside"))
    places = places.join(cells, ["g", "cx", "cy"]).checkpoint()
    key = ["g", "cx", "cy"]

    few = places.where(F.col("inside") < least).withColumns({"hx": F.col("cx"), "hy": F.col("cy")})
    other = places.select(*key, F.col("x").alias("u"), F.col("y").alias("v"), F.col("n").alias("m"))
    near = _in_reach(within)
    counted = _around(few, 2).join(other, key).where(near).groupBy("g", "x", "y").agg(F.sum("m").alias("around"))
    lone = counted.where(F.col("around") >= least).select("g", "x", "y")
    dense = places.where(F.col("inside") >= least).unionByName(places.join(lone, ["g", "x", "y"], "left_semi")).checkpoint()

    spots = _linked_cells(dense.select(*key, "x", "y"), within, side).checkpoint()

    clustered = dense.join(spots, key)
    summary = clustered.groupBy("spot").agg(
        F.min("id").alias("cluster"), F.sum("n").alias("dense"),
        *[(F.sum(F.col(c) * F.col("n")).cast("double") / F.sum("n")).alias(c) for c in "xy"],
    )
    # A point counts where its own cell has a dense point, and where it reaches one of another cluster.
    # A dense point reaches none of another, so only points of cells with few are compared.
    own = places.join(spots, key, "left").withColumnRenamed("spot", "home")
    reached = (
        _around(own.where(F.col("inside") < least), 2).join(clustered.select(*key, "spot", F.col("x").alias("u"), F.col("y").alias("v")), key)
        .where(~F.col("home").eqNullSafe(F.col("spot"))).where(near).select("g", "x", "y", "n", "spot").distinct()
    )
    counts = (
        own.where("home is not null").select("n", F.col("home").alias("spot")).unionByName(reached.select("n", "spot"))
        .groupBy("spot").agg(F.sum("n").alias("points"))
    )
    return summary.join(counts, "spot").select(F.col("spot.g").alias(group), "cluster", "dense", "points", "x", "y")
