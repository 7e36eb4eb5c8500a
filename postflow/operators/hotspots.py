"""Dense areas of points on the globe, whatever their shape.

Points are looked at in cubes of space. Their sides are so short that points in one cube
are always near each other, so cubes are counted whole wherever possible. Where the
cubes are too large to decide whether all or none of their points are near, they are cut in
eight, and only small remainders are compared point by point.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.workspace import new_folder

EARTH_RADIUS_KM = 6371.0
#: Two cubes are compared point by point when they make no more pairs of places than this.
COMPARED = 4096
_AXES = "xyz"


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _places(points: DataFrame, side: float) -> DataFrame:
    """(id, lon, lat, posts, x, y, z): one row per position, with x, y, z in sides of a cube."""
    lon, lat = F.radians("lon"), F.radians("lat")
    space = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return points.groupBy("lon", "lat").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("posts")).select(
        "id", "lon", "lat", "posts", *[((v + 1) / side).alias(a) for v, a in zip(space, _AXES)]
    )


def _cube(level: int) -> Column:
    """The cube that holds a place. With each level, the sides are half as long."""
    return F.struct(*[F.floor(F.col(a) * 2.0**level).alias(a) for a in _AXES])


def _parent(cube: str, levels: int = 1) -> Column:
    return F.struct(*[F.shiftright(F.col(f"{cube}.{a}"), levels).alias(a) for a in _AXES])


def near_places(left: DataFrame, right: DataFrame, root: str) -> DataFrame:
    """(id, cube, other, posts): how many posts of ``right`` in the cube ``other`` are near a place of ``left``.

    Near is a distance of at most the square root of three, in sides of a cube.
    """
    def cubes(places: DataFrame, level: int, name: str) -> DataFrame:
        return places.groupBy(_cube(level).alias(name)).agg(
            F.count(F.lit(1)).alias(f"places_{name}"), F.sum("posts").alias(f"posts_{name}")
        )

    steps = F.array(*[F.struct(*[F.lit(v).alias(a) for v, a in zip((i, j, k), _AXES)])
                      for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3)])
    around = F.struct(*[(F.col(f"a.{a}") + F.col(f"step.{a}")).alias(a) for a in _AXES])
    pairs = cubes(left, 0, "a").withColumn("step", F.explode(steps)).withColumn("b", around).drop("step")
    pairs = pairs.join(cubes(right, 0, "b"), "b")
    found, level = [], 0
    while True:
        limit = 3.0 * 4**level
        apart = [F.abs(F.col(f"a.{a}") - F.col(f"b.{a}")) for a in _AXES]
        least = reduce(add, [F.pow(F.greatest(d - 1, F.lit(0)), 2) for d in apart])
        most = reduce(add, [F.pow(d + 1, 2) for d in apart])
        pairs = _stored(
            pairs.where(least <= limit).withColumn("whole", most <= limit), f"{root}/pairs-{level}"
        )
        few = F.col("places_a") * F.col("places_b") <= COMPARED
        of_a = left.select(_cube(level).alias("a"), "id", F.struct(*_AXES).alias("at_a"))
        of_b = right.select(_cube(level).alias("b"), F.col("posts"), F.struct(*_AXES).alias("at_b"))
        whole = pairs.where("whole").join(of_a, "a").select("id", "a", "b", F.col("posts_b").alias("posts"))
        distance = reduce(add, [F.pow(F.col(f"at_a.{a}") - F.col(f"at_b.{a}"), 2) for a in _AXES])
        single = pairs.where(~F.col("whole") & few).join(of_a, "a").join(of_b, "b").where(distance <= 3.0)
        found += [
            rows.select("id", _parent("a", level).alias("cube"), _parent("b", level).alias("other"), "posts")
            for rows in (whole, single.select("id", "a", "b", "posts"))
        ]
        open_pairs = pairs.where(~F.col("whole") & ~few).select(F.col("a").alias("of_a"), F.col("b").alias("of_b"))
        if open_pairs.isEmpty():
            break
        level += 1
        smaller = [cubes(places, level, s).withColumn(f"of_{s}", _parent(s)) for places, s in ((left, "a"), (right, "b"))]
        pairs = open_pairs.join(smaller[0], "of_a").join(smaller[1], "of_b").drop("of_a", "of_b")
    return reduce(DataFrame.unionAll, found).groupBy("id", "cube", "other").agg(F.sum("posts").alias("posts"))


def connected(edges: DataFrame, root: str) -> DataFrame:
    """(node, group): nodes linked by ``edges`` (a, b), in both directions and with a = b for every node.

    In each round every group joins the neighbour with the smallest random number, and that
    one's choice, so that chains shrink by a constant factor whatever their length.
    """
    groups, left, done = edges.select(F.col("a").alias("node"), F.col("a").alias("group")).distinct(), edges.where("a != b"), 0
    groups = _stored(groups, f"{root}/groups-0")
    while not left.isEmpty():
        luck = F.struct(F.xxhash64("b", F.lit(done)), F.col("b").alias("node"))
        own = F.struct(F.xxhash64("a", F.lit(done)), F.col("a").alias("node"))
        chosen = left.groupBy("a").agg(F.least(F.min(luck), F.min(own)).alias("first")).select("a", F.col("first.node").alias("to"))
        done += 1
        chosen = _stored(chosen, f"{root}/chosen-{done}")
        then = chosen.select(F.col("a").alias("to"), F.col("to").alias("next"))
        target = _stored(chosen.join(then, "to").select("a", "next"), f"{root}/targets-{done}")
        moved = groups.join(target.withColumnRenamed("a", "group"), "group", "left")
        groups = _stored(moved.select("node", F.coalesce("next", "group").alias("group")), f"{root}/groups-{done}")
        ends = left.join(target, "a").select(F.col("next").alias("_a"), "b")
        ends = ends.join(target.withColumnRenamed("a", "b"), "b").select(F.col("_a").alias("a"), F.col("next").alias("b"))
        left = _stored(ends.where("a != b").distinct(), f"{root}/edges-{done}")
    return groups


def hotspots(points: DataFrame, radius: float = 100.0, min_posts: int = 3) -> DataFrame:
    """(hotspot_id, posts, peak, lon, lat) of the dense areas of ``points`` (id, lon, lat).

    A post is dense when at least ``min_posts`` posts, itself included, are at most ``radius``
    kilometres away, along the surface. Dense posts near each other are one hotspot, named
    after the smallest id among them. ``posts`` also counts posts near its dense ones.
    ``peak`` is the most posts near one dense post, which stands at ``lon``, ``lat``; of
    several, the one with the smallest id. Points with a null or an impossible position are
    left out.
    """
    root = new_folder(points.sparkSession, "hotspots")
    chord = 2 * math.sin(min(radius / EARTH_RADIUS_KM, math.pi) / 2)
    valid = points.where("id IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90")
    places = _stored(_places(valid, chord / math.sqrt(3)), f"{root}/places")

    counts = near_places(places, places, f"{root}/all").groupBy("id").agg(F.sum("posts").alias("near"))
    counted = _stored(places.join(counts, "id"), f"{root}/counted")
    dense, sparse = counted.where(F.col("near") >= min_posts), counted.where(F.col("near") < min_posts)

    # All dense posts of a cube are near each other, so cubes can stand for them.
    links = near_places(dense, dense, f"{root}/dense").select(F.col("cube").alias("a"), F.col("other").alias("b")).distinct()
    groups = connected(_stored(links, f"{root}/links"), root)
    members = dense.withColumn("node", _cube(0)).join(groups, "node")
    spots = members.groupBy("group").agg(
        F.min("id").alias("hotspot_id"), F.sum("posts").alias("inside"), F.max("near").alias("peak"),
        F.min_by(F.struct("lon", "lat"), F.struct(-F.col("near"), F.col("id"))).alias("at"),
    )
    edge = near_places(sparse, dense, f"{root}/edge").select("id", F.col("other").alias("node"))
    beside = edge.join(groups, "node").select("id", "group").distinct().join(sparse, "id")
    beside = beside.groupBy("group").agg(F.sum("posts").alias("beside"))
    return spots.join(beside, "group", "left").select(
        "hotspot_id", (F.col("inside") + F.coalesce("beside", F.lit(0))).alias("posts"), "peak", "at.lon", "at.lat"
    )
