"""Hotspots against comparison of every two points."""

import json
import math

import numpy as np
import pytest

from postflow.operators import hotspots as hs
from postflow.plans import feed, insights

SCHEMA = "id bigint, lon double, lat double"


def _expected(points, radius=100.0, least=3):
    points = [p for p in points if None not in p and abs(p[1]) <= 180 and abs(p[2]) <= 90]
    if not points:
        return set()
    ids, lon, lat = (np.array(c) for c in zip(*points))
    a, b = np.radians(lon), np.radians(lat)
    half = np.sin((b[:, None] - b) / 2) ** 2 + np.cos(b)[:, None] * np.cos(b) * np.sin((a[:, None] - a) / 2) ** 2
    near = 2 * 6371.0 * np.arcsin(np.sqrt(np.clip(half, 0, 1))) <= radius
    n, out, seen = near.sum(1), set(), set()
    for start in np.flatnonzero(n >= least):
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            for other in np.flatnonzero(near[todo.pop()] & (n >= least)):
                if other not in group:
                    group.add(other)
                    todo.append(other)
        seen |= group
        inside = sorted(group)
        top = min(inside, key=lambda i: (-n[i], ids[i]))
        out.add((int(ids[inside].min()), int(near[inside].any(0).sum()), int(n[top]), lon[top], lat[top]))
    return out


def _found(spark, points, *args):
    rows = hs.hotspots(spark.createDataFrame(points, SCHEMA), *args).collect()
    assert len({r.hotspot_id for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("compared", [4096, 20])
def test_every_shape_and_place(spark, monkeypatch, compared):
    monkeypatch.setattr(hs, "COMPARED", compared)
    random = np.random.default_rng(3)
    at = [(x, y) for x, y in zip(random.uniform(-180, 180, 300), random.uniform(-90, 90, 300))]
    at += [(10 + 0.6 * i, 50.0 + math.sin(i)) for i in range(60)]  # a chain
    at += [tuple(p) for p in random.normal((-70, -30), 0.8, (250, 2))]  # a town on many cubes
    at += [((179.6 + 0.2 * i + 180) % 360 - 180, 1.0) for i in range(5)]  # across the date line
    at += [(random.uniform(-180, 180), 89.7) for _ in range(6)] + [(0.0, -90.0), (120.0, -90.0), (-50.0, -90.0)]
    at += [(5.0, 5.0)] * 4 + [(5.5, 5.0), (-180.0, 40.0), (180.0, 40.0), (180.0, 40.0)]
    points = [(int(i), float(x), float(y)) for i, (x, y) in zip(random.permutation(len(at)), at)]
    points += [(9001, None, 1.0), (9002, 181.0, 0.0), (9003, 0.0, 90.5), (None, 5.0, 5.0)]
    expected = _expected(points)
    assert _found(spark, points) == expected and len(expected) > 6
    if compared == 4096:
        assert _found(spark, points, 700.0, 8) == _expected(points, 700.0, 8)


def test_no_points(spark):
    assert _found(spark, []) == set() and _found(spark, [(1, 0.0, 0.0)]) == set()


def test_geo_hotspots(spark, sf001):
    points = []
    for r in feed.dedup_feed_statuses(spark, sf001).select("id", "raw").collect():
        at = json.loads(r.raw).get("coordinates")
        if isinstance(at, dict) and at.get("type") == "Point":
            points.append((r.id, *map(float, at["coordinates"])))
    rows = insights.geo_hotspots(spark, sf001, radius=1000.0)
    assert [t for _, t in rows.dtypes] == ["bigint", "bigint", "bigint", "double", "double"]
    expected = _expected(points, 1000.0)
    assert {tuple(r) for r in rows.collect()} == expected and expected
