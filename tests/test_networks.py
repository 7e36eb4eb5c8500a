"""Core numbers of the retweet network against removal of accounts one by one."""

import collections
import json
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from postflow.operators.networks import core_numbers
from postflow.plans import insights

SCHEMA = "retweeter bigint, author bigint"


def _cores(links):
    near = collections.defaultdict(set)
    for a, b in links:
        if None not in (a, b) and a != b:
            near[a].add(b)
            near[b].add(a)
    degree, out, k = {u: len(n) for u, n in near.items()}, {}, 0
    left = {u: set(n) for u, n in near.items()}
    while left:
        k += 1
        low = [u for u in left if len(left[u]) < k]
        while low:
            u = low.pop()
            if u in left:
                out[u] = (degree[u], k - 1)
                for v in left.pop(u):
                    left[v].discard(u)
                    if len(left[v]) < k:
                        low.append(v)
    return out


def _found(spark, links):
    rows = core_numbers(spark.createDataFrame(links, SCHEMA)).collect()
    found = {r.user_id: (r.neighbours, r.core) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("density", [0.6, 1.1, 4])
def test_random_networks(spark, density):
    random = np.random.default_rng(int(density * 10))
    links = random.integers(0, 300, (int(300 * density), 2)).tolist()
    links += [[b, a] for a, b in links[:40]] + links[:40] + [[None, 1], [2, None]]
    assert _found(spark, links) == _cores(links)


def test_long_chains(spark):
    path = [(i, i + 1) for i in range(3000)]
    circle = [(5000 + i, 5000 + (i + 1) % 900) for i in range(900)]
    groups = [(g + a, g + b) for g in (7000, 7100) for a in range(6) for b in range(a)]
    between = [(7000, 8000), *((8000 + i, 8001 + i) for i in range(700)), (8700, 7100)]
    hanging = [(7001, 9000), *((9000 + i, 9001 + i) for i in range(700))]
    star = [(i, 20000) for i in range(20001, 20400)]
    links = path + circle + groups + between + hanging + star
    found = _found(spark, links)
    assert found == _cores(links)
    assert {found[u][1] for u in (0, 1500, 9350, 20000)} == {1} and found[8350] == (2, 2) and found[7000] == (6, 5)


def test_no_links(spark):
    assert _found(spark, []) == {} and _found(spark, [(1, 1), (None, 2)]) == {}


def test_retweet_core(spark, sf001):
    links = set()
    for raw in pq.read_table(os.path.join(sf001, "status_feed.parquet"), columns=["raw"])["raw"].to_pylist():
        try:
            status = json.loads(raw)
            links.add((status["user"]["id"], status["retweeted_status"]["user"]["id"]))
        except (ValueError, KeyError, TypeError):
            continue
    rows = insights.retweet_core(spark, sf001)
    assert rows.dtypes == [("user_id", "bigint"), ("neighbours", "bigint"), ("core", "int")]
    assert {r.user_id: tuple(r[1:]) for r in rows.collect()} == _cores(links) != {}
