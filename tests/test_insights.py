"""Audiences, campaigns, bursts and schema changes against plain Python."""

import collections
import datetime as dt
import itertools
import json
import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from postflow.operators import audiences, bursts, drift
from postflow.plans import insights, topic
from postflow.workspace import new_folder

UTC = dt.timezone.utc
_random = np.random.default_rng(17)


def _statuses(folder):
    """(status, landed_at) of the first line of each status id."""
    seen = {}
    for r in sorted(pq.read_table(os.path.join(folder, "status_feed.parquet")).to_pylist(), key=lambda r: r["seq"]):
        try:
            status = json.loads(r["raw"])
        except ValueError:
            continue
        if isinstance(status, dict) and type(status.get("id")) is int:
            seen.setdefault(status["id"], status)
    return list(seen.values())


def _created(status):
    try:
        return dt.datetime.strptime(status["created_at"], "%a %b %d %H:%M:%S +0000 %Y") if "  " not in status["created_at"] else None
    except (ValueError, TypeError, KeyError):
        return None


def _get(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


@pytest.fixture(scope="module")
def users_by_audience(sf001):
    keywords = set()
    for r in pq.read_table(os.path.join(sf001, "track_keywords.parquet")).to_pylist():
        word = (r["keyword"] or "").strip().lower()
        keywords.add(word[1:] if word.startswith("#") else word)
    out = collections.defaultdict(set)
    paths = [("text",), ("extended_tweet", "full_text"), ("retweeted_status", "extended_tweet", "full_text"),
             ("retweeted_status", "quoted_status", "extended_tweet", "full_text")]
    for status in _statuses(sf001):
        created, user = _created(status), _get(status, "user", "id")
        if created and type(user) is int:
            texts = [t.lower() for t in (_get(status, *p) for p in paths) if t]
            for word in keywords - {""}:
                if any(re.search(rf"(?<![a-z0-9_]){re.escape(word)}(?![a-z0-9_])", t) for t in texts):
                    out[word, created.date() - dt.timedelta(days=created.weekday())].add(user)
    return out


def test_audience_overlap(spark, sf001, users_by_audience):
    table = new_folder(spark, "t-audiences")
    first = insights.audience_overlap(spark, sf001, table).collect()
    again = insights.audience_overlap(spark, sf001, table).collect()  # the same summaries twice
    assert sorted(map(str, first)) == sorted(map(str, again))
    got = {tuple(r[:4]): tuple(r[4:]) for r in first}
    pairs = list(itertools.combinations(sorted(users_by_audience), 2))
    assert set(got) == {(*a, *b) for a, b in pairs} and len(got) == len(first)
    for a, b in pairs:
        x, y = users_by_audience[a], users_by_audience[b]
        assert got[*a, *b] == pytest.approx((len(x), len(y), len(x & y)), abs=0.05 * len(x | y))


def _similar(retweets, min_statuses=5):
    sets = collections.defaultdict(set)
    for user, status in retweets:
        sets[user].add(status)
    big = {u: s for u, s in sets.items() if len(s) >= min_statuses}
    pairs = ((a, b, len(big[a] & big[b]), len(big[a] & big[b]) / len(big[a] | big[b])) for a, b in itertools.combinations(sorted(big), 2))
    return sorted(p for p in pairs if p[3] >= 0.8)


def test_similar_accounts(spark):
    # Made-up accounts: exact copies, copies with a few changes, sets of exactly 4 shared in 5, and all share one status.
    rows = set()
    for group in range(12):
        base = _random.choice(200, _random.integers(4, 30), replace=False).tolist()
        for member in range(6):
            own = base[: len(base) - member // 3] + [1000 + 100 * group + i for i in range(member // 2)]
            rows |= {(int(group * 7 + member * 100), int(s)) for s in [*own, 5000]}
    found = audiences.similar_accounts(spark.createDataFrame(list(rows), "user_id bigint, status_id bigint"))
    expected = _similar(rows)
    assert sorted(map(tuple, found.collect())) == expected and 0.8 in {x[3] for x in expected} and len(expected) > 30


def test_coordinated_accounts(spark, sf001):
    pairs = [(_get(s, "user", "id"), _get(s, "retweeted_status", "id")) for s in _statuses(sf001)]
    pairs = {p for p in pairs if type(p[0]) is int and type(p[1]) is int}
    for least in (2, 5):
        got = sorted(map(tuple, insights.coordinated_accounts(spark, sf001, least).collect()))
        assert got == _similar(pairs, least)


def _best_states(counts, totals, p):
    """Cheapest course of states by trying all of them."""
    def cost(states):
        out = 0.0
        for i, burst in enumerate(states):
            q = 2 * p if burst else p
            out -= counts[i] * math.log(q) + (totals[i] - counts[i]) * math.log(1 - q)
            out += math.log(len(totals)) * (burst and not (i and states[i - 1]))
        return round(out, 9), sum(states)

    return min(itertools.product((0, 1), repeat=len(totals)), key=cost)


def test_bursts_are_the_cheapest_states():
    for _ in range(150):
        totals = _random.integers(1, 40, 9)
        counts = np.minimum(totals, _random.poisson(totals * _random.choice([0.02, 0.3, 0.6], 9, p=[0.6, 0.25, 0.15])))
        p = counts.sum() / totals.sum()
        if not 0 < p < 0.5:
            continue
        used = np.flatnonzero(counts)
        runs = bursts.find_runs(used, counts[used], np.concatenate(([0], np.cumsum(totals))), p, math.log(9))
        states = [0] * 9
        for first, last, n, weight in runs:
            states[first : last + 1] = [1] * (last + 1 - first)
            k, m = counts[first : last + 1].sum(), totals[first : last + 1].sum()
            assert n == k and weight == pytest.approx(k * math.log(2) + (m - k) * math.log((1 - 2 * p) / (1 - p)))
        assert tuple(states) == _best_states(counts.tolist(), totals.tolist(), p)


def test_token_bursts(spark, sf001):
    messages = [(r.created_at[:13], set(r.cleaned_data)) for r in topic.clean_topic_to_lake(spark, sf001).collect()]
    totals = collections.Counter(hour for hour, _ in messages)
    hours = sorted(totals)
    before = np.concatenate(([0], np.cumsum([totals[h] for h in hours])))
    uses = collections.defaultdict(collections.Counter)
    for hour, words in messages:
        for word in words:
            uses[word][hours.index(hour)] += 1
    expected = set()
    for word, own in uses.items():
        places = np.array(sorted(own))
        counts = np.array([own[i] for i in places])
        if counts.sum() < before[-1] / 2:
            runs = bursts.find_runs(places, counts, before, counts.sum() / before[-1], math.log(len(hours)))
            expected |= {(word, hours[a], hours[b], n, round(w, 6)) for a, b, n, w in runs}
    got = insights.token_bursts(spark, sf001).collect()
    hour = lambda at: at.astimezone(UTC).strftime("%Y-%m-%d %H")
    assert {(r.word, hour(r.first_hour), hour(r.last_hour), r.messages, round(r.weight, 6)) for r in got} == expected
    assert len(got) == len(expected) > 0


def test_schema_drift(spark):
    days = [dt.date(2026, 3, d) for d in (1, 2, 5, 6)]
    lines = [
        (0, '{"a":1,"b":{"c":[1,"x",null,[true]]},"n":null}'), (0, '{"a":2}'), (1, '{"a":"1","b":{"c":[]},"n":null}'), (1, '{"a":1.5}'),
        (1, "{"), (1, "[1]"), (1, ""), (1, None), (2, '{"a":1,"a":"x","b":{}}'), (3, "{}"), (3, '{"z":NaN}'),
    ]
    rows = spark.createDataFrame([(days[i], t) for i, t in lines], "day date, text string")
    assert {(days.index(r.day), *r[1:]) for r in drift.schema_drift(rows).collect()} == {
        (1, "a", "retyped", "number", "number,string"), (1, "b.c[]", "vanished", "array,number,string", None), (1, "b.c[][]", "vanished", "boolean", None),
        (2, "a", "retyped", "number,string", "string"), (2, "b.c", "vanished", "array", None), (3, "a", "vanished", "string", None), (3, "b", "vanished", "object", None),
    }


def test_feed_schema_drift(spark, odd):
    types, names = collections.defaultdict(lambda: collections.defaultdict(set)), {dict: "object", list: "array", str: "string", bool: "boolean"}

    def walk(path, value, found):
        for key, x in value.items() if isinstance(value, dict) else [("[]", x) for x in value]:
            at = path + key if key == "[]" and isinstance(value, list) else f"{path}.{key}".lstrip(".")
            if x is not None:
                found[at].add(names.get(type(x), "number"))
                if isinstance(x, (dict, list)):
                    walk(at, x, found)

    for r in pq.read_table(os.path.join(odd, "status_feed.parquet")).to_pylist():
        try:
            value = json.loads(r["raw"])
        except ValueError:
            continue
        if isinstance(value, dict):
            walk("", value, types[r["landed_at"].date()])
    expected, text = set(), lambda x: ",".join(sorted(x)) or None
    for old, new in itertools.pairwise(sorted(types)):
        for field in types[old].keys() | types[new].keys():
            a, b = types[old].get(field, set()), types[new].get(field, set())
            if a != b:
                expected.add((new, field, "retyped" if a and b else "vanished" if a else "appeared", text(a), text(b)))
    got = insights.feed_schema_drift(spark, odd).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0
