"""Approximate answers stay inside their stated error bounds."""

import math

from compare import duck
from postflow.plans import feed, feed_sql, topic, topic_sql


def test_distinct_users_within_six_percent(spark, sf001):
    got = {r.hour: (r.users, r.lines) for r in feed.approx_distinct_users_hourly(spark, sf001).collect()}
    exact = duck(sf001).sql(feed_sql.APPROX_DISTINCT_USERS_HOURLY_EXACT).fetchall()
    assert len(got) == len(exact)
    by_epoch = {h.timestamp(): v for h, v in got.items()}
    for hour, users, lines in exact:
        est, n = by_epoch[hour.timestamp()]
        assert n == lines
        assert abs(est - users) <= 0.06 * users


def test_latency_percentiles_rank_within_tolerance(spark, sf001):
    got = {r.day: r for r in topic.delivery_latency_percentiles(spark, sf001).collect()}
    exact = duck(sf001).sql(topic_sql.DELIVERY_LATENCY_EXACT).fetchall()
    assert len(got) == len(exact)
    for day, latencies in exact:
        row = got[day]
        n = len(latencies)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(latencies) if abs(v - value) < 1e-6]
            assert ranks, (day, q, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters_guarantees(spark, sf001):
    got = {r.token: r.estimate for r in topic.approx_top_tokens(spark, sf001).collect()}
    cleaned = topic.clean_topic_to_lake(spark, sf001)
    from pyspark.sql import functions as F

    counts = {r.token: r.n for r in cleaned.select(F.explode("cleaned_data").alias("token")).groupBy("token").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    for token, n in counts.items():
        if n >= 0.01 * total:
            assert token in got
        if n < 0.005 * total:
            assert token not in got
    for token, est in got.items():
        assert abs(est - counts[token]) <= 0.1 * counts[token]
