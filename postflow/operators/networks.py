"""How tightly accounts are woven into the network of who retweets whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.workspace import new_folder


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _both_ways(edges: DataFrame) -> DataFrame:
    """(id, user_id, other): each edge as seen from either end."""
    ends = F.array(
        F.struct(F.col("a").alias("user_id"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("user_id"), F.col("a").alias("other")),
    )
    return edges.select("id", F.inline(ends))


def _without_trees(edges: DataFrame, root: str) -> DataFrame:
    """The edges on circles and on paths between circles: what is left when accounts
    with a single neighbour are removed until there are none.

    Removing them one after the other takes as many rounds as a chain is long. So each
    round also bridges accounts with two edges: both edges become one, under the smaller
    id, and share its fate. Neighbours are never bridged together, as only the one with the
    larger random number is. A chain loses about a third of its accounts in each round.
    """
    spark, done = edges.sparkSession, 0
    left = edges
    while True:
        own, others = (F.struct(F.xxhash64(user, F.lit(done)), F.col(user).alias("id")) for user in ("user_id", "other"))
        ends = _both_ways(left).withColumn("wins", own > others)
        accounts = ends.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("edges"),
            F.min(F.struct("id", "other")).alias("first"),
            F.max(F.struct("id", "other")).alias("second"),
            F.min("wins").alias("wins"),
        )
        # An edge from an account to itself is a circle that was bridged: it wins nothing and stays.
        few = _stored(accounts.where("edges = 1 OR (edges = 2 AND wins)"), f"{root}/few-{done}")
        if few.where("edges = 1").isEmpty():
            break
        def change(edge: str, bridged: bool, a: Column, b: Column) -> Column:
            return F.struct(F.col(edge).alias("id"), F.lit(bridged).alias("bridged"), a.alias("new_a"), b.alias("new_b"))

        gone = F.lit(None).cast("bigint")
        bridge = F.array(
            change("first.id", True, F.col("first.other"), F.col("second.other")), change("second.id", True, gone, gone)
        )
        end = F.array(change("first.id", False, gone, gone))
        # Where one end of an edge is bridged and the other has no more edges, the bridge counts.
        changes = few.select(F.inline(F.when(F.col("edges") == 2, bridge).otherwise(end))).groupBy("id").agg(
            F.max(F.struct("bridged", "new_a", "new_b")).alias("change")
        )
        kept = left.join(changes, "id", "left").where("change IS NULL OR change.new_a IS NOT NULL")
        ends_now = [F.coalesce(f"change.new_{end}", end).alias(end) for end in "ab"]
        done += 1
        left = _stored(kept.select("id", *ends_now), f"{root}/left-{done}")

    # Back through the rounds: an edge that went into a bridge stays if the bridge does.
    stays = left.select("id")
    for step in reversed(range(done)):
        few = spark.read.parquet(f"{root}/few-{step}").where("edges = 2")
        into = few.select(F.col("first.id").alias("id"), F.col("second.id").alias("joined"))
        stays = _stored(stays.unionAll(into.join(stays, "id").select("joined")), f"{root}/stays-{step}")
    return edges.join(stays, "id", "left_semi")


def _within_reach(rows: DataFrame, value: Column) -> DataFrame:
    """(user_id, core): the largest k for which an account has k rows with ``value`` >= k."""
    counted = rows.groupBy("user_id", value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    at_least = F.sum("n").over(Window.partitionBy("user_id").orderBy(F.desc("value")))
    return counted.select("user_id", F.least("value", at_least).alias("core")).groupBy("user_id").agg(F.max("core").alias("core"))


def core_numbers(links: DataFrame) -> DataFrame:
    """(user_id, neighbours, core) of every account in ``links`` (retweeter, author).

    ``core`` is the largest k for which the account is in a group where everyone has k
    neighbours inside the group. Accounts on trees have 1. For the others the number of
    neighbours is a first bound; an account's bound falls to the largest k for which k of
    its neighbours have a bound of at least k, until no bound changes. Accounts with two
    such neighbours are settled from the start, so long chains need no extra rounds.

    Links in both directions and repeated ones count once; links with a null or to the
    account itself are left out. Without links there are no rows.
    """
    root = new_folder(links.sparkSession, "retweet-core")
    pairs = links.where("retweeter != author").select(
        F.least("retweeter", "author").alias("a"), F.greatest("retweeter", "author").alias("b")
    )
    edges = _stored(pairs.distinct().select(F.monotonically_increasing_id().alias("id"), "a", "b"), f"{root}/edges")
    accounts = _both_ways(edges).groupBy("user_id").agg(F.count(F.lit(1)).alias("neighbours"))

    woven = _stored(_both_ways(_without_trees(edges, root)).select("user_id", "other"), f"{root}/woven")
    bounds = _stored(woven.groupBy("user_id").agg(F.count(F.lit(1)).alias("core")), f"{root}/bounds-0")
    total, done = bounds.agg(F.sum("core")).first()[0], 0
    while total:
        others = bounds.select(F.col("user_id").alias("other"), F.col("core").alias("value"))
        done += 1
        bounds = _stored(_within_reach(woven.join(others, "other"), F.col("value")), f"{root}/bounds-{done}")
        before, total = total, bounds.agg(F.sum("core")).first()[0]
        if total == before:
            break
    return accounts.join(bounds, "user_id", "left").select(
        "user_id", "neighbours", F.coalesce("core", F.lit(1)).cast("int").alias("core")
    )
