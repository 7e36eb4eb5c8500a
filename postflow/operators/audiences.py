"""Who talks about what: shared audiences of keywords, and accounts that act alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.json import utc_date

#: Binary logarithm of a summary's size; 2^16 entries keep errors well under 1 %.
SUMMARY_SIZE = 16


def summarize_audiences(posts: DataFrame) -> DataFrame:
    """(keyword, week, users): a sketch of the distinct users of each keyword and week.

    ``posts`` has keyword, created and user_id. A week begins on Monday, in UTC.
    """
    day = utc_date("created")
    return posts.groupBy("keyword", F.date_sub(day, F.weekday(day)).alias("week")).agg(
        F.theta_sketch_agg("user_id", SUMMARY_SIZE).alias("users")
    )


def audience_overlaps(summaries: DataFrame) -> DataFrame:
    """Estimated sizes and shared users of every two audiences.

    ``summaries`` may hold several sketches of one audience, from different runs. The
    result has a row for every pair, so the sketches meet without a join key.
    """
    merged = summaries.groupBy("keyword", "week").agg(F.theta_union_agg("users", SUMMARY_SIZE).alias("users"))
    a, b = (merged.select(*[F.col(c).alias(f"{c}_{side}") for c in merged.columns]) for side in "ab")
    in_order = F.struct("keyword_a", "week_a") < F.struct("keyword_b", "week_b")
    size = {side: F.theta_sketch_estimate(f"users_{side}").cast("double") for side in "ab"}
    return a.join(b, in_order).select(
        "keyword_a", "week_a", "keyword_b", "week_b", size["a"].alias("users_a"), size["b"].alias("users_b"),
        F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b")).cast("double").alias("shared"),
    )


def similar_accounts(retweets: DataFrame, min_statuses: int = 5, min_similarity: float = 0.8) -> DataFrame:
    """(user_a, user_b, shared, similarity): accounts that retweet nearly the same statuses.

    ``retweets`` has distinct (user_id, status_id). Two sets this similar share a status
    among the least retweeted ones of each, so only these are joined, and popular statuses
    bring few accounts together. Accounts with equal sets are compared once for all.
    """
    counted = retweets.groupBy("status_id").agg(F.count(F.lit(1)).alias("n"))
    sets = (
        retweets.join(counted, "status_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "status_id"))).alias("ranked"))
        .where(F.size("ranked") >= min_statuses)
        .select("user_id", F.col("ranked.status_id").alias("statuses"))
        .withColumn("set_id", F.sha2(F.array_join("statuses", ","), 256))
    )
    owners = sets.select("set_id", "user_id")
    kinds = sets.groupBy("set_id").agg(F.first("statuses").alias("statuses")).withColumn("size", F.size("statuses"))

    # A similar set has at least this many statuses, so one of the others' first ones must match.
    least = F.ceil(min_similarity * F.col("size") - 1e-9)
    rare = kinds.select("set_id", "size", F.explode(F.slice("statuses", 1, (F.col("size") - least + 1).cast("int"))).alias("status_id"))
    one, other = (rare.select("status_id", F.col("set_id").alias(f"set_{s}"), F.col("size").alias(f"size_{s}")) for s in "ab")
    near = F.least("size_a", "size_b") >= min_similarity * F.greatest("size_a", "size_b") - 1e-9
    candidates = one.join(other, "status_id").where((F.col("set_a") < F.col("set_b")) & near).select("set_a", "set_b").distinct()
    for side in "ab":
        held = kinds.select(F.col("set_id").alias(f"set_{side}"), F.col("statuses").alias(f"statuses_{side}"))
        candidates = candidates.join(held, f"set_{side}")
    shared = F.size(F.array_intersect("statuses_a", "statuses_b"))
    compared = candidates.select("set_a", "set_b", shared.alias("shared"), (F.size("statuses_a") + F.size("statuses_b")).alias("both"))
    compared = compared.withColumn("similarity", F.col("shared") / (F.col("both") - F.col("shared")))
    equal = kinds.select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.col("size").alias("shared"), F.lit(1.0).alias("similarity"))
    pairs = compared.drop("both").where(F.col("similarity") >= min_similarity).unionByName(equal)

    for side in "ab":
        pairs = pairs.join(owners.select(F.col("set_id").alias(f"set_{side}"), F.col("user_id").alias(f"user_{side}")), f"set_{side}")
    once = (F.col("set_a") != F.col("set_b")) | (F.col("user_a") < F.col("user_b"))
    return pairs.where(once).select(
        F.least("user_a", "user_b").alias("user_a"), F.greatest("user_a", "user_b").alias("user_b"),
        F.col("shared").cast("long").alias("shared"), "similarity",
    )
