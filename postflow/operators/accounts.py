"""Posting accounts: how their profiles changed, and whose statuses are passed on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.dates import created_at_timestamp
from postflow.functions.json import utc_date
from postflow.workspace import new_folder

PROFILE = ["screen_name", "name", "description", "location"]
_POSTED = (
    "created_at string, user struct<id bigint, screen_name string, name string, description string, location string>"
)
_RETWEET = "user struct<id bigint>, retweeted_status struct<user: struct<id: bigint>>"

#: Chance that influence passes from a retweeter to the authors it retweets.
DAMPING = 0.85
#: Largest error of an account's influence, as a share of it.
TOLERANCE = 5e-5


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Consecutive rows with the same profile, merged into one."""
    ordered = Window.partitionBy(*keys).orderBy("start")
    starts_run = (~F.col("profile").eqNullSafe(F.lag("profile").over(ordered))).cast("int")
    run = F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        rows.withColumn("_starts", starts_run)
        .withColumn("_run", run)
        .groupBy(*keys, "_run", "profile")
        .agg(F.min("start").alias("start"), F.sum("statuses").alias("statuses"))
        .drop("_run")
    )


def _posted(statuses: DataFrame) -> DataFrame:
    """(user_id, day, start, profile, raw) of statuses by a known account at a valid time.

    ``start`` orders an account's statuses: time and id.
    """
    posted = statuses.select("id", "raw", F.inline(F.array(F.from_json("raw", _POSTED)))).select(
        "id", "raw", "user", F.inline(F.array(F.struct(created_at_timestamp("created_at").alias("created"))))
    )
    return posted.where(F.col("created").isNotNull() & F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"),
        utc_date("created").alias("_day"),
        F.struct("created", "id").alias("start"),
        F.struct(*[F.col(f"user.{c}").alias(c) for c in PROFILE]).alias("profile"),
        "raw",
    )


def _versions(posted: DataFrame) -> DataFrame:
    rows = posted.drop("raw").withColumn("statuses", F.lit(1))
    versions = _runs(_runs(rows, ["user_id", "_day"]), ["user_id"])
    return versions.withColumn("version", F.row_number().over(Window.partitionBy("user_id").orderBy("start")))


def profile_history(statuses: DataFrame) -> DataFrame:
    """Every version of each account's profile, with the time it was valid.

    ``statuses`` has one row per status: id and raw. Statuses are merged within each
    day first, so that a very busy account's history is never one window group.
    """
    return _versions(_posted(statuses)).select(
        "user_id",
        "version",
        "profile.*",
        F.col("start.created").alias("valid_from"),
        F.lead("start.created").over(Window.partitionBy("user_id").orderBy("start")).alias("valid_to"),
        "statuses",
    )


def with_profile_version(statuses: DataFrame) -> DataFrame:
    """(status_id, user_id, posted_at, profile_version, raw) of the statuses that the history counts.

    A version begins with a status. The statuses after it take its number, within each day
    and from one day to the next, so a busy account is again spread over its days.
    """
    posted = _posted(statuses)
    begins = _versions(posted).select(F.col("start.id").alias("id"), F.col("version").alias("_begins"))
    marked = posted.withColumn("id", F.col("start.id")).join(begins, "id", "left")
    daily = marked.groupBy("user_id", "_day").agg(F.max("_begins").alias("_last"))
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.select("user_id", "_day", F.last("_last", True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy("user_id", "_day").orderBy("start")
    return marked.withColumn("_own", F.last("_begins", True).over(so_far)).join(carried, ["user_id", "_day"]).select(
        F.col("id").alias("status_id"), "user_id", F.col("start.created").alias("posted_at"),
        F.coalesce("_own", "_carried").alias("profile_version"), "raw",
    )


def retweet_links(statuses: DataFrame) -> DataFrame:
    """(retweeter, author, links) of accounts that retweet others."""
    users = statuses.select(F.inline(F.array(F.from_json("raw", _RETWEET)))).select(
        F.col("user.id").alias("retweeter"), F.col("retweeted_status.user.id").alias("author")
    )
    return (
        users.where(F.col("retweeter") != F.col("author"))
        .groupBy("retweeter", "author")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def _passed_on(edges: DataFrame, amounts: DataFrame) -> DataFrame:
    """(user_id, amount) that authors receive from what their retweeters received last."""
    shares = edges.select(F.col("retweeter").alias("user_id"), "author", "share")
    return shares.join(amounts.hint("merge"), "user_id").groupBy(F.col("author").alias("user_id")).agg(
        (DAMPING * F.sum(F.col("amount") * F.col("share"))).alias("amount")
    )


def influence(links: DataFrame) -> DataFrame:
    """Score every account by the influence of those who retweet it.

    Each account starts with the same amount and passes on ``DAMPING`` of what it
    receives, divided among the authors by its links to them. An account's influence
    is its share of everything received. What accounts that retweet nobody would pass
    on is spread evenly over all, which changes no share, and so is left out.

    What one round passes on is stored for the next. All later rounds together can add
    no more than this amount times DAMPING / (1 - DAMPING), which ends the loop. The joins
    merge sorted rows: to send the amounts to every task would bring all accounts to the
    driver once a round.
    """
    spark = links.sparkSession
    edges_at, received_at = new_folder(spark, "retweet-links"), new_folder(spark, "influence")
    total = F.sum("links").over(Window.partitionBy("retweeter"))
    links.withColumn("share", F.col("links") / total).write.parquet(edges_at)
    edges = spark.read.parquet(edges_at)

    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("author").alias("user_id"), "links", F.lit(1).alias("retweeters")),
                F.struct(F.col("retweeter").alias("user_id"), F.lit(0).alias("links"), F.lit(0).alias("retweeters")),
            )
        ).alias("end")
    )
    accounts = ends.groupBy("end.user_id").agg(
        F.sum("end.links").alias("retweets"), F.sum("end.retweeters").alias("retweeters")
    )
    accounts.select("user_id", F.lit(1.0).alias("amount")).write.parquet(f"{received_at}/round=0")
    done, left = 0, 1.0
    while left * DAMPING / (1 - DAMPING) > TOLERANCE:
        last = spark.read.schema("user_id bigint, amount double").parquet(f"{received_at}/round={done}")
        passed = _passed_on(edges, last)
        done += 1
        path = f"{received_at}/round={done}"
        passed.write.parquet(path)
        left = spark.read.schema(passed.schema).parquet(path).agg(F.sum("amount")).first()[0] or 0.0

    received = spark.read.schema("user_id bigint, amount double, round int").parquet(received_at)
    scores = received.groupBy("user_id").agg(F.sum("amount").alias("amount"))
    everything = received.agg(F.sum("amount")).first()[0]
    return accounts.join(scores.hint("merge"), "user_id").select(
        "user_id", "retweets", "retweeters", (F.col("amount") / F.lit(everything)).alias("influence")
    )
