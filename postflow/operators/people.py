"""Find registered users who are probably one person, though their emails differ.

Two records are compared field by field. How much an equal or a different field says is
learned from the table: how often people who differ share a value comes from the
frequencies of the values, and how often one person's records agree from the pairs
found, by expectation maximisation. No labels are needed.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.workspace import new_folder

#: Fields that can tell who somebody is. Two records must share two of them to be compared.
IDENTIFYING = ["name", "address", "phone", "dob"]
FIELDS = [*IDENTIFYING, "job", "created_at"]
#: Two values together say nothing about a person when more different records than this share both.
MAX_SHARED = 50


def comparable_users(users: DataFrame) -> DataFrame:
    """(email, ``FIELDS``) without differences in spelling; impossible values become null.

    Case, white space around and between words and the punctuation of phone numbers are
    such differences. Empty texts, dates of birth that no calendar has and years
    of registration that aren't numbers are null.
    """
    def plain(field: str) -> Column:
        return F.trim(F.regexp_replace(F.lower(field), r"\s+", " "))

    dob, year = plain("dob"), plain("created_at")
    cleaned = {
        "name": plain("name"),
        "address": plain("address"),
        "phone": F.regexp_replace(F.lower("phone"), "[^0-9a-z]", ""),
        "dob": F.when(dob.rlike(r"^\d{4}-\d\d-\d\d$") & F.try_to_date(dob, "yyyy-MM-dd").isNotNull(), dob),
        "job": plain("job"),
        "created_at": F.when(year.rlike(r"^\d{4}$"), year),
    }
    return users.select("email", *[F.nullif(value, F.lit("")).alias(field) for field, value in cleaned.items()])


def _keys(sizes: Sequence[int]) -> Column:
    """A hash for every choice of that many identifying fields without a null among them."""
    chosen = [fields for size in sizes for fields in itertools.combinations(IDENTIFYING, size)]
    hashes = [
        F.when(~reduce(lambda a, b: a | b, [F.col(f).isNull() for f in fields]), F.xxhash64(F.lit(i), *fields))
        for i, fields in enumerate(chosen)
    ]
    return F.array_compact(F.array(*hashes))


def _pairs(records: DataFrame) -> DataFrame:
    """(a, b): records to compare. A record that several users have is also paired with itself."""
    two = records.select("record", F.explode(_keys([2])).alias("key"))
    crowded = two.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MAX_SHARED)
    # Records in a crowd are still compared when they share a third value.
    three = records.select("record", F.explode(_keys([3])).alias("key"))
    keys = two.join(crowded, "key", "left_anti").unionByName(three)
    a, b = keys.withColumnRenamed("record", "a"), keys.withColumnRenamed("record", "b")
    other = a.join(b, "key").where("a < b").select("a", "b").distinct()
    same = records.where((F.col("users") > 1) & (F.size(_keys([2])) > 0))
    return other.unionAll(same.select(F.col("record").alias("a"), F.col("record").alias("b")))


def shared_by_chance(records: DataFrame) -> tuple[dict[str, float], float]:
    """For each field, how often two different records share its value; and the number of pairs of records."""
    n = records.count()
    everything = max(n * (n - 1) / 2, 1.0)
    values = records.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS])))
    counts = values.dropna().groupBy("field", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    sums = counts.groupBy("field").agg(F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("equal"))
    found = {r["field"]: (r["equal"] + 1) / (r["n"] * (r["n"] - 1) / 2 + 2) for r in sums.collect()}
    return {f: found.get(f, 0.5) for f in FIELDS}, everything


def learn_weights(
    patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, everything: float, rounds: int = 100
) -> tuple[float, np.ndarray]:
    """Log odds of a match before any comparison, and what each field adds when (different, equal).

    ``patterns`` has a row per combination of outcomes and a column per field: 1 equal,
    0 different, NaN unknown. ``counts`` says how many pairs have it, of ``everything``
    pairs. The pairs that were never compared count as different people.
    """
    known, equal = ~np.isnan(patterns), np.nan_to_num(patterns)
    agree, share = np.full(len(chance), 0.9), 1 / np.sqrt(2 * everything + 1)
    for _ in range(rounds):
        weights = np.log(np.stack([(1 - agree) / (1 - chance), agree / chance], 1))
        start = np.log(share / (1 - share))
        odds = start + (known * np.where(equal == 1, weights[:, 1], weights[:, 0])).sum(1)
        matches = counts / (1 + np.exp(-odds))
        # Ten made-up matches that agree in nine of ten cases keep small tables from extremes.
        agree = (matches @ (known * equal) + 9) / (matches @ known + 10)
        share = min((matches.sum() + 0.5) / (everything + 1), 0.5)
    return float(start), weights


def same_person(users: DataFrame) -> DataFrame:
    """(email_a, email_b, score) of users who are probably one person; ``email_a`` is the smaller.

    ``users`` has one row per email, with ``FIELDS`` as strings. ``score`` is the estimated
    probability, from 0.5. Null and impossible values speak neither for nor against a match.
    Users who share all identifying fields always match, and those who share fewer than two
    never do; nor do those who share just two that a crowd shares, such as a placeholder
    (see ``MAX_SHARED``). Users with equal records are compared once, as one record.
    """
    spark, root = users.sparkSession, new_folder(users.sparkSession, "same-person")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    people = comparable_users(users.where("email IS NOT NULL"))
    # The smallest email of the users with equal records names the record.
    records = stored(people.groupBy(*FIELDS).agg(F.min("email").alias("record"), F.count(F.lit(1)).alias("users")), "records")
    sides = [records.select(F.col("record").alias(s), F.struct(*FIELDS).alias(f"of_{s}")) for s in "ab"]
    outcomes = [(F.col(f"of_a.{f}") == F.col(f"of_b.{f}")).cast("int").alias(f) for f in FIELDS]
    compared = stored(_pairs(records).join(sides[0], "a").join(sides[1], "b").select("a", "b", *outcomes), "compared")

    # At most three outcomes for each of six fields.
    seen = compared.where("a < b").groupBy(*FIELDS).count().toPandas()
    chance, everything = shared_by_chance(records)
    start, weights = learn_weights(
        seen[FIELDS].to_numpy("float64", na_value=np.nan), seen["count"].to_numpy("float64"),
        np.array([chance[f] for f in FIELDS]), everything,
    )
    says = [
        F.when(F.col(f) == 1, float(equal)).when(F.col(f) == 0, float(different)).otherwise(0.0)
        for f, (different, equal) in zip(FIELDS, weights)
    ]
    score = 1 / (1 + F.exp(-reduce(add, says, F.lit(start))))
    all_equal = reduce(lambda a, b: a & b, [F.coalesce(F.col(f) == 1, F.lit(False)) for f in IDENTIFYING])
    shared = reduce(add, [F.coalesce(F.col(f), F.lit(0)) for f in IDENTIFYING])
    judged = compared.where(shared >= 2).select("a", "b", F.when(all_equal, F.greatest(score, F.lit(0.5))).otherwise(score).alias("score"))

    same = [F.col(f"u.{f}").eqNullSafe(F.col(f"r.{f}")) for f in FIELDS]
    members = people.alias("u").join(records.alias("r"), same).select("r.record", "u.email")
    members = stored(members, "members")
    of_a, of_b = (members.select(F.col("record").alias(s), F.col("email").alias(f"_{s}")) for s in "ab")
    return (
        judged.where("score >= 0.5").join(of_a, "a").join(of_b, "b")
        .where("a < b OR _a < _b")
        .select(F.least("_a", "_b").alias("email_a"), F.greatest("_a", "_b").alias("email_b"), "score")
    )
