"""Users who registered twice, made up from the table of users."""

import random
import string

import pytest
from pyspark.sql import functions as F

from postflow.operators.people import FIELDS, same_person
from postflow.plans import insights, runs

SCHEMA = "email string, " + ", ".join(f"{f} string" for f in FIELDS)


def _changed(user, field, others, rnd):
    new = dict(user)
    if field == "name" and user["name"]:
        i = rnd.choice([i for i, c in enumerate(user["name"]) if c.isalpha()])
        letter = rnd.choice([c for c in string.ascii_lowercase if c != user["name"][i].lower()])
        new["name"] = user["name"][:i] + letter + user["name"][i + 1 :]
    else:
        new[field] = rnd.choice([o[field] for o in others if o[field] != user[field]])
    return new


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_users_registered_again(spark, data_root, scale):
    users = [r.asDict() for r in runs.upsert_users_by_email(spark, f"{data_root}/{scale}").select("email", *FIELDS).collect()]
    rnd, planted, again = random.Random(5), set(), []
    for i, user in enumerate(rnd.sample(users, min(1000, len(users)))):
        # Made up: the same person under an unrelated email, with one field changed.
        new = _changed(user, ["name", "dob", "address", "phone", "job"][i % 5], users[:500], rnd)
        new["email"] = f"again{i}@unrelated.example"
        again.append(new)
        planted.add(tuple(sorted((user["email"], new["email"]))))
    rows = spark.createDataFrame([[u["email"], *(u[f] for f in FIELDS)] for u in users + again], SCHEMA)
    found = same_person(rows).collect()
    pairs = {(r.email_a, r.email_b) for r in found}
    assert len(pairs) == len(found) and all(a < b for a, b in pairs)
    assert all(0.5 <= r.score <= 1 for r in found)
    assert len(pairs & planted) >= 0.95 * max(len(pairs), len(planted))


def test_spelling_nulls_and_copies(spark):
    ann = ["Ann Lee", "1 Oak St\nTown", "(555) 010-1", "1980-02-03", "nurse", "2019"]
    rows = [
        ["a@x", *ann],
        ["b@x", " ann lee ", "1 OAK ST\nTown", "555.0101", "1980-02-03", "chef", "2020"],
        ["c@x", *ann],
        ["d@x", "Bo Ek", "9 Elm St", "777", "2031-02-30", "nurse", "2019"],
        ["e@x", "Cy Fox", "7 Elm St", "888", "2031-02-30", "nurse", "2019"],
        ["f@x", *[None] * 6],
        ["g@x", *[None] * 6],
        ["h@x", "", " ", "-", "", "nurse", "2019"],
        ["i@x", "", " ", "-", "", "nurse", "2019"],
        [None, *ann],
    ]
    found = same_person(spark.createDataFrame(rows, SCHEMA))
    assert found.dtypes == [("email_a", "string"), ("email_b", "string"), ("score", "double")]
    assert {(r.email_a, r.email_b) for r in found.collect()} == {("a@x", "b@x"), ("a@x", "c@x"), ("b@x", "c@x")}
    assert same_person(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_a_crowd_with_two_equal_values_is_no_match(spark):
    crowd = spark.range(3000).select(
        F.format_string("%05d@x", "id").alias("email"), F.lit("Unknown").alias("name"), F.format_string("%d Oak St", "id").alias("address"),
        F.format_string("%d", F.col("id") + 10**6).alias("phone"), F.lit("1970-01-01").alias("dob"), F.lit("nurse").alias("job"), F.lit("2019").alias("created_at"),
    )
    assert same_person(crowd).isEmpty()


def test_registered_user_matches(spark, odd):
    emails = {r.email for r in runs.upsert_users_by_email(spark, odd).collect()}
    assert all({r.email_a, r.email_b} <= emails for r in insights.registered_user_matches(spark, odd).collect())
