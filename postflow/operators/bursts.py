"""When a word's use rose above its normal rate, and for how long.

Each hour is calm or bursting; a bursting hour expects the word twice as often. The
likeliest course of states is sought, where every start of a burst costs extra, so that
a single busy hour is a burst only if it stands out enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.json import utc_hour

_BURSTS = "word string, first_hour bigint, last_hour bigint, messages bigint, weight double"


def find_runs(hours: np.ndarray, counts: np.ndarray, before: np.ndarray, p: float, start_cost: float) -> list[tuple]:
    """(first hour, last hour, messages, weight) of a word's bursts.

    ``hours`` are the places of the hours with the word and ``counts`` its messages there;
    ``before`` has the messages of all earlier hours. An hour without the word only ever
    lies inside a burst, so it takes part through the sums.
    """
    without = math.log1p(-2 * p) - math.log1p(-p)
    gains = counts * (math.log(2) - without) + (before[hours + 1] - before[hours]) * without
    # Best balance and fewest bursting hours so far, when calm and when bursting, with the runs behind it.
    calm: tuple = (0.0, 0, None)
    burst: tuple | None = None
    for i, (hour, gain) in enumerate(zip(hours.tolist(), gains.tolist(), strict=True)):
        options = [(calm[0] - start_cost + gain, calm[1] - 1, (i, i, calm[2]))]
        if burst:
            last = int(hours[i - 1])
            between = float(before[hour] - before[last + 1]) * without
            options.append((burst[0] + between + gain, burst[1] - (hour - last), (burst[2][0], i, burst[2][2])))
        burst = max(options, key=lambda x: (round(x[0], 9), x[1]))
        calm = max(calm, burst, key=lambda x: (round(x[0], 9), x[1]))
    runs, at = [], calm[2]
    while at:
        first, last, at = at
        n, inside = int(counts[first : last + 1].sum()), int(before[hours[last] + 1] - before[hours[first]])
        runs.append((int(hours[first]), int(hours[last]), n, n * math.log(2) + (inside - n) * without))
    return runs


def word_bursts(messages: DataFrame, at: str = "created", tokens: str = "tokens") -> DataFrame:
    """(word, first_hour, last_hour, messages, weight) of every burst in ``messages``."""
    hourly = messages.select(utc_hour(at).alias("hour"), F.array_distinct(tokens).alias("words"))
    # One row for each hour: few enough for the driver and for every task.
    totals = hourly.groupBy("hour").agg(F.count(F.lit(1)).alias("n")).select(F.unix_micros("hour").alias("hour"), "n").toPandas().sort_values("hour")
    starts, before = totals["hour"].to_numpy(), np.concatenate(([0], totals["n"].cumsum())).astype(np.int64)
    start_cost = math.log(max(len(starts), 1))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for word, hours, counts in zip(batch["word"], batch["hours"], batch["counts"], strict=True):
                counts = np.asarray(counts, np.int64)
                places = np.searchsorted(starts, np.asarray(hours, np.int64))
                found = find_runs(places, counts, before, counts.sum() / before[-1], start_cost)
                out += [(word, int(starts[a]), int(starts[b]), n, weight) for a, b, n, weight in found]
            yield pd.DataFrame(out, columns=["word", "first_hour", "last_hour", "messages", "weight"])

    used = (
        hourly.select("hour", F.explode("words").alias("word")).groupBy("word", "hour").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("word").agg(F.sort_array(F.collect_list(F.struct(F.unix_micros("hour").alias("hour"), "n"))).alias("use"), F.sum("n").alias("total"))
    )
    # Even if all its uses fell into one burst, a rarer word would not make up for the start.
    able = used.where((F.col("total") * math.log(2) >= start_cost) & (F.col("total") < int(before[-1]) / 2))
    runs = able.select("word", F.col("use.hour").alias("hours"), F.col("use.n").alias("counts")).mapInPandas(search, _BURSTS)
    return runs.select("word", *[F.timestamp_micros(c).alias(c) for c in ("first_hour", "last_hour")], "messages", "weight")
