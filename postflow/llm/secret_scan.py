"""Find credentials in text and tell them from harmless look-alikes.

Every long run of letters, digits and key characters with a digit in it is a
candidate, and so is every value assigned to or quoted after a word like "password",
whatever its length and characters. A random forest, trained on findings that people have confirmed or
rejected, gives each its probability of being a secret from its length, its
character transitions, how much of it dictionary words cover, the path it was found
under and the words next to it.

Null texts have no candidates; a null path counts as an empty one. A value that a
document repeats is one finding, judged at every place and rated by the highest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.storage import stored

#: Findings the forest is trained on, at most.
TRAINING_ROWS = 20_000
#: Most frequent neighbouring words that make up the dictionary.
DICTIONARY_WORDS = 1000
TREES, DEPTH, SEED = 30, 6, 7

_KEY_WORDS = r"(?i)(token|secret|passw|pwd|credential|api|auth|bearer|private|access|key)"
#: Group 1 is the text before a value, group 2 the value, group 3 the text after it.
_BEFORE, _AFTER = r"(?<=(^[\s\S]{0,39}|[\s\S]{40}))", r"(?=([\s\S]{0,20}))"
_LONG_RUN = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[A-Za-z0-9+/_=-]{16})"
    + _BEFORE + r"([A-Za-z0-9+/_=-]++)" + _AFTER
)
#: Only the key word is consumed, so that a value may hold the next one.
_NAMED = r"(?i)(?=[tspcabk])(?:token|secret|passw|pwd|credential|api|auth|bearer|private|access|key)(?=[\w.-]{0,40}+[\"'`]?"
_ASSIGNED = _NAMED + r"[ \t]*(?:=>|:=|={1,3}|:)[ \t]*+" + _BEFORE + r"([^\s\"'`]\S*(?<![,;]))" + _AFTER + ")"
_QUOTED = (
    _NAMED + r"[^\"'`\n]{0,40}(?<![A-Za-z0-9])[\"'`]" + _BEFORE
    + "(" + "|".join(rf"(?<={q})(?!{q})[^\n]+?(?<!\\)(?={q})" for q in "\"'`") + ")" + _AFTER + ")"
)
_TEST_PATH = r"(?i)(^|[^a-z])(tests?|examples?|samples?|docs?|mocks?|fixtures?)([^a-z]|$)"
FEATURES = [
    "length", "digit_share", "upper_share", "distinct_share", "class_changes", "usual_pairs",
    "dictionary_share", "path_depth", "test_path", "key_word_near", "assigned", "quoted",
]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, path, value, before, after, n_found): one row per document, value and surroundings.

    ``n_found`` is at how many places of the document the value is a candidate. Each text is
    searched a fixed number of times, however many candidates it has. Rows with the same
    ``doc_id`` and path count as one document.
    """
    text = F.col("text").cast("string")

    def places(pattern: str, by: Column) -> Column:
        before, value, after = (F.regexp_extract_all(text, F.lit(pattern), F.lit(i)) for i in (1, 2, 3))
        zipped = F.arrays_zip(by.alias("by"), value.alias("value"), before.alias("before"), after.alias("after"))
        # Most texts hold none, and one search tells so instead of four.
        none = F.array().cast("array<struct<by: string, value: string, before: string, after: string>>")
        return F.when(text.rlike(pattern), zipped).otherwise(none)

    def key_words(pattern: str, kind: str) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda word: F.concat(F.lit(kind), word))

    found = F.concat(
        places(_LONG_RUN, F.array()),
        places(_ASSIGNED, key_words(_ASSIGNED, "=")),
        places(_QUOTED, key_words(_QUOTED, "'")),
    )
    surroundings = ["doc_id", "path", "value", "before", "after"]
    # Two searches, or two key words, may lead to one place: the one that finds most counts.
    return (
        docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.inline(found))
        .groupBy(*surroundings, "by").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*surroundings).agg(F.max("n").alias("n"))
        .select(*surroundings, F.sum("n").over(Window.partitionBy(*surroundings[:3])).cast("int").alias("n_found"))
    )


def dictionary(found: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The words that stand next to candidates most often."""
    words = F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"(?<!\S)\p{L}{2,}(?!\S)"), F.lit(0))
    counted = found.select(F.explode(words).alias("word")).groupBy("word").count()
    return [row["word"] for row in counted.orderBy(F.desc("count"), "word").limit(size).collect()]


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """``found`` with a number for each of ``FEATURES``."""
    pairs = sorted({word[i : i + 2] for word in words for i in range(len(word) - 1)})
    length = F.length("value")

    def strings(values: list[str]) -> Column:
        return F.array(*map(F.lit, values)) if values else F.expr("cast(array() as array<string>)")

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace("value", pattern, "")) / length

    def flag(column: str, pattern: str) -> Column:
        return F.col(column).rlike(pattern).cast("double")

    steps = F.sequence(F.lit(1), F.greatest(length - 1, F.lit(1)))
    lower = F.lower("value")
    runs = F.regexp_extract_all(lower, F.lit("[a-z]{2,}"), F.lit(0))
    known = F.filter(runs, lambda run: F.array_contains(strings(words), run))
    return found.select(
        "*",
        length.cast("double").alias("length"),
        share("[^0-9]").alias("digit_share"),
        share("[^A-Z]").alias("upper_share"),
        (F.size(F.array_distinct(F.split("value", ""))) / length).alias("distinct_share"),
        ((F.length(F.regexp_replace("value", "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])", "|")) - length) / length)
        .alias("class_changes"),
        (F.size(F.filter(steps, lambda i: F.array_contains(strings(pairs), F.substring(lower, i, F.lit(2))))) / length)
        .alias("usual_pairs"),
        (F.length(F.array_join(known, "")) / length).alias("dictionary_share"),
        F.size(F.split("path", "/")).cast("double").alias("path_depth"),
        flag("path", _TEST_PATH).alias("test_path"),
        flag("before", _KEY_WORDS).alias("key_word_near"),
        flag("before", r"""[=:]\s*["'`]?$""").alias("assigned"),
        flag("before", r"""["'`]$""").alias("quoted"),
    )


def train(findings: DataFrame, sample: int = TRAINING_ROWS) -> PipelineModel:
    """A forest fitted to findings with features and ``is_secret`` (boolean)."""
    rows = (
        findings.where("is_secret IS NOT NULL")
        .withColumn("label", F.col("is_secret").cast("double"))
        .orderBy(F.xxhash64("doc_id", "value"), "doc_id", "value", "before", "after")
        .limit(sample)
        .select("label", *FEATURES)
    )
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    return PipelineModel([inputs, forest.fit(inputs.transform(rows))])


def scan(docs: DataFrame, labelled: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate of ``docs`` with its probability of being a secret.

    ``labelled`` has doc_id, value and is_secret of earlier findings in ``docs``.
    Without any labelled finding the probability is null.
    """
    found = stored(candidates(docs, path), "candidates")
    described = with_features(found, dictionary(found))
    known = labelled.groupBy("doc_id", "value").agg(F.max("is_secret").alias("is_secret"))
    judged = stored(described.join(known, ["doc_id", "value"], "left"), "findings")
    if judged.where("is_secret IS NOT NULL").isEmpty():
        scored = judged.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = train(judged).transform(judged)
        odds = vector_to_array("probability")
        # A forest that saw one class only gives a single probability for it or two.
        scored = scored.withColumn("probability", F.try_element_at(odds, F.lit(2)))
    rated = scored.groupBy("doc_id", "path", "value").agg(
        F.max("n_found").alias("n_found"), F.max("probability").alias("probability")
    )
    return rated.withColumn("is_secret", F.col("probability") >= 0.5)
