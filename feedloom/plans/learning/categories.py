"""Category suggestions for rows rejected because their category is missing.

A name starts with the venue type, and a later word may give the subtype: *Museo Municipal de Sitio ...*. The model
is a table with one rule per feature. Every word of a name is a feature, and matching rules are ranked by
specificity, then by confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import fold
from feedloom.operators.columns import with_column_once
from feedloom.operators.joins import lookup_join
from feedloom.operators.summaries import most_frequent
from feedloom.plans.feeds import read_common_rows
from feedloom.plans.learning.training import filter_by_role, role
from feedloom.scratch import materialize
from feedloom.sources.warehouse import Warehouse

RULE_TABLE = "category_rules"
QUALITY_TABLE = "category_quality"

# Minimum support for a word feature; rarer words are usually specific to a single venue's name.
MIN_EXAMPLES = 5

# Z-score of the Wilson lower bound used as rule confidence, so that small samples that agree by chance
# don't outrank well-supported rules.
WILSON_Z_SCORE = 2

_FEATURE_KEY = ["depth", "context", "word"]
_NAME_KEY = ["source", "nombre"]


def learn_rules(train_df: DataFrame) -> DataFrame:
    """Return the most frequent category (``suggested``) and its ``confidence`` for each feature in ``train_df``."""
    counts = _explode_features(train_df).groupBy(*_FEATURE_KEY, "categoria").count()
    rules = counts.groupBy(*_FEATURE_KEY).agg(
        most_frequent(F.col("categoria"), F.col("count"))["value"].alias("suggested"),
        F.sum("count").alias("n_examples"),
        _wilson_lower_bound(F.max("count"), F.sum("count")).alias("confidence"),
    )
    return rules.filter((F.col("word") == "") | (F.col("n_examples") >= MIN_EXAMPLES))


def apply_rules(rules: DataFrame, df: DataFrame) -> DataFrame:
    """Add the category ``suggested`` by stored ``rules`` to rows with a ``source`` and a ``nombre``."""
    matched = lookup_join(
        _explode_features(df.select(*_NAME_KEY).distinct()),
        rules,
        _FEATURE_KEY,
        "inner",
        stored=True,
    )
    best_category = F.max(F.struct("depth", "confidence", "suggested"))[
        "suggested"
    ].alias("suggested")
    return lookup_join(df, matched.groupBy(*_NAME_KEY).agg(best_category), _NAME_KEY)


def suggest_category(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Suggest a category for every feed row with a name, based on its feed and the words in the name.

    The rules are saved as ``category_rules``, and their accuracy on the test split as ``category_quality``.
    """
    named_df = read_common_rows(spark, data_dir).dropna(subset="nombre")
    dataset = named_df.select(
        "source",
        "row_no",
        role(F.col("categoria"), "suggest").alias("role"),
        "categoria",
        "nombre",
    )
    with Warehouse(spark, target).release() as release:
        rules = release.replace(
            RULE_TABLE, learn_rules(filter_by_role(dataset, "train"))
        )
        suggestions = materialize(apply_rules(rules, dataset).drop("nombre"))
        is_correct = (F.col("suggested") == F.col("categoria")).cast("int")
        metrics = filter_by_role(suggestions, "test").agg(
            F.count("*").alias("n_test"), F.avg(is_correct).alias("test_accuracy")
        )
        release.replace(QUALITY_TABLE, metrics)
    return suggestions


def _wilson_lower_bound(successes: Column, n: Column) -> Column:
    """Return the lower bound of the Wilson score interval for ``successes / n``, using :data:`WILSON_Z_SCORE`."""
    return (
        successes
        + WILSON_Z_SCORE**2 / 2
        - WILSON_Z_SCORE
        * F.sqrt(successes * (1 - successes / n) + WILSON_Z_SCORE**2 / 4)
    ) / (n + WILSON_Z_SCORE**2)


def _explode_features(df: DataFrame) -> DataFrame:
    """Explode to one row per feature: global, feed, and feed plus first word, the last two also per later word."""
    tokenized = with_column_once(df, "words", F.split(fold(F.col("nombre")), " "))
    feed = F.col("source")
    feed_and_first_word = F.concat_ws(" ", "source", F.col("words")[0])
    no_word = F.array(F.lit(""))
    later_words = F.array_except("words", F.slice("words", 1, 1))
    levels = [
        (F.lit(""), no_word),
        (feed, no_word),
        (feed, later_words),
        (feed_and_first_word, no_word),
        (feed_and_first_word, later_words),
    ]
    features = (
        F.struct(
            F.lit(depth).alias("depth"),
            context.alias("context"),
            words.alias("cue_words"),
        )
        for depth, (context, words) in enumerate(levels)
    )
    by_depth = tokenized.select(*df.columns, F.inline(F.array(*features)))
    return by_depth.withColumn("word", F.explode("cue_words")).drop("cue_words")
