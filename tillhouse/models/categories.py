"""Predict a product's category from its description."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    trim,
    when,
)

from tillhouse.functions.lines import is_known
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import mode_per_group
from tillhouse.schema import UNCLASSIFIED, UNKNOWN
from tillhouse.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Descriptions whose length is a multiple of this are held out for evaluation.
_TEST_SPLIT_MODULUS = 5


def classify_categories(lines: DataFrame) -> DataFrame:
    """Return each description with its `label`, its split (`role`) and its `predicted` category."""
    descriptions = materialize(labelled_descriptions(lines))
    training = descriptions.filter(col("role") == "train")
    most_common_label = mode_per_group(training, [], "label").scalar()
    predictions = predict_categories(descriptions, fit_word_weights(training))
    return descriptions.join(predictions, "description", "left").withColumn(
        "predicted", coalesce("predicted", most_common_label)
    )


def labelled_descriptions(lines: DataFrame) -> DataFrame:
    """Return each description's most frequent category, lowercased and trimmed, and its split."""
    label = col("label")
    normalised = lower(trim("category"))
    valid_label = when(
        ~normalised.isin(UNKNOWN.lower(), UNCLASSIFIED), normalised
    ).alias("label")
    counts = (
        lines.filter(is_known("description"))
        .groupBy("description", valid_label)
        .count()
    )
    descriptions = counts.groupBy("description").agg(
        min_by(label, struct(label.isNull(), -col("count"), label)).alias("label")
    )
    is_held_out = length("description") % _TEST_SPLIT_MODULUS == 0
    role = (
        when(label.isNull(), "unlabelled").when(is_held_out, "test").otherwise("train")
    )
    return descriptions.withColumn("role", role)


def fit_word_weights(training: DataFrame) -> DataFrame:
    """Compute a weight (`vote`) for each pair of `word` and `label`.

    The weight is the squared, smoothed share of descriptions with the word that have the label. A
    predictive word such as "teapot" thus outweighs several common ones, such as colours. The model
    is a DataFrame, so the vocabulary size is unbounded.
    """
    counts = _words(training).groupBy("word", "label").count()
    share = col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    return counts.select("word", "label", (share * share).alias("vote"))


def predict_categories(descriptions: DataFrame, word_weights: DataFrame) -> DataFrame:
    """Return the top-scoring label for each description with at least one in-vocabulary word."""
    weighted_words = lookup_join(
        _words(descriptions.select("description")), word_weights, ["word"]
    )
    # Sum as decimals so that near ties do not depend on row order.
    label_scores = weighted_words.groupBy("description", "label").agg(
        F.sum(col("vote").cast("decimal(8,7)")).alias("votes")
    )
    top_label = min_by("label", struct(-col("votes"), "label"))
    return label_scores.groupBy("description").agg(top_label.alias("predicted"))


def _words(descriptions: DataFrame) -> DataFrame:
    words = array_distinct(
        regexp_extract_all(lower("description"), lit(_WORD_PATTERN), 0)
    )
    return descriptions.withColumn("word", explode(words))
