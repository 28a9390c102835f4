"""Training and applying classifiers, with a quarter of the vehicles held out for evaluation."""

from collections.abc import Mapping

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel for missing features. All features are non-negative, so a tree split can isolate it.
MISSING_VALUE = -1.0


def is_held_out() -> Column:
    """Flag holdout rows, splitting by vehicle to avoid leakage between training and evaluation."""
    return (F.col("vid") % 4 == 0).alias("held_out")


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble the ``features`` vector column for Spark ML estimators."""
    values = (
        F.coalesce(value.cast("double"), F.lit(MISSING_VALUE))
        for value in features.values()
    )
    return array_to_vector(F.array(*values)).alias("features")


def with_probability(examples: DataFrame, label_col: str) -> DataFrame:
    """Add ``score``, the predicted probability that the boolean label is true.

    Training uses only labelled rows that are not ``held_out``. If they do not include both classes,
    every row gets the smoothed base rate of the training set.
    """
    train_df = _filter_training_rows(examples, label_col).withColumn(
        "label", F.col(label_col).cast("double")
    )
    n, n_positive = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if n_positive in (0, n):
        return examples.withColumn("score", F.lit((n_positive + 1) / (n + 2)))
    scored = _build_random_forest().fit(train_df).transform(examples)
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("score")
    )


def with_predicted_class(
    examples: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Add the predicted class for a string label, or null if there is no training data."""
    train_df = _filter_training_rows(examples, label_col)
    indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(train_df)
    classes = indexer.labels
    if len(classes) < 2:
        return examples.withColumn(
            prediction_col, F.lit(min(classes, default=None)).cast("string")
        )
    scored = _build_random_forest().fit(indexer.transform(train_df)).transform(examples)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol=prediction_col, labels=classes
    )
    return label_decoder.transform(scored).select(*examples.columns, prediction_col)


def _filter_training_rows(examples: DataFrame, label_col: str) -> DataFrame:
    return examples.filter(~F.col("held_out") & F.isnotnull(label_col))


def _build_random_forest() -> RandomForestClassifier:
    """Build a forest with feature subsampling only, since bagging would depend on row order."""
    return RandomForestClassifier(
        numTrees=30, maxDepth=6, minInstancesPerNode=2, bootstrap=False, seed=0
    )
