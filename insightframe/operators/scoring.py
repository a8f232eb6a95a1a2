"""Probabilities of a yes/no outcome and expected amounts, each from a model that never saw the row it scores.

Rows are dealt to folds by a digest of their key. For every fold a regression is fitted on all other folds, so a row's own outcome cannot leak into its score. Measures are cut into
ranges and a missing value is a range of its own, which lets the model follow effects that
rise and fall again, and learn from absence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightframe.session import materialize

FOLDS = 5
RANGES = 12
HASHED_FEATURES = 1 << 14


def range_labels(df: DataFrame, measures: Sequence[str], ranges: int = RANGES) -> dict[str, Column]:
    """Each measure as the number of its range, or 'missing'. Ranges hold about equal shares of the rows;
    their limits, a few numbers a measure, come back to the driver and become literals."""
    shares = [i / ranges for i in range(1, ranges)]
    limits = df.select(*[F.col(c).cast("double").alias(c) for c in measures]).approxQuantile(list(measures), shares, 0.001)
    labels = {}
    for column, cuts in zip(measures, limits):
        value = F.col(column).cast("double")
        above = sum(((value > cut).cast("int") for cut in sorted(set(cuts))), F.lit(0))
        labels[column] = F.coalesce(F.when(~F.isnan(value), above).cast("string"), F.lit("missing"))
    return labels


def out_of_fold(df: DataFrame, key: str, outcome: Column, categories: Sequence[str], measures: Sequence[str],
                learner: Estimator, score: Column, unknown: float, folds: int = FOLDS, carry: Sequence[Column] = (),
                numbers: Sequence[Column] = ()) -> DataFrame:
    """One row a row of ``df``: the key, the columns of ``carry`` and ``score``, taken from the output of
    a model that ``learner`` fitted to ``outcome`` on the other folds, or ``unknown`` if these hold none.
    ``numbers`` enter the model as they are, besides the categories and the ranges of the measures."""
    labels = range_labels(df, measures) | {c: F.coalesce(F.col(c).cast("string"), F.lit("missing")) for c in categories}
    features = {f"_f_{name}": c for name, c in labels.items()} | {f"_n_{i}": c for i, c in enumerate(numbers)}
    table = df.select(F.col(key), *carry, outcome.cast("double").alias("_outcome"),
                      F.pmod(F.xxhash64(key), F.lit(folds)).alias("_fold"), *[c.alias(name) for name, c in features.items()])
    hasher = FeatureHasher(inputCols=list(features), outputCol="_features", numFeatures=HASHED_FEATURES)
    hashed = materialize(hasher.transform(table).drop(*features), "scoring_features")
    sizes = {row["_fold"]: row["known"] for row in hashed.groupBy("_fold").agg(F.count("_outcome").alias("known")).collect()}

    scored = hashed.filter(F.lit(False)).withColumn("score", F.lit(unknown))
    for fold in sorted(sizes):
        own = hashed.filter(F.col("_fold") == fold)
        if sum(sizes.values()) == sizes[fold]:
            part = own.withColumn("score", F.lit(unknown))
        else:
            model = learner.fit(hashed.filter((F.col("_fold") != fold) & F.col("_outcome").isNotNull()))
            part = model.transform(own).withColumn("score", score)
        scored = scored.unionByName(part.select(*scored.columns))
    return scored.drop("_outcome", "_fold", "_features")


def out_of_fold_scores(df: DataFrame, key: str, outcome: Column, categories: Sequence[str], measures: Sequence[str],
                       folds: int = FOLDS, carry: Sequence[Column] = ()) -> DataFrame:
    """One row a row of ``df``: the key, the columns of ``carry`` and ``score``, the estimated
    probability that ``outcome`` is true. With no other fold to learn from, it is 0.5."""
    # The penalty is a thousandth of a row's weight, so it only steadies ranges with few rows.
    learner = LogisticRegression(featuresCol="_features", labelCol="_outcome", probabilityCol="_both",
                                 regParam=1e-3, standardization=False, maxIter=50)
    return out_of_fold(df, key, outcome, categories, measures, learner, vector_to_array("_both")[1], 0.5, folds, carry)


def out_of_fold_amounts(df: DataFrame, key: str, amount: str, categories: Sequence[str], measures: Sequence[str],
                        sizes: Sequence[str] = (), folds: int = FOLDS, carry: Sequence[Column] = ()) -> DataFrame:
    """One row a row of ``df``: the key, the columns of ``carry`` and ``score``, the amount to expect.

    The model adds up effects on the amount's logarithm, so they multiply and a few huge amounts don't
    decide. Amounts grow with a power of each of ``sizes``. Missing amounts and those of 0 or less teach
    nothing; with no other fold to learn from, the estimate is 1."""
    log = lambda column: F.when(F.col(column) > 0, F.ln(F.col(column).cast("double")))
    learner = LinearRegression(featuresCol="_features", labelCol="_outcome", predictionCol="_log", regParam=1e-4,
                               standardization=False, maxIter=200)
    return out_of_fold(df, key, log(amount), categories, [*measures, *sizes], learner, F.exp("_log"), 1.0, folds, carry,
                       [F.coalesce(log(size), F.lit(0.0)) for size in sizes])
