"""Logistic regression that handles nulls, unseen categories and single-class training data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total

# Precision of the Gaussian prior on each coefficient (L2 regularisation). It stabilises estimates
# for small samples and rare categories, and its effect diminishes as the training set grows.
_PRIOR_PRECISION = 10.0


def fit_logistic(
    train_df: DataFrame,
    label: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    weight: str | None = None,
    num_features: int = 2**16,
) -> Callable[[DataFrame], DataFrame]:
    """Fit on all training rows and return a scoring function that adds a ``probability`` column.

    Values of ``categorical_columns`` are hashed into ``num_features`` buckets, so any cardinality
    is supported. ``numeric_columns`` should be centred, since nulls are imputed with 0. With
    single-class training data every row gets that label as its probability; with no data, 0.
    """
    sample_weight = F.col(weight) if weight else F.lit(1)
    examples = train_df.withColumns(
        {"_label": F.col(label).cast("int"), "_cases": sample_weight}
    )
    total_weight, positive_weight = examples.agg(
        total("_cases"), total(F.expr("_cases * _label"))
    ).first()
    if positive_weight in (0, total_weight):
        return lambda df: df.withColumn(
            "probability", F.lit(float(positive_weight > 0))
        )

    numeric = {
        f"_number_{n}": F.zeroifnull(F.col(n).cast("double")) for n in numeric_columns
    }
    categorical = {
        f"_level_{n}": F.coalesce(F.col(n).cast("string"), F.lit(""))
        for n in categorical_columns
    }
    hasher = FeatureHasher(
        numFeatures=num_features,
        inputCols=[*numeric, *categorical],
        outputCol="_features",
    )

    def with_features(df: DataFrame) -> DataFrame:
        return hasher.transform(df.withColumns(numeric | categorical))

    model = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_cases",
        regParam=_PRIOR_PRECISION / total_weight,
        standardization=False,
    ).fit(with_features(examples))

    def score(df: DataFrame) -> DataFrame:
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        return model.transform(with_features(df)).select(*df.columns, probability)

    return score
