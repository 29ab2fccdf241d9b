"""Binary classification with logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import sum_of
from gleanmill.scratch import materialize


def fit_classifier(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    prior_variance: float = 4.0,
) -> Column:
    """Fit a classifier for the boolean ``label_col`` on non-null, numeric ``feature_cols``.

    Returns the positive-class probability as an expression over the same feature columns.
    Duplicate examples are first aggregated into one weighted row, so solver iterations are cheap
    for low-cardinality features. ``prior_variance`` regularizes coefficients on small datasets.
    If the label or all features are constant, the probability is the smoothed positive rate.
    """
    weighted_df = materialize(
        training_df.groupBy(*feature_cols, label_col).agg(F.count("*").alias("_weight"))
    )
    n_total, n_positive, *variance_flags = weighted_df.agg(
        F.zeroifnull(F.sum("_weight")),
        F.zeroifnull(F.sum(F.when(F.col(label_col), F.col("_weight")))),
        *[F.min(name) < F.max(name) for name in feature_cols],
    ).first()
    varying_cols = [
        name for name, has_variance in zip(feature_cols, variance_flags) if has_variance
    ]
    if not varying_cols or n_positive in (0, n_total):
        return F.lit((n_positive + 1) / (n_total + 2))

    regression = LogisticRegression(
        featuresCol="_features",
        labelCol=label_col,
        weightCol="_weight",
        regParam=1 / (prior_variance * n_total),
        standardization=False,
        tol=1e-4,
    )
    vectors = VectorAssembler(inputCols=varying_cols, outputCol="_features").transform(
        weighted_df
    )
    model = regression.fit(
        vectors.withColumn(label_col, F.col(label_col).cast("double"))
    )
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(varying_cols, model.coefficients)
    ]
    return 1 / (1 + F.exp(-(sum_of(terms) + model.intercept)))
