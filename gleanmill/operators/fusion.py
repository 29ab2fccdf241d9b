"""Truth discovery: resolve conflicting claims per subject and estimate source reliability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.numbers import clamp
from gleanmill.operators.joins import join_groups
from gleanmill.scratch import materialize, release, temporary_steps


def fuse_claims(
    claims: DataFrame,
    subject: str,
    source: str,
    value: str,
    n_iterations: int = 10,
    prior_error: float = 0.01,
) -> DataFrame:
    """Return each claim with its ``source_weight`` and its subject's ``n_sources`` and ``fused``.

    A claim is a single positive ``value`` per source and subject. Values are compared by ratio, so
    ``fused`` is a weighted geometric mean. Fused values and weights are updated alternately,
    starting from equal weights. A source's weight is the inverse of its mean squared log error
    against the leave-one-out fused value, so it cannot inflate its own weight. Each source is
    smoothed with one pseudo-observation whose squared error is ``prior_error``.
    """
    if n_iterations < 1 or prior_error <= 0:
        raise ValueError("need at least one iteration and a positive prior_error")
    numeric_value = F.col(value).cast("double")
    log_ratio = F.col("_offset")
    weight = F.col("source_weight")
    weighted_sum = F.col("_total")
    total_weight = F.col("_mass")
    with temporary_steps() as keep:
        claims = keep(claims.select(subject, source, value))
        subjects = materialize(
            claims.groupBy(subject).agg(
                F.count("*").alias("n_sources"),
                F.min(numeric_value).alias("_low"),
                F.max(numeric_value).alias("_high"),
            )
        )
        # Normalize by the subject's minimum to limit precision loss in the leave-one-out subtraction.
        multi_source = materialize(
            claims.join(subjects.filter("n_sources > 1"), subject).select(
                subject, source, F.log(numeric_value / F.col("_low")).alias("_offset")
            )
        )
        weighted_claims, recent_weights = (
            multi_source.withColumn("source_weight", F.lit(1.0)),
            [],
        )
        for _ in range(n_iterations):
            sums = weighted_claims.groupBy(subject).agg(
                F.sum(weight * log_ratio).alias("_total"), F.sum(weight).alias("_mass")
            )
            error = log_ratio - (weighted_sum - weight * log_ratio) / (
                total_weight - weight
            )
            new_weight = (F.count("*") + 1) / (F.sum(error * error) + prior_error)
            with_sums = join_groups(weighted_claims, sums, [subject], "inner")
            weights = materialize(
                with_sums.groupBy(source).agg(new_weight.alias("source_weight"))
            )
            release(*recent_weights[:-1])
            weighted_claims, recent_weights = multi_source.join(weights, source), [
                *recent_weights[-1:],
                weights,
            ]

        low, high = F.col("_low"), F.col("_high")
        fused = clamp(
            low * F.exp(F.zeroifnull(weighted_sum / total_weight)), low, high
        ).alias("fused")
        subjects = keep(
            subjects.join(sums, subject, "left").select(subject, "n_sources", fused)
        )
        weights = keep(weights)
    return (
        claims.join(subjects, subject)
        .join(weights, source, "left")
        .select(subject, source, value, "n_sources", "fused", "source_weight")
        .fillna({"source_weight": 1 / prior_error})
    )
