"""Per-meter statistics, resampling and imputation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.numbers import finite
from gleanmill.models.regression import estimate_by_group
from gleanmill.operators.distributions import find_outliers
from gleanmill.operators.segments import steady_segments
from gleanmill.operators.summaries import correlate
from gleanmill.operators.timeseries import resample, window_metrics
from gleanmill.sources import read_table

# Tolerance so floating-point error does not flag a reading exactly on an IQR fence.
FENCE_MARGIN = 1e-6

_SUNDAY = 6


def correlate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and least-squares fit of power against temperature per meter."""
    return correlate(read_table(spark, data_dir, "readings"), ["series"], "x", "y")


def sliding_reading_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each meter's power over six-hour windows that slide every two hours."""
    power = finite("y")
    measures = {
        "n_readings": F.count("*"),
        "n_values": F.count(power),
        "min_y": F.min(power),
        "max_y": F.max(power),
        "mean_y": F.avg(power),
    }
    readings = read_table(spark, data_dir, "readings")
    return window_metrics(
        readings,
        ["series"],
        "ts",
        timedelta(hours=6),
        measures,
        slide=timedelta(hours=2),
    )


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings more than 1.5 interquartile ranges outside their meter's quartiles."""
    readings = read_table(spark, data_dir, "readings").select(
        "reading_id", "series", "y"
    )
    return find_outliers(readings, ["series"], "y", margin=FENCE_MARGIN)


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each meter's power to an hourly grid by interpolation, so meters are comparable."""
    readings = read_table(spark, data_dir, "readings").filter(all_not_null("series"))
    return resample(
        readings, ["series"], "ts", "y", timedelta(hours=1), tie_break="reading_id"
    )


def find_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points by splitting each meter's series into segments of steady power.

    A change point must reduce the cost by more than ``penalty``, which grows with the meter's
    noise. The segmentation cost is within 1% of the optimum.
    """
    readings = read_table(spark, data_dir, "readings").filter(all_not_null("series"))
    return steady_segments(readings, ["series"], "ts", "y", tie_break="reading_id")


def impute_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing power readings with a per-meter linear regression on temperature.

    Sundays are held out from training, so their predicted and actual values can be compared to
    evaluate the imputation.
    """
    power = F.col("y")
    readings = read_table(spark, data_dir, "readings").withColumns(
        {"x": finite("x"), "y": finite("y")}
    )
    is_training = power.isNotNull() & ~F.weekday("ts").eqNullSafe(_SUNDAY)
    return estimate_by_group(readings, ["series"], "x", "y", is_training).select(
        "reading_id",
        is_training.alias("is_training"),
        power.isNull().alias("is_imputed"),
        F.col("estimate").alias("y_estimate"),
        F.coalesce(power, "estimate").alias("y_filled"),
    )
