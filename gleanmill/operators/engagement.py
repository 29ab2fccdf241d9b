"""Engagement metrics for actors such as accounts. Rows with a null actor or time are excluded."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanmill.functions.columns import alias_columns, all_not_null
from gleanmill.functions.numbers import ratio
from gleanmill.functions.times import month_start, seconds_between, week_start
from gleanmill.operators.joins import join_groups
from gleanmill.operators.ordered import OrderedGroups, lead
from gleanmill.operators.timeseries import explode_range
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize


def funnel(
    df: DataFrame,
    by: Sequence[str],
    actor: str,
    time: str,
    event_type: str,
    steps: Mapping[str, str],
) -> DataFrame:
    """Count the actors per group that reach each funnel step strictly after the previous one.

    ``steps`` maps each output column to the ``event_type`` value for that step. Matching the
    earliest qualifying event at each step is enough to determine how far an actor progresses.
    """
    if len(steps) < 2:
        raise ValueError("a funnel needs at least two steps")
    events = df.select(*by, actor, time, event_type).filter(all_not_null(actor, time))
    events = materialize(events.filter(F.col(event_type).isin(list(steps.values()))))
    actor_keys, step_dfs = [*by, actor], []
    for step_type in steps.values():
        candidates = events.filter(F.col(event_type) == step_type)
        if step_dfs:
            step_dfs[-1] = materialize(step_dfs[-1])
            candidates = join_groups(candidates, step_dfs[-1], actor_keys, "inner")
            candidates = candidates.filter(F.col(time) > F.col("_reached"))
        step_dfs.append(
            candidates.groupBy(*actor_keys).agg(F.min(time).alias("_reached"))
        )
    return (
        union_by_name(
            step_df.withColumnRenamed("_reached", name)
            for name, step_df in zip(steps, step_dfs)
        )
        .groupBy(*by)
        .agg(*[F.count(name).alias(name) for name in steps])
    )


def transitions(
    df: DataFrame,
    actor: str,
    time: str,
    tie_break: str,
    event_type: str,
    max_gap: timedelta,
) -> DataFrame:
    """Count transitions from each ``event_type`` to each ``next_kind`` within ``max_gap``.

    ``is_exit`` is true when no event follows within that time. Each transition has its count
    ``n``, its ``share`` of all transitions from that event type, and its ``mean_seconds`` duration.
    """
    events = df.select(actor, time, tie_break, event_type).filter(
        all_not_null(actor, time)
    )
    with_next = OrderedGroups(events, [actor], [time, tie_break]).scan(
        events, _next=lead(F.struct(time, event_type))
    )
    next_event = F.when(
        F.col("_next")[time] - F.col(time) <= F.lit(max_gap), F.col("_next")
    )
    seconds = seconds_between(time, next_event[time])
    return (
        with_next.groupBy(
            event_type,
            next_event[event_type].alias("next_kind"),
            next_event.isNull().alias("is_exit"),
        )
        .agg(
            F.count("*").alias("n"),
            ratio(F.sum(seconds), F.count("*")).alias("mean_seconds"),
        )
        .withColumn(
            "share", F.col("n") / F.sum("n").over(Window.partitionBy(event_type))
        )
    )


def weekly_retention(df: DataFrame, actor: str, time: str) -> DataFrame:
    """Compute ``cohort_size``, ``n_active`` and ``retention`` per ``cohort_week`` and ``week_no``.

    An actor's cohort is the week of its first event, with weeks starting on Monday. Each cohort is
    reported through the last week in the data, including weeks with no activity.
    """
    weekly_active = materialize(
        df.filter(all_not_null(actor, time))
        .select(actor, week_start(time).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(actor)))
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("n_active"))
    )

    def get_week_offset(week: Column) -> Column:
        return (F.datediff(week, "cohort_week") / 7).cast("int")

    cohorts = weekly_active.filter(F.col("week") == F.col("cohort_week")).select(
        "cohort_week", F.col("n_active").alias("cohort_size")
    )
    last_week = F.lit(weekly_active.agg(F.max("week")).first()[0])
    counts = weekly_active.select(
        "cohort_week", get_week_offset(F.col("week")).alias("week_no"), "n_active"
    )
    return (
        explode_range(cohorts, "week_no", F.lit(0), get_week_offset(last_week))
        .join(counts, ["cohort_week", "week_no"], "left")
        .fillna({"n_active": 0})
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def rolling_distinct(
    df: DataFrame, actor: str, time: str, windows: Mapping[str, int]
) -> DataFrame:
    """Compute exact rolling distinct actor counts for every ``date`` in the data's range.

    ``windows`` maps each output column to a trailing window length in days. Only an actor's latest
    visit counts on any date, which turns distinct counts into sums. Visits are aggregated by day
    and by how long they remain the latest, so only that small aggregate is exploded over the
    following days.
    """
    max_window = max(windows.values())
    day = F.col("day")
    days_until_next = F.lead(day).over(Window.partitionBy(actor).orderBy(day)) - day
    visit_counts = materialize(
        df.filter(all_not_null(actor, time))
        .select(actor, F.unix_date(F.to_date(time)).alias("day"))
        .distinct()
        .withColumn("days_latest", F.least(days_until_next, F.lit(max_window)))
        .groupBy(day, "days_latest")
        .agg(F.count("*").alias("n"))
    )
    window_sums = {
        name: F.sum(F.when(F.col("age") < days, F.col("n")))
        for name, days in windows.items()
    }
    rolling_counts = (
        visit_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_latest") - 1))
        )
        .groupBy((day + F.col("age")).alias("day"))
        .agg(*alias_columns(window_sums))
    )
    day_range = visit_counts.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    return (
        explode_range(day_range, "day", F.col("first"), F.col("last"))
        .join(rolling_counts, "day", "left")
        .select(F.date_from_unix_date(day).alias("date"), *windows)
        .fillna(0)
    )


def monthly_bridge(df: DataFrame, actor: str, time: str, value: Column) -> DataFrame:
    """Break down each ``month``'s change in the ``total`` of a value by actor activity.

    The five components sum to the change: ``new`` (an actor's first month), ``won_back``
    (reactivation after at least one inactive month), ``grown`` and ``shrunk`` (a retained actor's
    expansion or contraction), and ``lost`` (a churned actor's previous total, negated).
    """
    month = F.col("month")
    total = F.col("total")
    previous_total = F.col("before")
    totals = materialize(
        df.filter(all_not_null(actor, time))
        .groupBy(actor, month_start(time).alias("month"))
        .agg(F.zeroifnull(F.sum(value)).alias("total"))
    )
    lagged_totals = totals.select(
        actor, F.add_months(month, 1).alias("month"), total.alias("before")
    )
    is_first = month == F.min(month).over(Window.partitionBy(actor))
    actor_months = (
        union_by_name(
            [totals, lagged_totals.filter(month <= totals.agg(F.max(month)).scalar())]
        )
        .repartition(actor)
        .groupBy(actor, month)
        .agg(F.max(total).alias("total"), F.max(previous_total).alias("before"))
        .withColumn("is_first", is_first)
    )
    components = {
        "new": F.when(F.col("is_first"), total),
        "won_back": F.when(~F.col("is_first") & previous_total.isNull(), total),
        "grown": F.when(total > previous_total, total - previous_total),
        "shrunk": F.when(total < previous_total, total - previous_total),
        "lost": F.when(total.isNull(), -previous_total),
        "total": total,
    }
    sums = {
        name: F.zeroifnull(F.sum(component)) for name, component in components.items()
    }
    return actor_months.groupBy(month).agg(*alias_columns(sums))
