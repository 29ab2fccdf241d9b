"""Crawl scheduling: which pages to fetch next and how often to recrawl them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.numbers import ratio
from gleanmill.functions.times import seconds_between
from gleanmill.functions.urls import host
from gleanmill.operators.pages import extract_http_links
from gleanmill.operators.polling import share_polls
from gleanmill.plans.pages.content import (
    summarize_fetch_history,
    get_latest_fetches,
    read_successful_fetches,
)
from gleanmill.scratch import temporary_steps
from gleanmill.sources import spread


def _count_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the referring pages of every current page and link target, excluding self-links."""
    latest = spread(get_latest_fetches(read_successful_fetches(spark, data_dir)))
    urls = F.array_union(
        F.array("url"), F.coalesce(extract_http_links("html", "url"), F.array())
    )
    return (
        latest.select(F.col("url").alias("referrer"), F.explode(urls).alias("url"))
        .groupBy("url")
        .agg(F.count_if(F.col("referrer") != F.col("url")).alias("n_referrers"))
    )


def plan_next_crawl(
    spark: SparkSession, data_dir: str, visits_per_host: int = 5, prior_days: int = 30
) -> DataFrame:
    """Allocate each host's daily crawl budget across its known pages to keep the most linked fresh.

    A page is known if it has been fetched or a current page links to it. Its weight is
    ``n_referrers + 1``. ``changes_per_day`` is the observed change rate, smoothed with a prior of
    one change in ``prior_days``. ``due_in_days`` is relative to the latest fetch across all pages.
    It is 0 for a page that is overdue or has no dated fetch yet, and null for one that changes too
    often to be allocated any ``visits_per_day``.
    """
    if prior_days < 1:
        raise ValueError("prior_days must be at least 1")
    change_rate = (F.zeroifnull("n_changes") + 1) / (
        F.zeroifnull("days_watched") + prior_days
    )
    with temporary_steps() as keep:
        pages = keep(
            summarize_fetch_history(spark, data_dir)
            .join(_count_referrers(spark, data_dir), "url", "full")
            .select(
                "url",
                host("url").alias("host"),
                F.zeroifnull("n_referrers").alias("n_referrers"),
                F.zeroifnull("n_fetches").alias("n_fetches"),
                change_rate.alias("changes_per_day"),
                "last_fetched_at",
            )
        )
    weighted = pages.withColumn("weight", F.col("n_referrers") + 1)
    schedule = share_polls(
        weighted, ["host"], "url", "weight", "changes_per_day", visits_per_host
    )

    as_of = pages.agg(F.max("last_fetched_at")).scalar()
    poll_rate = F.col("poll_rate")
    age = ratio(seconds_between("last_fetched_at", as_of), F.lit(86400))
    due = F.when(age.isNull(), 0.0).when(
        poll_rate > 0, F.greatest(1 / poll_rate - age, F.lit(0.0))
    )
    return schedule.select(
        *pages.columns, poll_rate.alias("visits_per_day"), due.alias("due_in_days")
    )
