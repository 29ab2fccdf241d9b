from datetime import timedelta

from pyspark.sql import functions as F

from gleanmill.functions.times import instant
from gleanmill.sources import SCHEMAS
from gleanmill.streaming import arrivals
from tests.support import assert_same_rows, parse_time

DELAY = timedelta(minutes=10)


def test_duplicate_key_within_watermark_is_dropped(spark, landing):
    def run():
        stream = arrivals.ingest_stream(
            spark, str(landing.folder), SCHEMAS["events"], ["event_id"], "ts", DELAY
        )
        return arrivals.append_to_table(stream, str(landing.output), "events")

    landing.deliver("events", [{"event_id": 1, "ts": parse_time("02:30")}] * 2)
    run()
    landing.deliver(
        "events", [{"event_id": i, "ts": parse_time("02:39")} for i in (1, 2)]
    )
    assert_same_rows(
        run().select("event_id", "ts"),
        [(1, parse_time("02:30")), (2, parse_time("02:39"))],
    )


def test_rows_dropped_early_in_a_long_backlog_are_logged(
    spark, landing, monkeypatch, caplog
):
    monkeypatch.setattr(arrivals, "_REPORTED_BATCHES", 3)
    monkeypatch.setattr(arrivals, "_SECONDS_BETWEEN_REPORTS", 0.01)
    times = ["12:00", "12:01", "09:00", "12:02", "12:03", "12:04", "09:01"]
    landing.deliver(
        "events",
        *[[{"event_id": i, "ts": parse_time(time)}] for i, time in enumerate(times)],
    )
    events = arrivals.read_file_stream(spark, str(landing.folder), SCHEMAS["events"], 1)
    stream = arrivals.drop_replays(events, ["event_id"], "ts", DELAY)
    assert arrivals.append_to_table(stream, str(landing.output), "events").count() == 5
    assert "2 rows came too far out of order" in caplog.text


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    df = spark.range(60_000).select(F.least("id", F.lit(9)).alias("key"))
    df = df.withColumn("time", instant("2024-03-10"))
    df.write.parquet(f"{tmp_path}/landing")

    source_stream = arrivals.read_file_stream(spark, f"{tmp_path}/landing", df.schema)
    stream = arrivals.drop_replays(source_stream, ["key"], "time", DELAY)
    writer = arrivals.create_checkpointed_writer(
        stream, str(tmp_path), "flood"
    ).trigger(availableNow=True)
    query = writer.start(f"{tmp_path}/table")
    query.awaitTermination()

    assert spark.read.parquet(f"{tmp_path}/table").count() == 10
    metrics = query.recentProgress[0].stateOperators[0].customMetrics
    assert metrics["numDroppedDuplicateRows"] < 600
