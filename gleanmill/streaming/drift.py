"""Streaming alerts for measurement series that drift from their baseline or become inactive.

The state of each series holds a few running statistics and buffers measurements until the watermark
passes them. They are processed in event-time order, so alerts do not depend on arrival order, batch
boundaries or restarts. An event-time timeout handles series that receive no further measurements.
"""

import sys
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.numbers import clamp, finite
from gleanmill.functions.times import epoch_micros, instant, to_ntz
from gleanmill.streaming.arrivals import with_event_time

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Watermarks cannot precede the lower bound, and pandas timestamps cannot exceed the upper bound.
_TIMESTAMP_RANGE = ("1970-01-02", "2262-01-01")
_MICROSECOND = timedelta(microseconds=1)
_PENDING_DTYPE = np.dtype([("micros", "<i8"), ("id", "<i8"), ("value", "<f8")])
_STATE_SCHEMA = """
    waiting binary, last_micros long, last_id long, n_baseline long, mean double, squares double,
    high double, low double"""
_ALERT_FIELDS = {"id": "long", "kind": "string", "micros": "long", "score": "double"}


class DriftRule(NamedTuple):
    """A two-sided CUSUM test (Page, 1954), run on segments split at gaps over ``max_pause``.

    A segment's first ``n_baseline`` values determine its mean and standard deviation, the latter
    floored at ``min_deviation``. Each later value's z-score is added to the upper sum and
    subtracted from the lower sum. Both are also reduced by ``slack`` and floored at 0. A sum above
    ``limit`` raises an alert and resets both.
    """

    n_baseline: int
    max_pause: timedelta
    slack: float = 0.5
    limit: float = 5.0
    min_deviation: float = 1.0


def detect_drift(
    stream: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    id_col: str,
    rule: DriftRule,
    delay: timedelta,
) -> DataFrame:
    """Return a stream of alerts with the source row's id, ``kind``, key, ``alert_ts`` and ``score``.

    A ``high`` or ``low`` alert has the measurement's timestamp and the cumulative sum as its score.
    A segment's last measurement raises ``silent`` once ``max_pause`` has elapsed. Rows may arrive
    up to ``delay`` out of order, and an alert is emitted once the watermark passes it. The integer
    ``id_col`` breaks timestamp ties. Rows with a null key, time or id, or without a finite value,
    are ignored.
    """
    if rule.n_baseline < 2 or rule.min_deviation <= 0:
        raise ValueError(
            "a baseline needs at least two values and a positive deviation"
        )
    measurements = stream.where(
        all_not_null(key, time_col, id_col, finite(value_col))
    ).select(
        F.col(key).alias("series"),
        F.col(id_col).cast("long").alias("id"),
        F.col(value_col).cast("double").alias("value"),
        epoch_micros(time_col).alias("micros"),
        clamp(F.col(time_col), *map(instant, _TIMESTAMP_RANGE)).alias("clock"),
    )
    fields = _ALERT_FIELDS | {
        "series": measurements.schema["series"].dataType.simpleString()
    }
    alerts = (
        with_event_time(measurements, "clock", delay)
        .drop("clock")
        .groupBy("series")
        .applyInPandasWithState(
            partial(_update_drift_state, rule),
            ", ".join(f"{name} {data_type}" for name, data_type in fields.items()),
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    projected = alerts.select(
        "id", "kind", "series", to_ntz(F.timestamp_micros("micros")), "score"
    )
    return projected.toDF(id_col, "kind", key, "alert_ts", "score")


@dataclass
class _CusumState:
    """Running CUSUM statistics for the measurements processed in the current segment."""

    last_micros: int | None = None
    last_id: int | None = None
    n_baseline: int = 0
    mean: float = 0.0
    squares: float = 0.0
    high: float = 0.0
    low: float = 0.0

    def deadline(self, rule: DriftRule) -> float:
        """Return the latest event time at which a measurement can extend the segment."""
        return (
            np.inf
            if self.last_id is None
            else self.last_micros + rule.max_pause // _MICROSECOND
        )

    def pass_time(self, rule: DriftRule, micros: int) -> Iterator[tuple]:
        """Emit a ``silent`` alert and reset the state if ``micros`` is past the deadline."""
        if self.deadline(rule) < micros:
            yield self.last_id, "silent", self.deadline(rule), np.nan
            self.__init__()

    def judge(
        self, rule: DriftRule, micros: int, row_id: int, value: float
    ) -> Iterator[tuple]:
        yield from self.pass_time(rule, micros)
        self.last_micros, self.last_id, residual = micros, row_id, value - self.mean
        if self.n_baseline < rule.n_baseline:
            self.n_baseline += 1
            self.mean += residual / self.n_baseline
            self.squares += abs(residual * (value - self.mean))
            return
        residual /= max(
            (self.squares / (self.n_baseline - 1)) ** 0.5, rule.min_deviation
        )
        self.high = max(0.0, self.high + residual - rule.slack)
        self.low = max(0.0, self.low - residual - rule.slack)
        score, kind = max((self.high, "high"), (self.low, "low"))
        if score > rule.limit:
            yield row_id, kind, micros, score
            self.high = self.low = 0.0


def _update_drift_state(
    rule: DriftRule, key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Process measurements older than the watermark and set the next event-time timeout."""
    pending_bytes, *cusum_fields = state.get if state.exists else (b"",)
    chunks = [np.frombuffer(pending_bytes, _PENDING_DTYPE)]
    for pdf in () if state.hasTimedOut else arrivals:
        chunks.append(
            np.rec.fromarrays(
                [pdf[name] for name in _PENDING_DTYPE.names], _PENDING_DTYPE
            )
        )
    pending = np.concatenate(chunks)
    cusum = _CusumState(*cusum_fields)
    alerts = []
    pending = pending[np.lexsort((pending["id"], pending["micros"]))]

    if watermark := 1000 * state.getCurrentWatermarkMs():
        ready, pending = np.split(
            pending, [np.searchsorted(pending["micros"], watermark)]
        )
        alerts += [alert for row in ready.tolist() for alert in cusum.judge(rule, *row)]
        alerts += cusum.pass_time(rule, watermark)

    timeout_micros = min([cusum.deadline(rule), *pending["micros"][:1].tolist()])
    if timeout_micros == np.inf:
        state.remove()
    else:
        state.update((pending.tobytes(), *astuple(cusum)))
        state.setTimeoutTimestamp(max(timeout_micros // 1000, 1))
    if alerts:
        yield pd.DataFrame(alerts, columns=list(_ALERT_FIELDS)).assign(series=key[0])
