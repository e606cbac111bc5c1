"""Resolving street keys with a live geocoder called from the executors.

Where no table of geocoder answers exists yet, the distinct keys are spread over a
capped number of partitions and each partition calls a caller-supplied resolver
through ``mapInPandas``. Every request attempt becomes one response row (street,
attempt, time, HTTP status, body) — the same shape as the stored answers — so the
answers are classified and resolved by the same Spark jobs as stored ones.

The calls are side effects, so the response rows must be written before anything
reads them twice: ``call_resolver`` is meant to be followed by a write (see
``plans.geocoding.geocode_with_resolver``); a recomputed partition would call the
service again.

Rate limit: the service allows one call per ``min_interval`` seconds overall. Time is
cut into slots, and each of the concurrent partitions has slots of its own, so no two
calls come close however the partitions start and pause. That needs workers whose clocks
agree to within ``SLACK`` seconds. A 429 answer or a failed connection is retried after
``retry_pause`` seconds, up to ``max_attempts`` attempts in all.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("street_name", T.StringType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# A resolver takes a street string and returns (HTTP status, body); it returns
# (None, None) or raises OSError when no connection was made.
Resolver = Callable[[str], tuple[int | None, str | None]]
RETRY_STATUS = 429
# A call may start so many seconds late in its slot.
SLACK = 0.05


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class Timetable:
    """The times at which one of several workers may call the service.

    Slots are ``min_interval + SLACK`` seconds apart since the epoch and go round the
    workers; a worker that misses the beginning of its slot waits for its next one.
    """

    def __init__(
        self,
        worker: int,
        workers: int,
        min_interval: float,
        clock: Callable[[], dt.datetime],
        sleep: Callable[[float], None],
    ):
        self.clock, self.sleep = clock, sleep
        self.first, self.round = worker * (min_interval + SLACK), workers * (min_interval + SLACK)
        self.last = -1

    def next_turn(self) -> dt.datetime:
        """Wait for the worker's next slot; returns the time of the call."""
        while True:
            now = self.clock()
            self.last = max(self.last + 1, math.ceil((now.timestamp() - self.first) / self.round))
            start = self.first + self.last * self.round
            self.sleep(max(0.0, start - now.timestamp()))
            now = self.clock()
            if now.timestamp() - start <= SLACK:
                return now


def _attempts(
    street: str,
    resolver: Resolver,
    max_attempts: int,
    retry_pause: float,
    next_turn: Callable[[], dt.datetime],
    sleep: Callable[[float], None],
) -> list[tuple]:
    rows: list[tuple] = []
    for attempt in range(1, max_attempts + 1):
        requested_at = next_turn()
        if rows:
            # A clock may stand still between two quick calls; a later attempt has a later time.
            requested_at = max(requested_at, rows[-1][2] + dt.timedelta(microseconds=1))
        try:
            status, body = resolver(street)
        except OSError:
            status, body = None, None
        rows.append((street, attempt, requested_at, status, body))
        if status is not None and status != RETRY_STATUS:
            break
        if attempt < max_attempts:
            sleep(retry_pause)
    return rows


def call_resolver(
    keys: DataFrame,
    make_resolver: Callable[[], Resolver],
    partitions: int = 4,
    max_attempts: int = 3,
    retry_pause: float = 5.0,
    min_interval: float = 0.3,
    clock: Callable[[], dt.datetime] | None = None,
    sleep: Callable[[float], None] | None = None,
) -> DataFrame:
    """One response row per request attempt for every key (a ``street_name`` column).

    ``make_resolver`` is called once per partition on the executor, so clients and
    sessions are created where they are used. ``clock`` and ``sleep`` default to
    the wall clock and ``time.sleep``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resolver = make_resolver()
        now = clock or _utc_now
        pause = sleep or time.sleep
        turns = Timetable(TaskContext.get().partitionId(), partitions, min_interval, now, pause)
        for batch in batches:
            rows = []
            for street in batch["street_name"]:
                rows.extend(_attempts(street, resolver, max_attempts, retry_pause, turns.next_turn, pause))
            yield pd.DataFrame(rows, columns=[f.name for f in RESPONSE_SCHEMA.fields])

    return keys.select("street_name").repartition(partitions, "street_name").mapInPandas(run, RESPONSE_SCHEMA)


def replay_resolver(keys: DataFrame, recording: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Response rows for ``keys`` from recorded answers instead of a live service.

    The n-th call with a street gets the recorded row with that ``street_name`` and
    ``call_no`` n; without one no connection is made. Each key travels with its few
    answers, so the recording is never held whole by a worker. Nothing waits.
    """
    answers = (
        recording.where(F.col("call_no").between(1, max_attempts))
        .groupBy("street_name")
        .agg(F.collect_set(F.struct("call_no", "status_code", "body")).alias("answers"))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for street, recorded in zip(batch["street_name"], batch["answers"]):
                by_call = {a["call_no"]: (a["status_code"], a["body"]) for a in (recorded if recorded is not None else ())}
                calls = itertools.count(1)

                def resolver(_: str) -> tuple[int | None, str | None]:
                    status, body = by_call.get(next(calls), (None, None))
                    return (None, None) if status is None else (status, body)

                rows.extend(_attempts(street, resolver, max_attempts, 0.0, _utc_now, lambda _: None))
            out = pd.DataFrame(rows, columns=RESPONSE_SCHEMA.names)
            yield out.astype({"attempt": "int32", "status_code": "Int32"})

    return keys.select("street_name").join(answers, "street_name", "left").mapInPandas(run, RESPONSE_SCHEMA)
