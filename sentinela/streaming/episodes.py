"""Outbreak episodes of health units, followed as notifications stream in.

An episode is a run of a unit's cases without a long gap.  A unit's state holds its cases per
day, and those days' record hashes while copies may still arrive.  The stream's
clock is the time of arrival: once no case can reach an episode any more, it is stored as
final and forgotten.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sentinela.functions.weeks import utc_date
from sentinela.operators.clean import accepted_notifications
from sentinela.schema import EXPORT_COLUMNS, MUNICIPALITY, UNIT
from sentinela.streaming.notifications import BATCH, change_log_sink, notification_stream, read_log, run_stream

MAX_DELAY = 60
GAP_DAYS = 14
MIN_CASES = 10
#: How far behind the latest arrival seen an extract may come.
LATENESS = "7 days"
DAY_MS = 86_400_000

EPISODE_COLUMNS = ["first_day", "last_day", "cases", "peak_day", "peak_cases"]
EPISODES = f"{MUNICIPALITY} long, {UNIT} long, first_day int, last_day int, cases long, peak_day int, peak_cases long, final boolean"


def runs(days: list[int], gap: int) -> list[list[int]]:
    """Sorted ``days`` cut wherever neighbors are more than ``gap`` apart."""
    found: list[list[int]] = []
    for day in days:
        if found and day - found[-1][-1] <= gap:
            found[-1].append(day)
        else:
            found.append([day])
    return found


def follow_unit(max_delay: int, gap: int, least: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The update of one unit's state: takes in new cases and yields all its episodes that aren't stored as final yet."""

    def follow(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        cases, hashes = pickle.loads(state.get[0]) if state.exists else ({}, {})
        hashes = defaultdict(set, hashes)
        for part in [] if state.hasTimedOut else rows:
            for day, digest in zip(part["day"].tolist(), part["digest"].tolist()):
                if digest not in hashes[day]:
                    hashes[day].add(digest)
                    cases[day] = cases.get(day, 0) + 1
        today = state.getCurrentWatermarkMs() // DAY_MS
        found, open_until = [], []
        for run in runs(sorted(cases), gap):
            end = run[-1] + gap + max_delay
            peak = max(run, key=lambda d: (cases[d], -d))
            total = sum(cases[d] for d in run)
            if total >= least:
                found.append((*key, run[0], run[-1], total, peak, cases[peak], end < today))
            if end < today:
                for day in run:
                    del cases[day]
            else:
                open_until.append(end + 1)
        if open_until:
            state.update((pickle.dumps((cases, {d: h for d, h in hashes.items() if d in cases and d + max_delay >= today})),))
            state.setTimeoutTimestamp(max(min(open_until) * DAY_MS, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        yield pd.DataFrame(found, columns=[MUNICIPALITY, UNIT, *EPISODE_COLUMNS, "final"])

    return follow


def stream_outbreak_episodes(
    spark: SparkSession, landing: str, municipalities: DataFrame, out: str, checkpoint: str,
    max_delay: int = MAX_DELAY, gap_days: int = GAP_DAYS, min_cases: int = MIN_CASES,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Keep the episodes at ``out`` current as extracts land, in the order they were received.

    Notifications that reach the valid counts are cases, unless they arrive more than
    ``max_delay`` days after their date; copies count once.  A unit's cases at most ``gap_days``
    apart make an episode, reported from ``min_cases`` on.  Neither the cut into batches nor a
    restart from ``checkpoint`` changes what ``read_episodes`` returns in the end.
    """
    stream = accepted_notifications(notification_stream(spark, landing, max_files_per_trigger), municipalities)
    in_time = F.datediff(utc_date(F.col("RECEIVED_AT")), "DT_NOTIFIC") <= max_delay
    cases = stream.where(in_time).withWatermark("RECEIVED_AT", LATENESS).select(
        F.col("ID_MUNICIP").alias(MUNICIPALITY), F.floor("ID_UNIDADE").alias(UNIT), F.unix_date("DT_NOTIFIC").alias("day"),
        F.xxhash64(F.array(*map(F.isnull, EXPORT_COLUMNS)), *EXPORT_COLUMNS).alias("digest"), "RECEIVED_AT")
    episodes = cases.groupBy(MUNICIPALITY, UNIT).applyInPandasWithState(
        follow_unit(max_delay, gap_days, min_cases), EPISODES, "seen binary", "update", GroupStateTimeout.EventTimeTimeout)
    writer = episodes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        change_log_sink(out, [MUNICIPALITY, UNIT, *EPISODE_COLUMNS, "final"]))
    return run_stream(writer, available_now)


def read_episodes(spark: SparkSession, path: str) -> DataFrame:
    """The episodes kept by ``stream_outbreak_episodes``: final ones, and each unit's running ones as last seen."""
    log = read_log(spark, path, EPISODES)
    latest = log.groupBy(MUNICIPALITY, UNIT).agg(F.max(BATCH).alias("latest"))
    kept = log.join(latest, [MUNICIPALITY, UNIT]).where(F.col("final") | (F.col(BATCH) == F.col("latest")))
    day = lambda c: F.date_from_unix_date(c).alias(c)
    return kept.select(MUNICIPALITY, UNIT, day("first_day"), day("last_day"), "cases", day("peak_day"), "peak_cases")
