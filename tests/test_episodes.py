"""Streamed outbreak episodes against plain Python; all notifications are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from builders import municipalities, notifications

from sentinela.session import work_dir
from sentinela.streaming.episodes import read_episodes, stream_outbreak_episodes

UTC = dt.timezone.utc
START = dt.date(2015, 1, 4)


def made_up_rows():
    rng = random.Random(9)
    rows = []
    for unit in (1000001.0, 1000002.0, 1000003.0, 77.0):
        for begin in rng.sample(range(0, 500, 20), 9):
            for _ in range(rng.randrange(4, 25)):
                day = START + dt.timedelta(days=begin + int(rng.expovariate(0.1)))
                landed = day + dt.timedelta(days=int(rng.expovariate(0.04)))
                row = {"ID_MUNICIP": 5, "ID_UNIDADE": unit, "SEM_NOT": 201501, "DT_NOTIFIC": day, "NU_IDADE_N": float(len(rows))}
                for again in [0, 7] if rng.random() < 0.1 else [0]:
                    received = dt.datetime.combine(landed + dt.timedelta(days=again), dt.time(rng.randrange(24)), UTC)
                    rows.append({**row, "RECEIVED_AT": received, "EXTRACT_ID": (received.date() - START).days // 7})
    return rows


def brute_force(rows):
    days = defaultdict(set)
    for r in rows:
        if r["ID_UNIDADE"] > 1e6 and (r["RECEIVED_AT"].date() - r["DT_NOTIFIC"]).days <= 60:
            days[int(r["ID_UNIDADE"])].add((r["DT_NOTIFIC"], r["NU_IDADE_N"]))
    found = []
    for unit, cases in days.items():
        run = []
        for day in [*sorted(d for d, _ in cases), dt.date.max]:
            if run and (day - run[-1]).days > 14:
                if len(run) >= 10:
                    peak, n = min(Counter(run).items(), key=lambda x: (-x[1], x[0]))
                    found.append((5, unit, run[0], run[-1], len(run), peak, n))
                run = []
            run.append(day)
    return sorted(found)


@pytest.mark.parametrize("stops", [[1000], [20, 45, 1000]])
def test_episodes_do_not_depend_on_batches_or_restarts(spark, stops):
    rows, munis = made_up_rows(), municipalities(spark, [5])
    landing, out, checkpoint = (work_dir(spark, f"episodes-{x}") for x in ("landing", "out", "checkpoint"))
    done = -1
    for stop in stops:
        extracts = sorted({r["EXTRACT_ID"] for r in rows if done < r["EXTRACT_ID"] <= stop})
        for i in range(0, len(extracts), 12):
            part = [r for r in rows if r["EXTRACT_ID"] in extracts[i:i + 12]]
            notifications(spark, part).coalesce(1).write.parquet(f"{landing}/e{extracts[i]:04}")
        done = stop
        stream_outbreak_episodes(spark, f"{landing}/*", munis, out, checkpoint, max_files_per_trigger=len(stops))
    want = brute_force(rows)
    assert len(want) > 8 and sorted(map(tuple, read_episodes(spark, out).collect())) == want
    log = spark.read.parquet(out)
    assert log.where("final").count() == log.where("final").distinct().count() > 3
