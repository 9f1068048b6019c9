"""Small notification tables built by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from sentinela.schema import MUNICIPALITIES_SCHEMA, NOTIFICATION_COLUMNS, NOTIFICATION_SCHEMA

RECEIVED = dt.datetime(2021, 1, 4, 12, 0, 0)


def notifications(spark, rows):
    """Notifications from dicts of a few columns; the rest are null, landing columns filled."""
    out = []
    for i, r in enumerate(rows):
        full = {c: None for c in NOTIFICATION_COLUMNS}
        full.update({"EXTRACT_ID": 1, "RECEIVED_AT": RECEIVED, "DT_NOTIFIC": dt.date(2014, 1, 1), "NU_ANO": 2014})
        full.update(r)
        out.append(tuple(full[c] for c in NOTIFICATION_COLUMNS))
    return spark.createDataFrame(out, NOTIFICATION_SCHEMA)


def municipalities(spark, ids):
    rows = [(i, f"Cidade {i}", "GO", int(str(i)[:2]), 5200, 1000) for i in ids]
    return spark.createDataFrame(rows, MUNICIPALITIES_SCHEMA)


def case(muni, unit, week, disease="A90", classification="Dengue"):
    return {"ID_MUNICIP": muni, "ID_UNIDADE": unit, "SEM_NOT": week, "ID_AGRAVO": disease, "CLASSI_FIN": classification}


# Counts of a one-city sample: unit -> {year_week: cases}.
SAMPLE_COUNTS = {
    2340690: {201304: 1},
    2589079: {201303: 1},
    3554929: {201303: 1},
    5126770: {201301: 2, 201302: 4, 201303: 2, 201304: 2, 201305: 4},
    6834477: {201303: 1, 201304: 1, 201307: 1},
}


def sample_rows():
    rows = []
    for unit, weeks in SAMPLE_COUNTS.items():
        for week, n in weeks.items():
            rows += [case(521880, float(unit), week)] * n
    return rows


def edge_rows():
    spec = [
        (521880, 2000001.0, 201352, "A90", "Dengue", 6),
        (521880, 2000001.0, 201401, "A92", "Chikungunya", 11),
        (521880, 2000001.0, 202101, "A920", "Discarded/Inconclusive", 1),
        (521880, 1000000.0, 201401, "A90", None, 5),
        (521880, 999999.0, 201252, "A90", "Dengue", 1),
        (521880, 689.0, 201401, "A90", "Dengue", 1),
        (521880, None, 201401, "A90", "Dengue", 1),
        (520870, 2000001.0, 201401, "A90", "Dengue", 10),
    ]
    rows = []
    for muni, unit, week, disease, cls, copies in spec:
        rows += [case(muni, unit, week, disease, cls)] * copies
    return rows
