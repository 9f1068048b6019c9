"""Reporting delay on small made-up notifications."""

import datetime as dt

from builders import case, municipalities, notifications
from sentinela.operators.delay import reporting_delay_profile


def landed(week, notified, days, **more):
    """A made-up case that landed ``days`` after its notification date."""
    at = dt.datetime.combine(notified, dt.time(12)) + dt.timedelta(days=days)
    return case(521880, 2000001.0, week) | {"DT_NOTIFIC": notified, "RECEIVED_AT": at} | more


def test_horizons_count_first_arrivals_and_wait_until_they_have_passed(spark):
    old, new = dt.date(2014, 1, 6), dt.date(2014, 3, 3)
    rows = [
        landed(201402, old, 3), landed(201402, old, 10, EXTRACT_ID=2),  # the same case, sent twice
        landed(201402, old, 14, CS_SEXO=1), landed(201402, old, 40, CS_SEXO=2),
        landed(201410, new, 2), landed(201410, new, 19, CS_SEXO=1),  # the last arrival: Saturday, 22 March
    ]
    rows[-1]["RECEIVED_AT"] = dt.datetime(2014, 3, 22, 12)
    found = {r.year_week: r for r in reporting_delay_profile(notifications(spark, rows), municipalities(spark, [521880])).collect()}
    assert tuple(found[201402])[2:] == (3, 1, 2, 2, 3, 40)
    assert tuple(found[201410])[2:] == (2, 1, 1, None, None, 19)


def test_no_notifications_have_no_profile(spark):
    assert reporting_delay_profile(notifications(spark, []), municipalities(spark, [521880])).count() == 0


def test_whole_records_are_not_shuffled(spark, capsys):
    reporting_delay_profile(notifications(spark, [landed(201402, dt.date(2014, 1, 6), 3)]), municipalities(spark, [521880])).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("ID_AGRAVO" in line for line in exchanges)
