"""Ledger and monthly usage jobs compared with SQL restatements of their rules."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from fillwise.operators import ledger as L
from fillwise.operators import usage as U
from fillwise.plans import jobs

CASES = [
    (jobs.ingest_ledger, L.INGEST_LEDGER_SQL),
    (jobs.ledger_rejects, L.LEDGER_REJECTS_SQL),
    (jobs.ingest_audit, L.INGEST_AUDIT_SQL),
    (jobs.scoped_events, L.SCOPED_EVENTS_SQL),
    (jobs.clean_plates, L.CLEAN_PLATES_SQL),
    (jobs.known_plates, L.KNOWN_PLATES_SQL),
    (jobs.monthly_vehicle_totals, U.MONTHLY_VEHICLE_TOTALS_SQL),
    (jobs.monthly_summary, U.MONTHLY_SUMMARY_SQL),
    (jobs.fleet_kpis, U.FLEET_KPIS_SQL),
    (jobs.top_consumers, U.TOP_CONSUMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_restatement(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_restatement_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
