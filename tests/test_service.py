"""Lead responses, case ages and the activity feed, on records made up here."""

import datetime as dt

from strata.plans import service
from strata.sources.schemas import schema

T = dt.datetime


def _records(spark, *rows):
    names = schema("crm_records").names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema("crm_records"))


def _record(kind, number, created, **fields):
    return {"record_type": kind, "record_id": number, "owner_id": "005A", "created_date": created} | fields


def test_responses_follow_the_lead(spark):
    day = T(2024, 5, 1, 12)
    records = _records(
        spark, _record("Lead", "L1", day, is_converted=True, converted_date=dt.date(2024, 5, 11)), _record("Lead", "L2", day), _record("Lead", "L3", day),
        _record("Task", "T1", day - dt.timedelta(days=3), who_id="L1"), _record("Event", "E1", day + dt.timedelta(hours=3), who_id="L1"),
        _record("Task", "T2", day + dt.timedelta(hours=9), who_id="L1"), _record("Task", "T3", day - dt.timedelta(days=1), who_id="L2"),
        _record("Task", "T4", day, who_id="L3"), _record("Task", "T5", day))
    got = {r.record_id: (r.response_hours, r.is_converted, r.days_to_convert) for r in service.lead_responses(records).collect()}
    assert got == {"L1": (3.0, True, 10), "L2": (None, False, None), "L3": (0.0, False, None)}


def test_case_ages(spark):
    records = _records(spark, _record("Case", "C1", T(2024, 12, 1), status="New", is_closed=False),
                       _record("Case", "C2", T(2024, 11, 1), status="Escalated", is_closed=True, closed_date=T(2024, 11, 11), owner_id="00G1"),
                       _record("Case", "C3", T(2024, 12, 31)))
    got = {r.record_id: (r.is_closed, r.is_assigned, r.is_escalated, r.age_days) for r in service.case_ages(records, "2024-12-31").collect()}
    assert got == {"C1": (False, True, False, 30), "C2": (True, False, True, 10), "C3": (False, True, False, 0)}


def test_activity_status(spark):
    day = dt.date
    rows = {"past": ("Event", day(2024, 5, 1), day(2024, 5, 2)), "now": ("Event", day(2024, 5, 31), day(2024, 6, 2)),
            "ahead": ("Event", day(2024, 7, 1), None), "task": ("Task", day(2024, 5, 1), None)}
    records = _records(spark, *[_record(k, n, T(2024, 1, 1), activity_date=a, end_date=e, status="Deferred" if k == "Task" else None)
                                for n, (k, a, e) in rows.items()])
    got = {r.record_id: r.status for r in service.sales_activities(records, "2024-06-01").collect()}
    assert got == {"past": "Completed", "now": "In Progress", "ahead": "Planned", "task": "Deferred"}


def test_every_record_appears_once(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = service.leads_cases_activities(spark, folder)
        assert rows.count() == spark.read.parquet(f"{folder}/crm_records.parquet").count()
        assert rows.where("response_hours < 0").count() == 0 < rows.where("response_hours >= 0").count()


def test_case_metrics_count_every_case(spark, small_dir):
    counts = service.case_metrics(spark, small_dir).selectExpr("sum(n_open + n_closed)").first()[0]
    assert counts == spark.read.parquet(f"{small_dir}/crm_records.parquet").where("record_type = 'Case'").count()
