"""Leads, cases, sales activities and email campaigns.

Leads, cases and activities arrive as one table of CRM records.  Email send
events and keyword statistics are not among the landed tables; their reports
are plain functions of such extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_date, utc_date_of_micros
from strata.plans.crm import opportunities_snapshot_sync
from strata.plans.settings import AS_OF
from strata.sources.tables import read_table

QUEUE_PREFIX = "00G"
ESCALATED = "Escalated"


def lead_responses(records: DataFrame) -> DataFrame:
    """One row per lead: the first activity at or after its creation, hours to it, and conversion.

    Activities recorded before the lead existed are no response to it, so each
    lead looks forward in time; without a later activity the response is NULL.
    """
    leads = records.where(F.col("record_type") == "Lead")
    touches = records.where(F.col("record_type").isin("Event", "Task") & F.col("who_id").isNotNull()).select(
        F.col("who_id").alias("record_id"), F.col("created_date").alias("touched_at"))
    first = (leads.select("record_id", "created_date").join(touches, "record_id").where(F.col("touched_at") >= F.col("created_date"))
             .groupBy("record_id").agg(F.min("touched_at").alias("first_response")))
    hours = (F.unix_micros("first_response") - F.unix_micros("created_date")) / F.lit(3.6e9)
    converted = F.coalesce("is_converted", F.lit(False))
    return leads.join(first, "record_id", "left").select(
        "record_type", "record_id", "owner_id", "created_date", "lead_source", "country", "first_response", hours.alias("response_hours"),
        converted.alias("is_converted"), F.when(converted, F.datediff("converted_date", utc_date("created_date"))).alias("days_to_convert"),
        F.col("converted_opportunity_id").alias("opportunity_id"))


def case_ages(records: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per case: days open until closed or ``as_of``, whether a person holds it, and whether it escalated."""
    closed = F.coalesce("is_closed", F.lit(False))
    until = F.when(closed, utc_date("closed_date")).otherwise(F.lit(as_of).cast("date"))
    return records.where(F.col("record_type") == "Case").select(
        "record_type", "record_id", "owner_id", "created_date", "priority", "status", closed.alias("is_closed"),
        (~F.col("owner_id").startswith(QUEUE_PREFIX)).alias("is_assigned"), (F.coalesce("status", F.lit("")) == ESCALATED).alias("is_escalated"),
        F.datediff(until, utc_date("created_date")).alias("age_days"))


def sales_activities(records: DataFrame, as_of=AS_OF) -> DataFrame:
    """Events and tasks as one feed.

    A task has a status; an event is Completed after its last day, In Progress
    while it runs and Planned before.  Activities without a day stay Planned.
    """
    today = F.lit(as_of).cast("date")
    is_event = F.col("record_type") == "Event"
    by_date = (F.when(F.coalesce("end_date", "activity_date") < today, "Completed").when(F.col("activity_date") <= today, "In Progress")
               .otherwise("Planned"))
    return records.where(F.col("record_type").isin("Event", "Task")).select(
        "record_type", "record_id", "owner_id", "created_date", F.when(is_event, by_date).otherwise(F.col("status")).alias("status"),
        F.col("who_id").alias("lead_id"), F.col("what_id").alias("opportunity_id"), "subject", "activity_date")


def leads_cases_activities(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Every lead with its response and conversion, case with its age, and sales activity, one row each.

    Columns that a kind of record lacks are NULL.  Leads and activities show the
    current stage and amount of the opportunity that they led to or belong to.
    """
    records = read_table(spark, data_dir, "crm_records")
    rows = lead_responses(records).unionByName(case_ages(records, as_of), allowMissingColumns=True).unionByName(
        sales_activities(records, as_of), allowMissingColumns=True)
    opportunities = opportunities_snapshot_sync(spark, data_dir).select(
        "opportunity_id", F.col("stage_name").alias("opportunity_stage"), F.col("amount").alias("opportunity_amount"),
        F.col("currency_iso_code").alias("opportunity_currency"))
    return rows.join(opportunities, "opportunity_id", "left")


def case_metrics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Open, closed, assigned and escalated cases and their ages by priority."""
    closed = F.col("is_closed")
    return case_ages(read_table(spark, data_dir, "crm_records"), as_of).groupBy("priority").agg(
        F.count_if(~closed).alias("n_open"), F.count_if(closed).alias("n_closed"), F.count_if("is_escalated").alias("n_escalated"),
        F.count_if("is_assigned").alias("n_assigned"), F.avg(F.when(~closed, F.col("age_days"))).alias("avg_age_days"),
        F.avg(F.when(closed, F.col("age_days"))).alias("avg_resolution_days"))


def email_performance(events: DataFrame, utc_offset_hours: int = -6) -> DataFrame:
    """Per send job: messages sent, delivered, opened, clicked, bounced and unsubscribed, with rates in percent.

    ``events`` of all kinds arrive as one tagged table (job_id, event_type,
    subscriber, event_time): sent, open, click, bounce and unsubscribe.  Open and
    click rates count each subscriber once.  ``sched_date`` is the day of the first
    event at the sender's fixed offset from UTC.
    """
    is_a = lambda kind: F.col("event_type") == kind
    unique = lambda kind: F.count_distinct(F.when(is_a(kind), F.col("subscriber")))
    jobs = events.groupBy("job_id").agg(
        F.min("event_time").alias("first"), *[F.count_if(is_a(k)).alias(f"n_{k}") for k in ("sent", "open", "click", "bounce", "unsubscribe")],
        unique("open").alias("n_unique_open"), unique("click").alias("n_unique_click"))
    rate = lambda part, whole: F.try_divide(100.0 * F.col(part), F.col(whole))
    return (jobs.withColumn("n_delivered", F.greatest(F.col("n_sent") - F.col("n_bounce"), F.lit(0)))
            .withColumn("delivery_rate", F.try_divide(100.0 * (F.col("n_sent") - F.col("n_bounce")), F.col("n_sent"))).select(
                "job_id", utc_date_of_micros(F.unix_micros("first"), utc_offset_hours).alias("sched_date"), "n_sent", "n_open", "n_unique_open",
                "n_click", "n_unique_click", "n_bounce", "n_unsubscribe", "n_delivered", "delivery_rate",
                rate("n_unique_open", "n_delivered").alias("open_rate"), rate("n_unique_click", "n_delivered").alias("click_rate"),
                rate("n_bounce", "n_sent").alias("bounce_rate"), rate("n_unsubscribe", "n_sent").alias("unsubscribe_rate")))


def micros_to_units(c: str, scale: int = 6):
    """Platform money in micros (``scale`` 6) or nanos (9) as currency units."""
    return F.col(c).cast("double") / F.lit(10.0 ** scale)


def keywords_daily(stats: DataFrame) -> DataFrame:
    """Keyword metrics per day with cost in currency units (cost is reported in micros)."""
    return stats.groupBy("date", "campaign_id", "ad_group_id", "keyword").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum(micros_to_units("cost_micros")).alias("cost"))
