"""CRM reports over opportunity extracts (one row per extracted version)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.operators import cdc, currency
from strata.plans.refdata import daily_fx_rates
from strata.plans.settings import AS_OF, DEFAULT_CLIENT
from strata.sources.tables import read_table

# Sales stages in pipeline order; a later stage wins a tie between versions.
STAGES = ["Prospecting", "Qualification", "Needs Analysis", "Proposal", "Negotiation",
          "Closed Won", "Closed Lost"]
TRACKED = ["stage_name", "amount", "probability", "close_date", "owner_id", "is_deleted"]


def stage_rank(c: str = "stage_name") -> Column:
    expr = F.lit(0)
    for i, stage in enumerate(STAGES, start=1):
        expr = F.when(F.col(c) == stage, F.lit(i)).otherwise(expr)
    return expr


def _tie_order() -> list[Column]:
    return [F.coalesce(F.col("is_deleted"), F.lit(False)), F.col("amount"), stage_rank()]


def _extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "opportunities")


def opportunities_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version per opportunity; deleted opportunities removed."""
    return cdc.sync_snapshot(None, _extracts(spark, data_dir), "opportunity_id", "system_modstamp",
                             _tie_order())


def opportunities_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of successive distinct versions of the tracked attributes."""
    return cdc.scd2_history(_extracts(spark, data_dir), "opportunity_id", TRACKED, "system_modstamp",
                            _tie_order())


def opportunity_overview(spark: SparkSession, data_dir: str, client: str = DEFAULT_CLIENT) -> DataFrame:
    """Open, won and lost counts and USD values per owner and close month."""
    opp = opportunities_snapshot_sync(spark, data_dir)
    conv = currency.convert(opp, daily_fx_rates(spark, data_dir), "amount", "currency_iso_code",
                            "close_date", ["USD"], mandt=F.lit(client), out="usd_amount")
    is_open = ~F.col("is_closed")
    won = F.col("is_closed") & F.col("is_won")
    lost = F.col("is_closed") & ~F.col("is_won")
    expected = F.col("usd_amount") * F.col("probability") / 100

    def total(cond, value=F.col("usd_amount")):
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0.0))

    return conv.groupBy("owner_id", F.trunc("close_date", "month").alias("close_month")).agg(
        F.count_if(is_open).alias("n_open"), F.count_if(won).alias("n_won"), F.count_if(lost).alias("n_lost"),
        total(is_open).alias("open_value"), total(won).alias("won_value"), total(lost).alias("lost_value"),
        total(is_open, expected).alias("expected_open"))


def neglected_opportunities(spark: SparkSession, data_dir: str, as_of=AS_OF,
                            idle_days: int = 7) -> DataFrame:
    """Open opportunities idle for more than ``idle_days`` and those past their close date."""
    asof = F.lit(as_of).cast("date")
    opp = opportunities_snapshot_sync(spark, data_dir).where(~F.col("is_closed"))
    touch = F.coalesce(F.col("last_activity_date"), utc_date("created_date"))
    return (opp.select("opportunity_id", "owner_id", touch.alias("last_touch"), "close_date")
            .select("opportunity_id", "owner_id", "last_touch",
                    F.datediff(asof, "last_touch").alias("days_idle"),
                    (F.datediff(asof, "last_touch") > idle_days).alias("neglected"),
                    (F.col("close_date") < asof).alias("overdue")))


def merge_opportunity_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge an extract batch whose schema gained columns; deleted rows are not reinserted."""
    return cdc.merge_evolving(target, batch, "opportunity_id", skip=F.col("is_deleted"))


# ---------------------------------------------------------------- SQL of the same results (tests)

_RANK_SQL = ("CASE stage_name " + " ".join(f"WHEN '{s}' THEN {i}" for i, s in enumerate(STAGES, start=1))
             + " ELSE 0 END")
_OPP_COLS = ("opportunity_id, account_id, name, stage_name, amount, probability, close_date, is_closed, is_won, "
             "forecast_category, currency_iso_code, lead_source, owner_id, created_date, last_activity_date, "
             "system_modstamp")
_PAYLOAD = ", ".join(f"{c} {{d}}" for c in _OPP_COLS.split(", ")[1:] + ["is_deleted"])

OPPORTUNITIES_SNAPSHOT_SYNC_SQL = f"""
SELECT {_OPP_COLS} FROM opportunities
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC,
    coalesce(is_deleted, false) DESC, amount DESC NULLS LAST, {_RANK_SQL} DESC,
    {_PAYLOAD.format(d='DESC NULLS LAST')}) = 1
   AND NOT coalesce(is_deleted, false)
"""

OPPORTUNITIES_HISTORY_SCD2_SQL = f"""
WITH d AS (
  SELECT * FROM opportunities
  QUALIFY row_number() OVER (PARTITION BY opportunity_id, system_modstamp ORDER BY
      coalesce(is_deleted, false) DESC, amount DESC NULLS LAST, {_RANK_SQL} DESC,
      {_PAYLOAD.format(d='DESC NULLS LAST')}) = 1),
o AS (SELECT *,
             lag({{'a': stage_name, 'b': amount, 'c': probability, 'd': close_date, 'e': owner_id, 'f': is_deleted}})
               OVER (PARTITION BY opportunity_id ORDER BY system_modstamp) AS prev,
             {{'a': stage_name, 'b': amount, 'c': probability, 'd': close_date, 'e': owner_id, 'f': is_deleted}} AS cur
      FROM d),
s AS (SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM cur),
n AS (SELECT *, lead(system_modstamp) OVER (PARTITION BY opportunity_id ORDER BY system_modstamp) AS nxt FROM s)
SELECT opportunity_id, stage_name, amount, probability, close_date, owner_id, is_deleted,
       system_modstamp AS valid_from,
       CASE WHEN nxt IS NULL AND coalesce(is_deleted, false) THEN system_modstamp ELSE nxt END AS valid_to,
       nxt IS NULL AND NOT coalesce(is_deleted, false) AS is_current
FROM n
"""

NEGLECTED_OPPORTUNITIES_SQL = f"""
WITH o AS (SELECT *, coalesce(last_activity_date, CAST(created_date AS DATE)) AS last_touch
           FROM ({OPPORTUNITIES_SNAPSHOT_SYNC_SQL}) s WHERE NOT is_closed)
SELECT opportunity_id, owner_id, last_touch, CAST(DATE '2024-12-31' - last_touch AS INTEGER) AS days_idle,
       DATE '2024-12-31' - last_touch > 7 AS neglected, close_date < DATE '2024-12-31' AS overdue
FROM o
"""


def _overview_sql() -> str:
    from strata.plans.refdata import DAILY_FX_RATES_SQL
    return f"""
WITH d AS ({DAILY_FX_RATES_SQL}),
o AS ({OPPORTUNITIES_SNAPSHOT_SYNC_SQL}),
j AS (SELECT o.*, amount * CASE WHEN currency_iso_code = 'USD' THEN 1.0 ELSE d.rate END AS usd
      FROM o LEFT JOIN d ON d.mandt = '100' AND d.kurst = 'M' AND d.fcurr = o.currency_iso_code
        AND d.tcurr = 'USD' AND d.date = o.close_date AND d.fcurr <> d.tcurr)
SELECT owner_id, CAST(date_trunc('month', close_date) AS DATE) AS close_month,
       count(*) FILTER (WHERE NOT is_closed) AS n_open,
       count(*) FILTER (WHERE is_closed AND is_won) AS n_won,
       count(*) FILTER (WHERE is_closed AND NOT is_won) AS n_lost,
       coalesce(sum(usd) FILTER (WHERE NOT is_closed), 0) AS open_value,
       coalesce(sum(usd) FILTER (WHERE is_closed AND is_won), 0) AS won_value,
       coalesce(sum(usd) FILTER (WHERE is_closed AND NOT is_won), 0) AS lost_value,
       coalesce(sum(usd * probability / 100) FILTER (WHERE NOT is_closed), 0) AS expected_open
FROM j GROUP BY 1, 2
"""


OPPORTUNITY_OVERVIEW_SQL = _overview_sql()
