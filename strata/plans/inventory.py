"""Inventory reports over goods movements.

Movements are signed (``H`` negative), classified into stock categories and
summed per stock key and period with partial aggregation, so a material with
a large share of the movements is combined map-side.  Snapshots fill idle
periods with :func:`strata.operators.dense.densify_running`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import monday_week_start, safe_div, signed
from strata.operators.dense import densify_running
from strata.operators.joins import maybe_broadcast
from strata.operators.stock import remaining_layers, stock_category, total_until
from strata.plans.settings import AS_OF, SPAN_END, SPAN_START
from strata.sources.tables import read_table

MONTH_KEY = ["mandt", "matnr", "werks", "lgort", "charg", "bukrs", "insmk", "sobkz", "meins",
             "waers", "stock_category"]
WEEK_KEY = ["mandt", "matnr", "werks", "lgort", "charg", "bukrs", "meins", "waers"]
D3, D2 = "decimal(38,3)", "decimal(38,2)"


def _moves(spark: SparkSession, data_dir: str) -> DataFrame:
    moves = read_table(spark, data_dir, "stock_moves")
    return (moves.withColumn("stock_category", stock_category())
            .withColumn("signed_qty", signed("menge"))
            .withColumn("signed_amt", signed("dmbtr")))


def classify_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock category of every goods movement line."""
    return _moves(spark, data_dir).select("mblnr", "mjahr", "zeile", "matnr", "werks", "bwart",
                                          "shkzg", "stock_category")


def monthly_movement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed quantity and value per stock key and month."""
    return (_moves(spark, data_dir)
            .groupBy(*MONTH_KEY, F.trunc("budat_mkpf", "month").alias("month_start"))
            .agg(F.sum("signed_qty").cast(D3).alias("quantity"),
                 F.sum("signed_amt").cast(D2).alias("amount"),
                 F.count(F.lit(1)).alias("n_moves")))


def weekly_movement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed quantity and value per stock key and Monday week."""
    return (_moves(spark, data_dir)
            .groupBy(*WEEK_KEY, monday_week_start("budat_mkpf").alias("week_start"))
            .agg(F.sum("signed_qty").cast(D3).alias("quantity"),
                 F.sum("signed_amt").cast(D2).alias("amount"),
                 F.count(F.lit(1)).alias("n_moves")))


def _month_index(c):
    return F.year(c) * 12 + F.month(c) - 1


def _index_month(c):
    return F.make_date((c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))


def monthly_snapshots(totals: DataFrame, start=SPAN_START, end=SPAN_END,
                      previous: DataFrame | None = None) -> DataFrame:
    """Dense month x stock key grid with running quantity and value.

    ``previous`` is an earlier snapshot; its last month per key seeds the
    running balances and only later months are computed, which gives the
    same rows as a full run.
    """
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    lo, hi = s.year * 12 + s.month - 1, e.year * 12 + e.month - 1
    t = totals.withColumn("__m", _month_index("month_start")).where(F.col("__m").between(lo, hi))
    t = t.select(*MONTH_KEY, "__m", F.col("quantity").alias("month_quantity"),
                 F.col("amount").alias("month_amount"))
    seed = None
    if previous is not None:
        last = previous.agg(F.max("month_start")).first()[0]
        if last is not None:
            cut = last.year * 12 + last.month - 1
            t = t.where(F.col("__m") > cut)
            seed = previous.where(F.col("month_start") == F.lit(last)).select(
                *MONTH_KEY, "stock_quantity", "stock_amount")
            carried = seed.select(*MONTH_KEY, F.lit(cut + 1).alias("__m"),
                                  F.lit(0).cast(D3).alias("month_quantity"),
                                  F.lit(0).cast(D2).alias("month_amount"))
            # Keys idle since the previous run still need their later months.
            t = t.unionByName(carried).groupBy(*MONTH_KEY, "__m").agg(
                F.sum("month_quantity").cast(D3).alias("month_quantity"),
                F.sum("month_amount").cast(D2).alias("month_amount"))
    dense = densify_running(t, MONTH_KEY, "__m", hi,
                            {"month_quantity": "stock_quantity", "month_amount": "stock_amount"},
                            seed=seed)
    return dense.select(*MONTH_KEY, _index_month(F.col("__m")).alias("month_start"),
                        F.col("month_quantity").cast(D3), F.col("month_amount").cast(D2),
                        F.col("stock_quantity").cast(D3), F.col("stock_amount").cast(D2))


def stock_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly stock per key from its first movement month, idle months included."""
    return monthly_snapshots(monthly_movement_totals(spark, data_dir))


def stock_weekly_snapshots(spark: SparkSession, data_dir: str, end=SPAN_END) -> DataFrame:
    """Weekly (Monday) stock per key from its first movement week."""
    e = dt.date.fromisoformat(str(end))
    last_week = (e - dt.timedelta(days=e.weekday()) - dt.date(1970, 1, 1)).days
    t = (weekly_movement_totals(spark, data_dir)
         .withColumn("__w", F.unix_date("week_start"))
         .where(F.col("__w") <= last_week)
         .select(*WEEK_KEY, "__w", F.col("quantity").alias("week_quantity"),
                 F.col("amount").alias("week_amount")))
    dense = densify_running(t, WEEK_KEY, "__w", last_week,
                            {"week_quantity": "stock_quantity", "week_amount": "stock_amount"}, step=7)
    return dense.select(*WEEK_KEY, F.date_from_unix_date("__w").alias("week_start"),
                        F.col("week_quantity").cast(D3), F.col("week_amount").cast(D2),
                        F.col("stock_quantity").cast(D3), F.col("stock_amount").cast(D2))


ISSUE_TYPES = ("601", "602")
FINISHED_CONSUMPTION = ("601", "602")
RAW_CONSUMPTION = ("261", "262")


def stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """On hand (unrestricted), issued and consumed quantity per material, plant and month.

    Blocked returns are left out throughout.  Consumption counts deliveries
    (601/602) for finished goods and production issues (261/262) otherwise.
    """
    snaps = stock_monthly_snapshots(spark, data_dir).where(
        F.col("stock_category") != "BlockedReturns")
    on_hand = snaps.groupBy("matnr", "werks", "month_start").agg(
        F.coalesce(F.sum(F.when(F.col("stock_category") == "Unrestricted", F.col("stock_quantity"))),
                   F.lit(0).cast(D3)).cast(D3).alias("on_hand"))
    moves = _moves(spark, data_dir).where(F.col("stock_category") != "BlockedReturns")
    consumption = F.when(F.col("mtart") == "FERT", F.col("bwart").isin(*FINISHED_CONSUMPTION)) \
        .otherwise(F.col("bwart").isin(*RAW_CONSUMPTION))
    flows = moves.groupBy("matnr", "werks", F.trunc("budat_mkpf", "month").alias("month_start")).agg(
        (-F.sum(F.when(F.col("bwart").isin(*ISSUE_TYPES), F.col("signed_qty")))).alias("issued"),
        (-F.sum(F.when(consumption, F.col("signed_qty")))).alias("consumed"))
    z = F.lit(0).cast(D3)
    return (on_hand.join(flows, ["matnr", "werks", "month_start"], "left")
            .select("matnr", "werks", "month_start", "on_hand",
                    F.coalesce("issued", z).cast(D3).alias("issued"),
                    F.coalesce("consumed", z).cast(D3).alias("consumed")))


def days_of_supply(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Days the unrestricted stock lasts at the trailing twelve months' consumption."""
    a = dt.date.fromisoformat(str(as_of))
    month = dt.date(a.year, a.month, 1)
    first = dt.date(a.year - 1 if a.month < 12 else a.year, (a.month % 12) + 1, 1)
    pos = stock_position(spark, data_dir)
    agg = pos.groupBy("matnr", "werks").agg(
        F.max(F.when(F.col("month_start") == F.lit(month), 1)).alias("__has"),
        F.sum(F.when(F.col("month_start") == F.lit(month), F.col("on_hand"))).cast(D3).alias("on_hand"),
        F.coalesce(F.sum(F.when(F.col("month_start").between(F.lit(first), F.lit(month)),
                                F.col("consumed"))), F.lit(0).cast(D3)).cast(D3)
        .alias("trailing_consumption"))
    demand = F.col("trailing_consumption").cast("double") / F.lit(365 + a.day)
    return (agg.where(F.col("__has") == 1)
            .select("matnr", "werks", "on_hand", "trailing_consumption", demand.alias("daily_demand"))
            .withColumn("days_of_supply", F.when(F.col("daily_demand") > 0,
                                                 F.col("on_hand").cast("double") / F.col("daily_demand"))))


# Slow-moving thresholds: 100 x 12-month consumption / stock below these
# values marks a material as slow moving, per material type.
SLOW_MOVING_THRESHOLDS = {"FERT": 50.0, "HALB": 60.0, "ROH": 60.0}


def slow_moving_stock(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Materials whose last-12-month consumption is small against stock at the previous month end."""
    a = dt.date.fromisoformat(str(as_of))
    prev = dt.date(a.year if a.month > 1 else a.year - 1, a.month - 1 if a.month > 1 else 12, 1)
    first = dt.date(prev.year - 1 if prev.month < 12 else prev.year, (prev.month % 12) + 1, 1)
    pos = stock_position(spark, data_dir)
    types = read_table(spark, data_dir, "stock_moves").groupBy("matnr", "werks").agg(F.min("mtart").alias("mtart"))
    agg = pos.groupBy("matnr", "werks").agg(
        F.max(F.when(F.col("month_start") == F.lit(prev), 1)).alias("__has"),
        F.sum(F.when(F.col("month_start") == F.lit(prev), F.col("on_hand"))).cast(D3).alias("on_hand"),
        F.coalesce(F.sum(F.when(F.col("month_start").between(F.lit(first), F.lit(prev)),
                                F.col("consumed"))), F.lit(0).cast(D3)).cast(D3).alias("consumption_12m"))
    threshold = None
    for mtart, value in SLOW_MOVING_THRESHOLDS.items():
        threshold = (F.when(F.col("mtart") == mtart, F.lit(value)) if threshold is None
                     else threshold.when(F.col("mtart") == mtart, F.lit(value)))
    ratio = F.when(F.col("on_hand") > 0, F.lit(100.0) * F.col("consumption_12m").cast("double")
                   / F.col("on_hand").cast("double"))
    out = (agg.where(F.col("__has") == 1).join(types, ["matnr", "werks"], "left")
           .withColumn("ratio", ratio).withColumn("__t", threshold))
    return out.select("matnr", "werks", "mtart", "on_hand", "consumption_12m", "ratio",
                      (F.col("ratio") < F.col("__t")).alias("slow_moving"))


def stock_vs_demand(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Unrestricted stock against open (not rejected) order quantity per material and plant."""
    from strata.plans.sales import order_items_current_state
    a = dt.date.fromisoformat(str(as_of))
    pos = stock_position(spark, data_dir).where(F.col("month_start") == F.lit(dt.date(a.year, a.month, 1)))
    stock = pos.select("matnr", "werks", F.col("on_hand").alias("stock"))
    orders = (order_items_current_state(spark, data_dir).where(F.col("abgru").isNull())
              .groupBy("matnr", "werks").agg(F.sum("kwmeng").cast(D3).alias("ordered")))
    z = F.lit(0).cast(D3)
    both = stock.join(orders, ["matnr", "werks"], "full")
    return both.select("matnr", "werks", F.coalesce("stock", z).cast(D3).alias("stock"),
                       F.coalesce("ordered", z).cast(D3).alias("ordered"),
                       F.greatest(F.coalesce("ordered", z) - F.coalesce("stock", z), z).cast(D3)
                       .alias("shortfall"))


# ---------------------------------------------------------------- SQL of the same results (tests)

_ANY_F = "coalesce(insmk, '') IN ('F', '')"
_CATEGORY_SQL = f"""CASE
  WHEN {_ANY_F} AND ((bwart IN ('322', '323', '344', '341') AND shkzg = 'H')
                  OR (bwart IN ('321', '324', '343', '342') AND shkzg = 'S')) THEN 'Unrestricted'
  WHEN {_ANY_F} AND ((bwart IN ('322', '323', '349') AND shkzg = 'S')
                  OR (bwart IN ('321', '324', '350') AND shkzg = 'H')) THEN 'QualityInspection'
  WHEN {_ANY_F} AND ((bwart IN ('344', '350') AND shkzg = 'S')
                  OR (bwart IN ('343', '349') AND shkzg = 'H')) THEN 'Blocked'
  WHEN {_ANY_F} AND bwart = '651' AND shkzg = 'S' THEN 'BlockedReturns'
  WHEN {_ANY_F} AND ((bwart = '351' AND shkzg = 'S') OR (bwart = '352' AND shkzg = 'H')) THEN 'InTransit'
  WHEN {_ANY_F} AND ((bwart = '341' AND shkzg = 'S') OR (bwart = '342' AND shkzg = 'H')) THEN 'Restricted'
  WHEN {_ANY_F} AND sobkz = 'K' THEN 'VendorManaged'
  WHEN insmk IN ('3', 'S') THEN 'Blocked'
  WHEN insmk IN ('X', '2') THEN 'QualityInspection'
  ELSE 'Unrestricted' END"""

_MOVES_SQL = f"""
SELECT *, {_CATEGORY_SQL} AS stock_category,
       CASE WHEN shkzg = 'H' THEN -menge ELSE menge END AS q,
       CASE WHEN shkzg = 'H' THEN -dmbtr ELSE dmbtr END AS a
FROM stock_moves
"""

CLASSIFY_STOCK_SQL = f"""
SELECT mblnr, mjahr, zeile, matnr, werks, bwart, shkzg, stock_category FROM ({_MOVES_SQL}) m
"""

_MK = "mandt, matnr, werks, lgort, charg, bukrs, insmk, sobkz, meins, waers, stock_category"
_WK = "mandt, matnr, werks, lgort, charg, bukrs, meins, waers"

MONTHLY_MOVEMENT_TOTALS_SQL = f"""
SELECT {_MK}, CAST(date_trunc('month', budat_mkpf) AS DATE) AS month_start,
       CAST(sum(q) AS DECIMAL(38,3)) AS quantity, CAST(sum(a) AS DECIMAL(38,2)) AS amount, count(*) AS n_moves
FROM ({_MOVES_SQL}) m GROUP BY ALL
"""

WEEKLY_MOVEMENT_TOTALS_SQL = f"""
SELECT {_WK}, CAST(date_trunc('week', budat_mkpf) AS DATE) AS week_start,
       CAST(sum(q) AS DECIMAL(38,3)) AS quantity, CAST(sum(a) AS DECIMAL(38,2)) AS amount, count(*) AS n_moves
FROM ({_MOVES_SQL}) m GROUP BY ALL
"""


def _snapshot_sql(totals: str, keys: str, period: str, last: str, step: str, q: str, a: str) -> str:
    cond = " AND ".join(f"t.{k} IS NOT DISTINCT FROM g.{k}" for k in keys.split(", "))
    gk = ", ".join(f"g.{k}" for k in keys.split(", "))
    return f"""
WITH t AS ({totals}),
k AS (SELECT {keys}, min({period}) AS p0 FROM t GROUP BY {keys}),
g AS (SELECT k.*, CAST(s.generate_series AS DATE) AS {period}
      FROM k, generate_series(k.p0, DATE '{last}', INTERVAL {step}) s),
f AS (SELECT {gk}, g.{period}, coalesce(t.quantity, 0) AS mq, coalesce(t.amount, 0) AS ma
      FROM g LEFT JOIN t ON {cond} AND t.{period} = g.{period})
SELECT {keys}, {period}, CAST(mq AS DECIMAL(38,3)) AS {q}, CAST(ma AS DECIMAL(38,2)) AS {a},
       CAST(sum(mq) OVER (PARTITION BY {keys} ORDER BY {period} ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,3))
         AS stock_quantity,
       CAST(sum(ma) OVER (PARTITION BY {keys} ORDER BY {period} ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2))
         AS stock_amount
FROM f
"""


STOCK_MONTHLY_SNAPSHOTS_SQL = _snapshot_sql(MONTHLY_MOVEMENT_TOTALS_SQL, _MK, "month_start", "2024-12-01",
                                            "1 MONTH", "month_quantity", "month_amount")
STOCK_WEEKLY_SNAPSHOTS_SQL = _snapshot_sql(WEEKLY_MOVEMENT_TOTALS_SQL, _WK, "week_start", "2024-12-30",
                                           "7 DAY", "week_quantity", "week_amount")

STOCK_POSITION_SQL = f"""
WITH s AS (SELECT * FROM ({STOCK_MONTHLY_SNAPSHOTS_SQL}) x WHERE stock_category <> 'BlockedReturns'),
oh AS (SELECT matnr, werks, month_start,
              coalesce(sum(stock_quantity) FILTER (WHERE stock_category = 'Unrestricted'), 0) AS on_hand
       FROM s GROUP BY matnr, werks, month_start),
fl AS (SELECT matnr, werks, CAST(date_trunc('month', budat_mkpf) AS DATE) AS month_start,
              -sum(q) FILTER (WHERE bwart IN ('601', '602')) AS issued,
              -sum(q) FILTER (WHERE (mtart = 'FERT' AND bwart IN ('601', '602'))
                              OR (mtart <> 'FERT' AND bwart IN ('261', '262'))) AS consumed
       FROM ({_MOVES_SQL}) m WHERE stock_category <> 'BlockedReturns' GROUP BY ALL)
SELECT oh.matnr, oh.werks, oh.month_start, CAST(on_hand AS DECIMAL(38,3)) AS on_hand,
       CAST(coalesce(issued, 0) AS DECIMAL(38,3)) AS issued, CAST(coalesce(consumed, 0) AS DECIMAL(38,3)) AS consumed
FROM oh LEFT JOIN fl ON fl.matnr = oh.matnr AND fl.werks = oh.werks AND fl.month_start = oh.month_start
"""

DAYS_OF_SUPPLY_SQL = f"""
WITH a AS (
  SELECT matnr, werks,
         CAST(sum(on_hand) FILTER (WHERE month_start = DATE '2024-12-01') AS DECIMAL(38,3)) AS on_hand,
         CAST(coalesce(sum(consumed) FILTER (WHERE month_start BETWEEN DATE '2024-01-01' AND DATE '2024-12-01'), 0)
              AS DECIMAL(38,3)) AS trailing_consumption,
         count(*) FILTER (WHERE month_start = DATE '2024-12-01') AS has
  FROM ({STOCK_POSITION_SQL}) p GROUP BY matnr, werks)
SELECT matnr, werks, on_hand, trailing_consumption, CAST(trailing_consumption AS DOUBLE) / 396 AS daily_demand,
       CASE WHEN CAST(trailing_consumption AS DOUBLE) / 396 > 0
            THEN CAST(on_hand AS DOUBLE) / (CAST(trailing_consumption AS DOUBLE) / 396) END AS days_of_supply
FROM a WHERE has > 0
"""

SLOW_MOVING_STOCK_SQL = f"""
WITH a AS (
  SELECT matnr, werks,
         CAST(sum(on_hand) FILTER (WHERE month_start = DATE '2024-11-01') AS DECIMAL(38,3)) AS on_hand,
         CAST(coalesce(sum(consumed) FILTER (WHERE month_start BETWEEN DATE '2023-12-01' AND DATE '2024-11-01'), 0)
              AS DECIMAL(38,3)) AS consumption_12m,
         count(*) FILTER (WHERE month_start = DATE '2024-11-01') AS has
  FROM ({STOCK_POSITION_SQL}) p GROUP BY matnr, werks),
t AS (SELECT matnr, werks, min(mtart) AS mtart FROM stock_moves GROUP BY matnr, werks),
r AS (SELECT a.matnr, a.werks, t.mtart, on_hand, consumption_12m,
             CASE WHEN on_hand > 0 THEN 100.0 * CAST(consumption_12m AS DOUBLE) / CAST(on_hand AS DOUBLE) END AS ratio,
             CASE t.mtart WHEN 'FERT' THEN 50.0 WHEN 'HALB' THEN 60.0 WHEN 'ROH' THEN 60.0 END AS thr
      FROM a LEFT JOIN t ON t.matnr = a.matnr AND t.werks = a.werks WHERE has > 0)
SELECT matnr, werks, mtart, on_hand, consumption_12m, ratio, ratio < thr AS slow_moving FROM r
"""


def _stock_vs_demand_sql() -> str:
    from strata.plans.sales import ORDER_ITEMS_CURRENT_STATE_SQL
    return f"""
WITH s AS (SELECT matnr, werks, on_hand AS stock FROM ({STOCK_POSITION_SQL}) p WHERE month_start = DATE '2024-12-01'),
o AS (SELECT matnr, werks, CAST(sum(kwmeng) AS DECIMAL(38,3)) AS ordered
      FROM ({ORDER_ITEMS_CURRENT_STATE_SQL}) c WHERE abgru IS NULL GROUP BY matnr, werks)
SELECT coalesce(s.matnr, o.matnr) AS matnr, coalesce(s.werks, o.werks) AS werks,
       CAST(coalesce(stock, 0) AS DECIMAL(38,3)) AS stock, CAST(coalesce(ordered, 0) AS DECIMAL(38,3)) AS ordered,
       CAST(greatest(coalesce(ordered, 0) - coalesce(stock, 0), 0) AS DECIMAL(38,3)) AS shortfall
FROM s FULL JOIN o ON s.matnr = o.matnr AND s.werks = o.werks
"""


STOCK_VS_DEMAND_SQL = _stock_vs_demand_sql()


# ---------------------------------------------------------------- units, value, stock types

# Units each movement quantity is reported in besides its own.
REPORT_UNITS = ("G", "LB", "ML", "CM", "DZ")


def convert_stock_units(spark: SparkSession, data_dir: str, targets=REPORT_UNITS) -> DataFrame:
    """Each movement's quantity in every report unit; unlike dimensions give ERROR."""
    from strata.operators.units import convert_units
    moves = read_table(spark, data_dir, "stock_moves").select(
        "mandt", "mblnr", "mjahr", "zeile", "matnr", "werks", "meins", "menge")
    fanned = moves.withColumn("target_unit", F.explode(F.array(*[F.lit(t) for t in targets])))
    return convert_units(fanned, "menge", "meins", "target_unit")


# Price that values a material type: standard cost or moving average; other types are worth nothing.
VALUATION = {"FERT": "stprs", "HALB": "stprs", "ROH": "verpr", "HIBE": "verpr"}
STOCK_KEY = ["matnr", "werks"]


def unit_price(month: str = "month_start") -> Column:
    """The latest known price of one unit at the row's plant and month, from the material's list of price changes.

    A month without a price keeps the last one before it.
    """
    def known(field: str) -> Column:
        upto = F.filter("prices", lambda p: (p["werks"] == F.col("werks")) & (p["month_start"] <= F.col(month)) & p[field].isNotNull())
        last = F.array_max(F.transform(upto, lambda p: F.struct(p["month_start"], p[field].alias("price"), p["peinh"])))
        return F.try_divide(last["price"].cast("double"), last["peinh"].cast("double"))

    price = F.lit(0.0)
    for mtart, field in VALUATION.items():
        price = F.when(F.col("mtart") == mtart, known(field)).otherwise(price)
    return price


def daily_stock_flow(moves: DataFrame) -> DataFrame:
    """Unrestricted stock received and its change, and quantity issued, per material, plant and posting day."""
    change = F.when(F.col("stock_category") == "Unrestricted", F.col("signed_qty")).otherwise(F.lit(0))
    return moves.groupBy(*STOCK_KEY, F.col("budat_mkpf").alias("date")).agg(
        F.sum(F.greatest(change, F.lit(0))).cast(D3).alias("received"), F.sum(change).cast(D3).alias("change"),
        F.sum(F.when(F.col("bwart").isin(*ISSUE_TYPES), -F.col("signed_qty")).otherwise(F.lit(0))).cast(D3).alias("issued"))


def inventory_value(flow: DataFrame, materials: DataFrame, end=SPAN_END) -> DataFrame:
    """Monthly stock value, expired stock and turns per material and plant.

    ``flow`` is the daily flow, ``materials`` has type, shelf life and prices.
    Goods leave in the order in which they came, so of the stock at a month's end
    has expired what was received a shelf life earlier and has not left since:
    the overlap of the running totals of receipts and issues.  Without a shelf
    life nothing expires; without a known price the value is NULL.  Turns are the
    month's issue value over half the stock value of the two months before.
    """
    last = dt.date.fromisoformat(str(end))
    months = flow.groupBy(*STOCK_KEY, _month_index("date").alias("__m")).agg(
        *[F.sum(c).cast(D3).alias(c) for c in ("received", "change", "issued")])
    grid = densify_running(months, STOCK_KEY, "__m", last.year * 12 + last.month - 1,
                           {"change": "stock_quantity", "received": "received_total", "issued": "issued_total"})
    month = _index_month(F.col("__m"))
    known = grid.select(*STOCK_KEY, month.alias("month_start"), "issued", "stock_quantity", "received_total").join(
        maybe_broadcast(materials.select("matnr", "mtart", "mhdhb", "prices")), "matnr", "left")
    probes = known.select(
        *STOCK_KEY, F.date_sub(F.last_day("month_start"), F.col("mhdhb") + 1).alias("date"), "month_start", "mtart", "mhdhb", "issued",
        "stock_quantity", "received_total", unit_price().alias("unit_price"))
    aged = total_until(flow, probes, STOCK_KEY, "date", "received", "received_before")
    left = F.col("received_total") - F.col("stock_quantity")
    expired = F.when(F.col("mhdhb").isNotNull() & (F.col("stock_quantity") > 0), F.greatest(F.col("received_before") - left, F.lit(0))).otherwise(F.lit(0))
    valued = aged.withColumn("obsolete_quantity", expired.cast(D3)).withColumn("stock_value", F.col("stock_quantity").cast("double") * F.col("unit_price"))
    earlier = F.sum("stock_value").over(Window.partitionBy(*STOCK_KEY).orderBy("month_start").rowsBetween(-2, -1))
    issue_value = F.col("issued").cast("double") * F.col("unit_price")
    return valued.select(
        *STOCK_KEY, "mtart", "month_start", F.col("stock_quantity").cast(D3), "unit_price", "stock_value", "obsolete_quantity",
        (F.col("obsolete_quantity").cast("double") * F.col("unit_price")).alias("obsolete_value"), issue_value.alias("issue_value"),
        safe_div(issue_value, earlier / 2).alias("inventory_turns"))


def inventory_value_and_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrestricted stock value per material, plant and month, with expired stock and turns."""
    return inventory_value(daily_stock_flow(_moves(spark, data_dir)), read_table(spark, data_dir, "materials"))


def stock_layers(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """What is left at ``as_of`` of the unrestricted stock received each day, and how old it is."""
    until = F.lit(as_of).cast("date")
    flow = daily_stock_flow(_moves(spark, data_dir)).where(F.col("date") <= until)
    stock = flow.groupBy(*STOCK_KEY).agg(F.sum("change").alias("on_hand"))
    layers = remaining_layers(flow.where("received > 0"), stock, STOCK_KEY)
    return layers.select(*STOCK_KEY, F.col("date").alias("received_on"), F.col("remaining").cast(D3).alias("quantity"),
                         F.datediff(until, "date").alias("age_days"))


# Stock categories reported as stock types (column name -> category).
STOCK_TYPE_COLUMNS = {
    "unrestricted": "Unrestricted", "quality_inspection": "QualityInspection", "blocked": "Blocked",
    "blocked_returns": "BlockedReturns", "in_transit": "InTransit", "restricted": "Restricted",
    "vendor_managed": "VendorManaged",
}


def stock_by_type(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Stock per material and plant as (stock type, quantity) rows without NULLs.

    Two stock tables are unpivoted: the category columns of the current
    month's stock (a pivot over a fixed category list, so no value scan is
    needed) and the open purchase order quantity (stock on order).
    """
    from strata.plans.procurement import po_fulfillment
    a = dt.date.fromisoformat(str(as_of))
    snaps = stock_monthly_snapshots(spark, data_dir).where(F.col("month_start") == F.lit(dt.date(a.year, a.month, 1)))
    wide = (snaps.groupBy("matnr", "werks")
            .pivot("stock_category", list(STOCK_TYPE_COLUMNS.values())).agg(F.sum("stock_quantity")))
    wide = wide.select("matnr", "werks", *[F.col(cat).alias(name) for name, cat in STOCK_TYPE_COLUMNS.items()])
    on_hand = wide.unpivot(["matnr", "werks"], list(STOCK_TYPE_COLUMNS), "stock_type", "quantity")
    on_order = (po_fulfillment(spark, data_dir).groupBy("matnr", "werks")
                .agg(F.sum("open").alias("on_order"))
                .unpivot(["matnr", "werks"], ["on_order"], "stock_type", "quantity"))
    both = on_hand.unionByName(on_order)
    return both.where(F.col("quantity").isNotNull()).select(
        "matnr", "werks", "stock_type", F.col("quantity").cast(D3).alias("quantity"))


def write_monthly_totals(moves: DataFrame, path: str) -> None:
    """Write monthly movement totals partitioned by month.

    Only the months present in ``moves`` are replaced, so an incremental run
    over the movements of some months leaves the other months as they were.
    """
    from strata.sources.sinks import write_partitioned
    totals = (moves.withColumn("stock_category", stock_category())
              .groupBy(*MONTH_KEY, F.trunc("budat_mkpf", "month").alias("month_start"))
              .agg(F.sum(signed("menge")).cast(D3).alias("quantity"),
                   F.sum(signed("dmbtr")).cast(D2).alias("amount"),
                   F.count(F.lit(1)).alias("n_moves")))
    write_partitioned(totals, path, ["month_start"])


def stock_on_hand(extract: DataFrame, moves: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Stock per material and plant: an extract's totals plus recent unrestricted movements.

    ``extract`` has (matnr, werks, quantity) as of ``days`` before ``as_of``;
    signed unrestricted movements posted in the last ``days`` days are added.
    """
    asof = F.lit(as_of).cast("date")
    recent = (moves.withColumn("stock_category", stock_category())
              .where((F.col("stock_category") == "Unrestricted")
                     & (F.col("budat_mkpf") > F.date_sub(asof, days)) & (F.col("budat_mkpf") <= asof))
              .groupBy("matnr", "werks").agg(F.sum(signed("menge")).alias("recent")))
    base = extract.groupBy("matnr", "werks").agg(F.sum("quantity").alias("base"))
    z = F.lit(0).cast(D3)
    return base.join(recent, ["matnr", "werks"], "full").select(
        "matnr", "werks", (F.coalesce("base", z) + F.coalesce("recent", z)).cast(D3).alias("on_hand"))


CONVERT_UNITS_SQL = """
WITH u(unit, dimension, num, den, ex, off) AS (VALUES
  ('EA', 'COUNT', 1, 1, 0, 0.0), ('PC', 'COUNT', 1, 1, 0, 0.0), ('DZ', 'COUNT', 12, 1, 0, 0.0),
  ('KG', 'MASS', 1, 1, 0, 0.0), ('G', 'MASS', 1, 1, -3, 0.0), ('T', 'MASS', 1, 1, 3, 0.0),
  ('LB', 'MASS', 45359237, 1, -8, 0.0),
  ('M3', 'VOLUME', 1, 1, 0, 0.0), ('L', 'VOLUME', 1, 1, -3, 0.0), ('ML', 'VOLUME', 1, 1, -6, 0.0),
  ('M', 'LENGTH', 1, 1, 0, 0.0), ('CM', 'LENGTH', 1, 1, -2, 0.0), ('KM', 'LENGTH', 1, 1, 3, 0.0),
  ('FT', 'LENGTH', 3048, 1, -4, 0.0), ('K', 'TEMPERATURE', 1, 1, 0, 0.0), ('CEL', 'TEMPERATURE', 1, 1, 0, 273.15)),
m AS (SELECT mandt, mblnr, mjahr, zeile, matnr, werks, meins, menge, unnest(['G', 'LB', 'ML', 'CM', 'DZ']) AS target_unit
      FROM stock_moves)
SELECT m.*, CASE WHEN f.dimension = t.dimension THEN
         ((CAST(menge AS DOUBLE) * f.num / f.den * pow(10.0, f.ex) + f.off) - t.off) * t.den / t.num / pow(10.0, t.ex)
       END AS converted_quantity,
       CASE WHEN f.dimension = t.dimension THEN 'OK' ELSE 'ERROR' END AS conversion_status
FROM m LEFT JOIN u f ON f.unit = m.meins LEFT JOIN u t ON t.unit = m.target_unit
"""


def _stock_by_type_sql() -> str:
    from strata.plans.procurement import PO_FULFILLMENT_SQL
    cases = " ".join(f"WHEN '{cat}' THEN '{name}'" for name, cat in STOCK_TYPE_COLUMNS.items())
    return f"""
WITH s AS (SELECT matnr, werks, CASE stock_category {cases} END AS stock_type, sum(stock_quantity) AS q
           FROM ({STOCK_MONTHLY_SNAPSHOTS_SQL}) x WHERE month_start = DATE '2024-12-01'
           GROUP BY matnr, werks, stock_category)
SELECT matnr, werks, stock_type, CAST(q AS DECIMAL(38,3)) AS quantity FROM s
WHERE stock_type IS NOT NULL AND q IS NOT NULL
UNION ALL
SELECT matnr, werks, 'on_order', CAST(sum(open) AS DECIMAL(38,3)) FROM ({PO_FULFILLMENT_SQL}) f
GROUP BY matnr, werks HAVING sum(open) IS NOT NULL
"""


STOCK_BY_TYPE_SQL = _stock_by_type_sql()
