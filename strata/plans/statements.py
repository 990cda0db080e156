"""Financial statements: statement hierarchy, node amounts, balance sheet and P&L.

A statement version is a tree of nodes whose leaves own G/L account ranges.
It is flattened with the same hierarchy operators as cost center sets,
accounts posted in the ledger are mapped to leaves by range, and every
account is attributed to each node above it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import shift_decimals
from strata.operators import hierarchy
from strata.operators.dense import densify_running
from strata.operators.joins import maybe_broadcast
from strata.operators.masterdata import LANGUAGES, coded_texts, text_in
from strata.plans.finance import PERIOD_LEDGER_SQL, period_ledger
from strata.plans.hierarchy import _WALK_SQL, cost_center_hierarchy
from strata.plans.refdata import period_fx_rates
from strata.plans.settings import DEFAULT_CLIENT, SPAN_END, SPAN_START, TARGET_CURRENCIES
from strata.sources.tables import read_table

# Accounts that no node of the version holds are reported under this node, so that totals stay whole.
UNASSIGNED = "NOT_ASSIGNED"
# The branch with income and costs; all other branches belong to the balance sheet.
RESULT_BRANCH = "RESULT"
SCOPE: list[str] = []


def statement_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the statement version: parent, account range of the leaves, and texts by language."""
    objects = read_table(spark, data_dir, "coded_objects").where(F.col("object_type") == "FSV")
    nodes = objects.select(F.col("object_key").alias("node"), "parent", F.col("acct_from").alias("valfrom"), F.col("acct_to").alias("valto"))
    return nodes.dropDuplicates(["node"]).join(coded_texts(objects, "FSV").withColumnRenamed("object_key", "node"), "node")


def account_nodes(nodes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account ``hkont`` with every statement node above it, the root left out.

    ``statement`` is ``PL`` in the result branch and ``BS`` elsewhere.  An account
    in no node has neither a root nor a statement.
    """
    edges = nodes.where("parent IS NOT NULL").select("parent", F.col("node").alias("child"))
    paths = hierarchy.hierarchy_paths(edges, SCOPE)
    leaves = nodes.where("valfrom IS NOT NULL").select(F.col("node").alias("leaf"), "valfrom", "valto")
    owned = hierarchy.interval_owner(accounts, "hkont", leaves)
    branch = F.when(F.array_contains("path", RESULT_BRANCH), "PL").otherwise("BS").alias("statement")
    above = paths.select("root", F.col("node").alias("leaf"), branch, F.posexplode("path").alias("level", "node")).where("level > 0")
    none = F.lit(None).cast("string")
    free = owned.where("leaf IS NULL").select(none.alias("root"), "hkont", F.lit(UNASSIGNED).alias("node"), F.lit(1).alias("level"),
                                              none.alias("statement"))
    return (owned.join(above, "leaf").select("root", "hkont", "node", "level", "statement")
            .unionByName(free).distinct())


def statement_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posted G/L accounts with the statement nodes above them; accounts in no node are listed as such."""
    accounts = read_table(spark, data_dir, "journal_lines").select("hkont").distinct()
    return account_nodes(statement_nodes(spark, data_dir), accounts)


def node_amounts(ledger: DataFrame, nodes: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Period and cumulative amounts per node, ledger, company and currency from a period ledger.

    Parallel ledgers repeat the same business, so they are never added up.
    """
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    lo, hi = s.year * 12 + s.month - 1, e.year * 12 + e.month - 1
    keys = ["node", "level", "statement", "rldnr", "bukrs", "hwaer"]
    per_account = ledger.groupBy("rldnr", "bukrs", "hwaer", "hkont", (F.col("fiscal_year") * 12 + F.col("fiscal_period") - 1).alias("__m")) \
        .agg(F.sum("amount").alias("amount"))
    per_node = (per_account.join(maybe_broadcast(nodes.select("hkont", "node", "level", "statement")), "hkont")
                .groupBy(*keys, "__m").agg(F.sum("amount").cast("decimal(38,2)").alias("amount")))
    # Earlier postings count in the cumulative amount, as an opening balance.
    dense = densify_running(per_node.where(F.col("__m") <= hi), keys, "__m", hi, {"amount": "cumulative_amount"}).where(F.col("__m") >= lo)
    return dense.select(*keys, (F.col("__m") / 12).cast("int").alias("fiscal_year"), (F.col("__m") % 12 + 1).cast("int").alias("fiscal_period"),
                        F.col("amount").cast("decimal(38,2)"), F.col("cumulative_amount").cast("decimal(38,2)"))


def financial_statement(spark: SparkSession, data_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Period and cumulative amount per statement node, ledger, company and currency.

    The ledger is aggregated per account and period first, then fanned out
    along the small account-to-node map.  Every node carries through every
    later period so cumulative amounts exist for idle periods.
    """
    return node_amounts(period_ledger(spark, data_dir), statement_hierarchy(spark, data_dir), start, end)


def balance_sheet_and_pnl(spark: SparkSession, data_dir: str, targets=tuple(TARGET_CURRENCIES),
                          client: str = DEFAULT_CLIENT, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """Statement nodes per language, each period converted at its closing rate, then accumulated.

    Converting each period at its own closing rate and summing afterwards is
    what keeps a balance sheet additive across periods.  Converted amounts are
    corrected for the currency's decimals.  ``conversion_missing`` stays set from
    the first period whose amount has no rate, since later totals lack it.  A
    node without a text in a language shows its own name.
    """
    fs = financial_statement(spark, data_dir)
    rates = period_fx_rates(spark, data_dir).where(F.col("mandt") == client).select(
        F.col("fcurr").alias("hwaer"), F.col("tcurr").alias("target_currency"),
        F.col("year").alias("fiscal_year"), F.col("month").alias("fiscal_period"), "closing_rate")
    fanned = fs.withColumn("target_currency", F.explode(F.array(*[F.lit(t) for t in targets])))
    conv = fanned.join(maybe_broadcast(rates), ["hwaer", "target_currency", "fiscal_year", "fiscal_period"], "left")
    rate = F.when(F.col("hwaer") == F.col("target_currency"), F.lit(1.0)).otherwise(F.col("closing_rate"))
    conv = conv.withColumn("converted", shift_decimals("amount", "hwaer", precision=38).cast("double") * rate)
    w = (Window.partitionBy("node", "rldnr", "bukrs", "hwaer", "target_currency")
         .orderBy("fiscal_year", "fiscal_period").rowsBetween(Window.unboundedPreceding, 0))
    conv = conv.withColumn("cumulative_converted", F.sum("converted").over(w))
    conv = conv.withColumn("conversion_missing", F.max(rate.isNull() & (F.col("amount") != 0)).over(w))
    texts = maybe_broadcast(statement_nodes(spark, data_dir).select("node", "texts"))
    labelled = conv.join(texts, "node", "left").withColumn("language", F.explode(F.array(*[F.lit(lang) for lang in languages])))
    return labelled.select("language", "node", F.coalesce(text_in("texts", "language"), "node").alias("node_text"), "level", "statement",
                           "rldnr", "bukrs", "hwaer", "fiscal_year", "fiscal_period", "target_currency", "amount", "converted",
                           "cumulative_converted", "conversion_missing")


def label_hierarchy(spark: SparkSession, data_dir: str, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """The flattened cost center hierarchy with node and parent texts per language.

    A set without a text in a language falls back to the description in its
    definition, and without one to its own name.
    """
    flat = cost_center_hierarchy(spark, data_dir)
    described = (read_table(spark, data_dir, "cost_sets").groupBy("setclass", "subclass", F.col("setname").alias("node"))
                 .agg(F.min("descript").alias("descript")))
    texts = coded_texts(read_table(spark, data_dir, "coded_objects"), "SET").withColumnRenamed("object_key", "node")
    sets = maybe_broadcast(described.join(texts, "node", "left"))
    above = sets.select("setclass", "subclass", F.col("node").alias("parent"), F.col("descript").alias("parent_descript"),
                        F.col("texts").alias("parent_texts"))
    out = (flat.join(sets, ["setclass", "subclass", "node"], "left").join(above, ["setclass", "subclass", "parent"], "left")
           .withColumn("language", F.explode(F.array(*[F.lit(lang) for lang in languages]))))
    return out.select("setclass", "subclass", "root", "node", "parent", "level", "language",
                      F.coalesce(text_in("texts", "language"), "descript", "node").alias("node_text"),
                      F.coalesce(text_in("parent_texts", "language"), "parent_descript", "parent").alias("parent_text"))


_TEXTS_SQL = """SELECT DISTINCT object_type, object_key, x.langu, nullif(trim(x.descript), '') AS text
FROM (SELECT object_type, object_key, unnest(texts) AS x FROM coded_objects)"""

LABEL_HIERARCHY_SQL = _WALK_SQL + f""",
t AS ({_TEXTS_SQL}),
d AS (SELECT setclass, subclass, setname, min(descript) AS text FROM cost_sets GROUP BY ALL),
h AS (SELECT DISTINCT setclass, subclass, root, node, parent, level FROM walk)
SELECT h.setclass, h.subclass, root, node, parent, level, g.langu AS language, coalesce(nt.text, nd.text, node) AS node_text,
       coalesce(pt.text, pd.text, parent) AS parent_text
FROM h CROSS JOIN (VALUES ('E'), ('D')) g(langu)
LEFT JOIN d nd ON nd.setclass = h.setclass AND nd.subclass = h.subclass AND nd.setname = h.node
LEFT JOIN d pd ON pd.setclass = h.setclass AND pd.subclass = h.subclass AND pd.setname = h.parent
LEFT JOIN t nt ON nt.object_type = 'SET' AND nt.object_key = h.node AND nt.langu = g.langu
LEFT JOIN t pt ON pt.object_type = 'SET' AND pt.object_key = h.parent AND pt.langu = g.langu
"""


_STATEMENT_WALK_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT object_key AS node, parent, acct_from, acct_to FROM coded_objects WHERE object_type = 'FSV'),
walk(root, node, level, path) AS (
  SELECT node, node, 0, [node] FROM v WHERE parent IS NULL
  UNION ALL
  SELECT w.root, v.node, w.level + 1, list_append(w.path, v.node) FROM walk w JOIN v ON v.parent = w.node),
acc AS (SELECT DISTINCT hkont FROM journal_lines),
owned AS (SELECT hkont, v.node AS leaf FROM acc LEFT JOIN v ON hkont BETWEEN acct_from AND acct_to),
anc AS (
  SELECT DISTINCT w.root, owned.hkont, u.node, u.level, CASE WHEN list_contains(w.path, 'RESULT') THEN 'PL' ELSE 'BS' END AS statement
  FROM walk w JOIN owned ON owned.leaf = w.node,
  LATERAL (SELECT unnest(w.path) AS node, generate_subscripts(w.path, 1) - 1 AS level) u
  WHERE u.level > 0
  UNION ALL
  SELECT NULL, hkont, 'NOT_ASSIGNED', 1, NULL FROM owned WHERE leaf IS NULL)
"""

STATEMENT_HIERARCHY_SQL = _STATEMENT_WALK_SQL + "SELECT root, hkont, node, level, statement FROM anc"


def _financial_statement_sql() -> str:
    keys = "node, level, statement, rldnr, bukrs, hwaer"
    cond = " AND ".join(f"p.{c} IS NOT DISTINCT FROM g.{c}" for c in keys.split(", "))
    return _STATEMENT_WALK_SQL + f""",
pl AS (SELECT rldnr, bukrs, hwaer, hkont, fiscal_year * 12 + fiscal_period - 1 AS m, sum(amount) AS amount
       FROM ({PERIOD_LEDGER_SQL}) l GROUP BY ALL),
p AS (SELECT a.node, a.level, a.statement, pl.rldnr, pl.bukrs, pl.hwaer, pl.m, CAST(sum(pl.amount) AS DECIMAL(38,2)) AS amount
      FROM pl JOIN (SELECT DISTINCT hkont, node, level, statement FROM anc) a ON a.hkont = pl.hkont
      WHERE pl.m BETWEEN 2023 * 12 AND 2024 * 12 + 11
      GROUP BY a.node, a.level, a.statement, pl.rldnr, pl.bukrs, pl.hwaer, pl.m),
k AS (SELECT {keys}, min(m) AS m0 FROM p GROUP BY {keys}),
g AS (SELECT k.node, k.level, k.statement, k.rldnr, k.bukrs, k.hwaer, s.generate_series AS m
      FROM k, generate_series(k.m0, 2024 * 12 + 11) s),
f AS (SELECT g.*, coalesce(p.amount, 0) AS amount FROM g LEFT JOIN p ON {cond} AND p.m = g.m)
SELECT {keys}, CAST(m // 12 AS INTEGER) AS fiscal_year, CAST(m % 12 + 1 AS INTEGER) AS fiscal_period,
       CAST(amount AS DECIMAL(38,2)) AS amount,
       CAST(sum(amount) OVER (PARTITION BY {keys} ORDER BY m ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2))
         AS cumulative_amount
FROM f
"""


FINANCIAL_STATEMENT_SQL = _financial_statement_sql()
