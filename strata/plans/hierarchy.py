"""Cost center hierarchy reports from set definitions.

A set row is either an edge (``subsetname``: a child set) or a value range
of cost center codes.  Roots are sets that are nobody's child.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import signed
from strata.operators import hierarchy
from strata.sources.tables import read_table

SCOPE = ["setclass", "subclass"]


def _paths(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = read_table(spark, data_dir, "cost_sets")
    edges = sets.where(F.col("subsetname").isNotNull()).select(
        *SCOPE, F.col("setname").alias("parent"), F.col("subsetname").alias("child"))
    return hierarchy.hierarchy_paths(edges, SCOPE)


def cost_center_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of each cost center tree with its root, parent and level."""
    return hierarchy.flatten_hierarchy(_paths(spark, data_dir), SCOPE)


def prune_cost_center_subtree(spark: SparkSession, data_dir: str, node: str = "EUROPE") -> DataFrame:
    """The flattened hierarchy without ``node`` and everything below it."""
    return hierarchy.flatten_hierarchy(hierarchy.prune_subtree(_paths(spark, data_dir), node), SCOPE)


def cost_center_leaf_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost centers posted in the ledger that belong to each set by its ranges."""
    sets = read_table(spark, data_dir, "cost_sets")
    ranges = sets.where(F.col("valsign").isNotNull())
    members = (read_table(spark, data_dir, "journal_lines").select("kostl")
               .where(F.col("kostl").isNotNull()).distinct())
    return hierarchy.range_members(members, "kostl", ranges, SCOPE + ["setname"])


def _ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    leaves = cost_center_leaf_members(spark, data_dir)
    anc = hierarchy.ancestors_of(_paths(spark, data_dir), SCOPE)
    return anc.join(leaves.withColumnRenamed("setname", "leaf"), SCOPE + ["leaf"], "inner")


def cost_center_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member cost center with every node above it (root excluded) and its level."""
    return (_ancestors(spark, data_dir)
            .select("root", "kostl", F.col("ancestor").alias("node"), "level").distinct())


def cost_center_amounts(spark: SparkSession, data_dir: str, ledger_id: str = "0L") -> DataFrame:
    """Ledger amounts attributed to every cost center hierarchy node per month.

    Lines are aggregated per cost center and month first, then fanned out
    along the (small) ancestor map and aggregated again.
    """
    lines = read_table(spark, data_dir, "journal_lines").where(
        (F.col("rldnr") == ledger_id) & F.col("kostl").isNotNull()
        & ~F.coalesce(F.col("xtruerev"), F.lit(False)))
    per_cc = lines.groupBy("kostl", "bukrs", "hwaer", F.year("budat").alias("year"),
                           F.month("budat").alias("month")).agg(
        F.sum(signed("dmbtr")).alias("amount"), F.count(F.lit(1)).alias("n_lines"))
    anc = _ancestors(spark, data_dir).select("root", F.col("ancestor").alias("node"), "kostl").distinct()
    return (per_cc.join(anc, "kostl", "inner")
            .groupBy("root", "node", "bukrs", "hwaer", "year", "month")
            .agg(F.sum("amount").cast("decimal(38,2)").alias("amount"),
                 F.sum("n_lines").cast("bigint").alias("n_lines")))


# ---------------------------------------------------------------- SQL of the same results (tests)

_WALK_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT setclass, subclass, setname AS parent, subsetname AS child FROM cost_sets WHERE subsetname IS NOT NULL),
roots AS (
  SELECT DISTINCT setclass, subclass, parent AS root FROM e
  WHERE NOT EXISTS (SELECT 1 FROM e e2 WHERE e2.setclass = e.setclass AND e2.subclass = e.subclass
                    AND e2.child = e.parent)),
walk(setclass, subclass, root, node, parent, level, path) AS (
  SELECT setclass, subclass, root, root, CAST(NULL AS VARCHAR), 0, [root] FROM roots
  UNION ALL
  SELECT w.setclass, w.subclass, w.root, e.child, w.node, w.level + 1, list_append(w.path, e.child)
  FROM walk w JOIN e ON e.setclass = w.setclass AND e.subclass = w.subclass AND e.parent = w.node
  WHERE NOT list_contains(w.path, e.child))
"""

COST_CENTER_HIERARCHY_SQL = _WALK_SQL + """
SELECT DISTINCT setclass, subclass, root, node, parent, level FROM walk
"""

PRUNE_COST_CENTER_SUBTREE_SQL = _WALK_SQL + """
SELECT DISTINCT setclass, subclass, root, node, parent, level FROM walk WHERE NOT list_contains(path, 'EUROPE')
"""

COST_CENTER_LEAF_MEMBERS_SQL = """
WITH m AS (SELECT DISTINCT kostl FROM journal_lines WHERE kostl IS NOT NULL),
r AS (SELECT * FROM cost_sets WHERE valsign IS NOT NULL),
hit AS (SELECT r.setclass, r.subclass, r.setname, m.kostl, r.valsign FROM m JOIN r
        ON (r.valoption = 'BT' AND r.valfrom <= m.kostl AND m.kostl <= r.valto)
        OR (r.valoption = 'EQ' AND m.kostl = r.valfrom))
SELECT DISTINCT setclass, subclass, setname, kostl FROM hit h WHERE valsign = 'I'
AND NOT EXISTS (SELECT 1 FROM hit x WHERE x.valsign = 'E' AND x.setclass = h.setclass AND x.subclass = h.subclass
                AND x.setname = h.setname AND x.kostl = h.kostl)
"""

_ANCESTORS_SQL = _WALK_SQL + f""",
lm AS ({COST_CENTER_LEAF_MEMBERS_SQL}),
anc AS (
  SELECT DISTINCT w.root, lm.kostl, u.node, u.level
  FROM walk w
  JOIN lm ON lm.setclass = w.setclass AND lm.subclass = w.subclass AND lm.setname = w.node,
  LATERAL (SELECT unnest(w.path) AS node, generate_subscripts(w.path, 1) - 1 AS level) u
  WHERE u.level > 0)
"""

COST_CENTER_ANCESTORS_SQL = _ANCESTORS_SQL + "SELECT root, kostl, node, level FROM anc"

COST_CENTER_AMOUNTS_SQL = _ANCESTORS_SQL + """,
l AS (SELECT * FROM journal_lines WHERE rldnr = '0L' AND kostl IS NOT NULL AND NOT coalesce(xtruerev, false)),
a AS (SELECT DISTINCT root, node, kostl FROM anc)
SELECT a.root, a.node, l.bukrs, l.hwaer, year(l.budat) AS year, month(l.budat) AS month,
       CAST(sum(CASE WHEN l.shkzg = 'H' THEN -l.dmbtr ELSE l.dmbtr END) AS DECIMAL(38,2)) AS amount,
       count(*) AS n_lines
FROM l JOIN a ON a.kostl = l.kostl
GROUP BY a.root, a.node, l.bukrs, l.hwaer, year(l.budat), month(l.budat)
"""
