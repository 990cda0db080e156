"""Column masks and row policies applied as per-audience extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowPolicy:
    """A named row filter (SQL predicate) and the readers it admits rows to."""
    name: str
    readers: tuple[str, ...]
    predicate: str


# Row policies of the ledger extract.
LEDGER_POLICIES = (
    RowPolicy("eu_finance", ("eu_finance",), "bukrs IN ('1000', '3000')"),
    RowPolicy("group_controller", ("group_controller",), "TRUE"),
    RowPolicy("vendor_desk", ("vendor_desk",), "koart = 'K'"),
)


def filter_rows(df: DataFrame, policies, reader: str) -> DataFrame:
    """Rows admitted to ``reader`` by any of the policies naming it (none if none do)."""
    preds = [F.expr(p.predicate) for p in policies if reader in p.readers]
    if not preds:
        return df.where(F.lit(False))
    cond = preds[0]
    for p in preds[1:]:
        cond = cond | p
    return df.where(F.coalesce(cond, F.lit(False)))


# Column masks: rule name -> expression builder.
def _mask(rule: str, c: Column) -> Column:
    if rule == "sha256":
        return F.sha2(c.cast("string"), 256)
    if rule == "nullify":
        return F.lit(None).cast("string")
    if rule == "default":
        return F.lit("").cast("string")
    if rule == "first4":
        return F.substring(c, 1, 4)
    if rule == "last4":
        return F.substring(c, -4, 4)
    if rule == "first2":
        return F.substring(c, 1, 2)
    if rule == "email":
        return F.regexp_replace(c, r"^[^@]+", "*****")
    if rule == "year":
        return F.trunc(c, "year")
    raise ValueError(f"unknown mask rule {rule}")


def mask_columns(df: DataFrame, rules: dict[str, tuple[str, str]]) -> DataFrame:
    """Apply ``{output: (rule, source column)}`` masks; other columns pass unchanged.

    Masks are plain column expressions, so masking adds no stage to the plan.
    """
    out = []
    used = set()
    for name, (rule, source) in rules.items():
        out.append(_mask(rule, F.col(source)).alias(name))
        used.add(name)
    return df.select(*[F.col(c) for c in df.columns if c not in used and c not in rules], *out)
