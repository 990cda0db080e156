"""Payment terms: baseline, net due and cash discount dates of line items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _days(c: str) -> Column:
    return F.coalesce(F.col(c).cast("int"), F.lit(0))


def baseline_date() -> Column:
    """Baseline for payment terms: ``zfbdt``, else the document date."""
    return F.coalesce(F.col("zfbdt"), F.col("bldat"))


def net_due_date() -> Column:
    """Baseline plus the first non-zero of the net, second and first term days.

    NULL day counts act as 0.  A customer credit (``D`` line, ``H``) without
    an invoice reference is due at the baseline.
    """
    d1, d2, d3 = _days("zbd1t"), _days("zbd2t"), _days("zbd3t")
    days = F.when(d3 != 0, d3).when(d2 != 0, d2).otherwise(d1)
    credit = (F.col("koart") == "D") & (F.col("shkzg") == "H") & F.col("rebzg").isNull()
    return F.when(credit, baseline_date()).otherwise(F.date_add(baseline_date(), days))


def discount1_date() -> Column:
    """Baseline plus the first discount days when a later term exists, else net due."""
    d2, d3 = _days("zbd2t"), _days("zbd3t")
    return F.when((d2 != 0) | (d3 != 0), F.date_add(baseline_date(), _days("zbd1t"))) \
        .otherwise(net_due_date())


def discount2_date() -> Column:
    """Baseline plus the second discount days when a net term exists, else net due."""
    return F.when(_days("zbd3t") != 0, F.date_add(baseline_date(), _days("zbd2t"))) \
        .otherwise(net_due_date())
