import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

CUSTOMER_FEATURES_SQL = """
WITH l AS (SELECT DISTINCT * FROM journal_lines),
d AS (SELECT mandt, bukrs, gjahr, belnr, count(*) AS n FROM l GROUP BY ALL),
i AS (SELECT kunnr, mandt, bukrs, gjahr, belnr, sum(dmbtr) AS amount FROM l
      WHERE koart = 'D' AND blart = 'RV' AND kunnr IS NOT NULL GROUP BY ALL)
SELECT kunnr, avg(CAST(amount AS DOUBLE)), avg(CAST(n AS DOUBLE)), count(*)
FROM i JOIN d USING (mandt, bukrs, gjahr, belnr) GROUP BY kunnr
"""


def test_dense_ids_are_contiguous_and_stable(spark):
    from strata.operators.ids import dense_ids
    df = spark.createDataFrame([(f"u{i % 997}",) for i in range(5000)], "u string").repartition(7)
    ids = dense_ids(df, "u", "id")
    first = {r.u: r.id for r in ids.collect()}
    again = {r.u: r.id for r in ids.collect()}
    assert first == again
    assert sorted(first.values()) == list(range(997))
