import pytest

from strata.plans import refdata
from tests.conftest import assert_same, duck

CASES = [
    (refdata.fx_rate_validity, refdata.FX_RATE_VALIDITY_SQL),
    (refdata.daily_fx_rates, refdata.DAILY_FX_RATES_SQL),
    (refdata.period_fx_rates, refdata.PERIOD_FX_RATES_SQL),
    (refdata.fiscal_calendar, refdata.FISCAL_CALENDAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_fiscal_calendar_cases(spark, small_dir):
    cal = {(r.periv, str(r.date)): (r.fiscal_year, r.fiscal_period)
           for r in refdata.fiscal_calendar(spark, small_dir).collect()}
    assert not any(p == "C2" for p, _ in cal)
    # Calendar-month variant.
    assert cal[("K4", "2024-02-29")] == (2024, 2)
    # April-to-March variant: January belongs to the previous fiscal year.
    assert cal[("V3", "2024-01-15")] == (2023, 10)
    assert cal[("V3", "2024-04-30")] == (2024, 1)
    # A 29 February period end clamps to 28 February in a common year.
    assert cal[("F5", "2023-02-28")][1] == 2
    assert cal[("F5", "2023-03-01")][1] == 3
