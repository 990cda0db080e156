import pytest

from strata.plans import procurement
from tests.conftest import assert_same, duck

CASES = [
    (procurement.po_fulfillment, procurement.PO_FULFILLMENT_SQL),
    (procurement.po_history_split, procurement.PO_HISTORY_SPLIT_SQL),
    (procurement.vendor_performance, procurement.VENDOR_PERFORMANCE_SQL),
    (procurement.vendor_scorecard, procurement.VENDOR_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
