import pytest

from strata.plans import crm
from tests.conftest import assert_same, duck

CASES = [
    (crm.opportunities_snapshot_sync, crm.OPPORTUNITIES_SNAPSHOT_SYNC_SQL),
    (crm.opportunities_history_scd2, crm.OPPORTUNITIES_HISTORY_SCD2_SQL),
    (crm.opportunity_overview, crm.OPPORTUNITY_OVERVIEW_SQL),
    (crm.neglected_opportunities, crm.NEGLECTED_OPPORTUNITIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_history_is_rerunnable_and_keyed(spark, small_dir):
    h = crm.opportunities_history_scd2(spark, small_dir)
    assert h.count() == h.select("opportunity_id", "valid_from").distinct().count()
    current = h.where("is_current").select("opportunity_id").distinct().count()
    live = crm.opportunities_snapshot_sync(spark, small_dir).count()
    assert current == live
