import pytest

from strata.plans import hierarchy
from tests.conftest import assert_same, duck

CASES = [
    (hierarchy.cost_center_hierarchy, hierarchy.COST_CENTER_HIERARCHY_SQL),
    (hierarchy.prune_cost_center_subtree, hierarchy.PRUNE_COST_CENTER_SUBTREE_SQL),
    (hierarchy.cost_center_leaf_members, hierarchy.COST_CENTER_LEAF_MEMBERS_SQL),
    (hierarchy.cost_center_ancestors, hierarchy.COST_CENTER_ANCESTORS_SQL),
    (hierarchy.cost_center_amounts, hierarchy.COST_CENTER_AMOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_hierarchy_shape(spark, small_dir):
    rows = hierarchy.cost_center_hierarchy(spark, small_dir).collect()
    roots = {r.root for r in rows}
    assert roots == {"CORP", "FUNCTIONS"}
    # The two-node cycle is not reachable from a root.
    assert not any(r.node in ("LOOP_A", "LOOP_B") for r in rows)
    assert all((r.level == 0) == (r.parent is None) for r in rows)
