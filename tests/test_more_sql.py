import pytest

from strata.plans import finance, inventory, statements
from tests.conftest import assert_same, duck

MORE = [
    (finance.days_payable_outstanding, finance.DAYS_PAYABLE_OUTSTANDING_SQL),
    (statements.statement_hierarchy, statements.STATEMENT_HIERARCHY_SQL),
    (statements.financial_statement, statements.FINANCIAL_STATEMENT_SQL),
    (inventory.stock_by_type, inventory.STOCK_BY_TYPE_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_more_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
