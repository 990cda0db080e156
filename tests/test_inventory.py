import pytest

from strata.plans import inventory
from tests.conftest import assert_same, duck, rows_of

CASES = [
    (inventory.classify_stock, inventory.CLASSIFY_STOCK_SQL),
    (inventory.monthly_movement_totals, inventory.MONTHLY_MOVEMENT_TOTALS_SQL),
    (inventory.weekly_movement_totals, inventory.WEEKLY_MOVEMENT_TOTALS_SQL),
    (inventory.stock_monthly_snapshots, inventory.STOCK_MONTHLY_SNAPSHOTS_SQL),
    (inventory.stock_weekly_snapshots, inventory.STOCK_WEEKLY_SNAPSHOTS_SQL),
    (inventory.stock_position, inventory.STOCK_POSITION_SQL),
    (inventory.days_of_supply, inventory.DAYS_OF_SUPPLY_SQL),
    (inventory.slow_moving_stock, inventory.SLOW_MOVING_STOCK_SQL),
    (inventory.stock_vs_demand, inventory.STOCK_VS_DEMAND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_snapshot_seeded_from_previous_equals_full(spark, small_dir):
    from pyspark.sql import functions as F
    totals = inventory.monthly_movement_totals(spark, small_dir)
    full = inventory.monthly_snapshots(totals)
    previous = full.where(F.col("month_start") <= "2024-06-01")
    later = inventory.monthly_snapshots(totals, previous=previous)
    assert rows_of(previous.unionByName(later)) == rows_of(full)
