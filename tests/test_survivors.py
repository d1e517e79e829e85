"""How the surviving row of each trip is picked."""

import datetime as dt

from pyspark.sql import functions as F

from comparison import assert_same_rows
from transit_lake.operators.cleaning import keep_survivors_of_two, parse_trips, restore_load_times, silver_trips
from transit_lake.operators.fleet import vehicle_trip_conflicts
from transit_lake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, LOAD_TIME, SILVER_COLUMNS

LOADS = [dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc) for month in (2, 3, 4)]


def test_input_splits_are_not_sorted_before_trips_are_dealt_out(spark):
    silver = silver_trips(spark.range(9).selectExpr(*(f"cast(id as {f.dataType.simpleString()}) {f.name}" for f in BRONZE_SCHEMA)))
    plan = silver._jdf.queryExecution().executedPlan().toString()
    above, exchange, below = plan.partition("Exchange hashpartitioning")
    assert exchange and "Sort" in above and "Sort" not in below and "Exchange" not in below


def test_conflicts_join_stored_trips(spark):
    pairs = vehicle_trip_conflicts(silver_trips(spark.createDataFrame([], BRONZE_SCHEMA)))
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Window" not in plan


def _bronze(spark, *rows):
    """Made-up rows of (load, line, riders, reason) on one date."""
    values = [dict.fromkeys(BRONZE_COLUMNS) | {"viagem": "10/01/2024", "linha": line, "total_usuarios": riders, "justificativa": reason, LOAD_TIME: LOADS[load]} for load, line, riders, reason in rows]
    return spark.createDataFrame([tuple(v[c] for c in BRONZE_COLUMNS) for v in values], BRONZE_SCHEMA)


def test_two_versions_of_silver_come_from_one_pass(spark):
    bronze = _bronze(spark, (0, "A", "1", None), (1, "A", "2", None), (2, "A", "3", None), (2, "A", "4", None), (0, "B", "5", None), (1, "B", "6", None), (2, "C", "7", None), (0, None, None, None))
    both = keep_survivors_of_two(parse_trips(bronze), F.lit(LOADS[2]))
    histories = {"old": bronze.where(F.col(LOAD_TIME) < F.lit(LOADS[2])), "new": bronze}
    for version, history in histories.items():
        assert_same_rows(both.where(F.col("version") == version).select(*SILVER_COLUMNS).collect(), silver_trips(history).collect())


def test_reappended_rows_with_a_copy_are_left_out(spark):
    deliveries = [(0, "A", "1", None), (0, "A", "1", None), (1, "A", "2", ""), (1, "A", "2", "1:-")]
    added = [(2, "A", "2", None), (2, "A", "2", "-")]  # equal to none of them as a whole
    bronze = _bronze(spark, *deliveries, *[(2, *row[1:]) for row in deliveries], *added)
    restored = restore_load_times(bronze, F.lit(LOADS[2]))
    assert_same_rows(restored.collect(), _bronze(spark, *deliveries, *added).collect())
