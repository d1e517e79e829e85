"""Fleet reports on small tables made up for the tests: ties, midnight, open register rows, several periods."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transit_lake.operators import approx, fleet
from transit_lake.plans import jobs
from transit_lake.schema import SILVER_SCHEMA


def _trips(spark, rows):
    """Silver trips from (operator, vehicle, line, day, departure, arrival[, incident]); clock times as HH:MM."""
    full = []
    for operator, vehicle, line, day, departure, arrival, *incident in rows:
        date = dt.date(2024, 5, day)
        times = [dt.datetime.combine(date, dt.time.fromisoformat(t), dt.timezone.utc) if t else None for t in (departure, arrival)]
        known = {"concessionaria": operator, "veiculo": vehicle, "linha": line, "viagem": date, "saida_ts": times[0], "chegada_ts": times[1], "ocorrencia": incident[0] if incident else None}
        full.append(tuple(known.get(field.name) for field in SILVER_SCHEMA))
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_peak_counts_each_vehicle_once(spark):
    trips = _trips(spark, [
        ("A", "1", "x", 1, "08:00", "09:00"), ("A", "1", "y", 1, "08:30", "10:00"), ("A", "2", "x", 1, "09:00", "09:30"), ("A", "3", "x", 1, "10:00", "11:00"),
        ("A", "4", "x", 1, "23:30", "00:30"), ("A", "5", "x", 1, "23:50", "00:10"), ("A", "6", "x", 1, "23:55", "23:56", " vn "), (None, "1", "x", 1, "07:00", "07:10"),
        ("A", "7", "x", 2, "00:05", "00:20"), ("A", "8", "x", 2, "05:00", "05:00"),
    ])
    got = sorted(((r.concessionaria, r.viagem.day, r.peak_vehicles, r.peak_start.strftime("%d %H:%M"), r.n_vehicles) for r in fleet.peak_vehicle_requirement(trips).collect()), key=str)
    assert got == [("A", 1, 2, "01 09:00", 5), ("A", 2, 1, "02 00:05", 1), (None, 1, 1, "01 07:00", 1)]


def test_overlapping_register_rows_count_once(spark):
    def day(n):
        return dt.date(2024, 5, n) if n else None

    register = spark.createDataFrame(
        [(n, vehicle, operator, day(a), day(b)) for n, (vehicle, operator, a, b) in enumerate([
            (" 1 ", "A", None, 3), ("1", "A", 2, 5), ("1", "A ", 7, None), ("2", "A", 4, 4), ("2", "B", 4, None), ("3", "B", 9, 8), ("", "A", None, None), ("4", None, None, None),
        ])],
        "register_id long, veiculo string, concessionaria string, in_service_from date, in_service_to date",
    )
    trips = _trips(spark, [("Z", "1", "x", n, "08:00", "09:00") for n in (1, 4, 6)] + [("A", "2 ", "x", 4, "08:00", None), ("A", "2", "x", 7, "08:00", "09:00", "VN")])
    got = sorted((r.data.day, r.concessionaria, r.n_registered, r.n_in_service, r.n_idle) for r in fleet.fleet_daily_availability(trips, register).collect())
    assert got == [(1, "A", 1, 1, 0), (4, "A", 2, 2, 0), (4, "B", 1, 1, 0), (6, "B", 1, 0, 1), (7, "A", 1, 0, 1), (7, "B", 1, 0, 1)]


def test_register_audit_names_the_problem(spark):
    register = spark.createDataFrame(
        [(1, "1 ", "A", None, dt.date(2024, 5, 3)), (2, "1", "B", dt.date(2024, 5, 3), None), (3, "2", "A", dt.date(2024, 5, 9), dt.date(2024, 5, 1)), (4, "3", None, None, None)],
        "register_id long, veiculo string, concessionaria string, in_service_from date, in_service_to date",
    )
    trips = _trips(spark, [("A", " 1", "x", n, "08:00", "09:00") for n in (2, 3, 4, 5)] + [
        ("C", "1", "x", 3, "08:00", None), ("A", "2", "x", 5, "08:00", "09:00"), ("A", "3", "x", 5, "08:00", "09:00"), ("A", "4", "x", 5, "08:00", "09:00", "VN"), (" ", "4", "x", 5, "08:00", "09:00"),
    ])
    got = sorted((r.concessionaria, r.veiculo, r.problem, r.n_trips, r.first_date.day, r.last_date.day, r.riders) for r in fleet.fleet_register_audit(trips, register).collect())
    assert got == [("A", "1", "other_operator", 2, 4, 5, None), ("A", "2", "out_of_period", 1, 5, 5, None), ("A", "3", "unregistered", 1, 5, 5, None), ("C", "1", "other_operator", 1, 3, 3, None)]


def test_replacement_is_a_later_trip_of_another_vehicle(spark):
    trips = _trips(spark, [
        ("A", "1", "x", 1, "08:00", "09:00", "VI"), ("A", "2", "x", 1, "08:00", "09:00"), ("A", "1", "x", 1, "08:10", "09:00"), ("A", " 1", "x", 1, "08:20", "09:00"),
        ("A", "3", "x", 1, "08:25", "09:00", "VN"), ("A", None, "x", 1, "08:26", "09:00"), ("A", "4", "x", 3, "08:00", "09:00"), ("A", "", "x", 1, "08:05", "09:00", "vi"),
        ("A", "9", "x", 3, "08:00", "08:30", "VI"), ("A", "9", "y", 1, "08:00", "08:30", "VI"),
    ])
    got = sorted((r.linha, r.saida_ts.strftime("%d %H:%M"), r.recovery_min) for r in fleet.service_recovery_time(trips).collect())
    assert got == sorted([("x", "01 08:00", 2 * 1440), ("x", "01 08:05", 5), ("x", "03 08:00", None), ("y", "01 08:00", None)])


@pytest.mark.parametrize("bin_seconds", [600, 3 * 3600])
def test_conflicts_are_reported_once_in_any_bins(spark, bin_seconds):
    trips = _trips(spark, [
        ("A", "1", "x", 1, "23:00", "02:00"), ("A", "1 ", "y", 2, "01:00", "03:00"), ("A", "1", " x", 2, "00:30", "01:10"), ("A", "1", "z", 2, "03:00", "04:00"), ("A", "2", "y", 2, "01:00", "03:00"),
    ])
    got = sorted((r.linha_a, r.linha_b, r.overlap_min) for r in fleet.vehicle_trip_conflicts(trips, bin_seconds).collect())
    assert got == [(" x", "y", 10), ("x", "y", 60)]


def test_vehicle_estimates_stay_within_their_error(spark, sf001):
    silver = jobs.silver_trips(spark, sf001)
    periods = [*jobs.VEHICLE_PERIODS, ("2024-03-01", "2024-03-31"), ("2024-05-07", "2024-05-07"), ("2023-01-01", "2023-01-02")]
    got = approx.vehicles_in_periods(approx.daily_vehicle_summaries(silver), periods).collect()
    exact = {}
    for start, end in periods:
        own = silver.where(F.col("viagem").between(start, end) & F.col("linha").isNotNull())
        counts = [F.count_distinct("viagem"), F.count_distinct("veiculo")]
        for line, days, n in own.groupBy("linha").agg(*counts).collect() + [(None, *own.agg(*counts).first())]:
            if days:
                exact[start, end, line] = days, n
    assert len(got) == len(exact) > 100
    for row in got:
        days, n = exact[str(row.period_start), str(row.period_end), row.linha]
        assert row.n_days == days and abs(row.n_vehicles_est - n) <= (2 if n < 40 else 0.05 * n)
