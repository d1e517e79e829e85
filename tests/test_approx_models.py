"""Approximate answers checked against exact ones computed here, and models checked on
held-out months against their acceptance bars."""

import math

from pyspark.sql import functions as F

from transit_lake.operators import analytics, approx, models
from transit_lake.operators.cleaning import silver_trips
from transit_lake.functions.time import month_start
from transit_lake.sources import tables


def _silver(spark, folder):
    return silver_trips(tables.read_trip_log(spark, folder)).cache()


def test_distinct_vehicle_estimates_within_bound(spark, sf001):
    silver = _silver(spark, sf001)
    est = approx.approx_distinct_vehicles(silver)
    exact = (
        silver.where(F.col("viagem").isNotNull())
        .groupBy("linha", month_start("viagem").alias("month"))
        .agg(F.count_distinct("veiculo").alias("e"))
    )
    exact = exact.withColumnRenamed("linha", "l2").withColumnRenamed("month", "m2")
    rows = est.join(exact, est.linha.eqNullSafe(exact.l2) & (est.month == exact.m2)).collect()
    assert len(rows) == est.count()
    for r in rows:
        bound = 2 if r.e < 40 else 0.05 * r.e
        assert abs(r.n_vehicles_est - r.e) <= bound and (r.n_vehicles_est == 0) == (r.e == 0)


def test_duration_quantiles_within_rank_error(spark, sf001):
    silver = _silver(spark, sf001)
    durations = analytics.trip_durations(silver).groupBy("linha").agg(F.collect_list("duration").alias("d"))
    est = {r.linha: r for r in approx.approx_duration_quantiles(silver).collect()}
    for row in durations.collect():
        values, n = row.d, len(row.d)
        got = est[row.linha]
        assert got.n == n
        for q, d in ((0.5, got.median_est), (0.9, got.p90_est)):
            below = sum(v < d for v in values)
            upto = sum(v <= d for v in values)
            assert below <= q * n + 0.01 * n and upto >= q * n - 0.01 * n


def test_heavy_hitters(spark, sf001):
    silver = _silver(spark, sf001).repartition(5)
    lines = silver.where(F.col("linha").isNotNull())
    total = lines.count()
    exact = {r.linha: r["count"] / total for r in lines.groupBy("linha").count().collect()}
    got = {r.linha: r.share_est for r in approx.approx_heavy_hitter_lines(silver).collect()}
    for line, share in exact.items():
        if share >= 0.025:
            assert line in got
    for line, share_est in got.items():
        assert exact[line] >= 0.015 and abs(share_est - exact[line]) <= 0.005


def test_sampled_riders_within_bound_and_reproducible(spark, sf001):
    silver = _silver(spark, sf001)
    first = {r.month: r for r in approx.sampled_rider_estimate(silver, 0.1, 11).collect()}
    again = {r.month: r for r in approx.sampled_rider_estimate(silver.repartition(3), 0.1, 11).collect()}
    assert first == again
    exact = (
        silver.where(F.col("viagem").isNotNull())
        .groupBy(month_start("viagem").alias("month"))
        .agg(F.sum(F.coalesce("total_usuarios", F.lit(0))).alias("r"),
             F.sum(F.coalesce("total_usuarios", F.lit(0)).cast("double") ** 2).alias("s"))
    ).collect()
    for row in exact:
        est = first[row.month].riders_est
        assert abs(est - row.r) <= 4 * math.sqrt((1 - 0.1) / 0.1 * row.s)


def test_forecast_beats_weekday_baseline(spark, sf001):
    silver = _silver(spark, sf001)
    predicted = models.rider_demand_forecast(silver)
    base = models.weekday_mean_baseline(silver)
    joined = base.join(predicted, ["linha", "viagem"])
    assert joined.count() == predicted.count() == base.count()
    m = joined.agg(
        F.avg(F.abs(F.col("predicted") - F.col("riders"))).alias("model"),
        F.avg(F.abs(F.col("baseline") - F.col("riders"))).alias("baseline"),
        F.min("predicted").alias("lowest"),
    ).first()
    assert m.lowest >= 0 and m.model <= 0.9 * m.baseline


def _auc(scored):
    rows = sorted((r.probability, r.label) for r in scored.collect())
    pos = sum(label for _, label in rows)
    neg = len(rows) - pos
    rank_sum, i = 0.0, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        rank_sum += sum(label for _, label in rows[i:j]) * (i + j + 1) / 2
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_incident_risk_auc(spark, sf001):
    silver = _silver(spark, sf001)
    scored = models.incident_risk_model(silver)
    key = ["viagem", "linha", "sublinha", "saida_ts", "chegada_ts"]
    labels = silver.select(*[F.col(k).alias(f"l_{k}") for k in key], models.incident_label().alias("label"))
    cond = None
    for k in key:
        c = scored[k].eqNullSafe(labels[f"l_{k}"])
        cond = c if cond is None else cond & c
    joined = scored.join(labels, cond)
    assert joined.count() == scored.count()
    assert joined.where("probability < 0 OR probability > 1").count() == 0
    assert _auc(joined) >= 0.58


def test_vehicle_clusters_cover_every_vehicle(spark, sf001):
    silver = _silver(spark, sf001)
    clusters = models.vehicle_failure_clusters(silver)
    vehicles = silver.where(F.col("veiculo").isNotNull()).select("veiculo").distinct().count()
    assert clusters.count() == vehicles
    assert clusters.select("cluster").distinct().count() >= 2


def test_factor_fit_equals_proportional_fitting_by_hand(spark):
    cells = [  # (linha, hour, day_type, riders, trips)
        ("A", 7, 8, 120.0, 10.0), ("A", 8, 8, 60.0, 10.0), ("A", 7, 1, 30.0, 5.0),
        ("B", 7, 8, 40.0, 8.0), ("B", 8, 1, 10.0, 4.0), ("B", 8, 8, 0.0, 2.0),
    ]
    df = spark.createDataFrame(cells, "linha string, hour int, day_type int, riders double, _trips double")
    fitted = models.fit_factors(df, rounds=5)
    got = {key: {r[0]: r[1] for r in table.collect()} for key, table in fitted.items()}

    keys = {"linha": 0, "hour": 1, "day_type": 2}
    factors = {k: {c[i]: 1.0 for c in cells} for k, i in keys.items()}
    for _ in range(5):
        for key, i in keys.items():
            for value in factors[key]:
                rows = [c for c in cells if c[i] == value]
                others = [
                    c[4] * math.prod(factors[k][c[j]] for k, j in keys.items() if k != key) for c in rows
                ]
                factors[key][value] = sum(c[3] for c in rows) / sum(others)
    for key in keys:
        assert got[key].keys() == factors[key].keys()
        for value, f in factors[key].items():
            assert abs(got[key][value] - f) < 1e-9
