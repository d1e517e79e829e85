"""Learned views of the trip table: rider forecasts, incident risk scores and vehicle
clusters. Each model is fitted with grouped aggregations or Spark ML, never on the driver."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_lake.functions.parsing import day_type_code, incident_code, is_non_blank
from transit_lake.functions.time import iso_weekday, utc_hour
from transit_lake.operators.joins import broadcast_if_bounded
from transit_lake.schema import TRIP_KEY


def _scalar(df: DataFrame, column: str, default: float = 0.0) -> float:
    """One aggregated number brought to the driver (a single row)."""
    value = df.select(column).first()[0]
    return float(value) if value is not None else default


# --- daily rider forecast -------------------------------------------------------------------


def line_days(silver: DataFrame, year: int = 2024) -> DataFrame:
    """(linha, viagem) of the year with riders (label), trips run and the weekday."""
    return (
        silver.where(
            F.col("linha").isNotNull() & F.col("viagem").isNotNull() & (F.year("viagem") == year)
        )
        .groupBy("linha", "viagem")
        .agg(
            F.coalesce(F.sum("total_usuarios"), F.lit(0)).cast("double").alias("riders"),
            F.count(F.lit(1)).cast("double").alias("trips"),
        )
        .withColumn("weekday", iso_weekday("viagem"))
    )


FORECAST_FACTORS = ["linha", "hour", "day_type"]


def _trip_features(silver: DataFrame, year: int = 2024) -> DataFrame:
    """Trips of the year with a line and date: the factors a forecast may use, and riders."""
    return silver.where(
        F.col("linha").isNotNull() & F.col("viagem").isNotNull() & (F.year("viagem") == year)
    ).select(
        "linha",
        "viagem",
        F.coalesce(utc_hour("saida_ts"), F.lit(-1)).alias("hour"),
        F.coalesce(day_type_code("tipo_dia"), F.lit(-1)).alias("day_type"),
        F.coalesce(F.col("total_usuarios"), F.lit(0)).cast("double").alias("riders"),
    )


def _with_factors(
    trips: DataFrame,
    factors: dict[str, DataFrame],
    skip: str | None = None,
    defaults: dict[str, float] | None = None,
) -> DataFrame:
    """Trips with the product of every fitted factor except ``skip``; a value without a
    factor takes its default (1 unless given)."""
    defaults = defaults or {}
    out = trips
    product = F.lit(1.0)
    for key, table in factors.items():
        if key == skip:
            continue
        out = out.join(broadcast_if_bounded(table), key, "left")
        product = product * F.coalesce(F.col(f"_f_{key}"), F.lit(defaults.get(key, 1.0)))
    return out.withColumn("_others", product)


def fit_factors(cells: DataFrame, rounds: int = 5) -> dict[str, DataFrame]:
    """Multiplicative factors per line, hour and day type fitted to cell totals
    (riders, _trips) by iterative proportional fitting.

    Each step sets one factor so that, in every group of its key, fitted riders (trips times
    the product of all factors) equal observed riders. A step is a window over the cells
    partitioned by that key, so a round is three shuffles of the cell table and the whole fit
    is one linear plan; it is checkpointed once at the end. A factor with no defined value
    (zero fitted trips) counts as 1 in the other steps.
    """
    fitted = cells.select(
        *FORECAST_FACTORS, "riders", "_trips", *[F.lit(1.0).alias(f"_f_{k}") for k in FORECAST_FACTORS]
    )
    for _ in range(rounds):
        for key in FORECAST_FACTORS:
            others = F.lit(1.0)
            for other in FORECAST_FACTORS:
                if other != key:
                    others = others * F.coalesce(F.col(f"_f_{other}"), F.lit(1.0))
            group = Window.partitionBy(key)
            fitted = fitted.withColumn(
                f"_f_{key}",
                F.try_divide(F.sum("riders").over(group), F.sum(F.col("_trips") * others).over(group)),
            )
    fitted = fitted.checkpoint()
    return {key: fitted.select(key, f"_f_{key}").distinct() for key in FORECAST_FACTORS}


def rider_demand_forecast(
    silver: DataFrame,
    train_end: _dt.date = _dt.date(2024, 10, 31),
    predict_start: _dt.date = _dt.date(2024, 11, 1),
    predict_end: _dt.date = _dt.date(2024, 12, 31),
    rounds: int = 5,
) -> DataFrame:
    """Forecast each line's daily riders from the trips scheduled that day.

    Each trip's expected riders is a product of a line level, a departure-hour factor and a
    day-type factor, fitted on the training months (:func:`fit_factors`). A day's forecast is
    the sum over its trips.

    Every trip of one (line, hour, day type) cell has the same expected riders, so the
    training trips are read once and reduced to cell totals, and the fit runs on that table,
    whose size is bounded by lines x 25 hours x day types however many trips there are. The
    days to predict are likewise reduced to trip counts per cell before the factors (one row
    per line, hour or day type, broadcast after a size check) are applied.
    """
    trips = _trip_features(silver)
    cells = (
        trips.where(F.col("viagem") <= F.lit(train_end))
        .groupBy(*FORECAST_FACTORS)
        .agg(F.sum("riders").alias("riders"), F.count(F.lit(1)).cast("double").alias("_trips"))
        .checkpoint()
    )
    factors = fit_factors(cells, rounds)
    target = (
        trips.where(F.col("viagem").between(F.lit(predict_start), F.lit(predict_end)))
        .groupBy("linha", "viagem", "hour", "day_type")
        .agg(F.count(F.lit(1)).cast("double").alias("_trips"))
    )
    unseen_line = _scalar(factors["linha"].agg(F.avg("_f_linha").alias("m")), "m", 0.0)
    expected = _with_factors(target, factors, defaults={"linha": unseen_line})
    return expected.groupBy("linha", "viagem").agg(
        F.greatest(F.sum(F.col("_trips") * F.col("_others")), F.lit(0.0)).alias("predicted")
    )


def weekday_mean_baseline(
    silver: DataFrame,
    train_end: _dt.date = _dt.date(2024, 10, 31),
    predict_start: _dt.date = _dt.date(2024, 11, 1),
    predict_end: _dt.date = _dt.date(2024, 12, 31),
) -> DataFrame:
    """The baseline forecast: the line's mean training riders on the same weekday."""
    days = line_days(silver)
    train = days.where(F.col("viagem") <= F.lit(train_end))
    target = days.where(F.col("viagem").between(F.lit(predict_start), F.lit(predict_end)))
    by_weekday = train.groupBy("linha", "weekday").agg(F.avg("riders").alias("_m_lw"))
    by_line = train.groupBy("linha").agg(F.avg("riders").alias("_m_l"))
    return target.join(by_weekday, ["linha", "weekday"], "left").join(by_line, "linha", "left").select(
        "linha",
        "viagem",
        "riders",
        F.coalesce(F.col("_m_lw"), F.col("_m_l"), F.lit(0.0)).alias("baseline"),
    )


# --- incident risk --------------------------------------------------------------------------

def risk_features() -> dict[str, F.Column]:
    """Attributes a trip's risk may depend on, all known before the trip runs."""
    return {
        "line": F.col("linha"),
        "subline": F.col("sublinha"),
        "direction": F.col("pc"),
        "operator": F.col("concessionaria"),
        "vehicle": F.col("veiculo"),
        "hour": utc_hour("saida_ts").cast("string"),
        "day_type": day_type_code("tipo_dia").cast("string"),
    }


def incident_label() -> F.Column:
    """1 when the trip was interrupted or not run, else 0 (a missing code is no incident)."""
    return F.coalesce(incident_code("ocorrencia").isin("VI", "VN"), F.lit(False)).cast("int")


def incident_risk_model(
    silver: DataFrame,
    train_end: _dt.date = _dt.date(2024, 9, 30),
    score_start: _dt.date = _dt.date(2024, 10, 1),
    score_end: _dt.date = _dt.date(2024, 12, 31),
    prior_weight: float = 20.0,
) -> DataFrame:
    """Probability that a trip is interrupted or not run, from its line, sub-line, direction,
    operator, vehicle, departure hour and day type.

    Each feature value gets a smoothed incident rate from the training months; the score adds
    the features' log-odds shifts to the base rate (a naive-Bayes style combination). Only
    allowed attributes of a scored trip are read.

    All counts come from one pass over the training trips: a grouping-sets aggregation with
    one set per feature plus the grand total, checkpointed (one row per feature value). Each
    feature's rates are then broadcast after a size check and joined to the scored trips,
    NULL matching NULL.
    """
    features = risk_features()
    keys = [f"f_{name}" for name in features]
    trips = silver.where(
        F.col("viagem").isNotNull() & F.col("linha").isNotNull() & F.col("saida_ts").isNotNull()
    ).select(*TRIP_KEY, *[expr.alias(f"f_{name}") for name, expr in features.items()], "ocorrencia")
    train = trips.where(F.col("viagem") <= F.lit(train_end)).select(*keys, incident_label().alias("label"))
    counts = (
        train.groupingSets([[k] for k in keys] + [[]], *keys)
        .agg(
            F.sum("label").alias("_positives"),
            F.count(F.lit(1)).alias("_n"),
            *[F.grouping(k).alias(f"_all_{k}") for k in keys],
        )
        .checkpoint()
    )
    grand_total = F.lit(True)
    for k in keys:
        grand_total = grand_total & (F.col(f"_all_{k}") == 1)
    base = _scalar(counts.where(grand_total).select((F.col("_positives") / F.col("_n")).alias("p")), "p")
    base = min(max(base, 1e-6), 1 - 1e-6)
    base_logit = math.log(base / (1 - base))
    scored = trips.where(F.col("viagem").between(F.lit(score_start), F.lit(score_end))).drop("ocorrencia")
    logit = F.lit(base_logit)
    for name, key in zip(features, keys):
        rates = counts.where(F.col(f"_all_{key}") == 0).select(
            F.col(key).alias(f"_v_{name}"),
            (
                (F.col("_positives") + F.lit(prior_weight * base)) / (F.col("_n") + F.lit(prior_weight))
            ).alias(f"r_{name}"),
        )
        rates = broadcast_if_bounded(rates)
        scored = scored.join(rates, scored[key].eqNullSafe(rates[f"_v_{name}"]), "left").drop(f"_v_{name}")
        rate = F.coalesce(F.col(f"r_{name}"), F.lit(base))
        logit = logit + (F.log(rate / (1 - rate)) - F.lit(base_logit))
    return scored.select(*TRIP_KEY, (1 / (1 + F.exp(-logit))).alias("probability"))


# --- vehicle clusters -----------------------------------------------------------------------

PROFILE_COLUMNS = ["log_trips", "failure_rate", "interrupted_rate", "not_run_rate", "unsafe_rate"]


def vehicle_profiles(silver: DataFrame) -> DataFrame:
    """Per vehicle: trip volume and the rates of failures, interruptions, missed trips and
    unsafe events, over all its trips; a trip without an incident code counts as one without
    an incident."""
    code = incident_code("ocorrencia")
    incident = is_non_blank("ocorrencia")
    rate = lambda event: F.avg(F.coalesce(event, F.lit(False)).cast("double"))
    return (
        silver.where(F.col("veiculo").isNotNull())
        .groupBy("veiculo")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            rate((F.col("falha_mecanica") == "S") & incident).alias("failure_rate"),
            rate(code == "VI").alias("interrupted_rate"),
            rate(code == "VN").alias("not_run_rate"),
            rate((F.col("evento_inseguro") == "S") & incident).alias("unsafe_rate"),
        )
        .withColumn("log_trips", F.log1p("n_trips"))
        .na.fill(0.0, subset=PROFILE_COLUMNS)
    )


def vehicle_failure_clusters(silver: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group vehicles by failure and incident profile with k-means on standardised rates.

    The profiles (one row per vehicle) are checkpointed, so scaling, every k-means pass and
    the final assignment read them instead of rebuilding them from the trips.
    """
    profiles = vehicle_profiles(silver).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE_COLUMNS, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "veiculo",
        F.col("cluster").cast("int").alias("cluster"),
        "n_trips",
        "failure_rate",
        "interrupted_rate",
        "not_run_rate",
        "unsafe_rate",
    )
