"""Approximate answers for very large histories, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_lake.functions.time import month_start
from transit_lake.operators.analytics import trip_durations
from transit_lake.schema import TRIP_KEY


def approx_distinct_vehicles(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct vehicles per line and month from HyperLogLog++ sketches with relative standard
    deviation ``rsd`` (1%: a 5% error is five deviations away). Small counts come from linear
    counting over the sketch's 16,384 registers, which is within a fraction of a vehicle; each
    group's buffer is a fixed 12 KB however many trips it holds."""
    return (
        silver.where(F.col("viagem").isNotNull())
        .groupBy("linha", month_start("viagem").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.approx_count_distinct("veiculo", rsd).cast("double").alias("n_vehicles_est"),
        )
    )


def approx_duration_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of trip duration per line.

    Greenwald-Khanna summaries with rank error at most n / ``accuracy`` (0.01% by default),
    merged across partitions; memory per group does not grow with the number of trips.
    """
    return (
        trip_durations(silver)
        .groupBy("linha")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "linha",
            "n",
            F.col("_q")[0].cast("bigint").alias("median_est"),
            F.col("_q")[1].cast("bigint").alias("p90_est"),
        )
    )


def approx_heavy_hitter_lines(
    silver: DataFrame, report_share: float = 0.02, tracked: int = 10_000
) -> DataFrame:
    """Lines carrying a large share of all trips, found with bounded memory.

    Spark's frequent-items sketch keeps at most ``tracked`` lines; a line's count is off by a few
    trips in ``tracked`` at most, far less than the half point that separates the reported shares.
    """
    most = int(1 / report_share) * 2
    counted = silver.where(F.col("linha").isNotNull()).agg(
        F.expr(f"approx_top_k(linha, {most}, {tracked})").alias("_top"), F.count("*").alias("_n")
    )
    shares = counted.select("_n", F.inline("_top").alias("linha", "count")).select(
        "linha", (F.col("count") / F.col("_n")).alias("share_est")
    )
    return shares.where(F.col("share_est") >= report_share)


def sample_mask(fraction: float, seed: int) -> F.Column:
    """Keep a trip with probability ``fraction``, decided by a seeded hash of its key, so the
    same seed gives the same sample whatever the partitioning."""
    bucket = F.pmod(F.xxhash64(*TRIP_KEY, F.lit(seed)), F.lit(1_000_000))
    return bucket < F.lit(int(round(fraction * 1_000_000)))


def sampled_rider_estimate(silver: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Monthly riders estimated from a reproducible random sample of trips (Horvitz-Thompson)."""
    kept = sample_mask(fraction, seed)
    return (
        silver.where(F.col("viagem").isNotNull())
        .groupBy(month_start("viagem").alias("month"))
        .agg(
            F.count_if(kept).alias("n_sampled"),
            (
                F.coalesce(F.sum(F.when(kept, F.col("total_usuarios"))), F.lit(0)).cast("double")
                / F.lit(fraction)
            ).alias("riders_est"),
        )
    )


# Precision of the stored vehicle summaries: a standard error of about 0.8%, and exact for short lists.
SUMMARY_BITS = 14


def daily_vehicle_summaries(silver: DataFrame) -> DataFrame:
    """(linha, viagem, vehicles): a mergeable distinct-count sketch of the vehicles per line and date."""
    return silver.where("linha IS NOT NULL AND viagem IS NOT NULL").groupBy("linha", "viagem").agg(F.hll_sketch_agg("veiculo", F.lit(SUMMARY_BITS)).alias("vehicles"))


def vehicles_in_periods(summaries: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    """Days with trips and estimated distinct vehicles per period and line, and network-wide (linha NULL).

    Reads only the stored daily summaries; ``periods`` are ISO dates, both included.
    """
    wanted = F.array(*(F.struct(F.lit(a).cast("date").alias("period_start"), F.lit(b).cast("date").alias("period_end")) for a, b in periods))
    daily = summaries.select("linha", "viagem", "vehicles", F.explode(wanted).alias("period")).select("linha", "viagem", "vehicles", "period.*")
    daily = daily.where("viagem BETWEEN period_start AND period_end")
    measures = [F.count_distinct("viagem").alias("n_days"), F.hll_sketch_estimate(F.hll_union_agg("vehicles")).cast("double").alias("n_vehicles_est")]
    key = ["period_start", "period_end"]
    network = daily.groupBy(*key).agg(*measures).select(*key, F.lit(None).cast("string").alias("linha"), "n_days", "n_vehicles_est")
    return daily.groupBy(*key, "linha").agg(*measures).unionByName(network)
