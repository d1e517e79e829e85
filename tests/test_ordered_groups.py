"""Per-group ordered reports (headways, duty blocks) against a plain Python walk over the
same trips, on small hand-built groups that stress repeated departures, repeated trips with
no arrival, trips past midnight and NULL group values."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from comparison import assert_same_rows
from transit_lake.operators import analytics, vehicles
from transit_lake.schema import SILVER_COLUMNS, SILVER_SCHEMA

DAY = dt.date(2024, 3, 5)


def _ts(minute):
    return None if minute is None else dt.datetime(2024, 3, 5) + dt.timedelta(minutes=minute)


def _silver_rows(trips):
    """Silver-shaped rows from (veiculo, linha, sublinha, pc, departure min, arrival min)."""
    rows = []
    for veiculo, linha, sublinha, pc, dep, arr in trips:
        values = dict.fromkeys(SILVER_COLUMNS)
        values.update(viagem=DAY, linha=linha, sublinha=sublinha, pc=pc, veiculo=veiculo,
                      saida_ts=_ts(dep), chegada_ts=_ts(arr))
        rows.append(tuple(values[c] for c in SILVER_COLUMNS))
    return rows


def _trips(seed, span=30):
    rng = random.Random(seed)
    trips = []
    for _ in range(400):
        dep = rng.choice([None, *range(0, 1440, 7)]) if rng.random() < 0.1 else rng.randrange(300, 300 + span)
        arr = rng.choice([None, None, (dep or 0) - 30, (dep or 0) + rng.randrange(0, 140)])
        if arr is not None and not 0 <= arr < 1440:
            arr %= 1440
        trips.append((
            rng.choice(["V1", "V2", None]),
            rng.choice(["L1", "L2", None]),
            rng.choice(["1", None]),
            rng.choice(["1", "2"]),
            dep,
            arr,
        ))
    # A heavy repeat: one vehicle's identical trip with no arrival, many times over.
    trips += [("V3", "L9", "1", "1", 600, None)] * 25 + [("V3", "L9", "1", "1", 700, 760)] * 25
    return trips


def _headways(trips):
    groups = defaultdict(list)
    for _, linha, sublinha, pc, dep, _ in trips:
        if dep is not None:
            groups[(DAY, linha, sublinha, pc)].append(dep)
    out = defaultdict(list)
    for key, deps in groups.items():
        deps.sort()
        for prev, cur in zip(deps, deps[1:]):
            out[(*key, cur // 60)].append(cur - prev)
    return [(*key, len(g), sum(g) / len(g), max(g)) for key, g in out.items()]


def _duty_blocks(trips, break_minutes=60):
    days = defaultdict(list)
    for veiculo, linha, _, _, dep, arr in trips:
        if veiculo is not None and dep is not None:
            arrival = None if arr is None else (arr + 1440 if arr < dep else arr)
            days[veiculo].append((dep, arr, linha, arrival))
    rows = []
    for veiculo, day in days.items():
        day.sort(key=lambda t: (t[0], t[1] is None, t[1] or 0, t[2] is None, t[2] or ""))
        blocks = []
        for i, (dep, _, linha, arrival) in enumerate(day):
            prev = day[i - 1][3] if i else None
            if i == 0 or prev is None or dep - prev > break_minutes:
                blocks.append([])
            blocks[-1].append((dep, linha, arrival))
        for no, block in enumerate(blocks, start=1):
            rows.append((
                veiculo, DAY, no, _ts(block[0][0]), _ts(block[-1][2]), len(block),
                sorted({linha for _, linha, _ in block if linha is not None}),
            ))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_headways_equal_a_walk_over_sorted_departures(spark, seed):
    trips = _trips(seed)
    silver = spark.createDataFrame(_silver_rows(trips), SILVER_SCHEMA).repartition(5)
    actual = analytics.headway_by_line_hour(silver).collect()
    assert_same_rows(actual, _headways(trips))


@pytest.mark.parametrize("seed, span", [(1, 30), (2, 30), (3, 30), (4, 3), (5, 1)])
def test_duty_blocks_equal_a_walk_over_each_vehicle_day(spark, seed, span):
    trips = _trips(seed, span)
    silver = spark.createDataFrame(_silver_rows(trips), SILVER_SCHEMA).repartition(5)
    actual = vehicles.vehicle_duty_blocks(silver).collect()
    assert_same_rows(actual, _duty_blocks(trips))


def test_repeated_trips_without_arrival_each_start_a_block(spark):
    trips = [("V", "L", "1", "1", 600, None)] * 3 + [
        ("V", "L", "1", "1", 610, 650),
        ("V", "M", "1", "1", 700, 720),
    ]
    silver = spark.createDataFrame(_silver_rows(trips), SILVER_SCHEMA)
    blocks = sorted(vehicles.vehicle_duty_blocks(silver).collect(), key=lambda r: r.block_no)
    assert [(b.block_no, b.n_trips) for b in blocks] == [(1, 1), (2, 1), (3, 1), (4, 2)]
    assert [b.last_arrival for b in blocks] == [None, None, None, _ts(720)]
    assert blocks[3].lines == ["L", "M"]
