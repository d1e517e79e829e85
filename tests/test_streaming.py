"""Streams with state on small loads made up for the tests. The incident-alert stream gives the same alerts however loads are grouped into micro-batches,
and they equal a plain statement of the rule, on small loads built here."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from transit_lake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from transit_lake.streaming import silent_vehicles, trips

UTC = dt.timezone.utc


def _row(load, day, line, dep, arr, code):
    values = dict.fromkeys(BRONZE_COLUMNS)
    values.update(viagem=day, linha=line, sublinha="1", saida=dep, chegada=arr, ocorrencia=code,
                  ingestion_timestamp=load)
    return tuple(values[c] for c in BRONZE_COLUMNS)


L1 = dt.datetime(2024, 2, 1, tzinfo=UTC)
L2 = dt.datetime(2024, 3, 1, tzinfo=UTC)
L3 = dt.datetime(2024, 4, 1, tzinfo=UTC)

LOADS = {
    L1: [
        _row(L1, "10/01/2024", "A", "07:00", "08:00", "VI"),
        _row(L1, "10/01/2024", "A", "09:00", "10:00", "vn "),
        _row(L1, "10/01/2024", "A", "11:00", "12:00", "VI"),
        _row(L1, "10/01/2024", "A", "11:00", "12:00", "VI"),  # the same trip twice
        _row(L1, "12/01/2024", "A", "06:00", "07:00", None),
    ],
    L2: [
        _row(L2, "20/02/2024", "B", "07:00", "08:00", "VI"),
        _row(L2, "20/02/2024", "B", "08:00", "09:00", "VN"),
        _row(L2, "10/01/2024", "A", "13:00", "14:00", "VI"),
        _row(L2, "25/02/2024", "B", "23:00", None, None),
        _row(L2, "25/02/2042", "B", "23:00", None, None),  # after its own load: doesn't move the watermark
    ],
    L3: [
        _row(L3, "20/02/2024", "B", "08:00", "09:00", "VN"),  # seen in L2 already
        _row(L3, "20/02/2024", "B", "10:00", "11:00", "VI"),
        _row(L3, "01/12/2023", "C", "07:00", "08:00", "VI"),  # before the watermark: late
        _row(L3, "01/12/2023", "C", "08:00", "09:00", "VI"),
        _row(L3, "01/12/2023", "C", "09:00", "10:00", "VI"),
    ],
}


def _minutes(day, clock):
    d = dt.datetime.strptime(day, "%d/%m/%Y").replace(tzinfo=UTC)
    h, m = map(int, clock.split(":"))
    return d + dt.timedelta(hours=h, minutes=m)


def _expected(lateness=dt.timedelta(days=45), min_incidents=3):
    tops = {load: max(t for r in rows if (t := _minutes(r[0], r[5])) <= load) for load, rows in LOADS.items()}
    kept = set()
    for load, rows in LOADS.items():
        earlier = [tops[x] for x in tops if x < load]
        mark = max(earlier) - lateness if earlier else None
        for r in rows:
            code = (r[10] or "").strip().upper()
            ts = _minutes(r[0], r[5])
            if code in ("VI", "VN") and (mark is None or ts >= mark):
                kept.add((r[0], r[1], r[5], r[7]))
    counts = defaultdict(int)
    for day, line, _, _ in kept:
        counts[(line, _minutes(day, "00:00"))] += 1
    return sorted((line, start, n) for (line, start), n in counts.items() if n >= min_incidents)


def _stage(spark, folder):
    for load in sorted(LOADS):
        rows = LOADS[load]
        stamp = load.strftime("%Y%m%d")
        spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1).write.parquet(f"{folder}/load-{stamp}")


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_alerts_do_not_depend_on_batching(spark, tmp_path, files_per_batch):
    source = str(tmp_path / "bronze")
    _stage(spark, source)
    query = trips.start_incident_alerts(
        spark, source, BRONZE_SCHEMA, str(tmp_path / "state"), str(tmp_path / "checkpoint"),
        files_per_batch=files_per_batch,
    )
    query.awaitTermination()
    alerts = trips.read_alerts(spark, str(tmp_path / "state")).collect()
    got = sorted((r.linha, r.window_start.replace(tzinfo=UTC) if r.window_start.tzinfo is None
                  else r.window_start.astimezone(UTC), r.n_incidents) for r in alerts)
    assert got == _expected()
    assert [g[0] for g in got] == ["A", "B"]


def test_alerts_forget_months_before_the_watermark(spark, tmp_path):
    source, state = str(tmp_path / "bronze"), tmp_path / "state"

    def run():
        trips.start_incident_alerts(spark, source, BRONZE_SCHEMA, str(state), str(tmp_path / "checkpoint")).awaitTermination()

    def load(day, *rows):
        table = spark.createDataFrame([_row(day, *row) for row in rows], BRONZE_SCHEMA)
        table.coalesce(1).write.parquet(f"{source}/load-{day:%Y%m%d}")
        run()

    _stage(spark, source)
    load(dt.datetime(2024, 5, 1, tzinfo=UTC), ("20/04/2024", "D", "05:00", None, None))
    before = trips.read_alerts(spark, str(state)).count()
    kept = {path: path.read_bytes() for path in state.glob("*/batch=*/month=2024-01/*.parquet")}
    for path in kept:
        path.write_bytes(b"damaged for the test")  # fails any job that opens it
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    load(dt.datetime(2024, 5, 2, tzinfo=UTC), *[("20/04/2024", "D", f"0{hour}:00", None, "VI") for hour in range(3)])
    load(dt.datetime(2024, 5, 3, tzinfo=UTC), ("20/04/2024", "D", "09:00", None, "VI"))
    for path, content in kept.items():
        path.write_bytes(content)
    alerts = {r.linha: r.n_incidents for r in trips.read_alerts(spark, str(state)).collect()}
    assert len(kept) >= 2 and len(alerts) == before + 1 and alerts["D"] == 4


def test_silent_vehicles_are_reported_once_without_further_rows(spark, tmp_path):
    def departure(load, vehicle, day, clock="08:00", code=None):
        row = list(_row(load, day, "A", clock, None, code))
        row[BRONZE_COLUMNS.index("veiculo")] = vehicle
        return tuple(row)

    loads = {
        L1: [
            departure(L1, " 1", "01/01/2024"), departure(L1, "1", "08/01/2024"), departure(L1, "1", "15/01/2024", "08:01"),  # 7 days, then a minute more
            departure(L1, "2", "10/01/2024"), departure(L1, "2", "12/01/2024", code=" vn"), departure(L1, " ", "10/01/2024"), departure(L1, None, "10/01/2024"),
        ],
        L2: [departure(L2, "2", "16/01/2024"), departure(L2, "2", "16/01/2024"), departure(L2, "1", "20/01/2024"), departure(L2, "3", "25/02/2024"), departure(L2, "4", "25/02/2042")],
        L3: [departure(L3, "1", "09/01/2024"), departure(L3, "3", "30/03/2024"), departure(L3, "1", "10/01/2024", "23:00")],  # both January trips come too late
    }
    source, reports = str(tmp_path / "bronze"), str(tmp_path / "reports")
    for load, rows in loads.items():
        spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1).write.parquet(f"{source}/load-{load:%Y%m%d}")
        silent_vehicles.start_silent_vehicles(spark, source, BRONZE_SCHEMA, reports, str(tmp_path / "checkpoint")).awaitTermination()
    got = sorted((r.veiculo, r.last_departure.strftime("%d/%m %H:%M")) for r in silent_vehicles.read_silences(spark, reports).collect())
    assert got == [("1", "08/01 08:00"), ("1", "20/01 08:00"), ("2", "16/01 08:00")]


def test_silent_vehicle_state_has_one_partition_per_core(spark, tmp_path):
    source, checkpoint = str(tmp_path / "bronze"), tmp_path / "checkpoint"
    _stage(spark, source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    silent_vehicles.start_silent_vehicles(spark, source, BRONZE_SCHEMA, str(tmp_path / "reports"), str(checkpoint)).awaitTermination()
    partitions = [path for path in (checkpoint / "state" / "0").iterdir() if path.name.isdigit()]
    assert len(partitions) == spark.sparkContext.defaultParallelism != int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


@pytest.mark.parametrize("watermark, silent, watched", [(7, [], [0, 5, 20]), (8, [], [5, 20]), (13, [5], [20]), (99, [5, 20], [])])
def test_departures_are_settled_by_the_watermark(watermark, silent, watched):
    got = silent_vehicles.split_departures(np.array([0, 5, 20]), watermark, 7)
    assert [part.tolist() for part in got] == [silent, watched]


def test_a_load_split_over_batches_counts_once_in_later_watermarks(spark):
    day = dt.timedelta(days=1)
    tops = spark.createDataFrame(
        [
            (L1, dt.datetime(2024, 1, 20, tzinfo=UTC)),
            (L2, dt.datetime(2024, 2, 10, tzinfo=UTC)),  # the first part of L2
            (L2, dt.datetime(2024, 2, 25, tzinfo=UTC)),  # the rest of L2, in a later batch
            (L3, dt.datetime(2024, 3, 5, tzinfo=UTC)),
        ],
        "load timestamp, top timestamp",
    )
    marks = {
        r.load.replace(tzinfo=UTC) if r.load.tzinfo is None else r.load.astimezone(UTC): r.mark
        for r in trips.load_watermarks(tops, 45 * 86400).collect()
    }
    assert marks[L1] is None
    assert marks[L2] == int((dt.datetime(2024, 1, 20, tzinfo=UTC) - 45 * day).timestamp())
    assert marks[L3] == int((dt.datetime(2024, 2, 25, tzinfo=UTC) - 45 * day).timestamp())
