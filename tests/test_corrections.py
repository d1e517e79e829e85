"""Small cases for loads, merges, catalogue bodies and rates whose right answer is known by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows
from transit_lake.operators import analytics, catalog, models
from transit_lake.operators.cleaning import silver_trips
from transit_lake.plans import incremental, pipeline, upsert
from transit_lake.schema import SILVER_COLUMNS, SILVER_SCHEMA
from transit_lake.sources import landing, storage, tables

UTC = datetime.timezone.utc


def _lines(spark, name, header, *rows):
    return spark.createDataFrame([(name, i, x) for i, x in enumerate([header, *rows])], "file_name string, line_no long, line string")


def _listing(spark, name, day):
    when = datetime.datetime(2025, 1, day, tzinfo=UTC)
    return spark.createDataFrame([(name, when)], "file_name string, modified_at timestamp")


def test_a_changed_file_adds_its_new_version(spark):
    run = storage.new_run_dir(spark, "test-versions")
    first = _lines(spark, "f.csv", "VIAGEM;LINHA", "01/01/2024;1")
    second = _lines(spark, "f.csv", "VIAGEM;LINHA", "01/01/2024;1", "02/01/2024;2")
    for lines, day, watermark in ((first, 2, 1), (second, 5, 3), (second, 5, 3)):
        incremental.load_changed_files(
            spark, lines, _listing(spark, "f.csv", day), f"{run}/b", f"{run}/l",
            datetime.datetime(2025, 1, watermark, tzinfo=UTC), storage.load_time(1736000000 + day),
        )
    got = incremental.read_file_partitions(spark, f"{run}/b").select("linha", "source_file").collect()
    assert sorted(r.linha for r in got) == ["1", "1", "2"]


def test_loads_fail_on_colliding_headers(spark):
    lines = _lines(spark, "f.csv", "VIAGEM;LINHA; linha ", "01/01/2024;1;2")
    run = storage.new_run_dir(spark, "test-headers")
    with pytest.raises(ValueError, match="f.csv"):
        pipeline.ingest_bronze(lines, pipeline.Lake(run), storage.load_time(1))
    with pytest.raises(ValueError, match="f.csv"):
        incremental.load_changed_files(
            spark, lines, _listing(spark, "f.csv", 2), f"{run}/b", f"{run}/l", datetime.datetime(2025, 1, 1, tzinfo=UTC), storage.load_time(1)
        )


def test_a_merge_stopped_before_the_swap_is_completed(spark, sf001, monkeypatch):
    history = tables.read_trip_log(spark, sf001)
    loads = sorted(r[0] for r in history.select("ingestion_timestamp").distinct().collect())
    old, new, last = (history.where(F.col("ingestion_timestamp").isin(part)) for part in (loads[:-2], loads[-2:-1], loads[-1:]))
    run = storage.new_run_dir(spark, "test-stop")
    upsert.write_store(silver_trips(old), f"{run}/s")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "_swap_in", stop)
        with pytest.raises(RuntimeError):
            upsert.merge_into_store(spark, f"{run}/s", f"{run}/stage", new)
    upsert.merge_into_store(spark, f"{run}/s", f"{run}/stage", last)
    got = upsert.read_store(spark, f"{run}/s", SILVER_SCHEMA).select(*SILVER_COLUMNS)
    assert_same_rows(got.collect(), silver_trips(history).collect())


def test_catalogue_bodies_are_judged_as_a_whole(spark):
    good = '{"success": true, "result": {"resources": [{"name": "MCO 01-2024", "format": "csv"}]}}'
    bodies = [good, f" {good}\n", f"{good} trailing", f"{good}, 1", f'{good}, "x": 1', f"{good} {good}", f"{good}]", "", None, '{"success": false, "error": {"message": "gone"}}']
    when = datetime.datetime(2025, 1, 1, tzinfo=UTC)
    responses = spark.createDataFrame(
        [(i, when, f"d{i}", b) for i, b in enumerate(bodies)], "response_id long, requested_at timestamp, dataset string, body string"
    )
    assert {r.response_id for r in catalog.flatten_catalog(responses).collect()} == {0, 1}
    reasons = {r.response_id: r.reason for r in catalog.catalog_failed_responses(responses).collect()}
    assert reasons == {**dict.fromkeys(range(2, 8), "unparsable"), 8: "null_body", 9: "unsuccessful"}
    report = {r.dataset: r for r in catalog.catalog_run_gate(responses, report_only=True).collect()}
    assert report["d0"].status == "ok" and report["d0"].n_selected == 1 and report["d9"].message == "gone"
    with pytest.raises(ValueError, match="d2 .unparsable."):
        catalog.catalog_run_gate(responses)


def _silver(spark, rows):
    fields = "linha string, veiculo string, viagem date, ocorrencia string, falha_mecanica string, evento_inseguro string, extensao string, total_usuarios int"
    day = datetime.date(2024, 3, 1)
    return spark.createDataFrame([("1", "v", day, *r) for r in rows], fields)


def test_rates_count_all_trips(spark):
    trips = _silver(spark, [(None, None, None, "1000", 5), ("VI", "S", "N", "1000", 1), (None, "S", None, "1000", 2), ("vn ", "N", "N", "1000", None)])
    profile = models.vehicle_profiles(trips).first()
    assert (profile.interrupted_rate, profile.not_run_rate, profile.failure_rate, profile.unsafe_rate) == (0.25, 0.25, 0.25, 0.0)


def test_riders_per_km_counts_trips_that_ran_a_known_distance(spark):
    trips = _silver(spark, [(None, None, None, "2000", 10), ("VN", "N", "N", "9000", 0), (None, None, None, "n/d", 50), ("VI", "N", "N", "2000", 2)])
    row = analytics.riders_per_km_by_line(trips).first()
    assert (row.n_trips, row.km, row.riders, row.riders_per_km) == (2, 4.0, 12, 3.0)


def test_csv_folder_loads_every_file_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"VIAGEM;LINHA;SAIDA;CHEGADA\r\n01/01/2024;7;10:00;11:00\r\n")
    (tmp_path / "b.csv").write_bytes(b"LINHA;VIAGEM;CHEGADA;SAIDA\n8;01/01/2024;11:00;10:00\n")
    (tmp_path / "c.txt").write_bytes(b"LINHA\n9\n")
    lake = pipeline.Lake(storage.new_run_dir(spark, "test-folder"))
    for _ in range(2):
        daily = pipeline.refresh_from_folder(spark, str(tmp_path), lake, storage.load_time(1736000000))[pipeline.GOLD_DAILY]
        assert sorted((r.linha, r.qtd_viagens) for r in daily.collect()) == [("7", 1), ("8", 1)]


def test_only_one_trailing_return_is_removed(spark):
    row = spark.createDataFrame([("a;b\r\r", "a\r\n")], "x string, y string").select(landing.strip_cr("x"), landing.strip_cr("y")).first()
    assert tuple(row) == ("a;b\r", "a\r\n")
