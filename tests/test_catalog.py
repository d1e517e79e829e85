"""Catalogue responses: parsing, failures, naming and the download plan.

The responses below are made up for the test.
"""

import datetime as dt
import json

from transit_lake.operators import catalog

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _responses(spark):
    good_old = {"success": True, "result": {"resources": [
        {"id": "r1", "name": "MCO 01-2024 Lote 0001", "format": "CSV", "url": "u1", "size": 10},
        {"id": "r2", "name": "MCO 01-2023", "format": "csv", "url": "u2"},
    ]}}
    good_new = {"success": True, "result": {"resources": [
        {"id": "r1", "name": "MCO 01-2024 Lote 0001", "format": "CSV", "url": "u1"},
        {"id": "r3", "name": " MCO 02-2024 Lote 0001 ", "format": "Csv", "url": "u3"},
        {"id": "r4", "name": "mco 02-2024 lote 0001", "format": "CSV", "url": "u4"},
        {"id": "r5", "name": None, "format": " CSV ", "url": "u5"},
        {"id": "r6", "format": "PDF", "url": "u6"},
        {"id": "r7", "name": "x.csv", "format": "CSV", "url": "u7"},
        {"id": "r1", "name": "MCO 01-2024 Lote 0001", "format": "CSV", "url": "u1b"},
    ]}}
    rows = [
        (1, T0, "d", json.dumps(good_old)),
        (2, T0 + dt.timedelta(days=30), "d", json.dumps(good_new)),
        (2, T0 + dt.timedelta(days=30), "d", json.dumps(good_new)),
        (3, T0 + dt.timedelta(days=60), "d", json.dumps({"success": False, "error": {"message": "boom"}})),
        (4, T0 + dt.timedelta(days=61), "d", '{"success": true, "result": {"resour'),
        (5, T0 + dt.timedelta(days=62), "d", None),
        (6, T0 + dt.timedelta(days=63), "d", json.dumps({"success": "true", "result": {"resources": []}})),
    ]
    return spark.createDataFrame(rows, "response_id long, requested_at timestamp, dataset string, body string")


def test_flatten_keeps_good_responses_once(spark):
    flat = catalog.flatten_catalog(_responses(spark))
    assert sorted(r.response_id for r in flat.select("response_id").distinct().collect()) == [1, 2]
    assert flat.count() == 2 + 7
    r5 = flat.where("resource_id = 'r5'").first()
    assert r5.name is None and r5.format == " CSV " and r5.position == 3
    assert flat.where("resource_id = 'r1' AND response_id = 1").first().size == 10


def test_failed_responses_have_reasons(spark):
    failed = {r.response_id: (r.reason, r.message) for r in catalog.catalog_failed_responses(_responses(spark)).collect()}
    assert failed == {
        3: ("unsuccessful", "boom"),
        4: ("unparsable", None),
        5: ("null_body", None),
        6: ("unsuccessful", None),
    }


def test_landing_names(spark):
    names = {r.name: r.file_name for r in catalog.landing_names(catalog.flatten_catalog(_responses(spark))).collect()}
    assert names[" MCO 02-2024 Lote 0001 "] == "mco-02-2024-lote-0001.csv"
    assert names["x.csv"] == "x.csv.csv"
    assert names[None] == "unknown.csv"


def test_select_resources(spark):
    picked = catalog.select_resources(catalog.flatten_catalog(_responses(spark))).collect()
    assert sorted((r.response_id, r.position) for r in picked) == [(1, 0), (2, 0), (2, 1), (2, 2), (2, 6)]


def test_conflicts_and_download_plan(spark):
    responses = _responses(spark)
    conflicts = {r.file_name: (r.positions, r.winner, r.n) for r in catalog.catalog_name_conflicts(responses).collect()}
    assert conflicts == {
        "mco-02-2024-lote-0001.csv": ([1, 2], 1, 2),
        "mco-01-2024-lote-0001.csv": ([0, 6], 0, 2),
        "unknown.csv": ([3, 4], 3, 2),
    }
    landed = spark.createDataFrame(
        [("/l/mco-01-2024-lote-0001.csv", "mco-01-2024-lote-0001.csv", 0, T0)],
        "path string, file_name string, size_bytes long, modified_at timestamp",
    )
    plan = {r.file_name: (r.position, r.url) for r in catalog.catalog_download_plan(responses, landed).collect()}
    assert plan == {"mco-02-2024-lote-0001.csv": (1, "u3")}


def test_history_and_inventory(spark):
    history = {r.resource_id: r for r in catalog.catalog_resource_history(_responses(spark)).collect()}
    assert history["r1"].n_responses == 2 and history["r1"].listed_twice
    assert not history["r2"].listed_twice and history["r2"].last_seen == history["r2"].first_seen
    files = spark.createDataFrame(
        [("/l/a.csv", "a.csv", 1048576, T0), ("/l/b.CSV", "b.CSV", 5, T0), ("/l/c.csv.part", "c.csv.part", 5, T0),
         ("/l/z.csv", "z.csv", 0, T0)],
        "path string, file_name string, size_bytes long, modified_at timestamp",
    )
    inv = {r.file_name: (r.size_bytes, r.size_mib) for r in catalog.landing_inventory(files).collect()}
    assert inv == {"a.csv": (1048576, 1.0), "z.csv": (0, 0.0), None: (1048576, 1.0)}
    empty = catalog.landing_inventory(files.where("false")).collect()
    assert [(r.file_name, r.size_bytes, r.size_mib) for r in empty] == [(None, 0, 0.0)]


def test_landed_files_not_in_catalog(spark):
    files = spark.createDataFrame(
        [
            ("/l/mco-01-2024-lote-0001.csv", "mco-01-2024-lote-0001.csv", 10, T0),
            ("/l/mco-01-2023.csv", "mco-01-2023.csv", 10, T0),  # named only by the older response
            ("/l/MCO-02-2024-lote-0001.csv", "MCO-02-2024-lote-0001.csv", 10, T0),  # case differs
            ("/l/unknown.csv", "unknown.csv", 10, T0),  # a resource without a name lands here
            ("/l/x.csv", "x.csv", 10, T0),  # the resource named x.csv lands as x.csv.csv
            ("/l/mco-03-2024.CSV", "mco-03-2024.CSV", 10, T0),
            ("/l/notes.txt", "notes.txt", 10, T0),
            ("/l/mco-01-2024-lote-0001.csv.part", "mco-01-2024-lote-0001.csv.part", 3, T0),
        ],
        "path string, file_name string, size_bytes long, modified_at timestamp",
    )
    out = catalog.landed_files_not_in_catalog(files, _responses(spark)).collect()
    assert sorted(r.path for r in out) == ["/l/MCO-02-2024-lote-0001.csv", "/l/x.csv"]
    assert out[0].size_bytes == 10 and out[0].modified_at is not None


def test_pending_resources_skip_landed_files(spark):
    resources = spark.createDataFrame(
        [("a.csv", 1), ("b.csv", 2), ("B.csv", 3)], "file_name string, position int"
    )
    landed = spark.createDataFrame(
        [("/l/a.csv", "a.csv", 0, T0), ("/l/b.csv", "b.csv", 5, T0)],
        "path string, file_name string, size_bytes long, modified_at timestamp",
    )
    assert [r.file_name for r in catalog.pending_resources(resources, landed).collect()] == ["B.csv"]
