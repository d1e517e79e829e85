"""Landed files: header-driven column mapping, ragged lines, exact line numbering."""

import os

import pytest


from comparison import assert_same_rows
from transit_lake.functions.headers import normalize_column_names
from transit_lake.operators import landing_checks
from transit_lake.operators.cleaning import silver_trips
from transit_lake.schema import BRONZE_COLUMNS
from transit_lake.sources import storage, tables
from transit_lake.sources.landing import bronze_rows, read_landed_lines

HEADER = "VIAGEM;LINHA;SUBLINHA;PC;CONCESSIONARIA;SAIDA;VEICULO;CHEGADA;CATRACA SAIDA;CATRACA CHEGADA;" \
         "OCORRENCIA;JUSTIFICATIVA;TIPO DIA;EXTENSAO;FALHA MECANICA;EVENTO INSEGURO;" \
         "INDICADOR FECHAMENTO;DATA FECHAMENTO;TOTAL USUARIOS"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_swapped_columns_land_by_header(spark):
    swapped = HEADER.replace("SAIDA;VEICULO;CHEGADA", "CHEGADA;VEICULO;SAIDA").replace("EXTENSAO", " EXTENSÃO ")
    rows = [
        ("a.csv", 0, HEADER),
        ("a.csv", 1, "05/03/2024;L1;1;1;811;07:05;V1;08:00;1;2;;;08;100;N;N;F;06/03/2024;30"),
        ("b.csv", 0, swapped + ";\r"),
        ("b.csv", 1, "05/03/2024;L1;1;1;811;08:00;V1;07:05;1;2;;;08;100;N;N;F;06/03/2024;30;x\r"),
        ("c.CSV", 0, HEADER),
        ("c.CSV", 1, "05/03/2024;L9;1;1;811;07:05;V1;08:00;1;2;;;08;100;N;N;F;06/03/2024;30"),
    ]
    out = bronze_rows(_lines(spark, rows), storage.load_time(0)).select(*BRONZE_COLUMNS[:-1]).collect()
    assert len(out) == 2
    assert out[0] == out[1]
    assert out[0]["saida"] == "07:05" and out[0]["chegada"] == "08:00" and out[0]["extensao"] == "100"


def test_short_line_gets_nulls_and_text_is_kept(spark):
    rows = [("a.csv", 0, HEADER), ("a.csv", 1, " 05/03/2024 ;L1; ;;811")]
    row = bronze_rows(_lines(spark, rows), storage.load_time(0)).first()
    assert row["viagem"] == " 05/03/2024 " and row["sublinha"] == " " and row["pc"] is None
    assert row["concessionaria"] == "811" and row["total_usuarios"] is None


def test_files_without_header_give_no_rows(spark):
    rows = [("a.csv", 1, "05/03/2024;L1")]
    assert bronze_rows(_lines(spark, rows), storage.load_time(0)).count() == 0


def test_read_files_round_trip(spark, sf001, tmp_path):
    """Landed lines written as files and read back give exactly the same numbered lines."""
    lines = tables.read_landed_lines(spark, sf001)
    files = {}
    for row in lines.collect():
        files.setdefault(row.file_name, []).append((row.line_no, row.line))
    for name, content in files.items():
        with open(os.path.join(tmp_path, name), "w", encoding="utf-8", newline="") as out:
            out.write("".join(f"{line}\n" for _, line in sorted(content)))
    with open(os.path.join(tmp_path, "notes.txt"), "w") as out:
        out.write("not a trip file\n")
    back = read_landed_lines(spark, str(tmp_path))
    assert_same_rows(back.collect(), lines.select("file_name", "line_no", "line").collect())


def test_header_report_and_drift(spark):
    rows = [
        ("a.csv", 0, HEADER + "; "),
        ("b.csv", 0, HEADER.replace("LINHA;SUBLINHA", "SUBLINHA;LINHA")),
        ("c.csv", 0, HEADER.replace("TOTAL USUARIOS", "TOTAL-USUARIOS;TOTAL USUARIOS")),
        ("d.csv", 0, "A B;A-B"),
    ]
    lines = _lines(spark, rows)
    names = landing_checks.csv_header_normalize(lines)
    blank = names.where("file_name = 'a.csv' AND position = 19").first()
    assert blank.kept is False and blank.column_name is None
    assert names.where("file_name = 'c.csv' AND collides").count() == 2
    drift = {r.file_name: r for r in landing_checks.schema_drift_by_file(lines).collect()}
    assert drift["a.csv"].conforms and drift["a.csv"].n_fields == 20
    assert drift["b.csv"].reordered and not drift["b.csv"].conforms
    assert drift["c.csv"].unexpected == ["TOTAL-USUARIOS"]
    try:
        landing_checks.assert_headers_loadable(names)
        raise AssertionError("colliding headers were accepted")
    except ValueError as err:
        assert "c.csv" in str(err) and "d.csv" in str(err)


def test_ragged_rows(spark):
    rows = [("a.csv", 0, "A;B;C"), ("a.csv", 1, "1;2;3"), ("a.csv", 2, "1;2"), ("a.csv", 3, "1;2;3;4\r"),
            ("z.csv", 1, "1")]
    got = landing_checks.ragged_row_report(_lines(spark, rows)).collect()
    assert sorted((r.line_no, r.expected, r.actual) for r in got) == [(2, 3, 2), (3, 3, 4)]


def test_csv_reader_keeps_text_and_header_names(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text(" VIAGEM ;LINHA;TOTAL USUARIOS;\n05/03/2024;0012; 7 ;\n", encoding="utf-8")
    (folder / "b.csv").write_text(" VIAGEM ;LINHA;TOTAL USUARIOS;\n06-03-2024;ES72B;n/d;\n", encoding="utf-8")
    raw = storage.read_csv(spark, str(folder))
    assert all(t == "string" for _, t in raw.dtypes)
    out = normalize_column_names(raw)
    assert out.columns == ["viagem", "linha", "total_usuarios", "c3"]
    rows = sorted(tuple(r)[:3] for r in out.collect())
    assert rows == [("05/03/2024", "0012", " 7 "), ("06-03-2024", "ES72B", "n/d")]


def test_strict_csv_headers_reject_reordered_files(spark, tmp_path):
    folder = tmp_path / "strict"
    folder.mkdir()
    (folder / "a.csv").write_text("VIAGEM;LINHA\n05/03/2024;L1\n", encoding="utf-8")
    (folder / "b.csv").write_text("LINHA;VIAGEM\nL2;06/03/2024\n", encoding="utf-8")
    assert storage.read_csv(spark, str(folder)).count() == 2
    with pytest.raises(Exception):
        storage.read_csv(spark, str(folder), strict_headers=True).collect()


def test_a_batch_gets_one_load_time(spark):
    df = spark.createDataFrame([("L1",), ("L2",)], "linha string")
    fixed = storage.stamp_ingestion(df, storage.load_time(1738368000)).collect()
    assert {r.ingestion_timestamp for r in fixed} == {fixed[0].ingestion_timestamp}
    now = storage.stamp_ingestion(df).select("ingestion_timestamp").distinct().count()
    assert now == 1


def test_every_landed_row_is_accounted_for(spark):
    def trip(date, riders):
        return f"{date};L1;1;1;811;07:05;V1;08:00;1;2;;;08;100;N;N;F;06/03/2024;{riders}"

    files = {
        "b.csv": [HEADER, trip("05/03/2024", 30), trip("05/03/2024", 30), trip("05-03-2024", 31), trip("31/02/2024", 9)],
        "a.csv": [HEADER, trip("05/03/2024", 30), trip("soon", 7), trip("", 8)],
        "c.csv": [HEADER],
        "d.CSV": [HEADER, trip("05/03/2024", 1)],
    }
    rows = [(name, at, line) for name, lines in files.items() for at, line in enumerate(lines)]
    got = {r[0]: tuple(r)[1:] for r in landing_checks.landed_file_lineage(_lines(spark, rows), storage.load_time(0)).collect()}
    # Rows, kept, copies, undated, replaced. Texts "05/03/2024" and "05-03-2024" are the same date.
    assert got == {"a.csv": (3, 2, 0, 1, 0), "b.csv": (4, 0, 2, 1, 1), "c.csv": (0, 0, 0, 0, 0)}


def test_kept_rows_add_up_to_silver(spark, sf001):
    lines = tables.read_landed_lines(spark, sf001)
    silver = silver_trips(bronze_rows(lines, storage.load_time(0))).count()
    found = landing_checks.landed_file_lineage(lines, storage.load_time(0)).groupBy().sum().first()
    assert found["sum(n_kept)"] == silver
    assert found["sum(n_rows)"] == sum(found[f"sum(n_{c})"] for c in ("kept", "copies", "undated", "replaced"))


def test_a_load_reads_its_lines_once_for_headers_and_once_for_rows(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    rows = [("a.csv", 0, HEADER), ("a.csv", 1, "05/03/2024;L1"), ("b.csv", 0, "LINHA"), ("b.csv", 1, "L2")]
    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(counted), "file_name string, line_no long, line string")
    got = landing_checks.checked_bronze_rows(lines, storage.load_time(1)).collect()
    assert sorted(r.linha for r in got) == ["L1", "L2"]
    assert reads.value == 2 * len(rows)
