"""Reports, extracts and feeds whose input is incomplete, empty or in several files. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lendflow import jobs
from lendflow.sources import schemas


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def employee(number, status):
    known = {"id_emp": number, "numrun_emp": 12345678, "dvrun_emp": "5", "pnombre_emp": "Ana", "appaterno_emp": "Soto", "apmaterno_emp": "Rojas"}
    known |= {"fecha_nac": dt.date(1990, 5, 1), "fecha_contrato": dt.date(2015, 1, 1), "sueldo_base": 900_000, "id_estado_civil": status}
    return tuple(known.get(f.name) for f in schemas.EMPLEADO.fields)


def test_credentials_report_is_ordered_and_empty_when_refused(spark, tmp_path):
    statuses = [(10, "CASADO")]
    good = write(spark, tmp_path / "good", empleado=[employee(i, 10) for i in (3, 1, 2)], estado_civil=statuses)
    bad = write(spark, tmp_path / "bad", empleado=[employee(1, 10), employee(2, 99)], estado_civil=statuses)
    store = str(tmp_path / "store")
    assert [r.id_emp for r in jobs.credentials_report(spark, good, store_root=store).collect()] == [1, 2, 3]
    assert jobs.credentials_report(spark, bad, store_root=store).count() == 0
    assert [r.id_emp for r in jobs.full_refresh(spark, bad).collect()] == [1]


def test_extract_of_an_empty_table(spark, tmp_path):
    extract = jobs.schedule_extract(spark, write(spark, tmp_path, cuota_credito_cliente=[]))
    assert extract.columns[-2:] == ["anio", "mes"] and extract.count() == 0


def test_scan_refuses_files_without_a_column(spark, tmp_path):
    spark.range(3).withColumnRenamed("id", "nro_cuota").write.parquet(f"{tmp_path}/cuota_credito_cliente.parquet")
    with pytest.raises(ValueError, match="valor_cuota"):
        jobs.table_scan(spark, str(tmp_path))


def test_arrival_follows_files_whatever_their_size(spark, tmp_path):
    start = dt.datetime(2026, 1, 1)
    first = [(i, 1, 1, 1, start + dt.timedelta(hours=i)) for i in range(3)]
    second = [(i, 1, 1, 1, start + dt.timedelta(hours=i)) for i in range(3, 2_000)]
    late = [(9_000, 1, 1, 1, start + dt.timedelta(hours=1_998, minutes=30))]
    for age, rows in ((300, first), (200, second), (100, late)):
        before = set(tmp_path.rglob("*.parquet"))
        write(spark, tmp_path, solicitud_postergacion=rows)
        for path in set(tmp_path.rglob("part-*.parquet")) - before:
            os.utime(path, (1_700_000_000 - age, 1_700_000_000 - age))
    write(spark, tmp_path, solicitud_puntos=[])
    assert [(r.id_solicitud, r.atraso_segundos) for r in jobs.late_arrivals(spark, str(tmp_path)).collect()] == [(9_000, 1_800)]
