"""Listings for people: ordered reports with display column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.functions.dates import report_date


def filter_by_key(installments: DataFrame, loan: int | None, number: int | None) -> DataFrame:
    """The installment with this loan and number (none when a parameter is NULL); pushed into the scan."""
    if loan is None or number is None:
        return installments.where(F.lit(False))
    return installments.where((F.col("nro_solic_credito") == F.lit(loan)) & (F.col("nro_cuota") == F.lit(number)))


def filter_in_list(loans: DataFrame, ids: Iterable[int | None]) -> DataFrame:
    """Loans whose id is in ``ids``; NULL entries match nothing, repeated ids act once.

    Short lists become an ``IN`` filter pushed into the Parquet scan; long
    ones are joined as a broadcast semi join over their distinct values.
    """
    wanted = sorted({int(i) for i in ids if i is not None})
    if len(wanted) <= 1000:
        return loans.where(F.col("nro_solic_credito").isin(wanted)) if wanted else loans.where(F.lit(False))
    spark = loans.sparkSession
    keys = spark.createDataFrame([(i,) for i in wanted], "nro_solic_credito bigint")
    return loans.join(F.broadcast(keys), "nro_solic_credito", "left_semi")


def schedule_report(installments: DataFrame, loans: Iterable[int]) -> DataFrame:
    """Installments of the chosen loans with upper-case names and the due date as dd/MM/yyyy, ordered."""
    chosen = filter_in_list(installments, loans)
    return chosen.select(
        F.col("nro_solic_credito").alias("NRO_SOLIC_CREDITO"),
        F.col("nro_cuota").alias("NRO_CUOTA"),
        report_date(F.col("fecha_venc_cuota")).alias("FECHA_VENC_CUOTA"),
        F.col("valor_cuota").alias("VALOR_CUOTA"),
        F.col("fecha_pago_cuota").alias("FECHA_PAGO_CUOTA"),
        F.col("monto_pagado").alias("MONTO_PAGADO"),
        F.col("saldo_por_pagar").alias("SALDO_POR_PAGAR"),
        F.col("cod_forma_pago").alias("COD_FORMA_PAGO"),
    ).orderBy(F.asc_nulls_last("NRO_SOLIC_CREDITO"), F.asc_nulls_last("NRO_CUOTA"))


def credentials_report(credentials: DataFrame) -> DataFrame:
    """The credentials table in ascending employee id order (NULLs last)."""
    return credentials.orderBy(F.asc_nulls_last("id_emp"))


def with_due_partition(installments: DataFrame) -> DataFrame:
    """Installments plus ``anio`` and ``mes`` of the due date, the extract's partition columns."""
    return installments.select(
        "*",
        F.year("fecha_venc_cuota").cast("int").alias("anio"),
        F.month("fecha_venc_cuota").cast("int").alias("mes"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, every copy counted; one small aggregate per table, unioned."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("filas")).select(F.lit(name).alias("tabla"), "filas")
        for name, df in tables.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Reference SQL (DuckDB, over the input tables as views) for the default parameters.

TABLE_SCAN_SQL = "SELECT * FROM cuota_credito_cliente"

FILTER_BY_KEY_SQL = "SELECT * FROM cuota_credito_cliente WHERE nro_solic_credito = 5000000003 AND nro_cuota = 1"

FILTER_IN_LIST_SQL = """
SELECT * FROM credito_cliente
WHERE nro_solic_credito IN (SELECT unnest(range(5000000001, 5000009001, 3)))
"""

SCHEDULE_REPORT_SQL = """
SELECT nro_solic_credito AS NRO_SOLIC_CREDITO, nro_cuota AS NRO_CUOTA, strftime(fecha_venc_cuota, '%d/%m/%Y') AS FECHA_VENC_CUOTA,
       valor_cuota AS VALOR_CUOTA, fecha_pago_cuota AS FECHA_PAGO_CUOTA, monto_pagado AS MONTO_PAGADO,
       saldo_por_pagar AS SALDO_POR_PAGAR, cod_forma_pago AS COD_FORMA_PAGO
FROM cuota_credito_cliente WHERE nro_solic_credito IN (5000000003, 5000000004, 5000000006)
ORDER BY 1, 2
"""

ROW_COUNT_SQL = """
SELECT 'empleado' AS tabla, count(*) AS filas FROM empleado
UNION ALL SELECT 'cliente', count(*) FROM cliente
UNION ALL SELECT 'credito_cliente', count(*) FROM credito_cliente
UNION ALL SELECT 'cuota_credito_cliente', count(*) FROM cuota_credito_cliente
UNION ALL SELECT 'solicitud_postergacion', count(*) FROM solicitud_postergacion
UNION ALL SELECT 'solicitud_puntos', count(*) FROM solicitud_puntos
UNION ALL SELECT 'cliente_todosuma', count(*) FROM cliente_todosuma
"""

SCHEDULE_EXTRACT_SQL = """
SELECT *, CAST(year(fecha_venc_cuota) AS INTEGER) AS anio, CAST(month(fecha_venc_cuota) AS INTEGER) AS mes
FROM cuota_credito_cliente
"""
