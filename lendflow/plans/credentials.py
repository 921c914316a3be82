"""Employee usernames and initial passwords, published all-or-nothing.

Each employee gets a username and an initial password built by fixed rules
from their marital status, names, salary, RUN, birth and hire dates. These are
reproduced business rules: the passwords are guessable and must be changed on
first use; nothing here makes them secure credentials.

Plan shape: the marital-status catalog is aggregated to one row per id and
broadcast after a size check, so employee rows are never shuffled; every field
is a built-in column expression in one projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.functions.dates import MONTH_YEAR, as_date, completed_years
from lendflow.functions.text import blank_to_null, char_at, concat_text, digits, head_chars, spaced_name, tail_chars
from lendflow.operators.lookups import OK, lookup_one
from lendflow.sources.tables import Tables

CREDENTIAL_COLUMNS = ["id_emp", "numrun_emp", "dvrun_emp", "nombre_empleado", "nombre_usuario", "clave_usuario"]

# Junior employees (fewer completed years than this) get an 'X' at the end of their username.
JUNIOR_YEARS = 10


def employee_full_name(empleado: DataFrame) -> DataFrame:
    return empleado.select("id_emp", full_name_expr().alias("nombre_empleado"))


def full_name_expr():
    """First, middle, paternal and maternal names with single spaces; only the ends are trimmed."""
    joined = spaced_name(F.col("pnombre_emp"), F.col("snombre_emp"), F.col("appaterno_emp"), F.col("apmaterno_emp"))
    return blank_to_null(F.trim(joined))


def tenure_expr(process_date: dt.date):
    return completed_years(F.col("fecha_contrato"), as_date(process_date))


def tenure_years(empleado: DataFrame, process_date: dt.date) -> DataFrame:
    years = tenure_expr(process_date)
    return empleado.select("id_emp", years.alias("antiguedad"), (years < JUNIOR_YEARS).alias("junior"))


def surname_letters_expr():
    """Two letters of the paternal surname picked by marital status code."""
    surname = blank_to_null(F.col("appaterno_emp"))
    status = F.col("id_estado_civil")
    return (
        F.when(status.isin(10, 60), head_chars(surname, 2))
        .when(status.isin(20, 30), concat_text(head_chars(surname, 1), tail_chars(surname, 1)))
        .otherwise(tail_chars(surname, 2))
    )


def surname_letters(empleado: DataFrame) -> DataFrame:
    return empleado.select("id_emp", surname_letters_expr().alias("letras"))


def username_expr(status_label, process_date: dt.date):
    first = blank_to_null(F.col("pnombre_emp"))
    years = tenure_expr(process_date)
    return concat_text(
        F.lower(head_chars(status_label, 1)),
        F.upper(head_chars(first, 3)),
        F.length(first).cast("string"),
        F.lit("*"),
        tail_chars(digits(F.col("sueldo_base")), 1),
        blank_to_null(F.col("dvrun_emp")),
        years.cast("string"),
        F.when(years < JUNIOR_YEARS, F.lit("X")),
    )


def password_expr(process_date: dt.date):
    return concat_text(
        char_at(digits(F.col("numrun_emp")), 3),
        (F.year("fecha_nac") + 2).cast("string"),
        tail_chars(digits(F.col("sueldo_base") - 1), 3),
        F.lower(surname_letters_expr()),
        digits(F.col("id_emp")),
        F.date_format(as_date(process_date), MONTH_YEAR),
    )


def passwords(empleado: DataFrame, process_date: dt.date) -> DataFrame:
    return empleado.select("id_emp", password_expr(process_date).alias("clave_usuario"))


def marital_status_lookup(t: Tables) -> DataFrame:
    """Every employee once, with the status label when exactly one status row matches."""
    looked = lookup_one(
        t.empleado.select("id_emp", "id_estado_civil"),
        t.dimension("estado_civil"),
        "id_estado_civil",
        "id_estado_civil",
        "nombre_estado_civil",
        "nombre_estado_civil",
    )
    return looked.select("id_emp", "id_estado_civil", "nombre_estado_civil", "matches", "estado")


def _with_status(t: Tables) -> DataFrame:
    status = (
        t.estado_civil.groupBy("id_estado_civil")
        .agg(F.count(F.lit(1)).alias("__matches"), F.min("nombre_estado_civil").alias("__label"))
    )
    return t.empleado.join(t.dimension("estado_civil", status), "id_estado_civil", "left").withColumn(
        "__ok", F.coalesce(F.col("__matches"), F.lit(0)) == 1
    )


def usernames(t: Tables, process_date: dt.date) -> DataFrame:
    rows = _with_status(t).where("__ok")
    return rows.select("id_emp", username_expr(F.col("__label"), process_date).alias("nombre_usuario"))


def credential_rows(t: Tables, process_date: dt.date) -> DataFrame:
    """Candidate credentials for every employee whose status matches exactly one row.

    ``__ok`` is kept so a publish can compare rows written with employees read.
    """
    rows = _with_status(t)
    return rows.select(
        "id_emp",
        "numrun_emp",
        "dvrun_emp",
        full_name_expr().alias("nombre_empleado"),
        username_expr(F.col("__label"), process_date).alias("nombre_usuario"),
        password_expr(process_date).alias("clave_usuario"),
        F.col("__ok"),
    )


def reconciliation(t: Tables) -> DataFrame:
    """One row: employees read, rows a load would write, the difference, and whether it may publish."""
    counted = _with_status(t).agg(
        F.count(F.lit(1)).alias("esperados"),
        F.count(F.when(F.col("__ok"), F.lit(1))).alias("escritos"),
    )
    return counted.select(
        F.col("esperados").cast("bigint"),
        F.col("escritos").cast("bigint"),
        (F.col("esperados") - F.col("escritos")).cast("bigint").alias("rechazados"),
        ((F.col("esperados") == F.col("escritos")) & (F.col("esperados") > 0)).alias("publicado"),
    )


def username_collisions(t: Tables, process_date: dt.date) -> DataFrame:
    """Usernames held by two or more employees, with their ids ascending."""
    names = usernames(t, process_date).where(F.col("nombre_usuario").isNotNull())
    shared = names.groupBy("nombre_usuario").agg(F.count(F.lit(1)).alias("n_empleados")).where(F.col("n_empleados") >= 2)
    return names.join(shared, "nombre_usuario").groupBy("nombre_usuario", "n_empleados").agg(F.sort_array(F.collect_list("id_emp")).alias("ids"))


def tenure_band_expr(years):
    lower = F.floor(years / 5).cast("int") * 5
    return (
        F.when(years.isNull(), F.lit("unknown"))
        .when(years < 0, F.lit("future"))
        .otherwise(F.concat(lower.cast("string"), F.lit("-"), (lower + 4).cast("string")))
    )


def employee_tenure_bands(t: Tables, process_date: dt.date) -> DataFrame:
    rows = _with_status(t)
    label = F.when(F.col("__ok"), F.col("__label"))
    return rows.groupBy(label.alias("nombre_estado_civil"), tenure_band_expr(tenure_expr(process_date)).alias("band")).agg(
        F.count(F.lit(1)).alias("empleados"), F.sum("sueldo_base").cast("bigint").alias("sueldo_total")
    )


__all__ = [
    "CREDENTIAL_COLUMNS",
    "OK",
    "credential_rows",
    "employee_full_name",
    "employee_tenure_bands",
    "marital_status_lookup",
    "passwords",
    "reconciliation",
    "surname_letters",
    "tenure_years",
    "username_collisions",
    "usernames",
]


# Reference SQL (DuckDB, over the input tables as views) for the default
# process date 2026-01-31. Used by the tests to check the plans above.

_TENURE = """CAST(floor(((12 * (2026 - year(fecha_contrato)) + (1 - month(fecha_contrato))) * 31
    + CASE WHEN day(fecha_contrato) = 31 OR fecha_contrato = last_day(fecha_contrato) THEN 0
           ELSE 31 - day(fecha_contrato) END) / 372) AS INTEGER)"""

_LETTERS = """CASE WHEN id_estado_civil IN (10, 60) THEN nullif(substring(nullif(appaterno_emp, ''), 1, 2), '')
     WHEN id_estado_civil IN (20, 30) THEN nullif(concat_ws('', nullif(substring(nullif(appaterno_emp, ''), 1, 1), ''),
                                                     CASE WHEN length(nullif(appaterno_emp, '')) >= 1 THEN right(appaterno_emp, 1) END), '')
     ELSE CASE WHEN length(nullif(appaterno_emp, '')) >= 2 THEN right(appaterno_emp, 2) END END"""

_PASSWORD = f"""nullif(concat_ws('',
    nullif(substring(CAST(numrun_emp AS VARCHAR), 3, 1), ''),
    CAST(year(fecha_nac) + 2 AS VARCHAR),
    CASE WHEN length(CAST(sueldo_base - 1 AS VARCHAR)) >= 3 THEN right(CAST(sueldo_base - 1 AS VARCHAR), 3) END,
    lower({_LETTERS}),
    CAST(id_emp AS VARCHAR),
    '012026'), '')"""

_STATUS = """status AS (
  SELECT id_estado_civil, count(*) AS matches, min(nombre_estado_civil) AS label FROM estado_civil GROUP BY 1
)"""

_USERNAME = f"""nullif(concat_ws('',
    lower(nullif(substring(nullif(s.label, ''), 1, 1), '')),
    upper(nullif(substring(nullif(pnombre_emp, ''), 1, 3), '')),
    CAST(length(nullif(pnombre_emp, '')) AS VARCHAR),
    '*',
    CASE WHEN length(CAST(sueldo_base AS VARCHAR)) >= 1 THEN right(CAST(sueldo_base AS VARCHAR), 1) END,
    nullif(dvrun_emp, ''),
    CAST({_TENURE} AS VARCHAR),
    CASE WHEN {_TENURE} < 10 THEN 'X' END), '')"""

_FULL_NAME = """nullif(trim(concat_ws('', nullif(pnombre_emp, ''), ' ', nullif(snombre_emp, ''), ' ',
    nullif(appaterno_emp, ''), ' ', nullif(apmaterno_emp, ''))), '')"""

EMPLOYEE_FULL_NAME_SQL = f"SELECT id_emp, {_FULL_NAME} AS nombre_empleado FROM empleado"

TENURE_YEARS_SQL = f"SELECT id_emp, {_TENURE} AS antiguedad, {_TENURE} < 10 AS junior FROM empleado"

SURNAME_LETTERS_SQL = f"SELECT id_emp, {_LETTERS} AS letras FROM empleado"

PASSWORDS_SQL = f"SELECT id_emp, {_PASSWORD} AS clave_usuario FROM empleado"

USERNAMES_SQL = f"""
WITH {_STATUS}
SELECT id_emp, {_USERNAME} AS nombre_usuario
FROM empleado e JOIN status s USING (id_estado_civil) WHERE s.matches = 1
"""

MARITAL_STATUS_LOOKUP_SQL = f"""
WITH {_STATUS}
SELECT e.id_emp, e.id_estado_civil, CASE WHEN s.matches = 1 THEN s.label END AS nombre_estado_civil,
       CAST(coalesce(s.matches, 0) AS BIGINT) AS matches,
       CASE coalesce(s.matches, 0) WHEN 1 THEN 'ok' WHEN 0 THEN 'not_found' ELSE 'ambiguous' END AS estado
FROM empleado e LEFT JOIN status s USING (id_estado_civil)
"""

CREDENTIALS_RECONCILIATION_SQL = f"""
WITH {_STATUS}, c AS (
  SELECT count(*) AS esperados, count(*) FILTER (WHERE s.matches = 1) AS escritos
  FROM empleado e LEFT JOIN status s USING (id_estado_civil)
)
SELECT CAST(esperados AS BIGINT), CAST(escritos AS BIGINT), CAST(esperados - escritos AS BIGINT) AS rechazados,
       esperados = escritos AND esperados > 0 AS publicado
FROM c
"""

EMPLOYEE_CREDENTIALS_SQL = f"""
WITH {_STATUS}, rows AS (
  SELECT e.*, s.label, coalesce(s.matches, 0) AS matches FROM empleado e LEFT JOIN status s USING (id_estado_civil)
)
SELECT id_emp, numrun_emp, dvrun_emp, {_FULL_NAME} AS nombre_empleado,
       {_USERNAME} AS nombre_usuario, {_PASSWORD} AS clave_usuario
FROM rows s
WHERE (SELECT count(*) FROM rows WHERE matches <> 1) = 0 AND (SELECT count(*) FROM rows) > 0
"""

EMPLOYEE_TENURE_BANDS_SQL = f"""
WITH {_STATUS}
SELECT CASE WHEN s.matches = 1 THEN s.label END AS nombre_estado_civil,
       CASE WHEN {_TENURE} IS NULL THEN 'unknown' WHEN {_TENURE} < 0 THEN 'future'
            ELSE CAST(CAST(floor({_TENURE} / 5) * 5 AS INTEGER) AS VARCHAR) || '-' || CAST(CAST(floor({_TENURE} / 5) * 5 + 4 AS INTEGER) AS VARCHAR) END AS band,
       count(*) AS empleados, CAST(sum(sueldo_base) AS BIGINT) AS sueldo_total
FROM empleado e LEFT JOIN status s USING (id_estado_civil)
GROUP BY ALL
"""

USERNAME_COLLISIONS_SQL = f"""
WITH u AS ({USERNAMES_SQL})
SELECT nombre_usuario, count(*) AS n_empleados, list_sort(list(id_emp)) AS ids
FROM u WHERE nombre_usuario IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

FULL_REFRESH_SQL = f"""
WITH {_STATUS}
SELECT id_emp, numrun_emp, dvrun_emp, {_FULL_NAME} AS nombre_empleado,
       {_USERNAME} AS nombre_usuario, {_PASSWORD} AS clave_usuario
FROM empleado e JOIN status s USING (id_estado_civil) WHERE s.matches = 1
"""
