"""Declared schemas of the lending and personnel tables.

Every table is read with one of these schemas instead of an inferred one, so a
file whose columns cannot be read as the declared types fails the job instead
of silently producing rows of another shape.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EMPLEADO = _schema(
    ("id_emp", LongType()),
    ("numrun_emp", LongType()),
    ("dvrun_emp", StringType()),
    ("pnombre_emp", StringType()),
    ("snombre_emp", StringType()),
    ("appaterno_emp", StringType()),
    ("apmaterno_emp", StringType()),
    ("fecha_nac", DateType()),
    ("fecha_contrato", DateType()),
    ("sueldo_base", LongType()),
    ("id_estado_civil", IntegerType()),
)

ESTADO_CIVIL = _schema(
    ("id_estado_civil", IntegerType()),
    ("nombre_estado_civil", StringType()),
)

CLIENTE = _schema(
    ("nro_cliente", LongType()),
    ("numrun", LongType()),
    ("dvrun", StringType()),
    ("pnombre", StringType()),
    ("snombre", StringType()),
    ("appaterno", StringType()),
    ("apmaterno", StringType()),
    ("fecha_nacimiento", DateType()),
    ("cod_tipo_cliente", IntegerType()),
)

TIPO_CLIENTE = _schema(
    ("cod_tipo_cliente", IntegerType()),
    ("nombre_tipo_cliente", StringType()),
)

CREDITO = _schema(
    ("cod_credito", IntegerType()),
    ("nombre_credito", StringType()),
)

CREDITO_CLIENTE = _schema(
    ("nro_solic_credito", LongType()),
    ("nro_cliente", LongType()),
    ("cod_credito", IntegerType()),
    ("fecha_solic_cred", DateType()),
    ("fecha_otorga_cred", DateType()),
    ("total_cuotas_credito", IntegerType()),
    ("monto_solicitado", LongType()),
)

CUOTA_CREDITO_CLIENTE = _schema(
    ("nro_solic_credito", LongType()),
    ("nro_cuota", IntegerType()),
    ("fecha_venc_cuota", DateType()),
    ("valor_cuota", LongType()),
    ("fecha_pago_cuota", DateType()),
    ("monto_pagado", LongType()),
    ("saldo_por_pagar", LongType()),
    ("cod_forma_pago", IntegerType()),
)

SOLICITUD_POSTERGACION = _schema(
    ("id_solicitud", LongType()),
    ("nro_solic_credito", LongType()),
    ("numrun", LongType()),
    ("cuotas_post", IntegerType()),
    ("recibida_en", TimestampType()),
)

SOLICITUD_PUNTOS = _schema(
    ("id_solicitud", LongType()),
    ("numrun", LongType()),
    ("canal", StringType()),
    ("recibida_en", TimestampType()),
)

CLIENTE_TODOSUMA = _schema(
    ("nro_cliente", LongType()),
    ("run_cliente", StringType()),
    ("nombre_cliente", StringType()),
    ("tipo_cliente", StringType()),
    ("monto_solic_creditos", LongType()),
    ("monto_pesos_todosuma", LongType()),
)

CUOTA_CONVENIO = _schema(
    ("id_cuota", LongType()),
    ("nro_solic_credito", LongType()),
    ("nro_cuota", IntegerType()),
    ("fecha_venc_cuota", DateType()),
    ("valor_cuota", LongType()),
    ("fecha_pago_cuota", DateType()),
)

ENTREGA_SOLICITUD = _schema(
    ("id_entrega", LongType()),
    ("id_postergacion", LongType()),
    ("id_puntos", LongType()),
    ("entregada_en", TimestampType()),
)

USUARIO_CLAVE = _schema(
    ("id_emp", LongType()),
    ("numrun_emp", LongType()),
    ("dvrun_emp", StringType()),
    ("nombre_empleado", StringType()),
    ("nombre_usuario", StringType()),
    ("clave_usuario", StringType()),
)

REJECT = _schema(
    ("id_solicitud", LongType()),
    ("etapa", StringType()),
    ("motivo", StringType()),
)

REQUEST_IDS = _schema(("id_solicitud", LongType()))

LEDGER = _schema(
    ("id_solicitud", LongType()),
    ("applied", BooleanType()),
)

TABLES: dict[str, StructType] = {
    "empleado": EMPLEADO,
    "estado_civil": ESTADO_CIVIL,
    "cliente": CLIENTE,
    "tipo_cliente": TIPO_CLIENTE,
    "credito": CREDITO,
    "credito_cliente": CREDITO_CLIENTE,
    "cuota_credito_cliente": CUOTA_CREDITO_CLIENTE,
    "solicitud_postergacion": SOLICITUD_POSTERGACION,
    "solicitud_puntos": SOLICITUD_PUNTOS,
    "cliente_todosuma": CLIENTE_TODOSUMA,
    "cuota_convenio": CUOTA_CONVENIO,
    "entrega_solicitud": ENTREGA_SOLICITUD,
}
