"""Declared schemas of the raw tables and a reader that checks them.

Every table is read with its declared schema, so a file whose columns are missing
or of the wrong kind fails at read time instead of deep inside a job. Stored
timestamps carry no zone; they are read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripwire.session import use_utc



CARD_PAYMENTS = T.StructType([
    T.StructField("txid", T.LongType()),
    T.StructField("bookingdate", T.TimestampType()),
    T.StructField("issuercountry", T.StringType()),
    T.StructField("txvariantcode", T.StringType()),
    T.StructField("issuer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currencycode", T.StringType()),
    T.StructField("shoppercountry", T.StringType()),
    T.StructField("interaction", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("verification", T.StringType()),
    T.StructField("cvcresponse", T.IntegerType()),
    T.StructField("creationdate", T.TimestampType()),
    T.StructField("accountcode", T.StringType()),
    T.StructField("mail_id", T.StringType()),
    T.StructField("ip_id", T.StringType()),
    T.StructField("card_id", T.StringType()),
])

NETFLOWS = T.StructType([
    T.StructField("flow_id", T.LongType()),
    T.StructField("capture", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("src_addr", T.StringType()),
    T.StructField("src_port", T.StringType()),
    T.StructField("dst_addr", T.StringType()),
    T.StructField("dst_port", T.StringType()),
    T.StructField("flags", T.StringType()),
    T.StructField("tos", T.IntegerType()),
    T.StructField("packets", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("flows", T.LongType()),
    T.StructField("label", T.StringType()),
])

FLOW_TEXT = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

HOST_ROLES = T.StructType([
    T.StructField("host_addr", T.StringType()),
    T.StructField("role", T.StringType()),
])

# Plant signals in their stored order: tank levels, pump and valve flows, pump and
# valve status, junction pressures.
TANK_LEVELS = [f"l_t{i}" for i in range(1, 8)]
FLOWS = [f"f_pu{i}" for i in range(1, 12)] + ["f_v2"]
STATUS = [f"s_pu{i}" for i in range(1, 12)] + ["s_v2"]
PRESSURES = ["p_j280", "p_j269", "p_j300", "p_j256", "p_j289", "p_j415",
             "p_j302", "p_j306", "p_j307", "p_j317", "p_j14", "p_j422"]
PLANT_SIGNALS = TANK_LEVELS + FLOWS + STATUS + PRESSURES
# Signals used by the detectors: everything but the on/off status columns.
DETECTOR_SIGNALS = TANK_LEVELS + FLOWS + PRESSURES

PLANT_READINGS = T.StructType(
    [T.StructField("site", T.StringType()), T.StructField("split", T.StringType()),
     T.StructField("reading_time", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in PLANT_SIGNALS]
    + [T.StructField("att_flag", T.IntegerType())]
)

ATTACK_WINDOWS = T.StructType([
    T.StructField("attack_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
])

SCHEMAS = {
    "card_payments": CARD_PAYMENTS,
    "netflows": NETFLOWS,
    "flow_text": FLOW_TEXT,
    "host_roles": HOST_ROLES,
    "plant_readings": PLANT_READINGS,
    "attack_windows": ATTACK_WINDOWS,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it as another kind."""


def _kind(dt: T.DataType) -> str:
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dt.simpleString()


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw table from folder ``root`` with its declared schema.

    With ``validate`` the stored schema is compared with the declared one first:
    a missing column or a different type raises :class:`SchemaMismatch`.
    """
    use_utc(spark)
    path = table_path(root, name)
    declared = SCHEMAS[name]
    if validate:
        stored = {f.name: _kind(f.dataType) for f in spark.read.parquet(path).schema.fields}
        bad = [f"{f.name}: declared {_kind(f.dataType)}, stored {stored.get(f.name, 'missing')}"
               for f in declared.fields if stored.get(f.name) != _kind(f.dataType)]
        if bad:
            raise SchemaMismatch(f"{path}: " + "; ".join(bad))
    return spark.read.schema(declared).parquet(path)
