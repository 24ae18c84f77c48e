"""Readers for the network's raw tables, each with a declared schema.

Reading with a declared schema means no inference pass over the files and a
clear failure when a stored column is missing or has another type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sootcast.channels import STATION_CHANNELS

_L, _D, _S, _I, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stations": _schema(
        ("station_id", _L), ("station_code", _S), ("station_name", _S), ("city", _S),
        ("station_kind", _S), ("latitude", _D), ("longitude", _D), ("elevation_m", _D),
        ("opened_at", _TS), ("notes", _S)),
    "sensors": _schema(
        ("sensor_id", _L), ("station_id", _L), ("channel", _S), ("instrument", _S),
        ("serial_no", _S), ("unit", _S), ("installed_at", _TS), ("removed_at", _TS)),
    "readings": _schema(
        ("reading_id", _L), ("sensor_id", _L), ("station_id", _L), ("channel", _S),
        ("ts", _TS), ("value", _D), ("unit", _S), ("ingested_at", _TS)),
    "gas_sheets": _schema(
        ("row_id", _L), ("station_id", _L), ("date", _S), ("SO2", _D), ("NO", _D),
        ("NO2", _D), ("O3", _D), ("CO", _D), ("NOx", _D)),
    "meteo_sheets": _schema(
        ("row_id", _L), ("station_id", _L), ("date", _TS), ("TEMP", _D), ("HUM", _D),
        ("PRES", _D), ("Vmax", _D), ("Vdir", _D), ("RAIN", _D)),
    "prepared_hours": _schema(
        ("row_id", _L), ("station_id", _L), ("ts", _TS), *[(c, _D) for c in STATION_CHANNELS]),
    "channel_rules": _schema(
        ("rule_id", _I), ("channel", _S), ("source_name", _S), ("position", _I),
        ("valid_from", _TS), ("valid_to", _TS), ("snap_minutes", _I), ("unit_factor", _D)),
    "runs": _schema(
        ("run_id", _L), ("station_id", _L), ("family", _S), ("target", _S),
        ("predictors", T.ArrayType(_S)), ("lookback", _I), ("horizon", _I),
        ("hidden_layers", _I), ("hidden_nodes", _I), ("learning_rate", _D), ("scaler", _S),
        ("train_months", _I), ("val_months", _I), ("seed", _I), ("target_offset", _D),
        ("target_scale", _D),
        ("params", _schema(("C", _D), ("gamma", _D), ("epsilon", _D), ("n_estimators", _I),
                           ("max_depth", _I), ("kernel", _S), ("loss", _S))),
        ("started_at", _TS)),
    "epoch_log": _schema(
        ("log_id", _L), ("run_id", _L), ("epoch", _I), ("split", _S), ("shard", _I),
        ("n_rows", _L), ("sse", _D), ("logged_at", _TS)),
    "run_predictions": _schema(
        ("pred_id", _L), ("run_id", _L), ("station_id", _L), ("ts", _TS), ("split", _S),
        ("actual_scaled", _D), ("predicted_scaled", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema; fail if a column is missing."""
    path = table_path(data_dir, name)
    missing = set(SCHEMAS[name].fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"table {path} lacks {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, d).readings``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
