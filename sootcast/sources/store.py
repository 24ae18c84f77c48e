"""The stored hourly station table: written partitioned by station, read back typed.

Each station's rows go to their own ``station_id=`` folder, written by one
task (a station holds at most one row per hour of the covered span, so no
station partition can grow with the number of raw readings). A full ingest replaces the
whole table; backfills and merges replace only the folders of the stations they
write (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sootcast.channels import STATION_CHANNELS

STATION_TABLE_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType(), True),
     T.StructField("ts", T.TimestampNTZType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in STATION_CHANNELS])


def write_station_table(df: DataFrame, path: str, only_written_stations: bool = False) -> None:
    """Replace the station table at ``path``, or with ``only_written_stations`` just those in ``df``."""
    _write_parts(df, path, ["station_id"], only_written_stations)


def write_station_months(df: DataFrame, path: str, only_written_months: bool = False) -> None:
    """The same with a folder for each month and group of stations, for tables of which a few hours change at a time."""
    _write_parts(df.withColumns(month_parts()), path, list(MONTH_PARTS), only_written_months)


#: Groups that the stations of a month table are dealt into, so that its folders don't grow in number with the network.
STATION_GROUPS = 16
MONTH_PARTS = ("month", "station_group")


def month_parts() -> dict[str, Column]:
    """The folder of a station-hour in a month table: a month such as 201903 and a group of stations."""
    return {"month": F.year("ts") * 100 + F.month("ts"), "station_group": F.pmod("station_id", F.lit(STATION_GROUPS)).cast("int")}


def _write_parts(df: DataFrame, path: str, parts: list[str], only_written: bool) -> None:
    columns = STATION_TABLE_SCHEMA.fieldNames()
    (df.select(*columns, *(c for c in parts if c not in columns))
     .repartition(*parts).sortWithinPartitions(*parts, "station_id", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if only_written else "static")
     .partitionBy(*parts).parquet(path))


def empty_stations(spark: SparkSession, path: str, stations: list[int]) -> None:
    """Leave the given stations' partitions without rows."""
    columns = [f for f in STATION_TABLE_SCHEMA.fields if f.name != "station_id"]
    for station in stations:
        spark.createDataFrame([], T.StructType(columns)).write.mode("overwrite").parquet(f"{path}/station_id={station}")


def check_stored_schema(spark: SparkSession, path: str, schema: T.StructType,
                        partition_columns: tuple[str, ...] = ("station_id",)) -> None:
    """Fail when a stored column is missing or has another type than declared.

    Folder (partition) columns are only checked for presence: their values are
    typed by the declared schema on read.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for f in schema.fields:
        if f.name not in stored:
            raise ValueError(f"stored table {path} lacks column {f.name}")
        if f.name not in partition_columns and stored[f.name] != f.dataType:
            raise ValueError(f"stored column {f.name} is {stored[f.name].simpleString()}, "
                             f"expected {f.dataType.simpleString()}")


def read_station_table(spark: SparkSession, path: str, station: int | None = None, month_table: bool = False) -> DataFrame:
    """Read the station table back with its declared schema, optionally one station, or a month table with its folder columns.

    The station filter prunes to that station's folder; nothing is inferred
    from the data beyond checking that the stored columns match the schema.
    """
    check_stored_schema(spark, path, STATION_TABLE_SCHEMA)
    parts = [T.StructField(c, T.IntegerType()) for c in MONTH_PARTS] if month_table else []
    df = spark.read.schema(T.StructType([*STATION_TABLE_SCHEMA.fields, *parts])).parquet(path)
    if station is not None:
        df = df.where(F.col("station_id") == F.lit(station).cast("long"))
    return df.select(*STATION_TABLE_SCHEMA.fieldNames(), *(f.name for f in parts))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``. Any other failure to read it is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def upsert_rows(spark: SparkSession, new: DataFrame, path: str, key: list[str],
                buckets: int = 16, partition: Column | None = None) -> DataFrame:
    """Insert or replace rows of a stored table by key, rewriting only touched buckets.

    The table is partitioned by a hash bucket of the key, or by ``partition``, a whole
    number that follows from the key. Rows of the touched
    buckets whose key is not in ``new`` are kept, the rest replaced; the
    merged buckets are checkpointed (cutting the read of the files about to be
    replaced) and written with dynamic partition overwrite. Untouched buckets
    are never rewritten, and rerunning with the same rows gives the same table.
    """
    if partition is None:
        partition = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets))
    new = new.withColumn("_bucket", partition)
    if table_exists(spark, path):
        old = spark.read.schema(new.schema).parquet(path).select(*new.columns)
        touched = new.select("_bucket").distinct()
        kept = (old.join(touched, "_bucket", "left_semi")
                .join(new.select(*key), key, "left_anti"))
        merged = kept.unionByName(new)
    else:
        merged = new
    merged = merged.checkpoint()
    (merged.repartition("_bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(path))
    return spark.read.schema(new.schema).parquet(path).drop("_bucket")


def save_run(table: DataFrame, path: str, run_id: int) -> None:
    """Store one run's part of a model table, replacing only that run's folder."""
    (table.withColumn("run_id", F.lit(int(run_id)).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))


def load_run(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """One run's part of a model table; no rows if there is none."""
    return spark.read.parquet(path).where(F.col("run_id") == int(run_id)).drop("run_id")


def commit_version(spark: SparkSession, root: str, tables: dict) -> str:
    """Write a set of tables as one new version and commit it atomically.

    ``tables`` maps a name to ``(DataFrame, partition columns)``. Every table of
    the version is written first; the version becomes visible only when its
    row is appended to the commit log, so readers never see half a run and a
    rerun never disturbs the version being read.
    """
    import time
    import uuid

    version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    base = f"{root}/v_{version}"
    for name, (df, parts) in tables.items():
        writer = df.write.mode("error")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{base}/{name}")
    (spark.createDataFrame([(version,)], "version string")
     .write.mode("append").parquet(f"{root}/_commits"))
    return base


def latest_version(spark: SparkSession, root: str) -> str:
    """Folder of the last committed version under ``root``."""
    v = spark.read.parquet(f"{root}/_commits").agg(F.max("version")).first()[0]
    if v is None:
        raise ValueError(f"nothing committed under {root}")
    return f"{root}/v_{v}"
