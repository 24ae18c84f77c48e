"""Intermediate tables of the corpus jobs, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from sootcast.session import shared_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps, and retries after a lost executor, read the files.
    """
    spark: SparkSession = df.sparkSession
    path = f"{shared_dir(spark)}/sootcast/corpus/{job}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(id_column: str, folds: int) -> Column:
    """CRC-32 of an id's decimal text modulo ``folds``: a split that any system can repeat."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def with_field(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema of ``df`` with one more column."""
    return StructType([*df.schema.fields, StructField(name, kind)])
