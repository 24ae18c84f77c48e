"""Keep a stored table current from a stream of changed rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sootcast.sources.store import table_exists, upsert_rows


def by_day(ts: str = "ts") -> Column:
    """Partitions of one day, for tables whose changes lie close together in time."""
    return F.unix_date(F.col(ts).cast("date")).cast("long")


def keep_current(updates: DataFrame, table_path: str, checkpoint_path: str, key: list[str], partition: Column | None = None,
                 merged: Callable[[DataFrame, int], DataFrame] | None = None) -> DataFrame:
    """Upsert all rows that ``updates`` has to give by ``key``, then return the whole table.

    ``merged`` turns a batch and its number into the rows to store, for streams that combine
    new rows with stored ones. Progress and state live in ``checkpoint_path``. A run that ends or fails is taken up by
    the next one: a batch that was cut short is replayed and writes the same rows again.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = (batch if merged is None else merged(batch, batch_id)).persist()  # the upsert reads it more than once
        try:
            if not batch.isEmpty():
                upsert_rows(batch.sparkSession, batch, table_path, key, partition=partition)
        finally:
            batch.unpersist()

    query = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()
    spark = updates.sparkSession
    schema = updates.schema if merged is None else merged(spark.createDataFrame([], updates.schema), -1).schema
    if not table_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())
