"""Publish an estimate of the target for every station-hour as its row streams in.

A model per station is fitted beforehand on older hours. The published table keeps the ids
of the versions seen of every station-hour, and a batch is merged with the stored rows of its
hours. So neither the order of arrival nor repeated rows change the result, and no executor
has to hold the hours of the whole network in memory. A revised row replaces the published estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sootcast.functions.values import missing_as_null
from sootcast.models import least_squares as ols
from sootcast.sources.store import table_exists
from sootcast.streaming.upserts import by_day, keep_current


def station_models(rows: DataFrame, target: str, predictors: list[str], min_rows: int = 200) -> DataFrame:
    """``station_id`` and ``model``: coefficients of the target on the predictors, where ``min_rows`` rows determine them.

    ``rows`` has one row per station and hour, without nulls among the channels.
    """
    means = rows.agg(*[F.avg(c).alias(c) for c in [target, *predictors]]).first()
    sums = ols.product_sums(target, predictors)
    shifted = rows.withColumns({c: F.col(c) - F.lit(means[c] or 0.0) for c in means.asDict()})
    fitted = shifted.groupBy("station_id").agg(*[s.alias(name) for name, s in sums.items()]).where(F.col("sum_0") >= min_rows)
    fitted = ols.solved(fitted.select("station_id", F.array(*[F.col(name) for name in sums]).alias("sums")), "m", F.col("sums")).where("m IS NOT NULL")
    slopes = [F.element_at("m", k + 2) for k in range(len(predictors))]
    intercept = F.element_at("m", 1) + F.lit(means[target] or 0.0)
    for slope, c in zip(slopes, predictors):
        intercept = intercept - slope * F.lit(means[c] or 0.0)
    return fitted.select("station_id", F.array(intercept, *slopes).alias("model"))


def run_estimate_stream(stream: DataFrame, models: DataFrame, target: str, predictors: list[str], table_path: str, checkpoint_path: str) -> DataFrame:
    """Consume all rows of ``stream`` and return ``station_id, ts, row_id, <target>, estimate, n_versions``."""
    rows = stream.select("row_id", "station_id", "ts", *[missing_as_null(c).alias(c) for c in [target, *predictors]])

    def merged(batch: DataFrame, batch_id: int) -> DataFrame:
        estimates = batch.join(models, "station_id", "left").select(
            "station_id", "ts", "row_id", target, ols.predicted("model", predictors).alias("estimate"), F.array("row_id").alias("versions"))
        session = batch.sparkSession
        if batch_id > 0 and table_exists(session, table_path):
            days = batch.select(by_day().alias("_bucket")).distinct()
            stored = session.read.parquet(table_path).join(F.broadcast(days), "_bucket", "left_semi")
            stored = stored.join(batch.select("station_id", "ts").distinct(), ["station_id", "ts"], "left_semi")
            estimates = estimates.unionByName(stored.select(*estimates.columns))
        latest = estimates.groupBy("station_id", "ts").agg(F.max_by(F.struct("row_id", target, "estimate"), "row_id").alias("r"),
                                                           F.array_distinct(F.flatten(F.collect_list("versions"))).alias("versions"))
        return latest.select("station_id", "ts", "r.*", F.size("versions").cast("long").alias("n_versions"), "versions")

    return keep_current(rows, table_path, checkpoint_path, ["station_id", "ts"], by_day(), merged).drop("versions")
