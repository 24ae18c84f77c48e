"""Squared-error regression trees of all stations, grown together level by level.

Each level is one aggregation: for every open node and feature, Spark sums rows, weights
and labels by distinct feature value, and running sums over the sorted values give the
gain of every possible threshold. No training row leaves the executors' JVM, every
distinct value is considered, and a level costs the same number of jobs however many
stations and trees there are. The running sums of one node hold at most one row per hour
of a station's span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT_COLUMNS = ["station_id", "ts", "split", "label", "prediction"]


def eligible(rows: DataFrame, min_train_rows: int) -> DataFrame:
    """Rows of stations having at least ``min_train_rows`` train rows."""
    counts = (rows.where(F.col("split") == "train").groupBy("station_id").count()
              .where(F.col("count") >= min_train_rows).select("station_id"))
    return rows.join(counts, "station_id", "left_semi")


def tried_features(keys: list[str], share: float, seed: int) -> Column:
    """The numbers of the features that a node may split on: at least one, drawn by a hash of node and seed."""
    drawn = F.array_sort(F.transform(F.sequence(F.lit(0), F.size("features") - 1), lambda f: F.struct(F.xxhash64(*keys, F.lit(seed), f).alias("at"), f.alias("feature"))))
    return F.slice(drawn, F.lit(1), F.greatest(F.lit(1), F.round(F.size("features") * share).cast("int")))["feature"]


def best_splits(rows: DataFrame, keys: list[str], min_leaf: int, feature_share: float = 1.0, seed: int = 0) -> DataFrame:
    """For every open node the feature and threshold that lower the squared error most.

    With a ``feature_share`` below 1, each node tries that share of the features.

    ``rows`` are train rows with ``weight``, ``label`` and ``features``. Of equal gains the
    first feature and then the smallest threshold wins; a node that no split improves has
    no row.
    """
    if feature_share < 1:
        values = F.transform(tried_features(keys, feature_share, seed), lambda f: F.struct(f.alias("feature"), F.get("features", f).alias("value")))
        cells = rows.select(*keys, "weight", "label", F.inline(values))
    else:
        cells = rows.select(*keys, "weight", "label", F.posexplode("features").alias("feature", "value"))
    cells = (cells.groupBy(*keys, "feature", "value")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w"), F.sum(F.col("weight") * F.col("label")).alias("s")))
    node = Window.partitionBy(*keys, "feature")
    upto = node.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    for c in ("n", "w", "s"):
        cells = cells.withColumn(f"{c}_left", F.sum(c).over(upto)).withColumn(f"{c}_all", F.sum(c).over(node))
    cells = cells.withColumn("next", F.lead("value").over(node.orderBy("value")))
    right = {c: F.col(f"{c}_all") - F.col(f"{c}_left") for c in ("n", "w", "s")}
    cells = cells.where(F.col("next").isNotNull() & (F.col("n_left") >= min_leaf) & (right["n"] >= min_leaf)
                        & (F.col("w_left") > 0) & (right["w"] > 0))
    gain = (F.col("s_left") * F.col("s_left") / F.col("w_left") + right["s"] * right["s"] / right["w"]
            - F.col("s_all") * F.col("s_all") / F.col("w_all"))
    cells = cells.withColumn("gain", gain).where(F.col("gain") > 1e-12 * F.col("w_all"))
    split = F.struct("feature", ((F.col("value") + F.col("next")) / 2).alias("threshold"))
    return (cells.groupBy(*keys).agg(F.max_by(split, F.struct("gain", -F.col("feature"), -F.col("value"))).alias("split"))
            .select(*keys, "split.*"))


def next_level(rows: DataFrame, min_leaf: int, feature_share: float = 1.0, seed: int = 0) -> DataFrame:
    """``rows`` after every open node was split. A tree's rows come together first, so that no sums by feature and value are exchanged."""
    rows = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "station_id", "tree")
    splits = best_splits(rows.where("open AND weight > 0"), ["station_id", "tree", "node"], min_leaf, feature_share, seed)
    # joined as one row per tree, because a join by node too would move all rows
    found = splits.groupBy("station_id", "tree").agg(F.collect_list(F.struct("node", "feature", "threshold")).alias("found"))
    found = found.select("station_id", "tree", F.col("found.node").alias("nodes"), F.col("found.feature").alias("chosen"), F.col("found.threshold").alias("thresholds"))
    joined = rows.join(found, ["station_id", "tree"], "left").withColumn("at", F.when(F.col("open"), F.array_position("nodes", F.col("node")).cast("int") - 1))
    split = F.coalesce(F.col("at") >= 0, F.lit(False))
    beyond = (F.get("features", F.get("chosen", F.col("at"))) > F.get("thresholds", F.col("at"))).cast("long")
    return joined.withColumns({"node": F.when(split, 2 * F.col("node") + beyond).otherwise(F.col("node")), "open": split}).select(*rows.columns)


def fit_score(rows: DataFrame, max_depth: int = 5, min_leaf: int = 1, min_train_rows: int = 200,
              weight: Column | None = None, trees: int = 1, feature_share: float = 1.0, seed: int = 0) -> DataFrame:
    """Grow ``trees`` trees per station on its train rows and score all its rows with their mean.

    ``weight`` is a column of the row (and of ``tree``, its number); train rows of weight 0
    or null don't take part. Rows of all splits walk down the tree as it grows.
    """
    w = F.when(F.col("split") == "train", F.coalesce(F.lit(1.0) if weight is None else weight, F.lit(0.0))).otherwise(0.0)
    keys = ["station_id", "tree", "node"]
    rows = (eligible(rows, min_train_rows).withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees))))
            .withColumns({"weight": w.cast("double"), "node": F.lit(1).cast("long"), "open": F.lit(True)}))
    rows = rows.select("station_id", "ts", "split", "label", "features", "tree", "weight", "node", "open").checkpoint()
    for _ in range(max_depth):
        rows = next_level(rows, min_leaf, feature_share, seed).checkpoint()
    leaves = rows.where("weight > 0").groupBy(*keys).agg((F.sum(F.col("weight") * F.col("label")) / F.sum("weight")).alias("leaf"))
    scored = rows.join(leaves, keys)
    if trees == 1:
        return scored.withColumnRenamed("leaf", "prediction").select(*RESULT_COLUMNS)
    return (scored.groupBy("station_id", "ts").agg(F.first("split").alias("split"), F.first("label").alias("label"), F.avg("leaf").alias("prediction"))
            .select(*RESULT_COLUMNS))


def bootstrap_weight(share: float, seed: int) -> Column:
    """How often a row is drawn for a tree: Poisson counts, the limit of drawing with replacement.

    The count follows from a hash of row, tree and seed, so a recomputed task draws the same.
    """
    u = (F.pmod(F.xxhash64("station_id", "ts", "tree", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    count, term, total = F.lit(0), 2.718281828459045 ** -share, 0.0
    for k in range(12):
        total += term
        count = count + (u > total).cast("int")
        term *= share / (k + 1)
    return count
