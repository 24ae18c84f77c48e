"""sootcast: estimate a hard-to-measure pollutant from other sensor readings, on Spark.

The library turns raw readings of a monitoring network into an hourly station
table, splits it by calendar months, scales it on training statistics, builds
lookback windows and fits, scores and reports regression models, all as
DataFrame and Spark ML jobs that run for every station at once.

Packages:

- ``sources``   table readers with declared schemas, sheet readers, table stores.
- ``functions`` column expressions: time arithmetic, value cleaning, metrics.
- ``operators`` DataFrame-to-DataFrame transforms (ingest, splits, scaling,
  sequences, result reports).
- ``models``    per-station and distributed model fitting and scoring.
- ``plans``     runnable jobs of ``(spark, data_dir)`` that chain the above.
- ``streaming`` Structured Streaming versions of the ingest and loss jobs.
"""

__version__ = "0.1.0"
