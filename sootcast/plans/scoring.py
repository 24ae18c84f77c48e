"""Scoring jobs for stored fixed-weight networks over lookback windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sootcast.models.fixed_nets import score_fixed_rnn, score_fixed_tdnn
from sootcast.plans.prepare import time_sequences


def predict_fixed_rnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows scored by a stored one-unit ReLU RNN (input 0.1, recurrent 0.5, head 2h + 1)."""
    return score_fixed_rnn(time_sequences(spark, data_dir, 6, 0))


def rnn_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored RNN's output after every step of every window."""
    return score_fixed_rnn(time_sequences(spark, data_dir, 6, 0), per_step=True)


def predict_fixed_tdnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows scored by a stored one-filter time-delay network."""
    return score_fixed_tdnn(time_sequences(spark, data_dir, 6, 0))
