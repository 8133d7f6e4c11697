"""Scratch storage in the cluster's shared checkpoint folder. Unlike a cache, it survives executor loss."""

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from mailgauge import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, setting it if needed. The config is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        storage.qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailgauge-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that lasts until the application ends."""
    return storage.create_temp_folder(spark, get_checkpoint_folder(spark), label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse. This is the cheaper option for aggregates and other narrow tables."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that later stages get column pruning and accurate size statistics."""
    path = f"{create_scratch_folder(df.sparkSession, 'step')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _attach_observation(
    df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    """Observe metrics in the final stage, where Spark counts each partition once even if its task is retried."""
    observation = Observation()
    return (
        df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()]),
        observation,
    )


def collect_metrics(df: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Compute named aggregates over the whole DataFrame in one pass, without a shuffle."""
    observed_df, observation = _attach_observation(df, metrics)
    observed_df.write.format("noop").mode("append").save()
    return observation.get


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect its metrics in the same pass."""
    observed_df, observation = _attach_observation(df, metrics)
    return checkpoint(observed_df), observation.get
