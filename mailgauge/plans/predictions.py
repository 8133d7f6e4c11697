"""Imputation and prediction queries. Each model also scores holdout data for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.models.delivery_days import impute_days
from mailgauge.models.forecast import forecast_districts
from mailgauge.models.rural_flags import impute_flags
from mailgauge.models.target_miss import predict_target_misses
from mailgauge.operators.cleaning import SKIP_NAN
from mailgauge.plans.inputs import InputTables


def target_miss_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict target-miss probability per lane and product for the latest eight weeks, training on earlier weeks."""
    inputs = InputTables(spark, tables)
    return predict_target_misses(inputs.usable(SKIP_NAN), inputs.flags)


def delivery_days_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing delivery days, and score the latest eight weeks as a holdout set."""
    return impute_days(InputTables(spark, tables)["extracts"].filter(SKIP_NAN.usable()))


def rural_flag_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each ZIP without a valid flag is rural, so its mail need not be excluded."""
    inputs = InputTables(spark, tables)
    return impute_flags(inputs["extracts"], inputs["rural_zips"])


def district_rate_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each district's on-time rate for the latest four weeks from earlier weeks, alongside the actuals."""
    return forecast_districts(InputTables(spark, tables).usable(SKIP_NAN))
