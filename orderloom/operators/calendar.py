"""Date spines for filling gaps in time series. Their size depends only on the date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import or_zero


def build_month_spine(
    spark: SparkSession, start: date, end: date, output_col: str = "period_start"
) -> DataFrame:
    """Return the first day of each month from `start` to `end` inclusive, or no rows if the months are reversed."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    month_start = F.add_months(F.lit(start.replace(day=1)), "step")
    return build_index_range(spark, num_months).select(month_start.alias(output_col))


def build_date_spine(
    spark: SparkSession, start: date, end: date, output_col: str = "local_date"
) -> DataFrame:
    """Return one row per date from `start` to `end` inclusive."""
    return build_index_range(spark, (end - start).days + 1).select(
        F.date_add(F.lit(start), "step").alias(output_col)
    )


def build_index_range(
    spark: SparkSession, count: int, output_col: str = "step"
) -> DataFrame:
    """Return one row per integer from 0 to `count` - 1."""
    return spark.range(0, max(count, 0), numPartitions=1).select(
        F.col("id").cast("int").alias(output_col)
    )


def zero_fill_spine(spine: DataFrame, measures: DataFrame) -> DataFrame:
    """Left-join `spine` to `measures` and fill missing measure values with 0."""
    filled_cols = [
        or_zero(name).alias(name)
        for name in measures.columns
        if name not in spine.columns
    ]
    return spine.join(measures, spine.columns, "left").select(
        *spine.columns, *filled_cols
    )
