"""Statistics expressed as single aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(df: DataFrame, x: str | Column, y: str | Column, name: str = "correlation") -> DataFrame:
    """One row: population covariance over the product of population standard deviations.

    NULL inputs count as 0. The result is NULL with fewer than two rows or
    when either standard deviation is 0, instead of NaN or an error.
    """
    xs = F.coalesce((F.col(x) if isinstance(x, str) else x).cast("double"), F.lit(0.0))
    ys = F.coalesce((F.col(y) if isinstance(y, str) else y).cast("double"), F.lit(0.0))
    pairs = df.select(xs.alias("_x"), ys.alias("_y"))
    agg = pairs.agg(
        F.count(F.lit(1)).alias("_n"),
        F.covar_pop("_x", "_y").alias("_cov"),
        F.stddev_pop("_x").alias("_sx"),
        F.stddev_pop("_y").alias("_sy"),
    )
    defined = (F.col("_n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return agg.select(
        F.when(defined, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
        .cast("double")
        .alias(name)
    )
