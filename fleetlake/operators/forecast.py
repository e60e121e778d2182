"""A trend forecast of a chart series with a prediction interval.

The fit is least squares of the metric on time over the whole series, with
weights that halve with every ``half_life`` periods of age, computed from plain
sums in one distributed pass.
The future periods are generated from the one-row fit with ``sequence`` and
``explode``, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import MICROS
from fleetlake.session import ensure_lineage_dir

# Two-sided 80% interval: the 90th percentile of the standard normal.
Z_80 = 1.2815515655446004


def trend_forecast(series: DataFrame, metric: str, periods: int = 10, grain: str = "minute",
                   half_life: float = 360.0, time_col: str = "minute_ts", z: float = Z_80,
                   low: float | None = 0.0, high: float | None = 100.0) -> DataFrame:
    """Forecast ``metric`` for the next ``periods`` buckets after the last one.

    Every bucket counts; older ones weigh less, so an old level shift or a
    far-off bucket hardly bends the trend. Returns the bucket,
    the forecast and the interval bounds, clipped to [low, high].
    """
    step = MICROS[grain]
    # The series has one row per bucket (bounded by the time span, not the
    # volume). It is materialised once, so finding its last bucket and
    # fitting it do not each recompute it from silver.
    ensure_lineage_dir(series.sparkSession)
    known = series.filter(F.col(time_col).isNotNull() & F.col(metric).isNotNull()).select(time_col, metric).checkpoint()
    last = known.agg(F.max(time_col)).first()[0]
    if last is None:
        return known.sparkSession.createDataFrame([], f"{time_col} timestamp, forecast double, lower double, upper double")
    x = (F.unix_micros(time_col) - F.unix_micros(F.lit(last).cast("timestamp"))) / F.lit(step)
    age = known.select(x.alias("x"), F.col(metric).cast("double").alias("y")).withColumn("w", F.pow(F.lit(2.0), F.col("x") / half_life))
    total = lambda c: F.sum(F.col("w") * c)
    X, Y = F.col("x"), F.col("y")
    sums = age.agg(F.sum("w").alias("w"), F.sum(F.col("w") ** 2).alias("ww"), total(X).alias("wx"), total(Y).alias("wy"),
                   total(X * X).alias("wxx"), total(Y * Y).alias("wyy"), total(X * Y).alias("wxy"))
    fit = sums.select(
        (F.col("w") ** 2 / F.col("ww")).alias("n"),  # as many equally weighted buckets would say as much
        (F.col("wx") / F.col("w")).alias("mean_x"), (F.col("wy") / F.col("w")).alias("mean_y"),
        (F.col("wxx") / F.col("w") - (F.col("wx") / F.col("w")) ** 2).alias("sxx"),
        (F.col("wyy") / F.col("w") - (F.col("wy") / F.col("w")) ** 2).alias("syy"),
        (F.col("wxy") / F.col("w") - F.col("wx") * F.col("wy") / F.col("w") ** 2).alias("sxy"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    intercept = F.col("mean_y") - slope * F.col("mean_x")
    resid = F.when(F.col("n") > 2, F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0)) * F.col("n") / (F.col("n") - 2)).otherwise(F.lit(0.0))
    future = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("h"))
    lever = F.when(F.col("sxx") > 0, (F.col("h") - F.col("mean_x")) ** 2 / (F.col("sxx") * F.col("n"))).otherwise(F.lit(0.0))
    spread = F.lit(z) * F.sqrt(resid * (1 + 1 / F.col("n") + lever))
    yhat = intercept + slope * F.col("h")

    def clip(c):
        if low is not None:
            c = F.greatest(c, F.lit(low))
        if high is not None:
            c = F.least(c, F.lit(high))
        return c

    return future.select(
        F.timestamp_micros(F.unix_micros(F.lit(last).cast("timestamp")) + F.col("h") * F.lit(step)).alias(time_col),
        clip(yhat).alias("forecast"),
        clip(yhat - spread).alias("lower"),
        clip(yhat + spread).alias("upper"),
    )
