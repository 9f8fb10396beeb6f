"""One next-session price forecast, learned from all symbols' histories together."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOOK_BACK = (1, 2, 3, 5, 10, 20)
"""Sessions over which past changes are measured."""
LARGEST_MOVE = 0.1
"""Log changes are cut to this size a session, so that broken prices teach nothing."""


def bounded(change: Column, sessions: int = 1) -> Column:
    limit = LARGEST_MOVE * sessions
    return F.coalesce(F.greatest(F.lit(-limit), F.least(F.lit(limit), change)), F.lit(0.0))


def with_features(adjusted: DataFrame) -> DataFrame:
    """Rows with a price above zero and an earlier row, with what the earlier rows tell."""
    by_date = Window.partitionBy("symbol").orderBy("date")
    price = F.log("adjusted_close")
    rows = adjusted.where("adjusted_close > 0").select(
        "symbol", "date", "adjusted_close", F.lag("adjusted_close").over(by_date).alias("previous_close"),
        *(bounded(F.lag(price).over(by_date) - F.lag(price, 1 + n).over(by_date), n).alias(f"change_{n}") for n in LOOK_BACK),
    )
    return rows.where("previous_close is not null")


def cutoff(adjusted: DataFrame) -> Column | None:
    """One month before the latest date of all; rows after it are for proof only."""
    return adjusted.where("adjusted_close > 0").agg(F.add_months(F.max("date"), -1)).first()[0]


def learn(rows: DataFrame) -> PipelineModel:
    """Fit the next log change to past ones, over all symbols' rows (from ``with_features``)."""
    change = bounded(F.log(F.col("adjusted_close") / F.col("previous_close")))
    features = VectorAssembler(inputCols=[f"change_{n}" for n in LOOK_BACK], outputCol="features")
    line = LinearRegression(featuresCol="features", labelCol="change", predictionCol="next_change", regParam=0.001, solver="normal")
    return Pipeline(stages=[features, line]).fit(rows.withColumn("change", change))


def forecast(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Each row's price as forecast from the rows before it."""
    told = model.transform(rows)
    return told.select(
        "symbol", "date", "adjusted_close", "previous_close",
        (F.col("previous_close") * F.exp(bounded(F.col("next_change")))).alias("forecast"),
    )
