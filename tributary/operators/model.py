"""Step-distance regression on the curated training pairs.

A linear model predicts the step trainer's distance reading from the three
accelerometer axes.  Spark ML's normal-equation solver needs a single
distributed pass to form the 4x4 normal equations, so training cost grows
linearly with the rows and nothing is collected but the coefficients.
Rows are split into training and held-out sets by a hash of their values,
which is stable across reruns and partitionings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ["x", "y", "z"]
LABEL = "distanceFromObject"


def _is_test(pairs: DataFrame, test_percent: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in pairs.columns]), F.lit(100)) < F.lit(test_percent)


def split_pairs(pairs: DataFrame, test_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """(train, test) by a hash of each row's values."""
    held_out = _is_test(pairs, test_percent)
    return pairs.where(~held_out), pairs.where(held_out)


def train_step_distance_model(spark: SparkSession, pairs: DataFrame, test_percent: int = 20) -> DataFrame:
    """Fit the model and report it: rows used, held-out RMSE and R^2, the
    RMSE of always predicting the training mean, and the coefficients.

    The prepared pairs are persisted while the model is fitted and scored,
    so the joins producing them run once; held-out metrics are one
    aggregate over the scored rows.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    def prepare(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).cast("double").alias(c) for c in FEATURES],
                         F.col(LABEL).cast("double").alias("label"), "_test").where(
            F.col("label").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
        )

    data = prepare(pairs.withColumn("_test", _is_test(pairs, test_percent))).persist()
    try:
        train = data.where(~F.col("_test"))
        n_train, mean = train.agg(F.count(F.lit(1)), F.avg("label")).first()
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LinearRegression(solver="normal", regParam=0.0, featuresCol="features").fit(
            assembler.transform(train)
        )
        scored = model.transform(assembler.transform(data.where(F.col("_test"))))
        n_test, sse, sst, base = _held_out_metrics(scored, mean if mean is not None else 0.0)
    finally:
        data.unpersist()
    row = (
        "linear_regression", int(n_train), int(n_test),
        (sse / n_test) ** 0.5 if n_test else None,
        1.0 - sse / sst if n_test and sst else None,
        base,
        float(model.intercept), *[float(c) for c in model.coefficients],
    )
    return spark.createDataFrame(
        [row],
        "model string, train_rows bigint, test_rows bigint, test_rmse double, test_r2 double, "
        "baseline_rmse double, intercept double, coef_x double, coef_y double, coef_z double",
    )


def _held_out_metrics(scored: DataFrame, train_mean: float) -> tuple[int, float, float, float | None]:
    """(rows, squared error, total sum of squares about the held-out mean,
    RMSE of predicting the training mean), from one aggregate of sums."""
    y, err = F.col("label"), F.col("label") - F.col("prediction")
    n, sse, sy, syy, sbase = scored.agg(
        F.count(F.lit(1)), F.sum(err * err), F.sum(y), F.sum(y * y),
        F.sum((y - F.lit(train_mean)) * (y - F.lit(train_mean))),
    ).first()
    if not n:
        return 0, 0.0, 0.0, None
    return int(n), float(sse), float(syy - sy * sy / n), (float(sbase) / n) ** 0.5
