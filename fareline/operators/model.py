"""Fare model training with MLlib: feature assembly, elastic-net regression, grid search.

Fitting runs as distributed MLlib aggregations over the training DataFrame; only the
fitted weights (seven numbers and an intercept) ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit, TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.text import is_finite
from fareline.schemas import FEATURES, LABEL

# The grid searched when tuning the fare model.
GRID_REG_PARAMS = (0.1, 0.01)
GRID_FIT_INTERCEPT = (True, False)
GRID_ELASTIC_NET = (0.0, 1.0)

# Base settings of the regression; every grid cell overrides regParam and elasticNet.
MAX_ITER = 10
BASE_REG_PARAM = 0.3
BASE_ELASTIC_NET = 0.8
TRAIN_RATIO = 0.75

# The cell used where one fixed model is wanted: ridge with an intercept.
RIDGE = {"regParam": 0.1, "elasticNetParam": 0.0, "fitIntercept": True}


def complete_rows(training: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Rows whose label and features are all non-null; repeated rows stay."""
    cond = F.col(label).isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return training.where(cond)


def finite_rows(training: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Rows whose label and features are all finite numbers."""
    return training.where(is_finite(*[F.col(c) for c in (label, *features)]))


def count_set_aside(training: DataFrame, features=FEATURES, label: str = LABEL) -> int:
    """Number of rows left out of fitting because a label or feature is null."""
    incomplete = F.col(label).isNull()
    for c in features:
        incomplete = incomplete | F.col(c).isNull()
    return training.where(incomplete).count()


def assembler(features=FEATURES) -> VectorAssembler:
    """Packs the features, in order, into ``features``; invalid values are an error."""
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def regression(
    reg_param: float = BASE_REG_PARAM,
    elastic_net: float = BASE_ELASTIC_NET,
    fit_intercept: bool = True,
    label: str = LABEL,
) -> LinearRegression:
    """Least-squares regression on standardised features with an elastic-net penalty."""
    return LinearRegression(
        featuresCol="features",
        labelCol=label,
        maxIter=MAX_ITER,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        fitIntercept=fit_intercept,
        standardization=True,
    )


def fare_pipeline(reg_param=RIDGE["regParam"], elastic_net=RIDGE["elasticNetParam"], fit_intercept=True):
    """Assembler and regression as one estimator."""
    return Pipeline(stages=[assembler(), regression(reg_param, elastic_net, fit_intercept)])


def term_weights(spark: SparkSession, model: LinearRegressionModel, features=FEATURES) -> DataFrame:
    """A fitted model as a ``term, weight`` table: the features in order, then
    ``intercept`` (0.0 for a model without one)."""
    rows = [(name, float(w)) for name, w in zip(features, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def grid(lr: LinearRegression):
    """The eight cells: regParam x fitIntercept x elasticNetParam."""
    return (
        ParamGridBuilder()
        .addGrid(lr.regParam, list(GRID_REG_PARAMS))
        .addGrid(lr.fitIntercept, list(GRID_FIT_INTERCEPT))
        .addGrid(lr.elasticNetParam, list(GRID_ELASTIC_NET))
        .build()
    )


def tune(training: DataFrame, seed: int = 42, parallelism: int = 8) -> TrainValidationSplitModel:
    """Grid search on one random 75/25 split, lowest validation RMSE wins, refit on all
    rows. ``training`` holds complete rows. The cells are fitted ``parallelism`` at a
    time, each fit itself a distributed MLlib job."""
    lr = regression()
    tvs = TrainValidationSplit(
        estimator=Pipeline(stages=[assembler(), lr]),
        estimatorParamMaps=grid(lr),
        evaluator=RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse"),
        trainRatio=TRAIN_RATIO,
        seed=seed,
        parallelism=parallelism,
    )
    return tvs.fit(training)


def cell_metrics(spark: SparkSession, tuned: TrainValidationSplitModel) -> DataFrame:
    """``reg_param, fit_intercept, elastic_net, rmse`` for every searched cell."""
    rows = []
    for params, rmse in zip(tuned.getEstimatorParamMaps(), tuned.validationMetrics):
        named = {p.name: v for p, v in params.items()}
        rows.append(
            (float(named["regParam"]), bool(named["fitIntercept"]), float(named["elasticNetParam"]), float(rmse))
        )
    schema = "reg_param double, fit_intercept boolean, elastic_net double, rmse double"
    return spark.createDataFrame(rows, schema)


def best_cell(tuned: TrainValidationSplitModel) -> tuple[dict, float]:
    """Parameters and validation RMSE of the winning cell."""
    metrics = list(tuned.validationMetrics)
    best = min(range(len(metrics)), key=metrics.__getitem__)
    named = {p.name: v for p, v in tuned.getEstimatorParamMaps()[best].items()}
    return named, float(metrics[best])


def final_stage(model: PipelineModel) -> LinearRegressionModel:
    """The fitted regression inside a fitted pipeline."""
    return model.stages[-1]


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline to a new folder; an existing folder is an error."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predictions_array(df: DataFrame) -> DataFrame:
    """Turn an assembled ``features`` vector into ``array<double>``."""
    return df.withColumn("features", vector_to_array(F.col("features")))
