"""Deciding whether a newly trained fare model replaces the one in use."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.scoring import clip_fare
from fareline.operators import model as M
from fareline.operators.sizing import materialize
from fareline.plans.training import read_training
from fareline.schemas import FARE_INTERCEPT, FARE_WEIGHTS, FEATURES, LABEL
from fareline.session import job_folder
from fareline.sources.tables import table_path


def fixed_fare_model() -> PipelineModel:
    """The fixed fare model as a pipeline that can be saved, loaded and applied like a
    fitted one."""
    terms = [f"`{name}` * {weight!r}D" for name, weight in zip(FEATURES, FARE_WEIGHTS)]
    score = " + ".join([*terms, f"{FARE_INTERCEPT!r}D"])
    return PipelineModel([SQLTransformer(statement=f"SELECT *, {score} AS prediction FROM __THIS__")])


def fare_model_release(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Compare a new model with the fixed one on trips that neither was fitted on.

    About three quarters of the complete rows, drawn at random, tune and fit the candidate;
    the others judge both. The model with the lower error, the current one on a tie, is
    saved in ``model_dir`` (a fresh folder by default), where scoring jobs can load it.
    Returns ``model`` (``current`` or ``candidate``), ``held_out_rows, rmse, released``.
    """
    complete = M.finite_rows(M.complete_rows(read_training(spark, table_path(tables_dir, "fare_training"))))
    # Written once, so that no row can change sides when a task runs again.
    rows = materialize(complete.withColumn("held_out", F.rand(seed) >= M.TRAIN_RATIO), "split")
    held_out = rows.where("held_out").drop("held_out")
    models = {"current": fixed_fare_model(), "candidate": M.tune(rows.where("not held_out").drop("held_out"), seed=seed).bestModel}

    error = F.sqrt(F.avg(F.pow(clip_fare(F.col("prediction")) - F.col(LABEL), 2)))
    judged = {name: model.transform(held_out).agg(F.count("*"), error).first() for name, model in models.items()}
    (count, current), (_, candidate) = judged["current"], judged["candidate"]
    released = "candidate" if count and candidate < current else "current"
    M.save_model(models[released], model_dir or f"{job_folder(spark, 'fare_model_release')}/model")
    return spark.createDataFrame(
        [(name, count, rmse, name == released) for name, (count, rmse) in judged.items()],
        "model string, held_out_rows long, rmse double, released boolean",
    )
