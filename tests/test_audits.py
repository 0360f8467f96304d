"""Publishing corrections once, and releasing the better fare model."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fareline.functions.scoring import linear_score
from fareline.operators.model import load_model
from fareline.plans.audits import late_weather_corrections
from fareline.plans.release import fare_model_release, fixed_fare_model
from fareline.schemas import FEATURES
from fareline.session import job_folder


def test_corrections_are_published_once(spark, data_root):
    tables, topic = os.path.join(data_root, "sf0.01"), f"{job_folder(spark, 'tests')}/topic"
    first = late_weather_corrections(spark, tables, topic_dir=topic)
    again = late_weather_corrections(spark, tables, topic_dir=topic)
    published = spark.read.parquet(topic)
    assert first.count() > 0
    assert sorted(again.collect(), key=str) == sorted(first.collect(), key=str) == sorted(published.collect(), key=str)


def test_fixed_model_scores_like_the_expression(spark):
    rows = spark.createDataFrame([(-73.9, 40.7, -73.8, 40.6, 2.0, 11.5, 60.0)], FEATURES)
    scored = fixed_fare_model().transform(rows).withColumn("score", linear_score([F.col(c) for c in FEATURES])).first()
    assert scored.prediction == scored.score


def test_the_better_model_is_released(spark, data_root):
    folder = f"{job_folder(spark, 'tests')}/model"
    rows = {r.model: r for r in fare_model_release(spark, os.path.join(data_root, "sf0.001"), model_dir=folder).collect()}
    current, candidate = rows["current"], rows["candidate"]
    assert current.held_out_rows == candidate.held_out_rows > 0
    assert candidate.released == (candidate.rmse < current.rmse) and current.released != candidate.released
    # A fitted model has an assembler before its regression; the fixed one is a single stage.
    assert len(load_model(folder).stages) == (2 if candidate.released else 1)
