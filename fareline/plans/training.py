"""Jobs that read the training export, fit and tune the fare model, and score with it."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.scoring import clip_fare, linear_score
from fareline.operators import model as M
from fareline.operators.moments import FareModelStore
from fareline.plans.records import feature_frame
from fareline.schemas import FARE_TRAINING, FEATURES, LABEL, TRAINING_RENAMES
from fareline.session import job_folder
from fareline.sources.tables import table_path


def _read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """All CSV files of ``path`` in the declared schema, each read by its own header."""
    reader = spark.read.option("header", "true")
    # The first line of every file, found in one job; a file's beginning is read by one task.
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    lines = lines.where((F.col("file_block_start") == 0) & (F.trim("value") != "")).withColumn("line", F.monotonically_increasing_id())
    headers = lines.groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    files = spark.read.format("binaryFile").load(path).select("path", "_metadata.file_path")
    by_header: dict[str | None, list[str]] = {}
    for file in files.join(headers, "file_path", "left").select("path", "header").collect():
        by_header.setdefault(file.header, []).append(file.path)
    for same in by_header.values():
        columns = reader.csv(same[0]).columns
        for column in FARE_TRAINING.names:
            if column not in columns:
                raise AnalysisException(f"{same[0]} has no column {column}")
    typed = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in FARE_TRAINING.fields]
    tables = [reader.csv(same).select(*typed) for same in by_header.values()]
    return reduce(DataFrame.unionAll, tables, spark.createDataFrame([], FARE_TRAINING))


def read_training(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The training export with its declared schema, names as exported.

    ``fmt`` is ``parquet`` or ``csv``. The columns of every CSV file are found by the names
    in its own header line, in any order, and others are left out; a file without one of
    them is an error, and text that is no number is null.
    """
    if fmt == "csv":
        return _read_csv_exports(spark, path)
    return spark.read.schema(FARE_TRAINING).format(fmt).load(path)


def training_csv_import(spark: SparkSession, path: str) -> DataFrame:
    """CSV exports with differing column orders as one typed training table, the misspelt
    columns renamed."""
    return read_training(spark, path, "csv").withColumnsRenamed(TRAINING_RENAMES)


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_training(spark, table_path(tables_dir, "fare_training"))


def training_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table with the misspelt columns renamed once, cached for the
    repeated passes of fitting."""
    return _training(spark, tables_dir).withColumnsRenamed(TRAINING_RENAMES).cache()


def training_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column position, name, type and nullability of the training table as stored."""
    stored = spark.read.parquet(table_path(tables_dir, "fare_training")).schema
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(stored.fields)]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def complete_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with label and features all present, cached for repeated fits."""
    return M.complete_rows(_training(spark, tables_dir)).cache()


def write_input_report(training: DataFrame, path: str) -> None:
    """Write what a model is fitted on as one JSON line: ``columns`` (name and type) and
    ``set_aside``, the number of rows left out because a value is missing."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in training.schema.fields)
    report = [(columns, M.count_set_aside(training))]
    training.sparkSession.createDataFrame(report, "columns string, set_aside long").write.json(path)


def assemble_features(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Complete training rows with the seven features packed in order:
    ``fare_amount, features array<double>``. The columns and the number of rows set aside
    are written to ``report_dir``, by default in a fresh folder of the job."""
    training = _training(spark, tables_dir)
    write_input_report(training, report_dir or f"{job_folder(spark, 'assemble_features')}/input")
    assembled = M.assembler().transform(M.complete_rows(training))
    return M.predictions_array(assembled).select(LABEL, "features")


def fit_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base regression (at most 10 iterations, regParam 0.3, elasticNet 0.8) fitted on
    complete rows, as a ``term, weight`` table."""
    model = M.fare_pipeline(M.BASE_REG_PARAM, M.BASE_ELASTIC_NET).fit(complete_training_rows(spark, tables_dir))
    return M.term_weights(spark, M.final_stage(model))


def param_grid_metrics(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Validation RMSE of every cell of the grid, on one shared 75/25 split."""
    return M.cell_metrics(spark, M.tune(complete_training_rows(spark, tables_dir), seed=seed))


def fit_assembled_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembler and ridge regression fitted as one pipeline; every complete row with its
    prediction: ``fare_amount, prediction``."""
    complete = complete_training_rows(spark, tables_dir)
    model = M.fare_pipeline().fit(complete)
    return model.transform(complete).select(LABEL, "prediction")


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights and intercept of the ridge model as a ``term, weight`` table, the form the
    fixed scorer takes."""
    model = M.fare_pipeline().fit(complete_training_rows(spark, tables_dir))
    return M.term_weights(spark, M.final_stage(model))


def model_save_load(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the ridge model, save it, load it back, and score every complete row with the
    loaded model: ``fare_amount, prediction``."""
    complete = complete_training_rows(spark, tables_dir)
    path = model_dir or f"{job_folder(spark, 'model_save_load')}/model"
    M.save_model(M.fare_pipeline().fit(complete), path)
    loaded = M.load_model(path)
    return loaded.transform(complete).select(LABEL, "prediction")


def score_with_model(features: DataFrame, model) -> DataFrame:
    """Apply a fitted pipeline to a feature frame (training names), floored at zero."""
    return model.transform(features).withColumn("fare", clip_fare(F.col("prediction")))


def model_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched records scored with the ridge model fitted on the training table, floored
    at zero: ``seq, fare``."""
    model = M.fare_pipeline().fit(complete_training_rows(spark, tables_dir))
    return score_with_model(feature_frame(spark, tables_dir), model).select("seq", "fare")


def evaluate_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the fixed fare model, floored at zero, against recorded fares, over
    complete training rows (temperature already Celsius): ``rows, rmse``."""
    complete = M.complete_rows(_training(spark, tables_dir))
    prediction = clip_fare(linear_score([F.col(c) for c in FEATURES]))
    return complete.select(F.pow(prediction - F.col(LABEL), 2).alias("_se")).agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg("_se")).alias("rmse")
    )


def fare_model_training(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """The whole training job: read the export with its schema, set aside incomplete rows,
    search the grid, refit the winner on all rows and save it to ``model_dir``. The columns
    and the number of rows set aside are written beside it, to ``<model_dir>-input``.

    Returns the chosen model as ``term, weight`` rows, each with the chosen cell's
    ``reg_param, elastic_net, fit_intercept, validation_rmse``.
    """
    training = _training(spark, tables_dir)
    complete = M.complete_rows(training).cache()
    tuned = M.tune(complete, seed=seed)
    params, rmse = M.best_cell(tuned)
    path = model_dir or f"{job_folder(spark, 'fare_model_training')}/model"
    M.save_model(tuned.bestModel, path)
    write_input_report(training, f"{path}-input")
    complete.unpersist()
    weights = M.term_weights(spark, M.final_stage(tuned.bestModel))
    return weights.select(
        "term",
        "weight",
        F.lit(float(params["regParam"])).alias("reg_param"),
        F.lit(float(params["elasticNetParam"])).alias("elastic_net"),
        F.lit(bool(params["fitIntercept"])).alias("fit_intercept"),
        F.lit(rmse).cast(T.DoubleType()).alias("validation_rmse"),
    )


def fare_model_refresh(spark: SparkSession, folder: str, changes: list[tuple[str, DataFrame | None]]) -> DataFrame:
    """The fare model after each of ``changes`` to the exports stored in ``folder``:
    ``step, term, weight``. A change names an export and gives its rows to add it, or None to
    withdraw it; the other exports aren't read."""
    store = FareModelStore(spark, folder)
    found = []
    for step, (export, rows) in enumerate(changes, 1):
        if rows is None:
            store.withdraw(export)
        else:
            store.add(export, rows)
        found += [(step, term, weight) for term, weight in store.weights().items()]
    return spark.createDataFrame(found, "step int, term string, weight double")
