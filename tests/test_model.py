"""Fare model training: closed-form ridge weights, save and load, scorer parity, grid laws."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fareline.functions.scoring import clip_fare, linear_score
from fareline.operators import model as M
from fareline.operators.moments import FareModelStore
from fareline.plans import records, training
from fareline.schemas import FARE_TRAINING, FEATURES, LABEL, TRAINING_RENAMES
from fareline.session import job_folder


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _complete_pandas(tables_dir) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(tables_dir, "fare_training.parquet"))
    return df.dropna(subset=[LABEL] + FEATURES)


def ridge_closed_form(df: pd.DataFrame, reg: float = 0.1):
    """Weights of the standardised ridge cell from population moments:
    (S + (reg / sd_y) diag(S)) w = c, b = mean(y) - w.m."""
    x = df[FEATURES].to_numpy(dtype=float)
    y = df[LABEL].to_numpy(dtype=float)
    m = x.mean(axis=0)
    xc = x - m
    s = xc.T @ xc / len(x)
    c = xc.T @ (y - y.mean()) / len(x)
    sd_y = y.std()
    w = np.linalg.solve(s + (reg / sd_y) * np.diag(np.diag(s)), c)
    return w, y.mean() - w @ m


def test_model_coefficients_match_closed_form(spark, tables_dir):
    got = {r.term: r.weight for r in training.model_coefficients(spark, tables_dir).collect()}
    w, b = ridge_closed_form(_complete_pandas(tables_dir))
    assert list(got) == FEATURES + ["intercept"]
    np.testing.assert_allclose([got[f] for f in FEATURES], w, rtol=1e-6, atol=1e-9)
    assert got["intercept"] == pytest.approx(b, rel=1e-6)


def test_assembled_predictions_match_closed_form(spark, tables_dir):
    pdf = _complete_pandas(tables_dir)
    w, b = ridge_closed_form(pdf)
    got = training.fit_assembled_regression(spark, tables_dir).toPandas()
    assert len(got) == len(pdf)
    expected = np.sort(pdf[FEATURES].to_numpy() @ w + b)
    np.testing.assert_allclose(np.sort(got["prediction"].to_numpy()), expected, rtol=1e-6, atol=1e-6)


def test_saved_and_loaded_model_predict_alike(spark, tables_dir):
    loaded = training.model_save_load(spark, tables_dir).toPandas().sort_values([LABEL, "prediction"])
    fitted = training.fit_assembled_regression(spark, tables_dir).toPandas().sort_values([LABEL, "prediction"])
    np.testing.assert_array_equal(loaded["prediction"].to_numpy(), fitted["prediction"].to_numpy())


def test_model_transform_equals_fixed_scorer_with_its_weights(spark, tables_dir):
    weights = {r.term: r.weight for r in training.model_coefficients(spark, tables_dir).collect()}
    features = records.feature_frame(spark, tables_dir)
    fixed = features.select(
        "seq",
        clip_fare(
            linear_score([F.col(f) for f in FEATURES], [weights[f] for f in FEATURES], weights["intercept"])
        ).alias("fixed"),
    )
    scored = training.model_transform(spark, tables_dir).join(fixed, "seq").toPandas()
    assert len(scored) == features.count()
    np.testing.assert_allclose(scored["fare"], scored["fixed"], rtol=1e-9, atol=1e-9)
    assert (scored["fare"] >= 0).all()


def test_grid_laws(spark, tables_dir):
    cells = training.param_grid_metrics(spark, tables_dir, seed=7).toPandas()
    assert len(cells) == 8
    assert set(zip(cells.reg_param, cells.fit_intercept, cells.elastic_net)) == {
        (r, i, e) for r in (0.1, 0.01) for i in (True, False) for e in (0.0, 1.0)
    }
    assert (cells.rmse >= 0).all()
    chosen = training.fare_model_training(spark, tables_dir, seed=7).toPandas()
    assert list(chosen.term) == FEATURES + ["intercept"]
    assert chosen.validation_rmse.nunique() == 1
    assert chosen.validation_rmse.iloc[0] == pytest.approx(cells.rmse.min(), rel=1e-12)
    best = cells.loc[cells.rmse.idxmin()]
    assert chosen.reg_param.iloc[0] == best.reg_param
    assert chosen.elastic_net.iloc[0] == best.elastic_net
    assert bool(chosen.fit_intercept.iloc[0]) == bool(best.fit_intercept)
    if not best.fit_intercept:
        assert chosen.weight.iloc[-1] == 0.0


def test_known_weights_are_recovered(spark):
    # Rows made up for the test: the label is an exact linear function of the features.
    rng = np.random.default_rng(3)
    n = 4000
    x = np.column_stack(
        [
            rng.uniform(-74.25, -72.98, n),
            rng.uniform(40.56, 41.71, n),
            rng.uniform(-74.25, -72.98, n),
            rng.uniform(40.56, 41.71, n),
            rng.integers(0, 4, n).astype(float),
            rng.uniform(-20, 30, n),
            rng.uniform(10, 100, n),
        ]
    )
    true_w = np.array([12.0, -8.0, 6.0, -4.0, 0.5, 0.1, -0.02])
    y = x @ true_w + 30.0
    pdf = pd.DataFrame(x, columns=FEATURES).assign(**{LABEL: y})
    df = spark.createDataFrame(pdf)
    lr = M.regression(reg_param=0.0, elastic_net=0.0)
    model = M.final_stage(M.Pipeline(stages=[M.assembler(), lr]).fit(df))
    np.testing.assert_allclose(model.coefficients.toArray(), true_w, rtol=1e-6, atol=1e-6)
    assert model.intercept == pytest.approx(30.0, abs=1e-4)


def test_set_aside_count(spark, tables_dir):
    raw = training.read_training(spark, os.path.join(tables_dir, "fare_training.parquet"))
    assert M.count_set_aside(raw) + training.assemble_features(spark, tables_dir).count() == raw.count()


def test_schema_report(spark, tables_dir):
    rows = training.training_schema_report(spark, tables_dir).collect()
    assert [r.column_name for r in rows] == [
        "fare_amount",
        "pickup_longtitude",
        "pickup_lattitude",
        "dropoff_longitude",
        "dropoff_latitude",
        "passenger_count",
        "temp",
        "humidity",
    ]
    assert {r.data_type for r in rows} == {"double"}
    assert [r.position for r in rows] == list(range(1, 9))


def test_fit_linear_regression_reports_every_term(spark, tables_dir):
    rows = training.fit_linear_regression(spark, tables_dir).collect()
    assert [r.term for r in rows] == FEATURES + ["intercept"]
    assert all(np.isfinite(r.weight) for r in rows)


def test_training_export_reads_the_same_from_csv(spark, tables_dir):
    import uuid

    from fareline.session import checkpoint_root

    parquet = training.read_training(spark, os.path.join(tables_dir, "fare_training.parquet"))
    csv_dir = f"{checkpoint_root(spark)}/tests/training_csv/{uuid.uuid4().hex}"
    parquet.write.option("header", "true").csv(csv_dir)
    from_csv = training.read_training(spark, csv_dir, fmt="csv")
    assert from_csv.columns == parquet.columns
    assert from_csv.count() == parquet.count()
    assert from_csv.exceptAll(parquet).count() == 0


def test_csv_exports_are_read_by_their_own_headers(spark):
    # Two trips made up for the test, in files with differing columns.
    root = f"{job_folder(spark, 'tests')}/exports"
    names = FARE_TRAINING.names
    rows = [tuple(float(10 * k + i) for i in range(len(names))) for k in range(2)]
    first, second = (spark.createDataFrame([row], names) for row in rows)
    first.write.option("header", "true").csv(f"{root}/a")
    second.select(F.lit("x").alias("note"), *reversed(names)).write.option("header", "true").csv(f"{root}/b")
    table = training.training_csv_import(spark, f"{root}/*")
    assert table.columns == [TRAINING_RENAMES.get(n, n) for n in names]
    assert sorted(map(tuple, table.collect())) == rows
    first.drop("humidity").write.option("header", "true").csv(f"{root}/c")
    with pytest.raises(AnalysisException, match="humidity"):
        training.training_csv_import(spark, f"{root}/*")


def test_training_reports_its_input(spark, tables_dir):
    path = f"{job_folder(spark, 'tests')}/input"
    complete = training.assemble_features(spark, tables_dir, path).count()
    table = training.read_training(spark, os.path.join(tables_dir, "fare_training.parquet"))
    report = spark.read.json(path).first()
    assert report.set_aside == table.count() - complete
    assert report.columns.startswith("fare_amount double, ")


def test_refreshed_model_equals_one_fitted_from_scratch(spark, tables_dir, tmp_path):
    rows = spark.read.schema(FARE_TRAINING).parquet(os.path.join(tables_dir, "fare_training.parquet"))
    pdf, store = _complete_pandas(tables_dir), FareModelStore(spark, str(tmp_path / "store"))

    def check(part):
        w, b = ridge_closed_form(part)
        np.testing.assert_allclose(list(store.weights().values()), [*w, b], rtol=1e-9, atol=1e-11)

    with pytest.raises(ValueError):
        store.weights()
    store.add("cold", rows.where("temp < 10"))
    check(pdf[pdf.temp < 10])
    before = store.weights()
    store.add("warm", rows.where("temp >= 10"))
    check(pdf)
    fitted = {r.term: r.weight for r in training.model_coefficients(spark, tables_dir).collect()}
    assert store.weights() == pytest.approx(fitted, rel=1e-6)
    with pytest.raises(ValueError):
        store.add("warm", rows)
    store.withdraw("warm")
    assert FareModelStore(spark, str(tmp_path / "store")).weights() == before
    with pytest.raises(ValueError):
        store.withdraw("warm")
    store.add("none", rows.limit(0))
    assert store.weights() == before
