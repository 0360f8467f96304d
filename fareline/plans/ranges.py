"""Fares with a range that holds the fare really paid with a chosen probability."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import model as M
from fareline.operators.sizing import materialize
from fareline.plans.records import feature_frame
from fareline.plans.training import read_training, score_with_model
from fareline.schemas import FEATURES, LABEL
from fareline.session import job_folder
from fareline.sources.tables import table_path

COVERED = 0.9
# Errors are measured apart for up to this many levels of predicted fare.
LEVELS = 20
LEVEL_ROWS = 100
# Ranks of quantiles are right to one in this number.
ACCURACY = 10_000


def located_fares() -> Pipeline:
    """Regression of the fare that knows which trips have a position. The others have zeros for
    coordinates, and these alone would else set the weights of all four."""
    zero = " AND ".join(f"`{name}` = 0" for name in FEATURES[:4])
    located = SQLTransformer(statement=f"SELECT *, IF({zero}, 0D, 1D) AS located FROM __THIS__")
    return Pipeline(stages=[located, M.assembler([*FEATURES, "located"]), M.regression(0.0, 0.0)])


@dataclass(frozen=True)
class RangeModel:
    """A fare model with its usual errors: ``below`` and ``above`` each level of fares between
    ``edges``, and how many times these errors a range reaches."""

    model: PipelineModel
    edges: tuple[float, ...]
    below: tuple[float, ...]
    above: tuple[float, ...]
    times: float = 1.0

    def _errors(self) -> tuple[Column, Column]:
        level = sum([(F.col("fare") > F.lit(e)).cast("int") for e in self.edges], F.lit(0))
        return tuple(F.get(F.array(*[F.lit(v) for v in side]), level) for side in (self.below, self.above))

    def add_ranges(self, features: DataFrame) -> DataFrame:
        """``features`` with ``fare, fare_low, fare_high``; none of them is below zero."""
        below, above = self._errors()
        return score_with_model(features, self.model).withColumns(
            {"fare_low": F.greatest(F.lit(0.0), F.col("fare") - self.times * below), "fare_high": F.col("fare") + self.times * above}
        )

    def reach(self) -> Column:
        """How many times the usual error a range must reach to hold the fare paid. No range
        holds a fare below zero."""
        below, above = self._errors()
        off = F.col(LABEL) - F.col("fare")
        return F.when(F.col(LABEL) < 0, F.lit(float("inf"))).otherwise(F.greatest(-off / below, off / above))


def fit_ranges(fitting: DataFrame, calibrating: DataFrame, covered: float = COVERED) -> RangeModel:
    """Fit fares and their usual errors on ``fitting``, then widen or narrow all ranges alike
    until they hold the share ``covered`` of the ``calibrating`` rows, which the model hasn't
    seen. So the share also holds for further rows, however well the model fits."""
    model = located_fares().fit(fitting)
    priced = materialize(score_with_model(fitting, model).select(LABEL, "fare"), "priced")
    levels = max(1, min(LEVELS, priced.count() // LEVEL_ROWS))
    shares = [k / levels for k in range(1, levels)]
    edges = tuple(sorted(set(priced.agg(F.percentile_approx("fare", shares, ACCURACY)).first()[0]))) if shares else ()
    level = sum([(F.col("fare") > F.lit(e)).cast("int") for e in edges], F.lit(0))
    tails = F.percentile_approx(F.col(LABEL) - F.col("fare"), [(1 - covered) / 2, (1 + covered) / 2], ACCURACY)
    # One row per level of fares. A level without rows on one side still gets a cent.
    found = {r.level: r.tails for r in priced.groupBy(level.alias("level")).agg(tails.alias("tails")).collect()}
    errors = [found.get(k, (0.0, 0.0)) for k in range(len(edges) + 1)]
    fitted = RangeModel(model, edges, tuple(max(0.01, -low) for low, _ in errors), tuple(max(0.01, high) for _, high in errors))
    reached = materialize(score_with_model(calibrating, model).select(fitted.reach().alias("reach")), "reached")
    share = min(1.0, covered * (1 + 1 / max(1, reached.count())))
    times = reached.agg(F.percentile_approx("reach", share, ACCURACY)).first()[0]
    return RangeModel(model, fitted.edges, fitted.below, fitted.above, float("inf") if times is None else times)


def fare_intervals(spark: SparkSession, tables_dir: str, output_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Held-out training rows with predicted fare and range: ``fare_amount, fare, fare_low,
    fare_high``.

    Half the complete rows, drawn at random, fit and calibrate the ranges; the others only
    judge them. In ``output_dir`` (a fresh folder by default), ``fares`` gets the fare and range
    of every enriched record that can be scored, and ``report`` the number of held-out rows and
    the share of them whose fare lies in its range.
    """
    complete = M.finite_rows(M.complete_rows(read_training(spark, table_path(tables_dir, "fare_training"))))
    # Written once, so that no row can change sides when a task runs again.
    rows = materialize(complete.withColumn("draw", F.rand(seed)), "split")
    ranges = fit_ranges(rows.where("draw < 0.25").drop("draw"), rows.where("draw >= 0.25 and draw < 0.5").drop("draw"))
    columns = ["fare", "fare_low", "fare_high"]
    judged = materialize(ranges.add_ranges(rows.where("draw >= 0.5")).select(LABEL, *columns), "judged")
    folder = output_dir or f"{job_folder(spark, 'fare_intervals')}/ranges"
    ranges.add_ranges(feature_frame(spark, tables_dir)).select("seq", *columns).write.parquet(f"{folder}/fares")
    inside = F.avg(F.col(LABEL).between(F.col("fare_low"), F.col("fare_high")).cast("double"))
    judged.agg(F.count("*").alias("held_out_rows"), inside.alias("inside")).write.json(f"{folder}/report")
    return judged
