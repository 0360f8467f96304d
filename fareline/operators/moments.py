"""A ridge fare model that is refreshed from stored sums, export by export.

For every training export the store keeps its number of rows, the means of features and label,
and their sums of products around these means: 45 numbers, whatever the export's size. The
model follows from those of the exports held. As nothing of different exports is ever mixed,
withdrawing one leaves no trace.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.model import RIDGE, complete_rows
from fareline.schemas import FEATURES, LABEL
from fareline.streaming.tables import KeyedTable

_COLUMNS = [*FEATURES, LABEL]
_STORED = "export string, seq long, held boolean, rows long, means array<double>, products array<double>"


def moments(rows: DataFrame) -> DataFrame:
    """One row: ``rows``, ``means`` of features and label, and ``products``, their covariances
    row by row; computed in one pass."""
    size = len(_COLUMNS)
    spread = [F.covar_pop(_COLUMNS[min(i, j)], _COLUMNS[max(i, j)]) for i in range(size) for j in range(size)]
    return complete_rows(rows).agg(
        F.count("*").alias("rows"), F.array(*[F.avg(c) for c in _COLUMNS]).alias("means"), F.array(*spread).alias("products")
    )


def ridge_weights(rows: np.ndarray, means: np.ndarray, products: np.ndarray, penalty: float = RIDGE["regParam"]) -> dict[str, float]:
    """Weight of each feature and of ``intercept`` from the moments of several exports.

    The same model as ridge regression on standardised columns: with the covariances ``S`` of
    the features, ``c`` of features and label, and the label's deviation ``d``, the weights
    solve ``(S + penalty / d * diag(S)) w = c``. A feature that never changes has weight 0.
    """
    share = rows / rows.sum()
    mean = share @ means
    away = means - mean
    spread = np.einsum("e,eij->ij", share, products.reshape(len(rows), len(mean), -1)) + np.einsum("e,ei,ej->ij", share, away, away)
    s, c, label = spread[:-1, :-1], spread[:-1, -1], spread[-1, -1]
    weights = np.zeros(len(c))
    moving = np.flatnonzero(np.diag(s) > 0)
    if label > 0 and len(moving):
        s = s[np.ix_(moving, moving)]
        weights[moving] = np.linalg.solve(s + penalty / np.sqrt(label) * np.diag(np.diag(s)), c[moving])
    return dict(zip([*FEATURES, "intercept"], [*weights.tolist(), float(mean[-1] - weights @ mean[:-1])]))


class FareModelStore:
    """The training exports held under ``path``, as moments, and the model fitted on them.

    One job at a time changes a store. A stopped change leaves the store as it was.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = KeyedTable(path, _STORED, ("export",))

    def held(self) -> DataFrame:
        return self.table.newest(self.spark).where("held")

    def _change(self, export: str, stored: DataFrame, held: bool) -> None:
        number = self.table.batches(self.spark)
        self.table.apply(stored.withColumns({"export": F.lit(export), "seq": F.lit(number).cast("long"), "held": F.lit(held)}), number)

    def add(self, export: str, rows: DataFrame) -> None:
        """Add a training export; its rows are read once, in one pass. Rows with a missing label
        or feature don't count, repeated ones do as often as they occur."""
        if not self.held().where(F.col("export") == export).isEmpty():
            raise ValueError(f"export {export} is already held")
        self._change(export, moments(rows), True)

    def withdraw(self, export: str) -> None:
        """Withdraw an export; no rows are read."""
        stored = self.held().where(F.col("export") == export)
        if stored.isEmpty():
            raise ValueError(f"export {export} is not held")
        self._change(export, stored, False)

    def weights(self) -> dict[str, float]:
        """The model fitted on all exports held. One small row per export is collected."""
        found = self.held().where("rows > 0").orderBy("export").collect()
        if not found:
            raise ValueError("no training rows are held")
        return ridge_weights(*[np.array([r[c] for r in found], float) for c in ("rows", "means", "products")])
