"""Weights with which rows add up to known totals."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 100
SETTLED = 1e-9  # largest relative change of a weight in a round after which more rounds are pointless


def rake_cells(cells: pd.DataFrame, totals: Mapping[str, Mapping[object, float]], rounds: int = ROUNDS) -> np.ndarray:
    """The weight of a row in each cell (columns of ``totals`` and ``rows``), fitted to one column's totals after another."""
    weights, rows = np.ones(len(cells)), cells["rows"].to_numpy(float)
    margins = []
    for column, wanted in totals.items():
        code, values = pd.factorize(cells[column])
        margins.append((code, np.array([wanted[v] for v in values], float)))
    for _ in range(rounds if len(cells) else 0):
        before = weights
        for code, wanted in margins:
            weights = weights * (wanted / np.bincount(code, weights * rows))[code]
        if np.all(np.abs(weights - before) <= SETTLED * before):
            break
    return weights


def calibrated_weights(rows: DataFrame, totals: Mapping[str, DataFrame], rounds: int = ROUNDS) -> DataFrame:
    """``rows`` with a ``weight`` by which they add up to the totals of several columns.

    ``totals`` has, for each column, a table of its values and their ``total`` (above 0, one row per value); the last
    column's totals are met exactly, the others as nearly as they agree.  Rows with a value that has no total are left
    out.  Rows with the same values weigh the same, so Spark counts the rows of each combination, and only these
    counts, whose number depends on the published tables and not on the rows, are fitted on the driver.
    """
    for column, table in totals.items():
        rows = rows.join(table.select(column), column, "left_semi")
    columns = list(totals)
    cells = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).orderBy(*columns).toPandas()
    known = {c: {r[c]: float(r["total"]) for r in table.select(c, "total").collect()} for c, table in totals.items()}
    fitted = [(*[r[c] for c in columns], float(w)) for r, w in zip(cells.to_dict("records"), rake_cells(cells, known, rounds))]
    schema = ", ".join([*[f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns], "weight double"])
    return rows.join(rows.sparkSession.createDataFrame(fitted, schema), columns)
