"""Solvers for the normal equations of a least-squares model, stored as two DataFrames.

``equations`` has one row per unknown: its ``id``, its ``diagonal`` entry and the right-hand side ``target``.
``couplings`` has the off-diagonal entries as ``row_id``, ``column_id`` and ``weight``; duplicate entries are summed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgauge.operators.lookup import Lookup, fits_broadcast
from mailgauge.scratch import checkpoint_with_metrics

MAX_STEPS = 2000


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit fails to converge. No partial result is returned."""


def solve_directly(equations: DataFrame, couplings: DataFrame) -> DataFrame:
    """Return the ``solution`` per ``id`` by Gaussian elimination on the driver. The aggregated matrix must be small."""
    equation_table = (
        equations.select("id", "diagonal", "target").toArrow().sort_by("id")
    )
    entries = (
        couplings.groupBy("row_id", "column_id")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    ids = equation_table["id"].to_numpy()
    matrix = np.diag(equation_table["diagonal"].to_numpy())
    rows, columns = (
        np.searchsorted(ids, entries[name].to_numpy())
        for name in ("row_id", "column_id")
    )
    matrix[rows, columns] = entries["weight"].to_numpy()
    solution = pa.table(
        {
            "id": ids,
            "solution": np.linalg.solve(matrix, equation_table["target"].to_numpy()),
        }
    )
    return equations.sparkSession.createDataFrame(solution)


def solve_conjugate_gradient(
    equations: DataFrame, couplings: DataFrame, tolerance: float
) -> DataFrame:
    """Return the ``solution`` per ``id`` with every residual within ``tolerance``. Handles systems of any size.

    Uses Jacobi-preconditioned conjugate gradient. Each iteration takes one pass over the couplings and one shuffle
    of partial sums. Inner products are collected while checkpointing, and the next residual norm is predicted
    from them (Chen and Carson, "Predict-and-recompute conjugate gradient variants", 2020).
    """
    metric_exprs = {
        "worst": F.expr("max(abs(residual))"),
        "curvature": F.expr("sum(direction * image)"),
        "residual_norm": F.expr("sum(residual * residual / diagonal)"),
        "overlap": F.expr("sum(residual * image / diagonal)"),
        "image_norm": F.expr("sum(image * image / diagonal)"),
    }
    sums = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("diagonal", "solution", "residual", "direction", "image")
    ]
    state = equations.selectExpr(
        "id",
        "diagonal",
        "0D AS solution",
        "target AS residual",
        "target / diagonal AS direction",
    )
    can_broadcast = fits_broadcast(state.select("id", "direction"))

    for _ in range(MAX_STEPS):
        # Multiply the matrix by the search direction: one diagonal term per unknown, plus one term per coupling.
        joined = Lookup(state, ["id"], can_broadcast).attach(
            couplings, "column_id", values={"pull": "direction"}, how="inner"
        )
        partial_products = state.selectExpr(
            "*", "diagonal * direction AS image"
        ).unionByName(
            joined.selectExpr("row_id AS id", "weight * pull AS image"),
            allowMissingColumns=True,
        )
        state, metrics = checkpoint_with_metrics(
            partial_products.groupBy("id").agg(*sums), **metric_exprs
        )
        if (metrics["worst"] or 0.0) <= tolerance:
            return state.select("id", "solution")
        if not math.isfinite(metrics["worst"]):
            raise ConvergenceError("The equations hold a value that is not finite")

        alpha = metrics["residual_norm"] / metrics["curvature"]
        beta = (
            1
            + alpha
            * (alpha * metrics["image_norm"] - 2 * metrics["overlap"])
            / metrics["residual_norm"]
        )
        residual = f"(residual - {alpha}D * image)"
        state = state.selectExpr(
            "id",
            "diagonal",
            f"solution + {alpha}D * direction AS solution",
            f"{residual} AS residual",
            f"{residual} / diagonal + {max(beta, 0.0)}D * direction AS direction",
        )
    raise ConvergenceError(
        f"After {MAX_STEPS} steps an equation is still off by more than {tolerance}"
    )
