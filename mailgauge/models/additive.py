"""Ridge regression on categorical features: a prediction is the sum of one coefficient per applicable term."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.functions.measures import mean_from_totals
from mailgauge.models.linear_system import solve_directly, solve_conjugate_gradient
from mailgauge.operators.lookup import Lookup
from mailgauge.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    collect_metrics,
)

# Up to this many coefficients, the matrix takes at most 8 MB and is solved directly on the driver.
MAX_DIRECT_COEFFICIENTS = 1000
_ROUNDING = 1e-9


@dataclass(frozen=True)
class Term:
    """A model term with one coefficient per value of the ``level`` column (including null), or just one if unset.

    The term applies to rows matching the SQL condition ``where``. ``penalty`` is the L2 regularisation strength:
    each coefficient adds its square, times ``penalty``, to the squared-error loss.
    """

    name: str
    level: str = "NULL"
    where: str = "true"
    penalty: float = 1.0

    @property
    def level_text(self) -> str:
        return f"string({self.level})"

    @property
    def coefficient_id(self) -> str:
        return f"if({self.where}, xxhash64('{self.name}', {self.level_text}), NULL)"


INTERCEPT = Term("intercept", penalty=0.0)


def _id_columns(terms: Sequence[Term]) -> dict[str, Term]:
    return {f"{term.name}_id": term for term in terms}


def _aggregate_coefficient_totals(cells: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Sum ``records`` and ``total`` per coefficient over the cells it applies to."""
    term_structs = [
        f"struct({name} AS id, '{term.name}' AS term, {term.level_text} AS level, {term.penalty}D AS penalty)"
        for name, term in _id_columns(terms).items()
    ]
    exploded = cells.selectExpr(
        f"inline(array({', '.join(term_structs)}))", "records", "total"
    ).filter("id IS NOT NULL")
    return exploded.groupBy("id", "term", "level", "penalty").agg(
        F.sum("records").alias("records"), F.sum("total").alias("total")
    )


def _build_couplings(cells: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Build the off-diagonal matrix entries: one per cell and ordered pair of terms, weighted by record count."""
    entries = [
        f"struct({row} AS row_id, {column} AS column_id)"
        for row, column in permutations(_id_columns(terms), 2)
    ]
    return cells.selectExpr(
        f"inline(array({', '.join(entries)}))", "double(records) AS weight"
    ).dropna()


def aggregate_cells(
    rows: DataFrame, keys: Sequence[str], value: Column | str = "score"
) -> DataFrame:
    """Group rows by ``keys`` into cells with a row count (``records``) and the sum of the target value (``total``)."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("records"), F.sum(value).alias("total")
    )


def fit(
    cells: DataFrame,
    terms: Sequence[Term],
    centred: bool = False,
    tolerance: float | None = None,
) -> DataFrame:
    """Fit two or more terms to aggregated cells, first subtracting the overall mean if ``centred`` is set.

    If ``tolerance`` is given, the iterative solver is always used and stops once no absolute residual exceeds it.
    Otherwise the solver is chosen by problem size and the fit is exact up to rounding error.

    Returns ``id``, ``term``, ``level`` and ``coefficient``, along with each coefficient's ``records`` and ``total``
    and the subtracted ``centre``.
    """
    ids = {
        name: F.expr(term.coefficient_id) for name, term in _id_columns(terms).items()
    }
    cells = materialize(cells.withColumns(ids))
    centre = (
        collect_metrics(cells, mean=mean_from_totals("total", "records"))["mean"]
        if centred
        else None
    )
    coefficients, metrics = checkpoint_with_metrics(
        _aggregate_coefficient_totals(cells, terms), number=F.count("*")
    )
    coefficients = coefficients.withColumn("centre", F.lit(centre or 0.0))

    equations = coefficients.selectExpr(
        "id", "records + penalty AS diagonal", "total - records * centre AS target"
    )
    if tolerance is None and metrics["number"] <= MAX_DIRECT_COEFFICIENTS:
        solution = solve_directly(equations, _build_couplings(cells, terms))
    else:
        solution = solve_conjugate_gradient(
            equations, _build_couplings(cells, terms), tolerance or _ROUNDING
        )
    return coefficients.join(
        solution.withColumnRenamed("solution", "coefficient"), "id"
    ).drop("penalty")


def predict(
    rows: DataFrame, coefficients: DataFrame, terms: Sequence[Term]
) -> DataFrame:
    """Add the sum of each row's coefficients as ``prediction``. Unseen levels contribute zero."""
    lookup = Lookup.of(checkpoint(coefficients.select("id", "coefficient")), "id")
    term_cols = [f"_{term.name}_part" for term in terms]
    for term, name in zip(terms, term_cols):
        rows = lookup.attach(
            rows, F.expr(term.coefficient_id), values={name: "coefficient"}
        )
    return rows.withColumn(
        "prediction", F.expr(" + ".join(f"coalesce({name}, 0)" for name in term_cols))
    ).drop(*term_cols)
