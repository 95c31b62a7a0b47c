"""Expressions on ARRAY<DOUBLE> columns.

Spark interprets higher-order functions row by row. Where the length is known, the expressions here
are unrolled per element instead, which keeps them inside whole-stage code generation.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    element_at,
    expr,
    flatten,
    get,
    lit,
    transform,
)

from lacuna.functions.cells import finite_or_null


def build_vector(element_exprs: Iterable[str]) -> Column:
    """Build an ARRAY<DOUBLE> from SQL expressions, which may be aggregates."""
    return expr(f"CAST(array({', '.join(element_exprs)}) AS ARRAY<DOUBLE>)")


def zeros(length: int) -> Column:
    return array_repeat(lit(0.0), length)


def get_finite_element(vec: Column, index: Column) -> Column:
    """Return the element at a zero-based index, or null if it is missing or non-finite."""
    return finite_or_null(get(vec, index.try_cast("int")))


def scale_vector(vec_col: str, weights: Sequence[float]) -> Column:
    """Multiply a vector column element-wise by constant weights."""
    return build_vector(_weighted_terms(vec_col, weights))


def weighted_dot(left_col: str, weights: Sequence[float], right_col: str) -> Column:
    """Return the weighted dot product: the sum over c of left_col[c] * weights[c] * right_col[c]."""
    return expr(
        _total(
            [
                f"{term} * {right_col}[{c}]"
                for c, term in enumerate(_weighted_terms(left_col, weights))
            ]
        )
    )


def weighted_sum(weight_expr: str, vec_col: str, length: int) -> Column:
    """Aggregate a group's vectors into their weighted sum, ignoring nulls."""
    return build_vector(
        f"coalesce(sum({weight_expr} * {vec_col}[{c}]), 0D)" for c in range(length)
    )


def densify(pairs: Column, width: Column, fill_value: float | None = 0.0) -> Column:
    """Expand a non-empty array of `(j, value)`, ascending by `j`, to a dense vector of size `width` in linear time."""

    def build_padding(count: Column) -> Column:
        return array_repeat(lit(fill_value).cast("double"), count.cast("int"))

    def build_segment(pair: Column, index: Column) -> Column:
        start = coalesce(get(pairs, index - 1)["j"] + 1, lit(0))
        return concat(build_padding(pair["j"] - start), array(pair["value"]))

    return concat(
        flatten(transform(pairs, build_segment)),
        build_padding(width - 1 - element_at(pairs, -1)["j"]),
    )


def _weighted_terms(vec_col: str, weights: Sequence[float]) -> list[str]:
    return [f"{vec_col}[{c}] * {float(weight)!r}D" for c, weight in enumerate(weights)]


def _total(terms: Sequence[str]) -> str:
    """Sum SQL terms as a balanced tree to avoid deeply nested expressions at high ranks."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return f"({_total(terms[:middle])} + {_total(terms[middle:])})"
