"""Scaling of numeric columns and one-hot encoding of categorical ones. Fitted parameters can be reused on new data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    expr,
    lit,
    when,
)

from tabrisk.functions.literals import array_literal, sql_literal, sql_double, sql_name
from tabrisk.operators.reshape import (
    aggregate_per_column,
    replace_non_finite_with_null,
    unpivot_columns,
)
from tabrisk.runtime import collect_bounded

# Every row gets one indicator per vocabulary entry; a higher cardinality means that a column is not categorical.
MAX_VOCABULARY_SIZE = 100_000


@dataclass(frozen=True)
class Scale:
    """Maps a value to ``(value - origin) / unit``. A constant column has unit 1, so that it maps to 0."""

    origin: float = 0.0
    unit: float = 1.0

    def sql(self, value_sql: str) -> str:
        return f"({value_sql} - {sql_double(self.origin)}) / {sql_double(self.unit)}"

    def restore(self, scaled: float) -> float:
        return self.origin + scaled * self.unit


def _fit_scales(
    frame: DataFrame, columns: Sequence[str], origin_sql: str, unit_sql: str
) -> dict[str, Scale]:
    agg_templates = {
        "origin": f"coalesce(IF(min({{0}}) < max({{0}}), {origin_sql}, double(min({{0}}))), 0)",
        "unit": f"IF(min({{0}}) < max({{0}}), {unit_sql}, 1)",
    }
    return {
        name: Scale(*params)
        for name, *params in aggregate_per_column(
            replace_non_finite_with_null(frame), columns, agg_templates
        ).collect()
    }


def standard_scales(frame: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit scales that standardise each column to mean 0 and population standard deviation 1."""
    return _fit_scales(frame, columns, "avg(double({0}))", "stddev_pop({0})")


def range_scales(frame: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit min-max scales that map each column to the range [0, 1]."""
    return _fit_scales(
        frame, columns, "double(min({0}))", "double(max({0})) - min({0})"
    )


def apply_scales(frame: DataFrame, scales: dict[str, Scale]) -> DataFrame:
    """Replace columns with their scaled values. Missing values become null."""
    return replace_non_finite_with_null(frame).withColumns(
        {name: expr(scale.sql(sql_name(name))) for name, scale in scales.items()}
    )


def one_hot_encode(
    value_sql: str, categories: Sequence[str], element_type: str = "int"
) -> Column:
    """Return an array with one 0/1 indicator per category. Null and unseen values encode as all zeros."""
    categories_sql = sql_literal(list(categories), "array<string>")
    return expr(
        f"transform({categories_sql}, _entry -> {element_type}(_entry <=> {value_sql}))"
    )


@dataclass(frozen=True)
class Vocabulary:
    """The distinct values of each categorical column, in code point order."""

    values: dict[str, list[str]]

    @classmethod
    def fit(cls, frame: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        distinct_rows = collect_bounded(
            unpivot_columns(frame, columns, "string").dropna().distinct(),
            MAX_VOCABULARY_SIZE,
            "The vocabulary",
        )
        return cls(
            {
                name: sorted(row.value for row in distinct_rows if row.feature == name)
                for name in columns
            }
        )

    @property
    def names(self) -> list[str]:
        """The name of every indicator, in order."""
        return [
            f"{column}_{value}"
            for column, values in self.values.items()
            for value in values
        ]

    def indicators(self) -> Column:
        """Return an array with one 0/1 indicator for each of :attr:`names`."""
        return concat(
            *[
                one_hot_encode(sql_name(column), values)
                for column, values in self.values.items()
            ]
        )

    def active_names(self) -> Column:
        """Return an array with the names of a row's indicators that are 1."""
        name_exprs = [
            when(
                array_contains(array_literal(values, "array<string>"), col(name)),
                concat(lit(f"{name}_"), name),
            )
            for name, values in self.values.items()
        ]
        return array_compact(array(*name_exprs))
