"""Column selection, and unpivoting so that many columns can be processed in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DoubleType, FloatType

from tabrisk.credit import require_columns
from tabrisk.functions.literals import sql_name, sql_text
from tabrisk.functions.numbers import finite_or_null
from tabrisk.runtime import local_frame


def get_columns_by_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns whose data type is one of ``types``."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def select_columns(
    df: DataFrame,
    *,
    types: Sequence[type[DataType]] = (),
    names: Sequence[str] = (),
    positions: Sequence[int] = (),
    without: Sequence[str] = (),
) -> DataFrame:
    """Select columns by type, name or zero-based position, excluding those in ``without``, in schema order."""
    require_columns(df, names)
    selected = {
        *get_columns_by_type(df, *types),
        *names,
        *(df.columns[index] for index in positions),
    } - set(without)
    return df.select(*[sql_name(name) for name in df.columns if name in selected])


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, the only missing value representation other operators recognise."""
    float_cols = get_columns_by_type(df, DoubleType, FloatType)
    return df.withColumns(
        {name: finite_or_null(col(sql_name(name))) for name in float_cols}
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into one ``feature`` and ``value`` row per cell, retaining the ``keep`` columns."""
    structs = ", ".join(
        f"({sql_text(name)} AS feature, {value_type}({sql_name(name)}) AS value)"
        for name in columns
    )
    return df.selectExpr(*map(sql_name, keep), f"inline(array({structs}))")


def unpivot_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric column pairs into rows of ``pair`` index, ``x`` and ``y``, dropping rows where either is null."""
    structs = ", ".join(
        f"({index} AS pair, double({sql_name(x)}) AS x, double({sql_name(y)}) AS y)"
        for index, (x, y) in enumerate(pairs)
    )
    return df.selectExpr(*map(sql_name, keep), f"inline(array({structs}))").filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )


def add_pair_names(
    pair_stats: DataFrame, pairs: Sequence[tuple[str, str]], how: str = "left"
) -> DataFrame:
    """Replace the :func:`unpivot_pairs` index with ``feature_a`` and ``feature_b``. A left join adds missing pairs."""
    rows = [(index, *pair) for index, pair in enumerate(pairs)]
    names_df = local_frame(
        pair_stats.sparkSession, rows, "pair int, feature_a string, feature_b string"
    )
    return names_df.join(pair_stats, "pair", how).drop("pair")


def add_missing_categories(
    df: DataFrame, column: str, categories: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Ensure that each of ``categories`` has a row. Added rows have 0 in the ``zero`` columns and null elsewhere."""
    categories_df = local_frame(
        df.sparkSession, [(category,) for category in categories], f"{column} string"
    )
    return categories_df.join(df, column, "left").fillna(0, list(zero))


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_templates: Mapping[str, str]
) -> DataFrame:
    """Aggregate ``columns`` in a single pass, returning one row per column with its name in ``feature``.

    ``agg_templates`` maps output names to SQL aggregates in which ``{0}`` is the placeholder for the column.
    """
    row_exprs = [
        ", ".join(
            [f"{sql_text(column)} AS feature"]
            + [
                f"{template.format(sql_name(column))} AS {name}"
                for name, template in agg_templates.items()
            ]
        )
        for column in columns
    ]
    return df.selectExpr(
        f"array({', '.join(f'({expr})' for expr in row_exprs)}) AS rows"
    ).selectExpr("inline(rows)")
