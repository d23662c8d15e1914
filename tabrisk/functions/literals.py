"""Conversion of Python values to Spark literals and SQL fragments."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_element_at

_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def array_literal(value: Sequence, data_type: str) -> Column:
    """Return a list as a single literal of ``data_type``, keeping the query plan small regardless of its length."""
    return expr(sql_literal(value, data_type))


def map_lookup(
    mapping: Mapping[str, object], key: Column, value_type: str = "string"
) -> Column:
    """Look up ``key`` in a small dict, returning null if it is missing."""
    return try_element_at(expr(sql_map(mapping, value_type)), key)


def sql_name(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.translate(_STRING_ESCAPES) + "'"


def sql_literal(value: Sequence, data_type: str) -> str:
    """Build the SQL for :func:`array_literal`. Spark constant-folds it during planning and fails on a type mismatch."""
    return f"from_json({sql_text(json.dumps(value))}, {sql_text(data_type)}, map('mode', 'FAILFAST'))"


def sql_map(mapping: Mapping[str, object], value_type: str) -> str:
    """Build the SQL for a map literal. Keys are serialised as JSON values because the parser limits JSON key length."""
    keys = list(mapping)
    values = list(mapping.values())
    return f"map_from_arrays({sql_literal(keys, 'array<string>')}, {sql_literal(values, f'array<{value_type}>')})"


def sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated once however often it is used."""
    return f"transform(array({value}), {name} -> {body})[0]"


def sql_double(value: float) -> str:
    """Build a SQL double literal that preserves the full precision of ``value``."""
    return f"double('{float(value)!r}')"
