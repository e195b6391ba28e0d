"""Helpers for building large expressions.

The record parsers are composed as SQL strings. Spark parses these in a single JVM call, whereas
the equivalent Column API expression would need hundreds of JVM calls per plan.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(body: str, /, **bindings: str) -> str:
    """Build SQL for ``body`` with named bindings, each evaluated once and visible to later ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def expand_struct_once(struct_expr: str) -> Column:
    """Expand an expensive struct expression into columns, evaluating it only once.

    The optimizer inlines a regular column's expression into every filter that references it.
    Wrapping the struct in a generator prevents this.
    """
    return F.expr(f"inline(array({struct_expr}))")


def fault(reason: str, column_name: str = "string(NULL)") -> str:
    """Build SQL for a struct of a record's rejection reason and the invalid column, if any."""
    return f"named_struct('reason', {reason}, 'column_name', {column_name})"


def sql_literal(value: object, sql_type: str) -> str:
    """Build a SQL literal from nested lists and mappings."""
    escaped_json = json.dumps(value).replace("'", "\\u0027")
    return f"from_json(r'{escaped_json}', '{sql_type}')"


def map_lookup(key_column: str, mapping: Mapping[str, object], sql_type: str) -> Column:
    """Look up a string column in a constant mapping, returning null for missing keys."""
    return F.expr(f"{sql_literal(mapping, f'map<string, {sql_type}>')}[{key_column}]")
