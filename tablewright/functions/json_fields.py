"""The fields of JSON texts whose format isn't known."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.shipping import ship_by_value

ship_by_value(__name__)

_KINDS = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


class _Fields(list):
    """An object's (name, value) pairs, names that occur twice included."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def field_kinds(text: str | None) -> list[tuple[str, str]]:
    """Each (path, JSON type) in ``text`` once, at any depth; none unless it is exactly one JSON object.

    A path joins field names by '.', and '[]' stands for the elements of an array.
    """
    try:
        document = json.loads(
            text or "", object_pairs_hook=_Fields, parse_int=float, parse_float=float, parse_constant=_no_constant
        )
    except ValueError:
        return []
    if not isinstance(document, _Fields):
        return []
    found = set()
    left = [(name, value) for name, value in document]
    while left:
        path, value = left.pop()
        if isinstance(value, _Fields):
            found.add((path, "object"))
            left += [(f"{path}.{name}", inner) for name, inner in value]
        else:
            found.add((path, _KINDS[type(value)]))
            if isinstance(value, list):
                left += [(f"{path}[]", inner) for inner in value]
    return sorted(found)


def json_fields(text: Column | str) -> Column:
    """:func:`field_kinds` of a column, as an array of (path, json_type)."""
    return F.udf(field_kinds, "array<struct<path: string, json_type: string>>", useArrow=True)(text)
