"""Company documents uploaded as JSON text: strict validation and typed parsing.

An upload is valid when its payload is one JSON object (it may span lines) whose ``id`` is a JSON
integer; ``properties``, when present and not null, is an object whose ``name`` and ``storeSize`` are
strings or null; ``employees``, when present and not null, is an array whose elements are null or
objects with ``empId`` an integer or null and ``empName`` a string or null.  Unknown fields are allowed.

Each payload is parsed once into a Spark ``VARIANT`` (``try_parse_json``: NULL for text that is not
JSON, escaped and literal Unicode read the same), and the types are checked on the variant with
``schema_of_variant`` -- a typed ``from_json`` would quietly turn ``"name": 12`` into the text ``"12"``
or ``"id": "7"`` into 7.  Valid documents are then read into the declared nested schema.  Everything
runs as JVM expressions inside one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources.schemas import COMPANY_DOCUMENT, COMPANY_EMPLOYEE, COMPANY_PROPERTIES

_PROPERTIES_TYPE = COMPANY_PROPERTIES.simpleString()
_EMPLOYEES_TYPE = f"array<{COMPANY_EMPLOYEE.simpleString()}>"


def _type_at(v: Column, path: str) -> Column:
    """Variant type name at ``path`` (NULL when the path is missing, 'VOID' for JSON null)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _absent_or(type_name: Column, *allowed: str) -> Column:
    return type_name.isNull() | type_name.isin("VOID", *allowed)


def _is_object(type_name: Column) -> Column:
    return type_name.startswith("OBJECT")


def _clean_employee_arrays() -> list[str]:
    """Merged variant schemas of an employees array whose elements are all null or objects holding only
    an integer-or-null ``empId`` and a string-or-null ``empName`` (fields are listed alphabetically)."""
    shapes = ["ARRAY<VOID>"]
    for emp_id in (None, "BIGINT", "VOID"):
        for emp_name in (None, "STRING", "VOID"):
            fields = [f for f in (emp_id and f"empId: {emp_id}", emp_name and f"empName: {emp_name}") if f]
            shapes.append("ARRAY<OBJECT<" + ", ".join(fields) + ">>")
    return shapes


_CLEAN_EMPLOYEE_ARRAYS = _clean_employee_arrays()


def _employee_ok(e: Column) -> Column:
    return F.is_variant_null(e) | (
        _is_object(F.schema_of_variant(e))
        & _absent_or(_type_at(e, "$.empId"), "BIGINT")
        & _absent_or(_type_at(e, "$.empName"), "STRING")
    )


def parse_documents(df: DataFrame, payload: str = "payload") -> DataFrame:
    """``df`` plus ``valid`` and the typed ``id``, ``properties`` and ``employees`` of each payload.

    Invalid payloads get ``valid = false`` and NULL fields; they are never turned into rows of NULLs
    silently -- callers split on ``valid``.
    """
    # The parser stops after the first value.  Beside a hash of the text in an array, the text is one value
    # exactly if the array has two and the second is that hash.
    mark = F.sha2(payload, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(', "'), mark, F.lit('"]')))
    # Behind a generator, a filter on what was parsed can't make Spark parse again.
    parsed = df.select("*", F.explode(F.array(pair)).alias("_pair"))
    doc = F.variant_get("_pair", "$[0]", "variant")
    single = (F.try_variant_get("_pair", "$[1]", "string") == mark) & F.variant_get("_pair", "$[2]", "variant").isNull()
    props_t = _type_at(doc, "$.properties")
    props_ok = _absent_or(props_t) | (
        _is_object(props_t)
        & _absent_or(_type_at(doc, "$.properties.name"), "STRING")
        & _absent_or(_type_at(doc, "$.properties.storeSize"), "STRING")
    )
    # One pass over the array gives its merged element schema; when that is a clean shape the array is
    # valid, otherwise every element is checked on its own (the per-element check decides).
    emps_v = F.variant_get(doc, "$.employees", "variant")
    elements = F.try_variant_get(doc, "$.employees", "array<variant>")
    emps_absent = emps_v.isNull() | F.is_variant_null(emps_v)
    clean = F.schema_of_variant(emps_v).isin(*_CLEAN_EMPLOYEE_ARRAYS)
    emps_ok = emps_absent | (elements.isNotNull() & (clean | F.forall(elements, _employee_ok)))
    valid = F.coalesce(single & _is_object(F.schema_of_variant(doc)) & (_type_at(doc, "$.id") == "BIGINT") & props_ok & emps_ok, F.lit(False))
    fields = F.struct(
        valid.alias("valid"),
        F.when(valid, F.variant_get(doc, "$.id", "bigint")).alias("id"),
        F.when(valid & _is_object(props_t), F.variant_get(doc, "$.properties", _PROPERTIES_TYPE)).alias("properties"),
        F.when(valid & elements.isNotNull(), F.variant_get(doc, "$.employees", _EMPLOYEES_TYPE)).alias("employees"),
    )
    # The fields are finished before the generator: within it, Spark would compute what they share again for each.
    typed = parsed.select(*df.columns, fields.alias("_typed"))
    return typed.select(*df.columns, F.explode(F.array("_typed")).alias("_fields")).select(*df.columns, "_fields.*")


def read_documents(
    spark: SparkSession,
    path: str,
    schema: T.StructType = COMPANY_DOCUMENT,
    multiline: bool = False,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read JSON document files under a declared nested schema (no inference pass).

    ``multiline`` reads files whose documents span lines (each file is then one split); with the
    default ``FAILFAST`` a malformed record stops the read instead of becoming a row of NULLs.
    """
    return spark.read.schema(schema).option("multiLine", multiline).option("mode", mode).json(path)
