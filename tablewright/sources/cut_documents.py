"""Documents that were cut off in transit: what is missing at their end, and how much of them is complete.

A text was cut off if adding something to its end makes it valid.  The shortest such ending follows from
the brackets, strings and fields that are still open, so the text is scanned once, token by token, and
the completed text is then validated and typed like any other document.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.shipping import ship_by_value
from tablewright.sources.documents import parse_documents

ship_by_value(__name__)

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"|"(?:[^"\\]|\\.)*+\\?|[{}\[\],:]|[^\s{}\[\],:"]+', re.DOTALL)
_OPEN_ESCAPE = re.compile(r"(?<!\\)(?:\\\\)*\\(u[0-9a-fA-F]{0,3})?$")
_OPEN_NUMBER = re.compile(r"(?:-|\.|[eE][+-]?)$")
_WORDS = ("true", "false", "null")
# Ends the field name that was cut, so that it equals no other.
_NAME_END = "~cut off"


def missing_end(
    text: str, required: str = "id", rows: str = "employees"
) -> tuple[str, int, bool] | None:
    """What completes the JSON object ``text``, and what had arrived whole: the number of elements of its
    array ``rows``, and whether the integer ``required`` had.  None if ``text`` needs no end.

    Malformed text may get an ending too; the completed text then is malformed as well.
    """
    open_levels: list[list] = []  # of each open object or array: bracket, what came last, field name, elements
    elements, has_required = 0, False
    ending = ""

    def value_done(whole: bool = True) -> None:
        nonlocal elements, has_required
        if open_levels:
            level = open_levels[-1]
            level[1] = "value"
            if len(open_levels) == 1 and level[2] == required:
                has_required = whole
            if len(open_levels) == 2 and level[0] == "[" and open_levels[0][2] == rows:
                elements += whole

    for found in _TOKEN.finditer(text):
        token, cut = found.group(), found.end() == len(text)
        if token in "{[":
            if open_levels:
                open_levels[-1][1] = "value"
            open_levels.append([token, "open", None])
            continue
        if not open_levels:
            return None
        level = open_levels[-1]
        if token in "}]":
            open_levels.pop()
            if not open_levels:
                return None
            value_done()
        elif token in ",:":
            level[1] = token
        elif token[0] == '"':
            is_name = level[0] == "{" and level[1] != ":"
            closed = len(token) > 1 and token[-1] == '"' and not _OPEN_ESCAPE.search(token[:-1])
            if not closed:
                escape = _OPEN_ESCAPE.search(token)
                if escape:
                    ending = "0" * (5 - len(escape[1])) if escape[1] else "\\"
                ending += _NAME_END * is_name + '"'
            if is_name:
                level[1:] = "name", _unescaped(token) if closed else None
            else:
                value_done(closed)
        else:
            word = next((w for w in _WORDS if w.startswith(token)), None)
            if cut:
                ending = word[len(token) :] if word else "0" * bool(_OPEN_NUMBER.search(token))
            value_done(not cut or token in _WORDS)

    if not open_levels:
        return f'{{"{required}": 0}}', 0, False
    while open_levels:
        bracket, last, name = open_levels.pop()
        outermost = not open_levels
        if bracket == "[":
            ending += "{}]" if last == "," else "]"
            continue
        if last in ("name", ":"):
            ending += ":" * (last == "name") + ("0" if outermost and name == required else "null")
        elif last == ",":
            ending += f'"{_NAME_END}": null'
        if outermost and not has_required and name != required:
            ending += "," * (last != "open") + f'"{required}": 0'
        ending += "}"
    return ending, elements, has_required


def _unescaped(name: str) -> str | None:
    try:
        return json.loads(name)
    except ValueError:
        return None


def salvage_documents(cut: DataFrame, payload: str = "payload") -> DataFrame:
    """The invalid documents ``cut`` that an ending would make valid, with ``id`` and the ``employees`` that
    had arrived whole.  ``id`` is NULL if the cut came before its end.
    """

    end_of = F.udf(missing_end, "ending string, elements int, has_id boolean", useArrow=True)
    ended = cut.withColumn("_end", end_of(payload)).where("_end IS NOT NULL")
    whole = parse_documents(ended.withColumn("_whole", F.concat(payload, "_end.ending")), "_whole").where("valid")
    return whole.select(
        *cut.columns,
        F.when(F.col("_end.has_id"), F.col("id")).alias("id"),
        F.slice("employees", F.lit(1), F.col("_end.elements")).alias("employees"),
    )
