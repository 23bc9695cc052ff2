"""Column-name conversions (driver-side, on schema metadata only)."""

from __future__ import annotations

import re

_UPPER_RUN_BEFORE_WORD = re.compile(r"([A-Z]+)([A-Z][a-z])")
_LOWER_OR_DIGIT_BEFORE_UPPER = re.compile(r"([a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """``storeSize`` -> ``store_size``, ``empId`` -> ``emp_id``, ``HTTPCode`` -> ``http_code``.

    An underscore goes before each upper-case letter that follows a lower-case letter or digit, and
    between an upper-case run and a following capitalised word; then everything is lower-cased.
    Names already in snake_case are unchanged.
    """
    name = _UPPER_RUN_BEFORE_WORD.sub(r"\1_\2", name)
    name = _LOWER_OR_DIGIT_BEFORE_UPPER.sub(r"\1_\2", name)
    return name.lower()
