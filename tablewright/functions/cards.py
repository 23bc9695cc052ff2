"""Card-number normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators people type inside card numbers.
CARD_SEPARATORS = "[ -]"
# A plausible card number: only ASCII digits, 12 to 19 of them.
CARD_DIGITS_SHAPE = r"^[0-9]{12,19}\z"


def card_digits(col: Column | str) -> Column:
    """The card number with every space and dash removed (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, CARD_SEPARATORS, "")


def is_well_formed(digits: Column) -> Column:
    """True when ``digits`` holds 12 to 19 ASCII digits and nothing else; false for NULL."""
    return F.coalesce(digits.rlike(CARD_DIGITS_SHAPE), F.lit(False))
