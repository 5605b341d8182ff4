"""Money and number parsing for loosely typed OCR fields.

OCR replies carry amounts as JSON numbers or as text such as ``"$9.48"``,
``" $ 9.48 "``, ``"9,48"`` or ``"(5.00)"``. Every amount field is read as text
(a JSON number arrives as its literal text) and parsed here with built-in
expressions, in exact decimal arithmetic.

Two parsing rules exist because the receipt layers disagree:

* :func:`clean_amount` (core and flat layers) first drops every character that
  is not a digit, ``.`` or ``-`` and then takes the leading number, so
  ``'$2.99'`` is 2.99, ``'15,50'`` is 1550 and ``'--5'`` is NULL.
* :func:`leading_number` (enhanced layer) only reads a number at the start of
  the text, so ``'$9.48'`` has no value and ``'9,48'`` is 9.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,10)"

_LEADING = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_LEADING_FLOAT = r"^[\s\u00a0]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
_WITH_EXPONENT = r"^-?[0-9]+(?:\.[0-9]+)?[eE][+-]?[0-9]+$"


def clean_amount(c: Column) -> Column:
    """Strip all but digits, '.' and '-', then parse the leading number (wide decimal).

    A number with an exponent, as JSON writes very small and very large ones, counts as given.
    """
    digits = F.regexp_replace(c, r"[^0-9.\-]", "")
    return F.when(c.rlike(_WITH_EXPONENT), c.try_cast("double").try_cast(WIDE)).otherwise(F.regexp_extract(digits, _LEADING, 0).try_cast(WIDE))


def leading_number(c: Column) -> Column:
    """Number at the start of the text (optional blanks, sign, exponent), else NULL."""
    return F.regexp_extract(c, _LEADING_FLOAT, 1).try_cast(WIDE)


def out_of_range(c: Column, fitted: Column) -> Column:
    """True when the text starts with a number that its column, ``fitted``, couldn't take."""
    return F.coalesce(c.rlike(_LEADING_FLOAT), F.lit(False)) & fitted.isNull()


def to_money(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` digits and fit ``decimal(precision, scale)``."""
    return F.round(c, scale).try_cast(f"decimal({precision},{scale})")


def nonzero(c: Column) -> Column:
    """The value when it is present and non-zero, else NULL ("falsy" numbers fall through)."""
    return F.when(c != 0, c)


def cents(c: Column) -> Column:
    """Whole cents, halves rounded towards positive infinity; NULL for an amount beyond 18 digits."""
    return F.floor(c.try_cast("decimal(28,10)") * 100 + F.lit(0.5).cast("decimal(2,1)")).try_cast("bigint")


def as_double(c: Column) -> Column:
    """Number parsed from text or a JSON number, NULL when it is not one."""
    return c.try_cast("double")
