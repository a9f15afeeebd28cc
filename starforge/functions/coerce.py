"""Conversion of JSON values to staging types, with failures as values.

Values arrive as text. An empty text is NULL for every numeric type; any other must be spelled exactly
like a JSON number, whether it was one or a string. Integers take whole numbers in range, however
spelled (``3``, ``3.0``, ``3E0``). ``DECIMAL(18,0)`` drops the fraction, toward zero. Numbers stay text
until they are whole, so no digit passes through a floating-point value or is rounded.

``plain_number`` and ``whole_number`` are two steps: used in projections of their own, each text is
examined once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PLAIN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"
_SCIENTIFIC = r"^(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?[eE]\+?(-?[0-9]+)$"
# Exponent notation that DECIMAL(38,18) holds without rounding; a number too large for it fits no staging type.
_SHORT_SCIENTIFIC = r"^-?(?:0|[1-9][0-9]{0,15})(?:\.[0-9]{1,16})?[eE]\+?1?[0-9]$"
# A shift by more places than this leaves the range of every type, or nothing but a fraction.
_MOST_PLACES = 1000


def is_number(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.IntegerType, T.LongType, T.DecimalType))


def _shifted(text: Column) -> Column:
    """A number in exponent notation with its point moved to where the exponent says."""
    sign, whole, fraction, exponent = (F.regexp_extract(text, _SCIENTIFIC, i) for i in range(1, 5))
    far = F.when(exponent.startswith("-"), -_MOST_PLACES).otherwise(_MOST_PLACES)
    places = F.greatest(F.lit(-_MOST_PLACES), F.least(F.lit(_MOST_PLACES), F.coalesce(exponent.try_cast("int"), far)))
    point = F.length(whole) + places
    digits = F.concat(whole, fraction)
    padded = F.when(point > 0, F.rpad(digits, F.greatest(point, F.length(digits)), F.lit("0"))) \
        .otherwise(F.concat(F.repeat(F.lit("0"), 1 - point), digits))
    before = F.greatest(point, F.lit(1))
    return F.concat(sign, F.substring(padded, F.lit(1), before), F.lit("."), F.substring(padded, before + 1, F.length(padded)))


def plain_number(text: Column) -> Column:
    """A JSON number as digits with at most a point; NULL for any other text."""
    short = text.try_cast("decimal(38,18)").cast("string")
    return F.when(text.rlike(_PLAIN), text).when(text.rlike(_SHORT_SCIENTIFIC), short).when(text.rlike(_SCIENTIFIC), _shifted(text))


def whole_number(plain: Column, dtype: T.DataType) -> Column:
    """The value of a plain number in a numeric staging type; NULL if it does not convert."""
    whole = F.substring_index(plain, ".", 1).try_cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return whole
    return F.when(~plain.rlike(r"\.0*[1-9]"), whole)
