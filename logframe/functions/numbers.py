"""Reading numbers from the leading part of attribute text.

Attribute values are text; the status and duration columns take the number
at the start of the value ('200 OK' gives 200, '12.5ms' gives 12.5), after
optional white space other than a newline. Unreadable text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEAD = "^[\\t\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*"

# The longest run the scanner accepts: sign, digits, point, exponent.
_FLOAT_TOKEN = _LEAD + "([+-]?[0-9_]*(?:\\.[0-9_]*)?(?:[eEpP][+-]?[0-9_]*)?)"
# What of that run is a well-formed decimal number.
_FLOAT_VALID = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NAN = _LEAD + "[nN][aA][nN]"
_INF = _LEAD + "([+-]?)[iI][nN][fF]"


def leading_status(text: Column, limit: int = 65535) -> Column:
    """Unsigned decimal integer at the start of the text, or NULL when there
    is none or it exceeds ``limit``."""
    token = F.regexp_extract(text, _LEAD + "([0-9]+)", 1)
    value = F.when(token != "", token.try_cast("decimal(38,0)"))
    return F.when(value <= limit, value.cast("int"))


def leading_float(text: Column) -> Column:
    """Floating-point number at the start of the text, NaN and Inf included;
    NULL when unreadable or out of range."""
    token = F.regexp_extract(text, _FLOAT_TOKEN, 1)
    number = F.when(token.rlike(_FLOAT_VALID), token.try_cast("double"))
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    inf_sign = F.regexp_extract(text, _INF, 1)
    return (F.when(text.rlike(_NAN), F.lit(float("nan")))
            .when(text.rlike(_INF), F.when(inf_sign == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
            .when(finite, number))
