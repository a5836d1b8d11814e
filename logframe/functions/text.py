"""Text helpers: Unicode white-space trimming and escaped quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, removed from both ends by trimming.
WHITE_SPACE = (
    "\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
_TRIM = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"

# Characters printed unescaped inside a quoted string: letters, marks,
# numbers, punctuation, symbols and the ASCII space.
_PRINTABLE = "^[\\p{L}\\p{M}\\p{N}\\p{P}\\p{S} ]$"

# Short escapes for the control characters that have one.
_SHORT_ESCAPES = {
    "\u0007": "\\a", "\b": "\\b", "\f": "\\f", "\n": "\\n",
    "\r": "\\r", "\t": "\\t", "\u000b": "\\v",
}


def trim_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _TRIM, "")


def is_blank(col: Column) -> Column:
    """True when the text is empty after trimming Unicode white space."""
    return trim_unicode(col) == F.lit("")


def _quote_char(c: Column) -> Column:
    cp = F.ascii(c)
    hex4 = F.lpad(F.lower(F.hex(cp)), 4, "0")
    hex8 = F.lpad(F.lower(F.hex(cp)), 8, "0")
    expr = (F.when(c == F.lit('"'), F.lit('\\"'))
            .when(c == F.lit("\\"), F.lit("\\\\")))
    for raw, esc in _SHORT_ESCAPES.items():
        expr = expr.when(c == F.lit(raw), F.lit(esc))
    return (expr.when(c.rlike(_PRINTABLE), c)
            .when(cp < 128, F.concat(F.lit("\\x"), F.lpad(F.lower(F.hex(cp)), 2, "0")))
            .when(cp < 65536, F.concat(F.lit("\\u"), hex4))
            .otherwise(F.concat(F.lit("\\U"), hex8)))


def quote_escaped(col: Column) -> Column:
    """Quote text for messages: double quotes, escapes for
    quotes, backslashes and non-printable characters."""
    chars = F.regexp_extract_all(col, F.lit("(?s)."), 0)
    return F.concat(F.lit('"'), F.array_join(F.transform(chars, _quote_char), ""), F.lit('"'))
