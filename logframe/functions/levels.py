"""Log level normalisation and OTLP severity numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logframe.functions.text import trim_unicode

# The canonical levels; anything else is rejected by validation.
LEVELS = ["DEBUG", "INFO", "WARN", "ERROR", "FATAL"]
ERROR_LEVELS = ["ERROR", "FATAL"]


def upper_each_char(text: Column) -> Column:
    """Upper-case character by character: a character whose upper case is
    more than one character (such as 'ß') is kept as it is."""
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.array_join(F.transform(chars, lambda c: F.when(F.length(F.upper(c)) == 1, F.upper(c)).otherwise(c)), "")


def normalize_level(text: Column) -> Column:
    """Trim Unicode white space and upper-case; empty becomes INFO."""
    trimmed = trim_unicode(F.coalesce(text, F.lit("")))
    return F.when(trimmed == "", F.lit("INFO")).otherwise(upper_each_char(trimmed))


def rename_level(level: Column, names: dict[str, str] | None) -> Column:
    """A normalised level under the name that ``names`` gives it, if any."""
    if not names:
        return level
    table = F.create_map(*[F.lit(text) for pair in names.items() for text in pair])
    return F.coalesce(F.try_element_at(table, level), level)


def is_valid_level(level: Column) -> Column:
    """True for DEBUG, INFO, WARN, ERROR and FATAL after trim and upper-case."""
    return upper_each_char(trim_unicode(level)).isin(LEVELS)


def level_from_severity_number(number: Column) -> Column:
    """OTLP severity number ranges: 21+ FATAL, 17 ERROR, 13 WARN, 9 INFO,
    5 DEBUG; below 5 (the TRACE range and unset) is INFO."""
    n = F.coalesce(number, F.lit(0))
    return (F.when(n >= 21, "FATAL").when(n >= 17, "ERROR").when(n >= 13, "WARN")
            .when(n >= 9, "INFO").when(n >= 5, "DEBUG").otherwise("INFO"))


def otlp_level(severity_text: Column, severity_number: Column) -> Column:
    """Non-empty severity text decides, even when blank or unknown;
    otherwise the severity number does."""
    text = F.coalesce(severity_text, F.lit(""))
    return F.when(text != "", normalize_level(text)).otherwise(
        level_from_severity_number(severity_number))


def is_error_level(level: Column) -> Column:
    """Rows at exactly ERROR or FATAL, as stored."""
    return level.isin(ERROR_LEVELS)
