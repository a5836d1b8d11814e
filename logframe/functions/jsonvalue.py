"""Typed access to JSON parsed into Spark's VARIANT type.

JSON text is parsed once per row with ``try_parse_json``. Members are found
by name without regard to case; a member's JSON type
is checked before its value is taken, so a wrong type can reject the row
instead of being coerced. Each accessor returns ``(ok, value)``: ``ok`` is
false when the member is present with the wrong type; ``value`` is the
default when the member is absent or null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_63 = 9223372036854775808
TWO_POW_64_MINUS_1 = 18446744073709551615

OBJECT = "map<string,variant>"


def parse(text: Column) -> Column:
    """Variant of the first JSON value in the text; NULL when invalid."""
    return F.try_parse_json(text)


def as_object(v: Column) -> Column:
    """The variant as a name-to-value map; NULL when it is not an object."""
    return v.try_cast(OBJECT)


def text_of_member(text: Column, name: str) -> Column:
    """The JSON text of an object's last member called ``name``, ignoring case."""
    entries = F.filter(F.map_entries(F.from_json(text, "map<string,string>")), lambda e: F.lower(e["key"]) == name.lower())
    return F.try_element_at(entries, F.lit(-1))["value"]


def members(obj: Column, names: list[str], text: Column) -> Column:
    """The members of an object whose names, ignoring case, are in
    ``names``, as a map keyed by the lower-case name. Of members whose names
    differ only in case, the last one wins. One pass over the object.

    A parsed object has its members in order of name. Only for one with such
    names is the order taken from its JSON ``text``."""
    wanted = [n.lower() for n in names]
    found = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]).isin(wanted))
    distinct = F.size(F.array_distinct(F.transform(found, lambda e: F.lower(e["key"]))))
    written = F.filter(F.json_object_keys(text), lambda k: F.lower(k).isin(wanted))
    entries = F.when(F.size(found) == distinct, found).otherwise(F.coalesce(
        F.transform(written, lambda k: F.struct(k.alias("key"), F.try_element_at(obj, k).alias("value"))), found))
    return F.aggregate(
        entries, F.create_map().cast(OBJECT),
        lambda acc, e: F.map_concat(F.map_filter(acc, lambda k, _v: k != F.lower(e["key"])),
                                    F.create_map(F.lower(e["key"]), e["value"])))


def get(found: Column, name: str) -> Column:
    """A member from the map of :func:`members`; NULL when absent."""
    return F.try_element_at(found, F.lit(name.lower()))


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_null(v: Column) -> Column:
    """Absent or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def string(v: Column) -> tuple[Column, Column]:
    ok = is_null(v) | (vtype(v) == "STRING")
    value = F.when(vtype(v) == "STRING", F.try_variant_get(v, "$", "string"))
    return ok, F.coalesce(value, F.lit(""))


def unsigned64(v: Column) -> tuple[Column, Column]:
    """Integer literal in 0..2^64-1, as DECIMAL(20,0)."""
    t = vtype(v)
    dec = F.try_variant_get(v, "$", "decimal(20,0)")
    whole = ((t == "BIGINT") & (dec >= 0)) | (
        t.startswith("DECIMAL(") & t.endswith(",0)")
        & (dec >= F.lit(Decimal(TWO_POW_63)).cast("decimal(20,0)"))
        & (dec <= F.lit(Decimal(TWO_POW_64_MINUS_1)).cast("decimal(20,0)")))
    ok = is_null(v) | F.coalesce(whole, F.lit(False))
    return ok, F.coalesce(F.when(whole, dec), F.lit(0).cast("decimal(20,0)"))


def signed64(v: Column) -> tuple[Column, Column]:
    """Integer literal in the signed 64-bit range."""
    whole = vtype(v) == "BIGINT"
    ok = is_null(v) | F.coalesce(whole, F.lit(False))
    return ok, F.coalesce(F.when(whole, F.try_variant_get(v, "$", "bigint")), F.lit(0).cast("bigint"))


def bounded_int(v: Column, low: int, high: int) -> tuple[Column, Column]:
    """Integer literal in [low, high]."""
    val = F.try_variant_get(v, "$", "bigint")
    whole = (vtype(v) == "BIGINT") & (val >= low) & (val <= high)
    ok = is_null(v) | F.coalesce(whole, F.lit(False))
    return ok, F.coalesce(F.when(whole, val), F.lit(0).cast("bigint"))


def number(v: Column) -> tuple[Column, Column]:
    """Any finite JSON number, as DOUBLE."""
    t = vtype(v)
    val = F.try_variant_get(v, "$", "double")
    numeric = (t == "BIGINT") | t.startswith("DECIMAL(") | (t == "DOUBLE") | (t == "FLOAT")
    finite = numeric & ~F.isnan(val) & (F.abs(val) != F.lit(float("inf")))
    ok = is_null(v) | F.coalesce(finite, F.lit(False))
    return ok, F.coalesce(F.when(finite, val), F.lit(0.0))


def obj(v: Column) -> tuple[Column, Column]:
    """A JSON object (or absent/null, giving an empty object)."""
    m = as_object(v)
    ok = is_null(v) | m.isNotNull()
    return ok, F.coalesce(F.when(~is_null(v), m), F.create_map().cast(OBJECT))


def string_map(v: Column) -> tuple[Column, Column]:
    """An object whose values are strings (null values become '')."""
    m = as_object(v)
    all_strings = F.forall(F.map_values(m), lambda e: is_null(e) | (vtype(e) == "STRING"))
    ok = is_null(v) | (m.isNotNull() & all_strings)
    text = F.transform_values(
        m, lambda _k, e: F.coalesce(F.when(vtype(e) == "STRING", F.try_variant_get(e, "$", "string")), F.lit("")))
    return ok, F.coalesce(F.when(~is_null(v) & all_strings, text),
                          F.create_map().cast("map<string,string>"))
