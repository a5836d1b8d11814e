"""Attribute maps: typed lists to string maps, layering and alias lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logframe.schema import ATTRS_TYPE


def empty_attrs() -> Column:
    return F.create_map().cast(ATTRS_TYPE)


def entries_to_map(entries: Column, key: str = "key", value: str = "value") -> Column:
    """Array of key/value structs to a map: the empty key is dropped and the
    last occurrence of a repeated key wins. NULL gives an empty map."""
    # session.prepare makes maps keep a repeated key's last value, in one pass
    kept = F.filter(F.coalesce(entries, F.array()), lambda e: e[key] != "")
    pairs = F.transform(kept, lambda e: F.struct(e[key].alias("key"), e[value].alias("value")))
    return F.coalesce(F.map_from_entries(pairs).cast(ATTRS_TYPE), empty_attrs())


def merge_maps(*maps: Column) -> Column:
    """Layer maps left to right: a later map's value wins for a shared key,
    even when that value is ''. The empty key is dropped; never NULL."""
    out = empty_attrs()
    for m in maps:
        m = F.coalesce(m, empty_attrs())
        out = F.map_zip_with(out, m, lambda k, earlier, later: F.coalesce(later, earlier))
    return F.map_filter(out, lambda k, v: k != "")


def first_present(attrs: Column, aliases: list[str]) -> Column:
    """Value of the first alias present with a non-empty value, else ''."""
    return F.coalesce(*[F.nullif(attrs[a], F.lit("")) for a in aliases], F.lit(""))
