"""JSON, struct and map Column functions for nested event documents.

Parsing and editing use Spark's JSON and variant expressions.  One helper,
``object_text_map``, runs Python's JSON parser in Arrow batches: it is the
only way to keep a number's literal text ('12.10' stays '12.10'), which
Spark's parsers normalise.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_to_struct(c: ColumnOrName, schema: str) -> Column:
    """Parse JSON text against a declared schema.

    Undeclared fields are dropped; missing or mistyped fields give NULL.  Text
    that is not one whole JSON document (for instance a truncated one) gives
    NULL for every field, rather than the fields read before the break.
    """
    doc = _c(c)
    return F.when(F.try_parse_json(doc).isNotNull(), F.from_json(doc, schema, {"mode": "PERMISSIVE"}))


def struct_to_json(c: ColumnOrName) -> Column:
    """Serialise a struct, map or variant as JSON text."""
    return F.to_json(_c(c))



def set_struct_field(c: ColumnOrName, path: str, value: Column) -> Column:
    """Add or replace a nested struct field; a NULL parent stays NULL."""
    return _c(c).withField(path, value)


def set_json_field(c: ColumnOrName, schema: str, path: str, value: Column) -> Column:
    """The same edit on JSON text whose whole schema is known."""
    return F.to_json(F.from_json(_c(c), schema).withField(path, value))


def json_to_map(c: ColumnOrName) -> Column:
    """Top-level keys of a JSON object mapped to their values' text (numbers
    normalised by Spark's parser)."""
    return F.from_json(_c(c), "map<string,string>")


def replace_map_value(m: ColumnOrName, key: str, value: Column | str) -> Column:
    """Replace an existing key's value; a missing key is never inserted."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.transform_values(_c(m), lambda k, x: F.when(k == F.lit(key), v).otherwise(x))


def replace_json_text(c: ColumnOrName, find: str, replacement: str) -> Column:
    """Literal text replacement (no pattern characters) on raw JSON text."""
    return F.replace(_c(c), F.lit(find), F.lit(replacement))


def whole_object(c: ColumnOrName) -> Column:
    """The text as a variant if all of it is exactly one JSON object, else NULL.

    Spark's parser stops behind the first value, so text after it would go
    unnoticed.  Inside brackets and as a field of another object, any such text
    breaks the syntax in one of the two places or shows as a second element.
    Objects that repeat a key are not accepted.
    """
    doc = _c(c)
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), doc, F.lit("]"))), "$", "array<variant>")
    inside = F.try_parse_json(F.concat(F.lit('{"d":'), doc, F.lit("}")))
    one = F.when((F.size(items) == 1) & inside.isNotNull(), F.get(items, 0))
    return F.when(_variant_object(one, "$").isNotNull(), one)


def _variant_object(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "map<string,variant>")


def _put(m: Column, key: str, value: Column) -> Column:
    return F.map_concat(F.map_filter(m, lambda k, x: k != F.lit(key)), F.create_map(F.lit(key), value))


def patch_json(c: ColumnOrName, path: list[str], value_path: str) -> Column:
    """Set the field ``path`` (e.g. ['event', 'location', 'id']) of a JSON
    document to the value at ``value_path`` (e.g. '$.id') of the same document.

    Every other field, declared or not, keeps its value.  The document is
    returned unchanged when it does not parse, or when the parent of the field
    is not a JSON object.  Values compare as JSON: key order and number
    spelling may change.
    """
    doc = _c(c)
    v = F.try_parse_json(doc)
    parents = path[:-1]
    objs = [_variant_object(v, "$")]
    for i in range(len(parents)):
        objs.append(_variant_object(v, "$." + ".".join(parents[: i + 1])))
    new_value = F.try_variant_get(v, value_path, "variant")
    edited = _put(objs[-1], path[-1], F.coalesce(new_value, F.parse_json(F.lit("null"))))
    for depth in range(len(parents) - 1, -1, -1):
        edited = _put(objs[depth], parents[depth], F.to_variant_object(edited))
    return F.when(objs[-1].isNotNull(), F.to_json(edited)).otherwise(doc)


def edit_fields(obj: Column, drop: Column, values: dict[str, Column]) -> Column:
    """A map<string,variant> without key ``drop`` (NULL drops none) and with ``values`` set, as a variant object."""
    kept = F.map_filter(obj, lambda k, x: ~k.eqNullSafe(drop))
    for key, value in values.items():
        kept = _put(kept, key, value)
    return F.to_variant_object(kept)


variant_object = _variant_object


class _Literal(str):
    """A JSON number kept as the text it was written with."""


def _value_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, _Literal):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return _dump(v)


def _dump(v) -> str:
    if isinstance(v, _Literal):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k) + ":" + _dump(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_dump(x) for x in v) + "]"
    return json.dumps(v)


def _object_at(text: str | None, keys: tuple[str, ...]) -> dict | None:
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_float=_Literal, parse_int=_Literal, parse_constant=_Literal)
    except ValueError:
        return None
    for k in keys:
        if not isinstance(obj, dict) or k not in obj:
            return None
        obj = obj[k]
    if not isinstance(obj, dict):
        return None
    return {k: _value_text(x) for k, x in obj.items()}


def object_text_map(c: ColumnOrName, path: tuple[str, ...]) -> Column:
    """The JSON object at ``path`` as a map from key to value text.

    Strings give their content, numbers their literal as written, objects and
    arrays their JSON text, JSON null gives NULL.  NULL when the document does
    not parse or the path is not an object.
    """

    @F.pandas_udf(MapType(StringType(), StringType()))
    def _extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            yield s.map(lambda t: _object_at(t, path))

    return _extract(_c(c))
