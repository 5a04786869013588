"""The members of JSON objects exactly as written, and object texts without a secret member."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Written(str):
    """A number in the spelling of its text."""


def _refuse(name: str):
    raise ValueError(f"{name} is no JSON value")


_DECODER = json.JSONDecoder(parse_float=_Written, parse_int=_Written, parse_constant=_refuse)


def parse_object(text: str | None) -> dict | None:
    """The object that `text` holds, with the last value of a repeated key; None if it is anything else."""
    try:
        value = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def compact(value) -> str:
    """JSON text without white space between tokens; numbers keep their spelling."""
    if isinstance(value, _Written):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


_KINDS = {type(None): "null", _Written: "number", str: "text", bool: "boolean", dict: "nested", list: "nested"}


def _member(key: str, value) -> dict:
    text = None if value is None else str(value) if isinstance(value, str) else compact(value)
    return {"key": _storable(key), "kind": _KINDS[type(value)], "value": text and _storable(text)}


def _storable(text: str) -> str:
    """Half of a surrogate pair, which an escape can spell but UTF-8 can't, becomes a question mark."""
    return text.encode("utf-8", "replace").decode()


_MEMBERS = pa.list_(pa.struct([("key", pa.string()), ("kind", pa.string()), ("value", pa.string())]))


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField(x, T.StringType()) for x in ("key", "kind", "value")])))
def _members(texts: pa.Array) -> pa.Array:
    found = map(parse_object, texts.to_pylist())
    return pa.array([None if x is None else [_member(k, v) for k, v in x.items()] for x in found], _MEMBERS)


def members(text: Column) -> Column:
    """(key, kind, value) of each member of a JSON object; null if the text holds no object.

    Texts are unescaped, numbers and booleans stay as written, arrays and objects are compact JSON. kind is text,
    number, boolean, nested or null.
    """
    return _members(text)


def as_map(found: Column) -> Column:
    """Members as a map from key to value."""
    return F.map_from_entries(F.transform(found, lambda m: F.struct(m["key"], m["value"])))


def without_member(text: Column, key: str) -> Column:
    """A JSON object without its member `key`. Of any other text, everything from that name on is cut off.

    The name is recognised in any case and with escaped letters.
    """
    spelt = re.compile(r',?\s*"?' + "".join(rf"(?:{re.escape(c)}|\\u00{ord(c):02x})" for c in key), re.IGNORECASE)

    @F.arrow_udf(T.StringType())
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for x in texts.to_pylist():
            found = None if x is None or not spelt.search(x) else parse_object(x)
            if found is not None:
                x = _storable(compact({k: v for k, v in found.items() if k != key}))
            elif x is not None:
                x = spelt.split(x, maxsplit=1)[0]
            out.append(x)
        return pa.array(out, pa.string())

    return cut(text)
