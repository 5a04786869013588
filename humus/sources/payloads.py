"""Device payloads: parse, sanitize, validate and normalize raw JSON bodies.

Bodies are parsed once into their top-level members, in Arrow batches, because
numbers must keep their spelling and repeated keys their last value. Every later
check is a column expression over these members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from humus.functions.json import as_map, members, without_member
from humus.functions.time import truncated, wall_clock
from humus.functions.text import strip_tags, trim_blank

# Wire keys of the three measures, in validation order, with their column names and inclusive ranges.
MEASURES = (("suhu", "temperature", 0.0, 100.0), ("moisture", "moisture", 0.0, 100.0), ("gas", "gas", 0.0, 1000.0))

DEFAULT_DEVICE = "D1R32_01"

# Keys a payload may carry after sanitizing (matching is case-sensitive).
ALLOWED_KEYS = (
    "suhu", "moisture", "gas", "device_id", "device_loc", "timestamp", "firmware", "chip",
    "uptime", "wifi_rssi", "free_heap", "api_key", "limit", "hours", "days", "level",
)

# A plain decimal number: optional sign, digits, fraction, exponent, surrounding white space.
NUMBER_PATTERN = r"^[ \t\n\r\x0B\f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\f]*$"

# A calendar time yyyy-MM-dd HH:mm:ss with T or space, optional fraction, optional Z or ±hh:mm.
TIMESTAMP_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"

# Hours east of UTC of the wall clock that stored times use.
LOCAL_OFFSET_HOURS = 8

def parse_payloads(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per payload: raw body, bad_json flag and the top-level fields as text.

    ``keep`` names further payload columns to carry along, so callers need no join back by id.
    """
    parsed = payloads.withColumn("_m", members(F.col("body")))
    usable = F.coalesce(F.size("_m") > 0, F.lit(False))
    return parsed.select(
        "id",
        "received_at",
        *keep,
        F.col("body").alias("raw"),
        (~usable).alias("bad_json"),
        F.when(usable, as_map(F.col("_m"))).otherwise(F.create_map().cast("map<string,string>")).alias("fields"),
    )


def sanitize_payloads(payloads: DataFrame) -> DataFrame:
    """Clean the fields of every payload whose body is a JSON object with at least one key.

    Text is cleaned, numbers and booleans are kept as written, and nulls, arrays and objects are dropped.
    """
    parsed = payloads.withColumn("_m", members(F.col("body"))).where("size(_m) > 0")
    kept = F.filter("_m", lambda m: m["key"].isin(*ALLOWED_KEYS) & ~m["kind"].isin("null", "nested"))

    def clean(m: Column) -> Column:
        text = F.substring(F.regexp_replace(strip_tags(m["value"]), "[\u0000\r]", ""), 1, 256)
        return F.struct(m["key"].alias("key"), F.when(m["kind"] == "text", text).otherwise(m["value"]).alias("value"))

    return parsed.select("id", F.map_from_entries(F.transform(kept, clean)).alias("clean"))


def _text(fields: Column, key: str) -> Column:
    return F.try_element_at(fields, F.lit(key))


def _is_number(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def _as_double(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\r\u000b\f")).try_cast("double")


def plain_number(text: Column) -> Column:
    """The text as a double; null if it is no plain decimal number."""
    return F.when(_is_number(text), _as_double(text))


def timestamp_valid(text: Column) -> Column:
    """True when the trimmed text is a valid calendar time in the accepted forms."""
    t = trim_blank(text)
    base = F.concat_ws(" ", F.regexp_extract(t, TIMESTAMP_PATTERN, 1), F.regexp_extract(t, TIMESTAMP_PATTERN, 2))
    parsed = wall_clock(base)
    return F.coalesce(t.rlike(TIMESTAMP_PATTERN) & parsed.isNotNull(), F.lit(False))


def parse_local_time(text: Column) -> Column:
    """Trimmed timestamp text → wall-clock TIMESTAMP_NTZ in the stored zone, whole seconds.

    A Z or ±hh:mm offset converts the time to UTC+8 wall-clock time.
    """
    t = trim_blank(text)
    base_text = F.concat_ws(" ", F.regexp_extract(t, TIMESTAMP_PATTERN, 1), F.regexp_extract(t, TIMESTAMP_PATTERN, 2))
    base = F.to_timestamp_ntz(base_text, F.lit("yyyy-MM-dd HH:mm:ss"))
    zone = F.regexp_extract(t, TIMESTAMP_PATTERN, 4)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(zone == "Z", F.lit(0)).otherwise(
        sign * (F.substring(zone, 2, 2).cast("int") * 3600 + F.substring(zone, 5, 2).cast("int") * 60)
    )
    shift = F.lit(LOCAL_OFFSET_HOURS * 3600) - offset_seconds
    return F.when(F.col("_valid_ts"), F.when(zone == "", base).otherwise(F.timestamp_add("SECOND", shift, base)))


def validate_expr(fields: Column, bad_json: Column) -> Column:
    """The first validation failure of a payload, or null when it is accepted."""
    checks = [(bad_json, F.lit("bad_json"))]
    for wire, _, _, _ in MEASURES:
        v = _text(fields, wire)
        checks.append((~F.map_contains_key(fields, F.lit(wire)), F.lit(f"missing_{wire}")))
        checks.append((v.isNull() | ~_is_number(v), F.lit(f"non_numeric_{wire}")))
    for wire, _, lo, hi in MEASURES:
        x = _as_double(_text(fields, wire))
        checks.append((~x.between(lo, hi), F.lit(f"out_of_range_{wire}")))
    ts = _text(fields, "timestamp")
    checks.append((ts.isNotNull() & ~timestamp_valid(ts), F.lit("bad_timestamp")))
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def validate_payloads(parsed: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (null when accepted) and ``accepted`` to parsed payloads."""
    out = parsed.withColumn("reject_reason", validate_expr(F.col("fields"), F.col("bad_json")))
    return out.withColumn("accepted", F.col("reject_reason").isNull())


def _whole_number(text: Column) -> Column:
    t = F.btrim(text, F.lit(" \t\n\r"))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def normalize_readings(validated: DataFrame, default_device: str = DEFAULT_DEVICE, keep: Sequence[str] = ()) -> DataFrame:
    """Typed readings from accepted payloads: measures, device, time and diagnostics, and the columns that `keep` names."""
    f = F.col("fields")
    acc = validated.filter(F.col("accepted"))
    device = _text(f, "device_id")
    acc = acc.withColumn("_valid_ts", timestamp_valid(_text(f, "timestamp")))
    return acc.select(
        "id",
        F.when(device.isNull(), F.lit(default_device)).otherwise(trim_blank(device)).alias("device_id"),
        F.coalesce(parse_local_time(_text(f, "timestamp")), truncated("second", F.col("received_at"))).alias("ts"),
        *[_as_double(_text(f, wire)).alias(col) for wire, col, _, _ in MEASURES],
        _text(f, "device_loc").alias("device_loc"),
        _text(f, "firmware").alias("firmware"),
        _text(f, "chip").alias("chip"),
        _whole_number(_text(f, "uptime")).alias("uptime"),
        _whole_number(_text(f, "wifi_rssi")).alias("wifi_rssi"),
        _whole_number(_text(f, "free_heap")).alias("free_heap"),
        "received_at",
        F.col("raw"),
        *keep,
    )


def strip_api_key(raw: Column) -> Column:
    """The body as a JSON object without its api_key; what follows a key in a body that is no object is cut off."""
    return without_member(raw, "api_key")
