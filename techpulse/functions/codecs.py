"""JSON codecs for messages and timeline snapshots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from techpulse.schemas import FLAT_EVENT, FLAT_FIELDS

_KEEP_NULLS = {"ignoreNullFields": "false"}
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def message_key(repo_name: Column | str = "repo_name") -> Column:
    """UTF-8 bytes of the repository name, or null when it is null or empty."""
    repo = F.col(repo_name) if isinstance(repo_name, str) else repo_name
    return F.nullif(repo, F.lit("")).cast("binary")


def message_value(*fields: Column) -> Column:
    """UTF-8 JSON of the seven flat-event fields; nulls are written as JSON null."""
    cols = list(fields) or [F.col(name) for name in FLAT_FIELDS]
    return F.to_json(F.struct(*cols), _KEEP_NULLS).cast("binary")


def decode_value(value: Column | str = "value") -> Column:
    """Message bytes to the flat-event struct. Invalid JSON, JSON that is not an
    object, and a null value all give null."""
    v = (F.col(value) if isinstance(value, str) else value).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), v, F.lit("]")), ArrayType(FLAT_EVENT), _STRICT)
    return F.when((F.size(parsed) == 1) & ends_with_value(v), parsed[0])


def ends_with_value(text: Column) -> Column:
    """Whether nothing follows the JSON object in ``text`` that its wrapping in
    brackets would hide. The parser stops at the closing bracket, so a text with
    one of its own after a brace is read again as the field of an object."""
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", _STRICT | {"mode": "PERMISSIVE"})
    return F.when(text.rlike(r"\}\s*\]"), field["v"].isNotNull()).otherwise(F.lit(True))


def snapshot_json(timestamp_text: Column, batch_id: Column, count: Column,
                  keyword_map: Column) -> Column:
    """A timeline snapshot as JSON: ``timestamp``, ``batch_id``,
    ``ai_event_count`` and ``top_keywords_in_batch`` (term -> count)."""
    return F.to_json(F.struct(
        timestamp_text.alias("timestamp"),
        batch_id.alias("batch_id"),
        count.alias("ai_event_count"),
        keyword_map.alias("top_keywords_in_batch"),
    ), _KEEP_NULLS)


def sorted_repeated(pairs: Column) -> Column:
    """Expand an array of ``struct(name, n)`` into a code-point-sorted array
    holding each name ``n`` times. Used to build repository lists from counts
    instead of shipping every name through the shuffle."""
    ordered = F.array_sort(pairs)
    return F.flatten(F.transform(ordered, lambda p: F.array_repeat(p["name"], p["n"].cast("int"))))
