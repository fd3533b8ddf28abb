"""Scalar column helpers.  Each is a built-in Spark expression, so they stay
inside whole-stage code generation; none runs Python per row."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.model import FINISHED, REVIEW, WORKING

__all__ = [
    "ts", "to_instant", "js_trim", "utf16_len", "is_uuid", "initials", "days_between", "hours_between",
    "is_finished", "is_open", "is_overdue", "json_value", "json_kind", "is_json_object", "json_string",
    "json_has", "json_is_null", "json_is_integer", "json_long", "json_bool", "is_iso_utc_instant",
    "round_half_away", "path_without_query", "utc_date", "is_in_review", "MICROS_PER_DAY", "MICROS_PER_HOUR", "STATUS_IN_PROGRESS",
]

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
STATUS_IN_PROGRESS = WORKING

_UUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
# White space as JavaScript's String.prototype.trim sees it.
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z$"


def to_instant(value) -> _dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO-8601 text."""
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=_dt.timezone.utc)


def ts(value) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(to_instant(value))


def js_trim(c: Column) -> Column:
    """Trim all leading and trailing white space, as JavaScript does."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def utf16_len(c: Column) -> Column:
    """Length in UTF-16 code units, the unit JavaScript string lengths use."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def is_uuid(c: Column) -> Column:
    return F.coalesce(c.rlike(_UUID), F.lit(False))


def initials(full_name: Column) -> Column:
    """First characters of the first two space-separated words."""
    words = F.slice(F.split(full_name, " "), 1, 2)
    return F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), "")


def days_between(start: Column, end: Column) -> Column:
    """(end - start) in days as a double, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_DAY))


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def is_finished(status: Column) -> Column:
    return F.coalesce(status.isin(*FINISHED), F.lit(False))


def is_open(status: Column) -> Column:
    return ~is_finished(status)


def is_overdue(status: Column, deadline: Column, as_of: Column) -> Column:
    """Open with a deadline strictly before ``as_of``; never NULL."""
    return F.coalesce(is_open(status) & (deadline < as_of), F.lit(False))


def is_in_review(status: Column) -> Column:
    return F.coalesce(status.isin(*REVIEW), F.lit(False))


def json_value(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when it does not parse."""
    return F.try_parse_json(text)


def json_kind(v: Column, path: str | None = None) -> Column:
    """Type name of a VARIANT value (or of one member): OBJECT..., STRING,
    BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID for JSON null; NULL if absent."""
    target = v if path is None else F.variant_get(v, path, "variant")
    return F.schema_of_variant(target)


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object."""
    parsed = F.try_parse_json(text)
    return F.coalesce(
        F.schema_of_variant(parsed).startswith("OBJECT") & F.rtrim(text).endswith("}"), F.lit(False)
    )


def json_has(v: Column, key: str) -> Column:
    """The object has the key (its value may be JSON null)."""
    return F.coalesce(F.variant_get(v, f"$.{key}", "variant").isNotNull(), F.lit(False))


def json_is_null(v: Column, key: str) -> Column:
    return F.coalesce(json_kind(v, f"$.{key}") == "VOID", F.lit(False))


def json_string(v: Column, key: str) -> Column:
    """The member as text when it is a JSON string, else NULL."""
    return F.when(json_kind(v, f"$.{key}") == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def json_is_integer(v: Column, key: str) -> Column:
    """The member is a JSON number with no fractional part."""
    kind = json_kind(v, f"$.{key}")
    number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    as_double = F.try_variant_get(v, f"$.{key}", "double")
    return F.coalesce(number & (as_double == F.floor(as_double)), F.lit(False))


def json_long(v: Column, key: str) -> Column:
    """The member as a long when it is an integral JSON number, else NULL."""
    return F.when(json_is_integer(v, key), F.try_variant_get(v, f"$.{key}", "double").cast("long"))


def json_bool(v: Column, key: str) -> Column:
    return F.when(json_kind(v, f"$.{key}") == "BOOLEAN", F.try_variant_get(v, f"$.{key}", "boolean"))


def is_iso_utc_instant(text: Column) -> Column:
    """ISO-8601 date-time in UTC with a trailing Z that names a real instant."""
    shape = text.rlike(_ISO_UTC)
    parsed = F.try_to_timestamp(F.regexp_replace(text, "Z$", ""))
    return F.coalesce(shape & parsed.isNotNull(), F.lit(False))


def round_half_away(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """numerator / denominator rounded half away from zero, computed exactly
    on integers (both arguments integral, denominator > 0)."""
    scale = 10 ** digits
    num = F.abs(numerator).cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    q = F.call_function("div", num * F.lit(2 * scale) + den, den * F.lit(2))
    return (F.signum(numerator) * q / F.lit(float(scale))).cast("double")


def path_without_query(path: Column) -> Column:
    return F.regexp_replace(path, r"\?.*$", "")


def utc_date(t: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))
