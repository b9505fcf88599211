"""Column expressions used across the jobs.

They compile to JVM expressions, so they stay inside whole-stage code
generation; none of them runs Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import PAY_TYPE, audited_fields


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(ts: dt.datetime) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``) built from text, so it
    does not depend on the Python process's or the session's time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def overlaps(a_start, a_end, b_start, b_end) -> Column:
    """Closed-interval overlap test; a NULL bound gives false."""
    a_start, a_end, b_start, b_end = map(col, (a_start, a_end, b_start, b_end))
    return F.coalesce((a_start <= b_end) & (b_start <= a_end), F.lit(False))


def year_month(c) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(col(c), "yyyy-MM")


def pay_multiplier(pay_type_id="pay_type_id") -> Column:
    """Multiplier of a pay type as decimal(6,3); NULL for unknown pay types.

    The pay types are a fixed code list, so this is a CASE expression rather
    than a join.
    """
    c = col(pay_type_id)
    expr = None
    for pid, (_, mult) in PAY_TYPE.items():
        lit = F.lit(mult).cast("decimal(6,3)")
        expr = F.when(c == pid, lit) if expr is None else expr.when(c == pid, lit)
    return expr.otherwise(F.lit(None).cast("decimal(6,3)"))


def code_of(codes: Mapping[int, str], c) -> Column:
    """Code text of an id in a fixed code list; NULL when the id is unknown."""
    c = col(c)
    expr = None
    for k, v in codes.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr.otherwise(F.lit(None).cast("string"))


def mask_email(c) -> Column:
    """First character of the email followed by ``XXX@XXXX.com``; NULL stays NULL."""
    c = col(c)
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, 1), F.lit("XXX@XXXX.com")))


def mask_phone(c) -> Column:
    """First two characters, ``XXXXXXX``, last two; only the padding when 4 characters or fewer."""
    c = col(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.length(c) <= 4, F.lit("XXXXXXX"))
            .otherwise(F.concat(F.substring(c, 1, 2), F.lit("XXXXXXX"), F.right(c, F.lit(2)))))


def sha256_utf16le(c, max_bytes: int | None = None) -> Column:
    """SHA-256 digest (32 bytes) of the text encoded as UTF-16LE: of all of it, or of
    the first ``max_bytes`` bytes, as systems with a limited input column compute it."""
    data = F.encode(col(c), "UTF-16LE")
    if max_bytes is not None:
        data = F.substring(data, 1, max_bytes)
    return F.unhex(F.sha2(data, 256))


def hex_at_least(c, digits: int = 6) -> Column:
    """Upper-case hexadecimal of an integer, zero-padded to at least ``digits`` and never cut."""
    h = F.hex(col(c))
    return F.when(F.length(h) < digits, F.lpad(h, digits, "0")).otherwise(h)


def pad_at_least(c, digits: int) -> Column:
    """Decimal text of an integer, zero-padded to at least ``digits`` and never cut."""
    s = col(c).cast("string")
    return F.when(F.length(s) < digits, F.lpad(s, digits, "0")).otherwise(s)


def document_number(prefix: str, id_col, now: dt.datetime) -> Column:
    """``<prefix>-yyyyMMdd-<id in hex>`` on the UTC date of ``now``.

    The id in hexadecimal replaces random digits, so distinct ids never collide.
    """
    return F.concat(F.lit(f"{prefix}-{now:%Y%m%d}-"), hex_at_least(id_col, 6))


def md5_index(seed: int, key, suffix: str = "") -> Column:
    """First 8 hex digits of MD5 of ``'<seed>:' + key + suffix`` as an unsigned integer."""
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"), F.lit(suffix))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def image_struct(table: str = "job_order") -> Column:
    """Struct of a row's audited fields, named by their JSON keys."""
    return F.struct(*[F.col(c).cast(t).alias(k) for k, c, t in audited_fields(table)])


def order_image_json(image: Column) -> Column:
    """Compact JSON of a row's image: NULL fields left out, dates ``yyyy-MM-dd``,
    amounts with their decimals, text as UTF-8 without escaping non-ASCII letters."""
    return F.when(image.isNotNull(), F.to_json(image, {"dateFormat": "yyyy-MM-dd"}))


def parse_order_image(json_col, table: str = "job_order") -> Column:
    """Parse a logged image into a struct keyed by the JSON field names."""
    schema = ", ".join(f"{k} {t.simpleString()}" for k, _, t in audited_fields(table))
    return F.from_json(col(json_col), schema, {"dateFormat": "yyyy-MM-dd"})


def key_order_id(key_value="key_value", name: str = "OrderId") -> Column:
    """Id of a change log key ``<name>=<id>``; NULL for another or malformed key."""
    return F.regexp_extract(col(key_value), rf"{name}=(-?\d+)", 1).try_cast("long")


_JSON_NUMBER = r'[{,]"([^"]+)":(-?[0-9][0-9.eE+\-]*)'


def json_raw_map(json_col) -> tuple[Column, Column]:
    """Two maps over one flat JSON object: key -> number text exactly as
    written, and key -> value as text (strings unquoted and unescaped).

    Each object is scanned once by a regular expression and parsed once,
    instead of once per key.
    """
    j = col(json_col)
    numbers = F.map_from_arrays(F.regexp_extract_all(j, F.lit(_JSON_NUMBER), 1),
                                F.regexp_extract_all(j, F.lit(_JSON_NUMBER), 2))
    return numbers, F.from_json(j, "map<string,string>")


def raw_value_of(maps: tuple[Column, Column], key: str) -> Column:
    """Text of one key from :func:`json_raw_map`'s maps; NULL when missing."""
    numbers, values = maps
    return F.coalesce(F.element_at(numbers, F.lit(key)), F.element_at(values, F.lit(key)))
