"""Decoding JSON record values into typed fields with a status.

Each value is classified as ``deleted`` (null, or the JSON text ``null``),
``rejected`` (not a JSON object, truncated, or a known field with the
wrong JSON type) or ``ok``.  Unknown fields are ignored and missing fields
are null.  Fields are decoded only for ``ok`` rows.

The value is parsed once as a variant, which tells each field's JSON type
whatever spaces, line breaks or nested objects surround it.
Timestamps accept ISO-8601 text with an offset or a JSON number of epoch
milliseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
_ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"


# Closes the array that a value is parsed in, so that text after it shows.
_END = "tidepool: end of value"


def json_value(text: Column) -> Column:
    """The one JSON value that ``text`` holds, as a variant; null if it holds anything else.

    White space around the value is allowed, text after it is not. Of a
    repeated field the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))
    alone = (F.try_variant_get(framed, "$[1]", "string") == _END) & F.try_variant_get(
        framed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(framed, "$[0]", "variant"))


def json_type(value: Column) -> Column:
    """The JSON type of a variant: ``OBJECT``, ``ARRAY``, ``STRING``, ``VOID`` for null, or a number's type."""
    return F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0)


def decode_json(text: Column, fields: Sequence[tuple[str, str]]) -> Column:
    """A struct ``<status, field...>`` decoded from JSON ``text``.

    ``fields`` lists ``(name, type)`` pairs; types are Spark SQL type names,
    and ``timestamp`` means ISO-8601 text or epoch milliseconds.
    """
    read_types = [(n, "string" if t == "timestamp" else t) for n, t in fields]
    ddl = ", ".join(f"`{n}` {t}" for n, t in read_types) + f", `{CORRUPT}` string"
    parsed = F.from_json(text, ddl, {"mode": "PERMISSIVE",
                                     "columnNameOfCorruptRecord": CORRUPT})
    whole = json_value(text)
    deleted = text.isNull() | F.coalesce(json_type(whole) == "VOID", F.lit(False))

    wrong_type = F.lit(False)
    values = {}
    for name, kind in fields:
        value = parsed[name]
        given = F.coalesce(json_type(F.try_variant_get(whole, f"$['{name}']", "variant")), F.lit("VOID"))
        if kind == "timestamp":
            millis = F.when((given != "STRING") & value.rlike(r"^-?\d+$"),
                            F.timestamp_millis(value.cast("bigint")))
            iso = F.when((given == "STRING") & value.rlike(_ISO_WITH_OFFSET),
                         F.try_to_timestamp(value))
            value = F.coalesce(millis, iso)
            wrong_type = wrong_type | ((given != "VOID") & value.isNull())
        elif kind == "string":
            wrong_type = wrong_type | ~given.isin("STRING", "VOID")
        else:
            wrong_type = wrong_type | (given == "STRING")
        values[name] = value

    rejected = (whole.isNull() | (json_type(whole) != "OBJECT") | parsed.isNull()
                | parsed[CORRUPT].isNotNull() | wrong_type)
    status = (F.when(deleted, F.lit("deleted"))
              .when(rejected, F.lit("rejected"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    return F.struct(status.alias("status"),
                    *[F.when(ok, values[n]).alias(n) for n, _ in fields])
