"""Parsing one cleaned line into a typed event, with the reason for a reject.

A line is a valid event when the cleaned text starts with a JSON object (only
the first object counts) holding ``unix_time`` (a JSON number), ``category_id``
(a JSON integer within INT) and ``ip`` and ``type`` (JSON strings, or JSON
numbers taken as their text). Names match exactly, other fields are ignored and
JSON null counts as absent. The event time is the integer part of ``unix_time``,
truncated toward zero, in seconds since the epoch, within years 1970 to 9999.

Reject reasons, first that applies: ``no_object``, ``malformed``,
``missing_field``, ``bad_time``.

The fields are read as VARIANT so that each keeps its JSON type: a quoted
number is a string, not a number, and a number with a fraction is not an
integer. Everything stays in the JVM; no Python runs per row.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

REASONS = ("no_object", "malformed", "missing_field", "bad_time")

WIRE_FIELDS = ("unix_time", "category_id", "ip", "type")
_CORRUPT = "_corrupt_record"
_WIRE_SCHEMA = ", ".join(f"{name} VARIANT" for name in WIRE_FIELDS) + f", {_CORRUPT} STRING"
# Strict JSON: no single quotes, no NaN or Infinity.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMERIC = _INTEGRAL + ("FLOAT", "DOUBLE")
# The type name of JSON null, also used for a field that is not there.
_ABSENT = "VOID"
# First second after 9999-12-31 23:59:59 UTC.
_END_OF_YEAR_9999 = 253402300800
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def wire_struct(cleaned: Column) -> Column:
    """A cleaned line parsed once into a struct of VARIANT fields plus the corrupt-record text."""
    return F.from_json(cleaned, _WIRE_SCHEMA, _JSON_OPTIONS)


def wire_kinds(wire: Column) -> Column:
    """The JSON type of each field of a ``wire_struct``, as a struct of names.

    Kept as a column of its own, so that each type is looked up once however often it is compared.
    """
    return F.struct(*[F.coalesce(F.schema_of_variant(wire[name]), F.lit(_ABSENT)).alias(name) for name in WIRE_FIELDS])


def written_numbers(cleaned: Column, kinds: Column) -> Column:
    """``_ip_written`` and ``_type_written``: both fields as text, in which a number keeps its digits.

    Only records with a number in one of them are read again for this, once; others give nulls.
    """
    numeric = [_is_number(kinds[name]) for name in ("ip", "type")]
    return F.json_tuple(F.when(reduce(or_, numeric), cleaned), "ip", "type").alias("_ip_written", "_type_written")


def wire_values(cleaned: Column, wire: Column, kinds: Column) -> Column:
    """What the checks need of a ``clean_payload`` text, its ``wire_struct`` and its ``wire_kinds``, as one struct.

    Each field's value is read once here; ``event_fields`` works on the results.
    The columns of ``written_numbers`` must be beside them.
    """
    ut, cat, ip, typ = (wire[name] for name in WIRE_FIELDS)
    whole = F.try_variant_get(ut, "$", "bigint")
    cut = F.try_variant_get(ut, "$", "decimal(38,18)").try_cast("bigint")
    return F.struct(
        (cleaned.isNull() | (cleaned == "")).alias("_empty"),
        (wire.isNull() | wire[_CORRUPT].isNotNull()).alias("_corrupt"),
        *[kinds[name].alias(f"_{name}_kind") for name in WIRE_FIELDS],
        F.when(kinds["unix_time"].isin(*_INTEGRAL), whole).otherwise(cut).alias("_seconds"),
        F.try_variant_get(cat, "$", "bigint").alias("_category"),
        _text(ip, kinds["ip"], F.col("_ip_written"), cleaned, "ip").alias("_ip"),
        _text(typ, kinds["type"], F.col("_type_written"), cleaned, "type").alias("_type"),
    )


def _text(value: Column, kind: Column, written: Column, cleaned: Column, name: str) -> Column:
    """The text of a JSON string or number: an integer as written, any other number as its double value."""
    minus_zero = (written == "0") & cleaned.rlike(rf'"{name}"\s*:\s*-0\s*[,}}]')  # the parser drops this sign
    integer = F.when(minus_zero, "-0").otherwise(written)
    number = F.when(written.rlike(r"^-?[0-9]+\z"), integer).otherwise(written.cast("double").cast("string"))
    return F.when(_is_number(kind), number).otherwise(F.try_variant_get(value, "$", "string"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMERIC) | kind.startswith("DECIMAL")


def event_fields() -> dict[str, Column]:
    """Typed event columns and the reject reason, over the fields of ``wire_values``."""
    ut_kind, cat_kind, ip_kind, typ_kind = kinds = [F.col(f"_{name}_kind") for name in WIRE_FIELDS]
    seconds, category = F.col("_seconds"), F.col("_category")
    in_years = (seconds >= F.lit(0)) & (seconds < F.lit(_END_OF_YEAR_9999))
    category_ok = cat_kind.isin(*_INTEGRAL) & category.between(_INT_MIN, _INT_MAX)

    def unlike(kind: Column, wanted: Column) -> Column:
        return (kind != _ABSENT) & ~wanted

    wrong_type = (
        unlike(ut_kind, _is_number(ut_kind))
        | unlike(cat_kind, category_ok)
        | unlike(ip_kind, (ip_kind == "STRING") | _is_number(ip_kind))
        | unlike(typ_kind, (typ_kind == "STRING") | _is_number(typ_kind))
    )
    missing = reduce(or_, [kind == _ABSENT for kind in kinds])

    reason = (
        F.when(F.col("_empty"), F.lit("no_object"))
        .when(F.col("_corrupt") | wrong_type, F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(~F.coalesce(in_years, F.lit(False)), F.lit("bad_time"))
    )
    return {
        "reason": reason,
        "event_time": F.timestamp_seconds(F.when(in_years, seconds)),
        "category_id": F.when(category_ok, category.cast("int")),
        "ip": F.col("_ip"),
        "event_type": F.col("_type"),
    }
