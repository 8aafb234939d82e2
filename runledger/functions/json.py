"""Column expressions over JSON response bodies and records.

Everything here is a built-in Spark expression (``try_parse_json``, ``variant_get`` and friends),
so parsing and casting run inside whole-stage code generation with no Python on the hot path.

Conversion rules:

* A body is *parsed* when it is a JSON object without repeated keys.
* A file is *valid* when it is parsed and its ``error`` is absent or JSON null.
* Timestamps convert from ISO 8601 text; an offset is dropped without shifting the clock and
  digits past microseconds are cut. Numbers and other non-text values do not convert.
* Counters convert from JSON numbers or numeric text into ``decimal(38,0)``, rounding half away
  from zero. Booleans do not convert.
* Doubles convert from JSON numbers or numeric text. Booleans do not convert.
* JSON-valued fields are kept as JSON text: ``'null'`` for JSON null, SQL NULL when absent.
* A key that is absent or holds JSON null gives SQL NULL and never fails a conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.entities import COUNTER, DOUBLE, JSON, STRING, TIMESTAMP, EntitySpec, Field

# Leading JSON white space followed by an opening brace: the body is a JSON object.
_OBJECT_START = r"^[ \t\n\r]*\{"

BASIC_TIMESTAMP = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})"


def parse_body(body: Column) -> Column:
    """Body text to a variant, NULL if it is not JSON or repeats a key."""
    return F.try_parse_json(body)


def is_parsed(body: Column, doc: Column) -> Column:
    """True when the body is a JSON object without repeated keys."""
    return doc.isNotNull() & F.regexp_like(body, F.lit(_OBJECT_START))


def error_value(doc: Column) -> Column:
    return F.variant_get(doc, "$.error", "variant")


def has_error(doc: Column) -> Column:
    """True when ``error`` is present and not JSON null."""
    err = error_value(doc)
    return err.isNotNull() & ~F.is_variant_null(err)


def is_valid(body: Column, doc: Column) -> Column:
    return is_parsed(body, doc) & ~has_error(doc)


def results_array(doc: Column) -> Column:
    """``results`` as an array of variants, NULL when absent, null or not an array."""
    return F.try_variant_get(doc, "$.results", "array<variant>")


def response_status(body: Column, doc: Column) -> Column:
    """``Error: <text>`` when ``error`` is a non-null string, ``Success`` otherwise, NULL if unparsed."""
    err = error_value(doc)
    is_text = err.isNotNull() & (F.schema_of_variant(err) == F.lit("STRING"))
    return (
        F.when(~is_parsed(body, doc), F.lit(None).cast("string"))
        .when(is_text, F.concat(F.lit("Error: "), F.variant_get(err, "$", "string")))
        .otherwise(F.lit("Success"))
    )


def is_object(rec: Column) -> Column:
    return F.try_variant_get(rec, "$", "map<string,variant>").isNotNull()


def _path(key: str) -> str:
    return f"$.{key}"


def raw_value(rec: Column, key: str) -> Column:
    """The field as a variant: SQL NULL when absent, a variant null for JSON null."""
    return F.variant_get(rec, _path(key), "variant")


def present(rec: Column, key: str) -> Column:
    """True when the key is present with a non-null value."""
    raw = raw_value(rec, key)
    return raw.isNotNull() & ~F.is_variant_null(raw)


def _is_boolean(raw: Column) -> Column:
    return F.to_json(raw).isin("true", "false")


def record_id(rec: Column) -> Column:
    """The record's id as text; NULL for a non-object element, a missing or a null id."""
    return F.try_variant_get(rec, "$.id", "string")


def typed_value(rec: Column, field: Field) -> Column:
    """The field converted to its column type; NULL when absent, null or not convertible."""
    path = _path(field.key)
    if field.kind == STRING:
        return F.try_variant_get(rec, path, "string")
    if field.kind == TIMESTAMP:
        # Only ISO 8601 text converts, with or without separators; the cast alone takes "12345" for a year.
        text = F.try_variant_get(rec, path, "string")
        basic = F.regexp_extract(text, BASIC_TIMESTAMP, 0) != ""
        extended = F.regexp_replace(text, BASIC_TIMESTAMP, "$1-$2-$3T$4:$5:$6").try_cast("timestamp_ntz")
        return F.when(text.rlike(r"^\s*\d{4}-\d"), F.try_variant_get(rec, path, "timestamp_ntz")).when(basic, extended)
    if field.kind == COUNTER:
        raw = raw_value(rec, field.key)
        return F.when(~_is_boolean(raw), F.try_variant_get(rec, path, "decimal(38,0)"))
    if field.kind == DOUBLE:
        raw = raw_value(rec, field.key)
        return F.when(~_is_boolean(raw), F.try_variant_get(rec, path, "double"))
    if field.kind == JSON:
        return F.to_json(raw_value(rec, field.key))
    raise ValueError(f"unknown field kind {field.kind!r}")


def value_at(rec: Column, path: str, spark_type: str) -> Column:
    """The value under a dotted key path as a Spark type, by the rules above where they name the type; else NULL."""
    kind = {"string": STRING, "timestamp_ntz": TIMESTAMP, "decimal(38,0)": COUNTER, "double": DOUBLE}.get(spark_type.replace(" ", "").lower())
    return typed_value(rec, Field(path, kind)) if kind else F.try_variant_get(rec, _path(path), spark_type)


def conversion_failed(rec: Column, field: Field, value: Column) -> Column:
    """True when the field holds a non-null value that did not convert."""
    if field.kind in (STRING, JSON):
        return F.lit(False)
    return present(rec, field.key) & value.isNull()


def checked_fields(spec: EntitySpec) -> list[Field]:
    """Fields whose conversion can fail: timestamps, counters and doubles."""
    return spec.fields_of(TIMESTAMP, COUNTER, DOUBLE)


def failed_fields(rec: Column, spec: EntitySpec) -> Column:
    """Array of the keys whose values failed to convert (empty when all converted)."""
    checks = [
        F.when(conversion_failed(rec, f, typed_value(rec, f)), F.lit(f.key)) for f in checked_fields(spec)
    ]
    return F.filter(F.array(*checks), lambda k: k.isNotNull())


def record_problem(rec: Column) -> Column:
    """``not_object``, ``missing_id`` or ``null_id`` for records without a usable id, else NULL."""
    raw_id = raw_value(rec, "id")
    return (
        F.when(~is_object(rec), F.lit("not_object"))
        .when(raw_id.isNull(), F.lit("missing_id"))
        .when(F.is_variant_null(raw_id), F.lit("null_id"))
    )


def _plain_number(token: Column) -> Column:
    """A number that JSON text writes as a double, such as ``1.0E2``, in plain digits where that is exact."""
    whole, parts = token.try_cast("decimal(38,0)"), token.try_cast("decimal(38,30)")
    digits = F.regexp_replace(parts.cast("string"), r"\.?0+$", "")
    is_same = lambda exact: exact.cast("double") == token.try_cast("double")
    return F.when(is_same(whole), whole.cast("string")).when(is_same(parts), F.regexp_replace(digits, "^$", "0")).otherwise(token)


def comparable_text(value: Column) -> Column:
    """A variant as text that is equal for equal JSON values: ``100``, ``100.0`` and ``1e2`` are one number."""
    text = F.to_json(value)
    tokens = F.regexp_extract_all(text, F.lit(r'"(?:[^"\\]|\\.)*"|[-+.0-9E]+|[^"]'), F.lit(0))
    plain = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(r"^-?[0-9].*(E|\.0$)"), _plain_number(t)).otherwise(t)), "")
    return F.when(text.rlike(r"[0-9](E|\.0(?![0-9]))"), plain).otherwise(text)


def to_json_text(col: Column) -> Column:
    """JSON text in a form in which equal JSON values compare equal."""
    return comparable_text(F.try_parse_json(col))
