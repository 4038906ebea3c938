"""Parsing and validating prediction-request bodies with built-in JSON
(variant) expressions: no Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# Segments the endpoint accepts (case-sensitive).
ACCEPTED_SEGMENTS = ("Venta", "Alquiler")


#: A decimal number as JSON and forms write it; a cast alone would also read
#: "120d", "0x1p3" or "Infinity".
DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parsed_body(body: str | Column) -> Column:
    """The body as a variant; NULL when it is not one valid JSON value.

    The parser stops at the end of the first value.  What follows it would have
    to end an array and an object alike to pass both tests, so only blanks do.
    A body that repeats a field is ambiguous and counts as invalid."""
    b = F.col(body) if isinstance(body, str) else body
    whole = (F.try_parse_json(F.concat(F.lit("["), b, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"x":'), b, F.lit("}"))).isNotNull())
    return F.when(whole, F.try_parse_json(b))


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def string_field(v: Column, name: str) -> Column:
    """The field's text when it is a JSON string, else NULL."""
    return F.when(_field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def number_field(v: Column, name: str) -> Column:
    """The field as a double when it is a JSON number or a numeric string."""
    t = _field_type(v, name)
    is_num = t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")
    as_num = F.try_variant_get(v, f"$.{name}", "double")
    text = F.try_variant_get(v, f"$.{name}", "string")
    from_text = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    value = F.when(is_num, as_num).when(t == "STRING", from_text)
    return F.when(~F.isnan(value), value)


def request_fields(body: str | Column) -> Column:
    """Struct of (is_object, district, surface, property_type, operation_type)."""
    return variant_fields(parsed_body(body))


def variant_fields(v: Column) -> Column:
    """The same of a body that is parsed already."""
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return F.struct(
        is_object.alias("is_object"),
        string_field(v, "district").alias("district"),
        number_field(v, "surface").alias("surface"),
        string_field(v, "property_type").alias("property_type"),
        string_field(v, "operation_type").alias("operation_type"),
    )


def reject_reason(fields: Column, segments=ACCEPTED_SEGMENTS) -> Column:
    """NULL when accepted; else 'malformed' or the first failing field."""
    return (F.when(~fields["is_object"], F.lit("malformed"))
            .when(F.coalesce(F.length(fields["district"]) < 1, F.lit(True)), F.lit("district"))
            .when(F.coalesce(fields["surface"] <= 0, F.lit(True)), F.lit("surface"))
            .when(F.coalesce(F.length(fields["property_type"]) < 1, F.lit(True)), F.lit("property_type"))
            .when(~F.coalesce(fields["operation_type"].isin(*segments), F.lit(False)), F.lit("operation_type")))
