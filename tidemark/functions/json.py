"""Typed access to JSON text through Spark's variant type.

Text is parsed once with ``try_parse_json``; each field is then read only when
its JSON type is the expected one, so a number sent as a string, or text sent
as a number, reads as null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(payload: Column) -> Column:
    """Binary payload as text; null when it is not valid UTF-8."""
    return F.when(F.is_valid_utf8(payload), payload.cast("string"))


def json_object(text: Column) -> Column:
    """Variant of JSON text that holds an object; null for anything else."""
    return _json_value(text, r"^\s*\{")


def json_array(text: Column) -> Column:
    """Variant of JSON text that holds an array; null for anything else."""
    return _json_value(text, r"^\s*\[")


def _json_value(text: Column, opening: str) -> Column:
    """Variant of JSON text that opens as ``opening`` says. Text that parses and
    opens with a brace is an object, so the check needs no walk over the value.

    The parser stops after the first value. The text is therefore read as the
    first of two array items; if anything follows the value in it, the second
    item is not where it should be. Only text that closes the array itself gets
    past that, so text with a closing bracket must also parse as the value of
    an object, which it cannot close at the same time."""
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    alone = lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == "0") & F.variant_get(v, "$[2]", "variant").isNull(),
        F.variant_get(v, "$[0]", "variant"),
    )
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    whole = ~F.contains(text, F.lit("]")) | member.isNotNull()
    return F.when(text.rlike(opening) & whole, F.element_at(F.transform(F.array(pair), alone), 1))


def with_json_object(text: Column, use) -> Column:
    """``use(message)`` with the message parsed once.

    Binding the parsed value to a lambda variable keeps the optimizer from
    copying the parse into every branch of ``use`` when a filter on the
    result is pushed below the projection that defines it.
    """
    return F.element_at(F.transform(F.array(json_object(text)), use), 1)


def json_type(variant: Column, field: str) -> Column:
    """JSON type name of a top-level field: STRING, BIGINT, DOUBLE,
    DECIMAL(p,s), BOOLEAN, VOID (JSON null), OBJECT<..>, ARRAY<..>, or null
    when the field is missing."""
    return F.schema_of_variant(F.variant_get(variant, f"$.{_quoted(field)}", "variant"))


def _is_number(type_name: Column) -> Column:
    return (
        type_name.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
        | type_name.startswith("DECIMAL")
    )


def json_text(variant: Column, field: str) -> Column:
    """A top-level JSON string field as text; null when missing or not a string."""
    path = f"$.{_quoted(field)}"
    return F.when(
        json_type(variant, field) == "STRING", F.variant_get(variant, path, "string")
    )


def json_number(variant: Column, field: str) -> Column:
    """A top-level JSON number field as double (integers widen); null when
    missing or of another type."""
    path = f"$.{_quoted(field)}"
    return F.when(
        _is_number(json_type(variant, field)),
        F.try_variant_get(variant, path, "double"),
    )


def is_json_number(type_name: Column) -> Column:
    """True for a JSON type name of a number (any integer or decimal width)."""
    return _is_number(type_name)


def _quoted(field: str) -> str:
    if field.isidentifier():
        return field
    return "['" + field.replace("'", "\\'") + "']"
