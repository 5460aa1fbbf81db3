"""Spark SQL expression builders for strict, per-field JSON parsing.

Spark's parsers are lenient: they ignore text after the closing brace, accept single quotes and coerce between
numbers and strings. That hides producer bugs. Here a payload is parsed once into one VARIANT per requested key,
preserving each value's JSON type. A type mismatch nulls only that field; a malformed payload nulls all fields.
"""

from collections.abc import Iterable

from tallyhouse.functions.text import literal, quoted

# The VARIANT types accepted for each column type, as a predicate on ``schema_of_variant``.
_JSON_TYPE_PREDICATES = {
    "string": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
    "int": "= 'BIGINT'",
    "bigint": "= 'BIGINT'",
    "double": "LIKE ANY ('BIGINT', 'DOUBLE', 'DECIMAL%')",
}

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_flaw'"


def parse_json_object(json_expr: str, keys: Iterable[str]) -> str:
    """Parse top-level ``keys`` into a struct of VARIANTs, yielding null unless the input is one well-formed object."""
    parsed = _parse_strict_json(
        json_expr, ", ".join(f"{quoted(key)} VARIANT" for key in dict.fromkeys(keys))
    )
    # Fast path: most payloads parse cleanly and end with their only closing brace, ruling out trailing content.
    # The rest need full validation, since a valid value that VARIANT cannot represent is also flagged as corrupt.
    passes_fast_check = f"doc._flaw IS NULL AND {json_expr} <> '' AND instr({json_expr}, '}}') = length({json_expr})"
    return f"transform(array({parsed}), doc -> IF({passes_fast_check} OR {_is_single_json_object(json_expr)}, doc, NULL))[0]"


def cast_json_value(variant: str, data_type: str, quoted_integers: bool = False) -> str:
    """Cast a JSON value to ``data_type``, yielding null on a type mismatch or overflow.

    With ``quoted_integers``, a JSON string of digits with an optional minus sign is accepted as a number.
    """
    if data_type not in _JSON_TYPE_PREDICATES:
        raise ValueError(
            f"JSON fields can be read as {', '.join(_JSON_TYPE_PREDICATES)}, not as {data_type!r}"
        )
    variant_type = f"schema_of_variant({variant})"
    type_predicate = f"{variant_type} {_JSON_TYPE_PREDICATES[data_type]}"
    if quoted_integers and data_type not in ("string", "boolean"):
        type_predicate += rf" OR ({variant_type} = 'STRING' AND string({variant}) RLIKE r'\A-?[0-9]+\z')"
    return f"CASE WHEN {type_predicate} THEN try_cast({variant} AS {data_type}) END"


def _parse_strict_json(json_expr: str, schema_ddl: str) -> str:
    return f"from_json({json_expr}, {literal(f'{schema_ddl}, _flaw STRING')}, map({_STRICT_JSON_OPTIONS}))"


def _is_single_json_object(json_expr: str) -> str:
    """Build a predicate that checks whether the input is exactly one JSON object.

    The input is parsed in an array between two sentinels containing its hash. The sentinels keep their positions
    only if the input is a single complete value.
    """
    payload_hash = f"string(hash({json_expr}))"
    sentinel = f"""'{{"seal":', {payload_hash}, '}}'"""
    envelope = f"""concat('{{"items":[', {sentinel}, ',', {json_expr}, ',', {sentinel}, ']}}')"""
    sentinels_match = f"size(e.items) = 3 AND e.items[0].seal = {payload_hash} AND e.items[2].seal = {payload_hash}"
    parsed = _parse_strict_json(envelope, "items ARRAY<STRUCT<seal: STRING>>")
    return f"exists(array({parsed}), e -> e._flaw IS NULL AND {sentinels_match} AND e.items[1] IS NOT NULL)"
