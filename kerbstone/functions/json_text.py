"""SQL builders for strict JSON parsing. Values are read as variants when the JSON type matters."""

from kerbstone.functions.expressions import let
from kerbstone.schema import FieldType

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Maps the first three letters of a variant's Spark type to its JSON type.
_JSON_TYPES = (
    "map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',"
    " 'BOO', 'boolean', 'OBJ', 'object', 'ARR', 'array')"
)


def parse_single_object(text: str, schema: str) -> str:
    """Build SQL to parse exactly one valid JSON object as a struct or map, or else return null.

    The parser stops after the first value and ignores the rest. To detect trailing content, the
    input is wrapped in an array and followed by a sentinel holding its hash, which the input cannot
    contain itself. The parser only reaches the sentinel if it consumes the entire input.
    """
    sentinel_schema = schema.replace("struct<", "struct<_seal: string, ", 1)
    document = f"""concat('[', {text}, ',{{"_seal":"', seal, '"}}]')"""
    return let(
        "if(size(pair) = 2 AND string(pair[1]['_seal']) = seal, pair[0], NULL)",
        seal=f"string(xxhash64({text}))",
        pair=f"from_json({document}, 'array<{sentinel_schema}>', {_STRICT_JSON_OPTIONS})",
    )


def json_type(variant: str) -> str:
    """Build SQL for a variant's JSON type: string, number, boolean, null, object or array."""
    return (
        f"coalesce({_JSON_TYPES}[substr(schema_of_variant({variant}), 1, 3)], 'null')"
    )


def strict_variant_cast(variant: str, field_type: FieldType) -> str:
    """Build SQL to cast a variant, with null on a JSON type mismatch. Integers become bigint."""
    if field_type.low is not None:
        # Only a number written without a fraction or exponent is reported as a BIGINT.
        return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS bigint), NULL)"
    if field_type.sql_type == "string":
        return f"if(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS string), NULL)"
    return f"if({json_type(variant)} = 'number', try_cast({variant} AS {field_type.sql_type}), NULL)"
