"""Strict JSON helpers that distinguish missing, null and mistyped fields, and serialize nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sitevec.functions.evaluation import let

# Without this option, Spark parses strings longer than 20 million characters as null.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_STRICT_JSON_OPTIONS = {
    **UNLIMITED_STRING_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse a JSON object with the given schema, returning null for any other input.

    Spark stops parsing after the first value, so the text is wrapped in an array to make trailing
    content a parse error.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",null]"))
    parsed = F.from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)
    return let(parsed, lambda elements: F.when(F.size(elements) == 2, elements[0]))


def is_string(variant: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return F.schema_of_variant(variant) == "STRING"


def string_value(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(is_string(variant), variant.cast("string"))


def json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
