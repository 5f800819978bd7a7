"""JSON parsing expressions.

Spark's schema-based parser is fast but loses some distinctions, such as a missing key versus a null value
or the number 7 versus the string "7". Only the ambiguous rows are parsed again to resolve these cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Included in every `parse_typed` result. Set if the text is not a JSON object or has a type mismatch.
_CORRUPT_RECORD_COLUMN = "_failed"

# Matches parsed text that may have come from a non-string JSON value.
_NON_STRING_JSON_PATTERN = r'\A([-\d{\["]|(true|false|NaN|Infinity)\z)'


def parse_typed(text: Column, schema: str) -> Column:
    """Parse JSON text into a struct. Fields that are missing, null or of the wrong type become null."""
    return F.from_json(
        text,
        f"{schema}, {_CORRUPT_RECORD_COLUMN} string",
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def is_valid_parse(parsed: Column) -> Column:
    """Return whether `parse_typed` parsed a JSON object with no type mismatches. Never null."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def parse_as_map(text: Column) -> Column:
    """Parse JSON text into a string-to-string map. Return null if the text is not a JSON object."""
    return F.from_json(text, "map<string, string>")


def null_unless_string(value: Column, text: Column, key: str) -> Column:
    """Return the parsed `value` if `key` holds a JSON string in `text`, else null."""
    json_type = F.schema_of_variant(F.from_json(text, f"{key} variant")[key])
    return F.when(
        ~value.rlike(_NON_STRING_JSON_PATTERN) | (json_type == "STRING"), value
    )
