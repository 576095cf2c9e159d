"""Parse each line as exactly one standard JSON object, preserving the JSON type of every value.

``from_json`` alone ignores trailing content after the first object and parses ``5`` and ``"5"`` to
the same string. Two cheap rewrites of the line fix both problems without leaving the JVM:

* A marker space is inserted after every string delimiter. Keys and string values then start with a
  space, which distinguishes them from all other values.
* The line is wrapped in an array and followed by a sentinel object with an unmarked key. The
  sentinel is the second element only if the line is exactly one complete value.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRING_MARKER = " "
_SENTINEL_KEY = "end"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    # Raise the parser limits so an unused long or deeply nested value does not reject the line.
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}


def with_members(lines: DataFrame, text: Column, keys: Iterable[str]) -> DataFrame:
    """Add a ``members`` struct with each key's last value, or null if ``text`` is not an object."""
    field_names = [*(_STRING_MARKER + key for key in keys), _SENTINEL_KEY]
    object_type = StructType([StructField(name, StringType()) for name in field_names])
    return _with_parsed_object(lines, "members", text, object_type)


def get_member(key: str) -> Column:
    """Return the raw value of ``key`` from ``members``, to be decoded by the functions below."""
    return F.col("members")[_STRING_MARKER + key]


def explode_members(lines: DataFrame) -> DataFrame:
    """Explode each object into one row per distinct top-level ``key``, with its last ``value``."""
    object_type = MapType(StringType(), StringType())
    parsed = _with_parsed_object(lines, "_object", F.col("line"), object_type)
    # Parsed maps keep duplicate keys and lookups return the first match, so search in reverse.
    keys, values = F.col("_keys"), F.col("_values")
    return (
        parsed.withColumns(
            {
                "_keys": F.reverse(F.map_keys("_object")),
                "_values": F.reverse(F.map_values("_object")),
            }
        )
        .withColumn("_key", F.explode_outer(F.array_distinct(keys)))
        .where(F.col("_key").isNotNull())
        .select(
            *lines.columns,
            string_value(F.col("_key")).alias("key"),
            F.element_at(
                values, F.array_position(keys, F.col("_key")).cast("int")
            ).alias("value"),
        )
    )


def string_value(value: Column) -> Column:
    """Return the unescaped text of a JSON string, or null for any other type."""
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )


def number_text(value: Column) -> Column:
    """Return the text of a non-string JSON value, for parsing as a number."""
    # The parser returns a quoted "Infinity" for numbers that overflow a double.
    return F.when(~value.startswith(_STRING_MARKER), F.btrim(value, F.lit('"')))


def get_json_type(value: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def extract_objects(text: Column) -> Column:
    """Split a JSON array of objects, or concatenated objects; return null for any other text."""
    marked = F.btrim(_add_string_markers(text), F.lit(" \t\r\n"))
    # Add sentinels between and after the objects. They are unmarked, so no input string can match.
    boundary_pattern = r'\G((?:"[^"]*+"|[^"}]++|\}(?!\s*+\{))*+\})'
    delimited = F.regexp_replace(marked, boundary_pattern, f'$1,"{_SENTINEL_KEY}",')
    is_array = marked.startswith("[") & marked.endswith("]")
    array_body = F.when(
        is_array, F.substring(marked, 2, F.length(marked) - 2)
    ).otherwise(delimited)
    wrapped = F.concat(F.lit('{"items":['), array_body, F.lit(f',"{_SENTINEL_KEY}"]}}'))
    n_concatenated = F.when(
        ~is_array, F.regexp_count(marked, F.lit(boundary_pattern)) + 1
    )

    def extract_if_valid(parsed: Column) -> Column:
        objects = F.filter(parsed["items"], lambda item: item.startswith("{"))
        n_sentinels = F.size(
            F.filter(parsed["items"], lambda item: item == _SENTINEL_KEY)
        )
        is_valid = (
            parsed["malformed"].isNull()
            & (F.size(objects) + n_sentinels == F.size(parsed["items"]))
            & (n_sentinels == F.coalesce(n_concatenated, F.lit(1)))
            & (is_array | (F.size(objects) == n_sentinels))
        )
        return F.when(is_valid, F.transform(objects, _remove_string_markers))

    parsed = F.from_json(
        wrapped, "items array<string>, malformed string", _JSON_OPTIONS
    )
    return F.transform(F.array(parsed), extract_if_valid)[0]


def _remove_string_markers(text: Column) -> Column:
    return F.regexp_replace(text, rf'"{_STRING_MARKER}((?:[^"\\]++|\\.)*+)"', '"$1"')


def _add_string_markers(text: Column) -> Column:
    # Convert escaped backslashes and quotes to Unicode escapes so only delimiter quotes remain.
    marked = text
    for char in ("\\", '"'):
        marked = F.replace(marked, F.lit(f"\\{char}"), F.lit(f"\\u{ord(char):04x}"))
    return F.replace(marked, F.lit('"'), F.lit('"' + _STRING_MARKER))


def _with_parsed_object(
    lines: DataFrame, output_col: str, text: Column, object_type: DataType
) -> DataFrame:
    wrapped = F.concat(
        F.lit('{"items":['),
        _add_string_markers(text),
        F.lit(f',{{"{_SENTINEL_KEY}":""}}]}}'),
    )
    schema = (
        StructType().add("items", ArrayType(object_type)).add("malformed", StringType())
    )

    items = F.col(output_col)["items"]
    is_single_value = (
        F.col(output_col)["malformed"].isNull()
        & F.get(items, 1)[_SENTINEL_KEY].isNotNull()
    )
    parsed = lines.withColumn(output_col, F.from_json(wrapped, schema, _JSON_OPTIONS))
    return parsed.withColumn(output_col, F.when(is_single_value, F.get(items, 0)))
