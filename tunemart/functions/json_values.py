"""Extract declared keys from strings that must contain exactly one strict JSON object.

Values are parsed as strings, which makes ``0`` and ``"0"`` indistinguishable, so `JsonValue` rechecks the source
in the few cases where the type matters. The parser also converts fractional numbers through a double, so input
containing any is reparsed with its numbers quoted to preserve their original representation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tunemart.functions.cleaning import matches
from tunemart.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_UP_TO_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
_FRACTION_AS_VALUE = r":\s*+-?[0-9]++[.eE]"
_ZERO_PATTERN = r"-?0(\.0+)?([eE][+-]?[0-9]+)?"
_END_SENTINEL = "_end_of_text"


@dataclass(frozen=True)
class JsonValue:
    """The value of a top-level `key` in the JSON string `source`. A missing key is treated as JSON null.

    `text` holds the unescaped content of a string, or the JSON representation of any other value.
    """

    source: Column
    key: str
    text: Column

    def _is_string(self) -> Column:
        variant = F.from_json(
            self.source,
            StructType([StructField(self.key, VariantType())]),
            _STRICT_JSON_OPTIONS,
        )[self.key]
        return F.schema_of_variant(variant) == "STRING"

    def string(self) -> Column:
        """Return the content of a JSON string, or null for any other type."""
        return F.when(self._is_string(), self.text)

    def text_if_set(self) -> Column:
        """Return `text`, or null for ``""``, false and numeric zero. The string ``"0"`` is preserved."""
        may_be_falsy = (self.text == "false") | (
            (self.text < "1") & matches(self.text, _ZERO_PATTERN)
        )
        return F.when(may_be_falsy, self.string()).when(self.text != "", self.text)

    def whole_number(self) -> Column:
        """Parse an unquoted, non-negative integer that fits a bigint, returning null for anything else."""
        # Digits can only be a JSON string if they appear in quotes or are escaped as \u0030 to \u0039.
        quoted = F.concat(F.lit('"'), self.text, F.lit('"'))
        may_be_string = self.source.contains(quoted) | self.source.contains(r"\u003")
        is_number = matches(self.text, "[0-9]+") & ~(may_be_string & self._is_string())
        return F.when(is_number, self.text.try_cast("bigint"))


@dataclass(frozen=True)
class JsonObjects:
    """A DataFrame with its `source` column parsed as JSON. Provides column expressions to select from `rows`."""

    rows: DataFrame
    source: Column
    parsed: Column

    def __getitem__(self, key: str) -> JsonValue:
        return JsonValue(self.source, key, self.parsed[key])

    @property
    def is_object(self) -> Column:
        return self.parsed.isNotNull()

    @property
    def reason(self) -> Column:
        """The rejection reason (``blank`` or ``malformed``), or null for exactly one strict JSON object."""
        is_blank = self.source.isNull() | matches(self.source, r"[ \t\r\n]*")
        return F.when(~self.is_object, F.when(is_blank, "blank").otherwise("malformed"))


def parse_objects(df: DataFrame, source_col: str, keys: Sequence[str]) -> JsonObjects:
    """Extract `keys` from the JSON in `source_col`. Keys are case-sensitive; duplicate keys use the last value."""
    schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _END_SENTINEL)]
    )
    quoted = F.from_json(
        F.regexp_replace(source_col, _UP_TO_NUMBER, '$1"$2"'),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    has_fraction = F.col("_json").isNotNull() & F.col(source_col).rlike(
        _FRACTION_AS_VALUE
    )
    parsed_df = _with_parsed_json(df, source_col, F.col(source_col), schema)

    # Use the original parse for arrays and objects, where the added quotes would leak into the value.
    def exact_value_sql(key: str) -> str:
        name = f"`{key.replace('`', '``')}`"
        return f"if(left(_json.{name}, 1) IN ('[', '{{'), _json.{name}, _quoted.{name}) AS {name}"

    values = F.expr(
        f"if(_quoted IS NULL, _json, struct({', '.join(map(exact_value_sql, schema.names))}))"
    )
    reparsed_df = parsed_df.withColumn(
        "_quoted", evaluate_once(F.when(has_fraction, quoted))
    )
    result_df = reparsed_df.withColumn("_json", evaluate_once(values)).drop("_quoted")
    return JsonObjects(result_df, F.col(source_col), F.col("_json"))


def explode_keys(df: DataFrame, source_col: str) -> DataFrame:
    """Explode each strict JSON object in `source_col` into one row per top-level ``key``, with its ``json_type``.

    The types are ``string``, ``number``, ``boolean``, ``null``, ``array`` and ``object``. Duplicate keys use
    the last value. Each object also emits one row with a null key so that objects can be counted.
    """
    # Prefix every string, including keys, with an apostrophe to distinguish strings from other types.
    prefixed_json = F.regexp_replace(source_col, _STRING_TOKEN, "\"'$1")
    parsed_df = _with_parsed_json(
        df, source_col, prefixed_json, MapType(StringType(), StringType())
    )
    keys = F.map_keys("_json")
    entries = F.map_entries("_json")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    output_entries = F.concat(
        F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
            entries
        ),
        F.array(F.lit(None)),
    )
    value = F.col("_entry.value")
    json_type = (
        F.when(value.isNull(), "null")
        .when(value.startswith("'"), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    return (
        parsed_df.withColumn("_entry", F.explode(output_entries))
        .withColumns({"key": F.substr("_entry.key", F.lit(2)), "json_type": json_type})
        .drop("_json", "_entry")
    )


def _with_parsed_json(
    df: DataFrame, source_col: str, text: Column, schema: DataType
) -> DataFrame:
    """Add a ``_json`` column with `text` parsed as `schema`, or null unless it is exactly one strict JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array
    and followed by a sentinel containing the hash of `source_col`, which the input therefore cannot spoof.
    The sentinel is the second element only if the text is a single, complete object.
    """
    digest = F.xxhash64(source_col).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(f',{{"{_END_SENTINEL}":'), digest, F.lit("}]}")
    )
    wrapper_schema = StructType(
        [StructField("items", ArrayType(schema)), StructField("corrupt", StringType())]
    )
    parsed = F.from_json(
        wrapped,
        wrapper_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"},
    )
    items = F.col("_json.items")
    is_valid = (
        F.col("_json.corrupt").isNull()
        & (F.get(items, 1)[_END_SENTINEL] == digest)
        & F.is_valid_utf8(source_col)
    )
    return df.withColumn("_json", evaluate_once(parsed)).withColumn(
        "_json", evaluate_once(F.when(is_valid, F.get(items, 0)))
    )
