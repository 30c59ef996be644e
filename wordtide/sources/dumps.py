"""Parse JSON Lines message dumps with strict schema validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    is_variant_null,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from wordtide.schemas import LONG, STRING, TIMESTAMP, build_schema

# The JSON fields of a line and the message table columns they map to, by position.
LINE_SCHEMA = build_schema(
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    ts=TIMESTAMP,
    key=STRING,
    value=STRING,
)
DUMP_MESSAGES_SCHEMA = build_schema(
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    ts=TIMESTAMP,
    msg_key=STRING,
    payload=STRING,
)

# The only accepted timestamp format, e.g. 2024-03-03T18:00:05.120Z. Year 0000 is rejected.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"
JSON_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding the message columns and a rejection ``reason`` that is null for valid lines.

    The reason is the first match among 'not_object', 'bad_topic', 'bad_position', 'bad_ts' and 'bad_text'.
    Lines are parsed as variants to preserve each value's JSON type, whereas ``from_json`` would coerce a
    number or an object to a string.
    """
    fields = struct(
        *(_get_typed_field(field).alias(field.name) for field in LINE_SCHEMA)
    )
    parsed_df = (
        lines_df.withColumn(
            "document", _prevent_inlining(_parse_strict_json_object(col("raw_line")))
        )
        .withColumn("fields", _prevent_inlining(fields))
        .withColumn("reason", _rejection_reason(col("fields")))
    )
    renames = zip(LINE_SCHEMA.names, DUMP_MESSAGES_SCHEMA.names, strict=True)
    return parsed_df.select(
        *lines_df.columns,
        *(col("fields")[old].alias(new) for old, new in renames),
        "reason",
    )


def get_valid_messages(parsed_df: DataFrame) -> DataFrame:
    """Return one message per valid line."""
    return parsed_df.filter(col("reason").isNull()).select(*DUMP_MESSAGES_SCHEMA.names)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid raw lines with their rejection reasons."""
    return parsed_df.filter(col("reason").isNotNull()).drop(*DUMP_MESSAGES_SCHEMA.names)


def _prevent_inlining(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so Spark does not inline it into every downstream filter."""
    return explode(array(expr))


def _parse_strict_json_object(line: Column) -> Column:
    """Parse the line as a variant, returning null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is wrapped in an
    array with its own hash appended as a sentinel, which must parse as the second element.
    """
    sentinel = xxhash64(line)
    wrapped = try_parse_json(
        concat(lit("["), line, lit(","), sentinel.cast("string"), lit("]"))
    )

    def extract_object(pair: Column) -> Column:
        is_valid = line.rlike(JSON_OBJECT_START_PATTERN) & (
            try_variant_get(pair, "$[1]", "bigint") == sentinel
        )
        return when(is_valid, try_variant_get(pair, "$[0]", "variant"))

    return transform(array(wrapped), extract_object)[0]


def _get_variant_field(name: str) -> Column:
    return try_variant_get("document", f"$.{name}", "variant")


def _get_typed_field(field: StructField) -> Column:
    """Return the field's value, or null if its JSON representation does not match the declared type."""
    value = _get_variant_field(field.name)
    json_type = schema_of_variant(value)
    if field.dataType == LONG:
        return when(json_type == "BIGINT", value.try_cast(LONG))
    string_value = when(json_type == "STRING", value.try_cast(STRING))
    if field.dataType == TIMESTAMP:
        return regexp_extract(string_value, TIMESTAMP_PATTERN, 0).try_cast(TIMESTAMP)
    return string_value


def _rejection_reason(fields: Column) -> Column:
    def is_malformed(name: str) -> Column:
        return (
            fields[name].isNull()
            & _get_variant_field(name).isNotNull()
            & ~is_variant_null(_get_variant_field(name))
        )

    def is_null_or_negative(name: str) -> Column:
        return fields[name].isNull() | (fields[name] < 0)

    return (
        when(col("document").isNull(), "not_object")
        .when(fields["topic"].isNull() | (fields["topic"] == ""), "bad_topic")
        .when(
            is_null_or_negative("partition_id") | is_null_or_negative("msg_offset"),
            "bad_position",
        )
        .when(is_malformed("ts"), "bad_ts")
        .when(is_malformed("key") | is_malformed("value"), "bad_text")
    )
