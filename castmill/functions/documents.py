"""Parse and validate JSON documents stored in string columns.

Each page is split into record strings in one streaming pass, then each record is parsed separately.
A fully parsed page is never held in memory, so page size is limited only by Spark's string size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from castmill.functions.logic import let

# Accept only standard JSON, with no limit on string length, number length or nesting depth.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'

# JSON values treated as empty: {}, [], null, "", false and zero.
_EMPTY_VALUE_PATTERN = (
    r'^\s*+(?:\{\s*+\}|\[\s*+\]|null|""|false|-?0(?:\.0+)?(?:[eE][+-]?[0-9]+)?)\s*+\z'
)

# Maps Spark type names to JSON types. Any type not listed is a number.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def read_json(text: Column, schema: str) -> Column:
    """Parse JSON with an explicit schema. Integers read as strings keep their full precision."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_document(body: Column) -> Column:
    """Parse a body into a struct whose ``records`` holds the top-level ``results`` as strings.

    Returns null unless the body is exactly one JSON value; `diagnose_results_error` explains a null
    ``records``. Spark stops reading after the first value and would accept ``{} junk``, so the body
    is parsed as an array element between two sentinels that contain its hash.
    """
    body_hash = F.xxhash64(body)
    sentinel = F.concat(F.lit('{"seal":'), body_hash.cast("string"), F.lit("}"))
    comma = F.lit(",")
    wrapped = F.concat(
        F.lit('{"parts":['), sentinel, comma, body, comma, sentinel, F.lit("]}")
    )

    def extract_document(parsed: Column) -> Column:
        parts = parsed["parts"]
        sentinels_match = (
            (F.size(parts) == 3)
            & (parts[0]["seal"] == body_hash)
            & (parts[2]["seal"] == body_hash)
        )
        return F.when(
            parsed["malformed"].isNull() & sentinels_match,
            F.struct(parts[1]["results"].alias("records")),
        ).when(_is_valid_json(body), F.struct(F.lit(None).alias("records")))

    part_schema = "struct<seal: bigint, results: array<string>>"
    return let(
        read_json(wrapped, f"parts array<{part_schema}>, malformed string"),
        extract_document,
    )


def classify_document(body: Column, document: Column) -> Column:
    """Classify a body and its parsed document as ``missing``, ``corrupt``, ``empty`` or ``ready``."""
    return (
        F.when(body.isNull() | (body == ""), "missing")
        .when(document.isNull(), "corrupt")
        .when(~body.contains(":") & body.rlike(_EMPTY_VALUE_PATTERN), "empty")
        .otherwise("ready")
    )


def records_to_json(body: Column, records: Column) -> Column:
    """Return each of a document's ``records`` as JSON, including null and string elements.

    Spark unquotes string elements, so their content can be mistaken for a record. Only pages that
    may contain such elements are parsed again, with their string values blanked.
    """

    def encode_record(record: Column, stripped_record: Column) -> Column:
        json_array = F.to_json(F.array(record))
        encoded = json_array.substr(F.lit(2), F.length(json_array) - 2)
        return F.when(stripped_record != "", record).otherwise(encoded)

    all_start_with_brace = F.forall(records, lambda record: record.startswith("{"))
    has_only_objects = (
        all_start_with_brace & ~body.contains('"{') & ~body.contains('"\\u007')
    )
    stripped_records = read_json(_strip_values(body), "results array<string>")[
        "results"
    ]
    return F.when(has_only_objects, records).otherwise(
        F.zip_with(records, stripped_records, encode_record)
    )


def diagnose_results_error(body: Column) -> Column:
    """Classify a valid body's unreadable ``results`` as ``missing``, ``not_list`` or ``too_complex``.

    ``too_complex`` means a record exceeds Spark's limits: 1,000 levels or 50,000 characters per key.
    """
    # Replace nulls, which would otherwise be indistinguishable from missing keys.
    without_nulls = F.replace(body, F.lit("null"), F.lit("true"))
    wrapped = F.concat(F.lit('{"page":'), without_nulls, F.lit("}"))
    parsed = read_json(wrapped, "page struct<results: string>, malformed string")
    return (
        F.when(~body.rlike(r"^\s*+\{"), "missing")
        .when(parsed["malformed"].isNotNull(), "too_complex")
        .when(parsed["page"]["results"].isNull(), "missing")
        .otherwise("not_list")
    )


def get_text_at_path(body: Column, *keys: str) -> Column:
    """Extract the value at a nested key path in valid JSON as a string, or null if missing."""
    schema = "string"
    for key in reversed(keys):
        schema = f"struct<`{key}`: {schema}>"
    value = read_json(body, schema)
    for key in keys:
        value = value[key]
    return value


def parse_structure(record: Column) -> Column:
    """Parse a record's keys and types into a variant with placeholder values.

    Unlike parsing with a schema, this distinguishes a missing key from a null, and ``"7"`` from 7.
    """
    return F.try_parse_json(_strip_values(record))


def has_key(variant: Column, key: str) -> Column:
    """Check whether a variant is an object containing the key, even if its value is null."""
    return F.try_variant_get(variant, f"$['{key}']", "variant").isNotNull()


def json_type(variant: Column) -> Column:
    """Map a variant to ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    spark_type = F.substring_index(F.schema_of_variant(variant), "<", 1)
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))


def has_string_list(variant: Column, key: str) -> Column:
    """Check whether a variant's field is an array containing only strings and nulls."""
    field = F.try_variant_get(variant, f"$['{key}']", "variant")
    return F.schema_of_variant(field).isin("ARRAY<STRING>", "ARRAY<VOID>")


def _strip_values(text: Column) -> Column:
    """Blank JSON string values and truncate numbers to one digit, preserving keys."""
    string_pattern = r'"(?:[^"\\]++|\\.?)*+"?'
    token_pattern = (
        rf'((?>{string_pattern})\s*+:)|(?=(")){string_pattern}|([0-9])[0-9.eE+-]*+'
    )
    return F.regexp_replace(text, token_pattern, "$1$2$2$3")


def _is_valid_json(body: Column) -> Column:
    """Check that a body is a single JSON value by parsing it inside both an object and an array.

    Strings are blanked first because the parser rejects very long keys.
    """

    def can_parse(text: Column, prefix: str, suffix: str) -> Column:
        wrapped = F.concat(F.lit('{"skipped":' + prefix), text, F.lit(suffix + "}"))
        return read_json(wrapped, "unused int, malformed string")["malformed"].isNull()

    stripped = F.regexp_replace(body, rf'\G([^"]*+){_STRING_PATTERN}', '$1""')
    is_single_value = let(
        stripped, lambda text: can_parse(text, "", "") & can_parse(text, "[", "]")
    )
    return body.isNotNull() & is_single_value
