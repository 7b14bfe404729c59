"""CSV parsing and line-level validation for landed files.

* One trailing carriage return is stripped. Empty lines and lines equal to the header are skipped.
* Fields are positional and are not trimmed. A field that starts with a double quote must end with one; inside it
  commas are literal and quotes are escaped by doubling. Multiline fields are not supported.
* An empty field or the text ``null`` is parsed as null in any column.
* The entire line is rejected if it has invalid UTF-8, malformed quoting, the wrong number of fields or a value that
  does not match its type's format.

Spark's CSV reader is not used because it validates only the columns that a query selects and accepts lenient formats
such as ``2024-1-5``, so the set of loaded rows would depend on how they were read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from bankflow.entities import DATE, BOOLEAN, TIMESTAMP_NTZ, MONEY, LONG, Entity
from bankflow.functions.literals import sql_text

NULL_TEXT = "null"

IS_ACCEPTED = "outcome = 'accepted'"
IS_REJECTED = "outcome = 'rejected'"

# The required format for each data type. Invalid calendar dates and numeric overflow are left to the cast.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
VALUE_PATTERNS = {
    DATE: _DATE_PATTERN,
    TIMESTAMP_NTZ: _DATE_PATTERN + r" \d\d:\d\d:\d\d(?:\.\d{1,6})?",
    LONG: r"[+-]?\d+",
    MONEY: r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?",
    BOOLEAN: r"(?i:true|false)",
}

# Matches a field and its comma. The group captures the opening quote, to mark a quoted field, but not the closing one.
# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+(?=")|(?!")[^,]*+)"?,'

# Splits a line into fields, or returns null for malformed quoting. Most lines have no quotes and skip the field regex.
_SPLIT_FIELDS_SQL = rf"""
    CASE WHEN NOT contains(line, '"') THEN split(line, ',')
         WHEN line || ',' RLIKE r'\A(?:{_FIELD_PATTERN})*+\z' THEN regexp_extract_all(line || ',', r'\G{_FIELD_PATTERN}')
    END"""


def header(entity: Entity) -> str:
    return ",".join(entity.file_schema.fieldNames())


def is_data_line_sql(entity: Entity) -> str:
    """Build a SQL predicate that is true when column ``line`` is neither empty nor the header."""
    skipped_lines = (
        sql_text(text + ending)
        for text in ("", header(entity))
        for ending in ("", "\r")
    )
    return f"line NOT IN ({', '.join(skipped_lines)})"


def _field_text_sql(index: int, null_text: str) -> str:
    """Build SQL that returns a field's unquoted text, or null if it is empty or equals ``null_text``."""
    field = f"get(_fields, {index})"
    null_markers = ", ".join(
        sql_text(quote + text) for text in ("", null_text) for quote in ("", '"')
    )
    unquoted = f"""replace(substring({field}, 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ({null_markers}) THEN NULL WHEN {field} LIKE '"%' THEN {unquoted} ELSE {field} END"""


def _value(column: StructField) -> str:
    """Build SQL that casts a column's text to its declared type, returning null for invalid values."""
    matches_format = rf"{column.name} RLIKE r'\A{VALUE_PATTERNS[column.dataType]}\z'"
    return f"CASE WHEN {matches_format} THEN try_cast({column.name} AS {column.dataType.simpleString()}) END"


def parse_lines(
    lines: DataFrame, entity: Entity, null_text: str = NULL_TEXT
) -> DataFrame:
    """Parse column ``line`` into the entity's typed columns. Other columns pass through.

    Each line gets an ``outcome``: accepted, rejected or skipped. Only rejected lines keep their raw text and get a
    ``reason``: ``encoding``, ``shape`` or ``value``. For ``value``, ``bad_column`` names the first invalid column.
    """
    other_cols = [name for name in lines.columns if name != "line"]
    strip_cr_sql = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    normalized_df = lines.selectExpr(
        *other_cols,
        f"{is_data_line_sql(entity)} AS _is_data",
        f"{strip_cr_sql} AS line",
    )
    validated_df = _with_reject_reason(
        _with_fields(normalized_df, entity, null_text), entity
    )
    output_exprs = (
        "CASE WHEN _reason IS NOT NULL THEN make_valid_utf8(line) END AS line",
        *(
            f"_{c.name} AS {c.name}" if c.dataType in VALUE_PATTERNS else c.name
            for c in entity.schema
        ),
        "CASE WHEN NOT _is_data THEN 'skipped' WHEN _reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome",
        "_reason AS reason",
        "CASE WHEN _reason = 'value' THEN _bad_column END AS bad_column",
    )
    # The inline() generator blocks predicate pushdown, which would otherwise re-evaluate the parsing expressions.
    return validated_df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(output_exprs)})))"
    )


def _with_fields(lines: DataFrame, entity: Entity, null_text: str) -> DataFrame:
    """Add each field's text as ``<name>`` and, for non-string columns, its typed value as ``_<name>``."""
    texts = (
        f"{_field_text_sql(index, null_text)} AS {name}"
        for index, name in enumerate(entity.file_schema.names)
    )
    nulls = (f"CAST(NULL AS STRING) AS {name}" for name in entity.absent_from_files)
    casts = (
        f"{_value(column)} AS _{column.name}"
        for column in entity.schema
        if column.dataType in VALUE_PATTERNS
    )
    return (
        lines.selectExpr("*", f"{_SPLIT_FIELDS_SQL} AS _fields")
        .selectExpr("*", *texts, *nulls)
        .selectExpr("*", *casts)
    )


def _with_reject_reason(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Add the name of the first column that failed to parse and the line's reject reason, if any."""
    typed_cols = (
        column.name for column in entity.schema if column.dataType in VALUE_PATTERNS
    )
    when_clauses = " ".join(
        f"WHEN {name} IS NOT NULL AND _{name} IS NULL THEN '{name}'"
        for name in typed_cols
    )
    reason = f"""CASE WHEN NOT _is_data THEN NULL
                      WHEN NOT is_valid_utf8(line) THEN 'encoding'
                      WHEN NOT array_size(_fields) <=> {len(entity.file_schema)} THEN 'shape'
                      WHEN _bad_column IS NOT NULL THEN 'value' END"""
    return parsed_df.selectExpr(
        "*", f"CASE {when_clauses} END AS _bad_column"
    ).selectExpr("*", f"{reason} AS _reason")


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(IS_ACCEPTED).drop("line", "outcome", "reason", "bad_column")


def rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(IS_REJECTED)
