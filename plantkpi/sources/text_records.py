"""Lossless CSV and JSON record serialization with truncation detection.

Each record is a single line, so large files are splittable and a corrupt record cannot affect adjacent ones.
Timestamps are written in UTC with microsecond precision.

csv   No header. Every field is quoted, with inner quotes doubled, and null is ``"\\N"``. In string fields, the
      characters in ``CSV_ESCAPED_CHARS`` are percent-encoded.
json  One object per record containing every field, including nulls.
"""

from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The escape character itself, the null marker's backslash, line breaks, and two characters the CSV parser reserves.
CSV_ESCAPED_CHARS = "%\\\r\n\0\uffff"

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_COMMON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "enableDateTimeParsingFallback": "false",
}
_JSON_OPTIONS = _COMMON_OPTIONS | {"ignoreNullFields": "false"}
_CSV_OPTIONS = _COMMON_OPTIONS | {
    "quoteAll": "true",
    "escape": '"',
    "nullValue": r"\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class _Dialect(NamedTuple):
    write: Callable[[Column], Column]
    parse: Callable[[Column, str], Column]
    is_complete: Callable[[Column, list[str]], Column]
    escaped: str = ""


def _has_all_quoted_fields(record: Column, names: list[str]) -> Column:
    return record.rlike(r"\A" + ",".join([r'(?:"[^"]*+")++'] * len(names)) + r"\z")


def _has_all_keys(record: Column, names: list[str]) -> Column:
    return F.sort_array(F.json_object_keys(record)).eqNullSafe(F.lit(sorted(names)))


_DIALECTS = {
    "csv": _Dialect(
        lambda row: F.to_csv(row, _CSV_OPTIONS),
        lambda record, schema: F.from_csv(record, schema, _CSV_OPTIONS),
        _has_all_quoted_fields,
        CSV_ESCAPED_CHARS,
    ),
    "json": _Dialect(
        lambda row: F.to_json(row, _JSON_OPTIONS),
        lambda record, schema: F.from_json(record, schema, _JSON_OPTIONS),
        _has_all_keys,
    ),
}
FORMATS = tuple(_DIALECTS)


def serialize_record(schema: StructType, file_format: str) -> Column:
    """Return an expression that serializes the flat columns of ``schema`` to a single line of text."""
    dialect = _DIALECTS[file_format]
    escapes = [(char, quote(char)) for char in dialect.escaped]
    return dialect.write(
        F.struct(
            *(
                _apply_replacements(F.col(field.name), field, escapes)
                for field in schema
            )
        )
    )


def read_records(
    spark: SparkSession, folder: str, schema: StructType, file_format: str
) -> DataFrame:
    """Parse each line of the files in ``folder`` into ``reject_reason``, the ``schema`` columns, ``record`` and ``file``.

    The reject reason is ``malformed`` if the record has missing, extra or truncated fields, and ``bad_value``
    if a value cannot be parsed as its declared type. All schema columns are null for rejected records.
    """
    dialect = _DIALECTS[file_format]
    record = F.col("record")
    lines_df = spark.read.text(folder).selectExpr(
        "value AS record", "_metadata.file_path AS file"
    )
    parsed = dialect.parse(
        record,
        StructType(
            [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
        ).simpleString(),
    )
    parsed = F.when(dialect.is_complete(record, schema.names), parsed)
    # The stack generator blocks predicate pushdown, which would make downstream filters parse each record again.
    lines_df = lines_df.select("*", F.stack(F.lit(1), parsed).alias("row"))

    reject_reason = F.when(F.isnull("row"), "malformed").when(
        F.isnotnull(f"row.{_CORRUPT_RECORD_COLUMN}"), "bad_value"
    )
    unescapes = [(quote(char), char) for char in reversed(dialect.escaped)]
    value_cols = (
        _apply_replacements(
            F.when(F.isnull(reject_reason), F.col("row")[field.name]), field, unescapes
        )
        for field in schema
    )
    return lines_df.select(
        reject_reason.alias("reject_reason"), *value_cols, "record", "file"
    )


def _apply_replacements(
    value: Column, field: StructField, replacements: list[tuple[str, str]]
) -> Column:
    for old, new in replacements if isinstance(field.dataType, StringType) else ():
        value = F.replace(value, F.lit(old), F.lit(new))
    return value.alias(field.name)
