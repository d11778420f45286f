"""Parse JSON article responses into typed articles and history records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from greengold.functions.text import cast_sql, unescape_backslashes, is_not_blank
from greengold.operators.documents import with_json_scalars
from greengold.schemas import (
    ARTICLE_SCHEMA,
    ARTICLE_COLUMNS,
    HISTORY_RECORD_SCHEMA,
    TEXT,
    struct_of,
)

DOI_RESOLVER = "https://doi.org/"

# Default limit on locations and authors in the typed table. ``json_data`` always keeps the full lists.
MAX_LIST_LENGTH = 10

# Article columns read from the response key of the same name.
RESPONSE_SCHEMA = struct_of(
    *(field for field in ARTICLE_SCHEMA if field.name not in ("doi_url", "json_data"))
)

# Nested fields whose JSON key differs from the field name.
_JSON_KEYS = {"orcid": "ORCID", "authenticated_orcid": "authenticated-orcid"}


def has_valid_update_time() -> Column:
    """Check whether a ``pub`` row has a valid update time. Timestamps up to 1043-01-01 are placeholders."""
    return F.expr("updated > TIMESTAMP_NTZ '1043-01-01 00:00:00'")


def clean_dump_lines(lines_df: DataFrame) -> DataFrame:
    """Convert raw dump lines to ``dump_time, line``, dropping blank lines and unescaping doubled backslashes."""
    return lines_df.filter(is_not_blank("data")).select(
        "dump_time", unescape_backslashes("data").alias("line")
    )


def parse_responses(
    df: DataFrame,
    text: str,
    columns: Sequence[str] = ARTICLE_COLUMNS,
    strict: bool = False,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Parse the JSON column ``text`` and replace it with the given article ``columns`` and ``is_document``.

    Rows that are not JSON objects are kept with only ``json_data`` populated, so one pass yields both articles
    and rejected records. If ``strict``, such rows and any failed cast fail the job instead. Arrays are truncated
    to ``list_cap`` elements; 0 disables truncation.
    """
    schema = struct_of(
        *(field for field in RESPONSE_SCHEMA if field.name in ("doi", *columns))
    )
    exprs = {
        field.name: _nested_cast_sql(
            f"document.{field.name}", field.dataType, strict, list_cap
        )
        for field in schema
    }
    exprs |= {"doi_url": f"'{DOI_RESOLVER}' || document.doi", "json_data": text}
    on_invalid = f"raise_error('Not a JSON object: ' || {text})" if strict else "false"
    return with_json_scalars(df, text, _to_json_schema(schema)).selectExpr(
        *(f"{exprs[name]} AS {name}" for name in columns),
        f"IF(document IS NOT NULL, true, {on_invalid}) AS is_document",
        *(name for name in df.columns if name != text),
    )


def filter_valid_documents(parsed_df: DataFrame) -> DataFrame:
    """Keep the rows from :func:`parse_responses` that were valid JSON objects."""
    return parsed_df.filter("is_document").drop("is_document")


def find_cast_failures(
    df: DataFrame, text: str, list_cap: int = MAX_LIST_LENGTH
) -> DataFrame:
    """Replace the JSON column ``text`` with one ``field, value`` row per value that fails to cast to its type."""
    failures = (
        f"inline({_cast_failures_sql('document', RESPONSE_SCHEMA, '', list_cap)})"
    )
    return (
        with_json_scalars(df, text, _to_json_schema(RESPONSE_SCHEMA))
        .selectExpr("*", failures)
        .drop(text, "document")
    )


def to_history_records(articles_df: DataFrame) -> DataFrame:
    """Convert articles to history table rows."""
    return articles_df.selectExpr(
        "doi", "updated", f"struct({', '.join(HISTORY_RECORD_SCHEMA.names)}) AS record"
    )


def _to_json_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = (
            StructField(
                _JSON_KEYS.get(field.name, field.name), _to_json_schema(field.dataType)
            )
            for field in data_type
        )
        return struct_of(*fields)
    return (
        ArrayType(_to_json_schema(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )


def _truncate_array_sql(expr: str, list_cap: int) -> str:
    return f"slice({expr}, 1, {list_cap})" if list_cap else expr


def _nested_cast_sql(
    expr: str, data_type: DataType, strict: bool, list_cap: int
) -> str:
    """Build SQL to cast the strings in ``expr`` to ``data_type``. Arrays are truncated before nulls are dropped."""
    if isinstance(data_type, ArrayType):
        non_null_items = (
            f"filter({_truncate_array_sql(expr, list_cap)}, item -> item IS NOT NULL)"
        )
        return f"coalesce(transform({non_null_items}, item -> {_nested_cast_sql('item', data_type.elementType, strict, list_cap)}), array())"
    if isinstance(data_type, StructType):
        fields = (
            f"{_nested_cast_sql(_child_field_sql(expr, field), field.dataType, strict, list_cap)} AS {field.name}"
            for field in data_type
        )
        return f"IF({expr} IS NULL, NULL, struct({', '.join(fields)}))"
    return cast_sql(expr, data_type.simpleString(), strict)


def _cast_failures_sql(expr: str, data_type: DataType, path: str, list_cap: int) -> str:
    """Build SQL for the array of cast failures in ``expr``, whose field path in the typed table is ``path``."""
    if isinstance(data_type, ArrayType):
        item_failures = f"transform({_truncate_array_sql(expr, list_cap)}, item -> {_cast_failures_sql('item', data_type.elementType, path, list_cap)})"
        return f"coalesce(flatten({item_failures}), array())"
    if isinstance(data_type, StructType):
        field_failures = [
            _cast_failures_sql(
                _child_field_sql(expr, field),
                field.dataType,
                f"{path}.{field.name}".lstrip("."),
                list_cap,
            )
            for field in data_type
            if field.dataType != TEXT
        ]
        return f"concat({', '.join(field_failures)})"
    cast_failed = (
        f"{expr} IS NOT NULL AND {cast_sql(expr, data_type.simpleString())} IS NULL"
    )
    return (
        f"IF({cast_failed}, array(struct('{path}' AS field, {expr} AS value)), array())"
    )


def _child_field_sql(expr: str, field: StructField) -> str:
    return f"{expr}.`{_JSON_KEYS.get(field.name, field.name)}`"
