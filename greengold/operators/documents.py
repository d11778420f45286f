"""Parsers for JSON string columns. A valid document is exactly one JSON object.

Expressions are built as SQL strings. An article has over fifty leaf fields, and building those with the
Column API takes thousands of JVM calls.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from greengold.functions.json_values import json_string_sql, quote_json_numbers_sql
from greengold.operators.balance import with_column_evaluated_once

# Standard JSON only, with strings of any length.
_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647',
    'columnNameOfCorruptRecord', 'error'
)"""

# Matches what from_json puts in a string field for an array, an object, or a possibly reformatted number.
_AMBIGUOUS_VALUE_PATTERN = r'\A(?:[\[{]|(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z)'

# Randomly generated per application so that it cannot appear in the input.
_SENTINEL_KEY = f"seal_{uuid4().hex}"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_json_sql(json_expr: str, schema_ddl: str, key: str) -> str:
    """Build SQL that parses ``json_expr`` as ``schema_ddl``, yielding null on invalid JSON or a schema mismatch.

    from_json ignores anything after the first value. To detect trailing content, the input is wrapped in an array
    whose second and last element must be an object with the sentinel under ``key``. The array is also keyed by the
    sentinel, so input that has extra content, closes the array or opens another one fails validation.
    """
    envelope = f"""concat('{{"{_SENTINEL_KEY}": [', {json_expr}, ', {{"{key}": "{_SENTINEL_KEY}"}}]}}')"""
    parsed = f"from_json({envelope}, '{_SENTINEL_KEY} array<{schema_ddl}>, error string', {_JSON_OPTIONS})"
    has_sentinel = f"size(it.{_SENTINEL_KEY}) = 2 AND string(get(it.{_SENTINEL_KEY}, 1)['{key}']) = '{_SENTINEL_KEY}'"
    return _let_sql(
        "it",
        parsed,
        f"IF(it.error IS NULL AND {has_sentinel}, it.{_SENTINEL_KEY}[0], NULL)",
    )


def _with_parsed(df: DataFrame, document_sql: str) -> DataFrame:
    # Keep the last value of a duplicate key in a nested object. By default Spark fails to parse such objects.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    return with_column_evaluated_once(df, "document", F.expr(document_sql))


def with_parsed_json(df: DataFrame, json_expr: str, *keys: str) -> DataFrame:
    """Add a ``document`` column parsed from the SQL expression ``json_expr``; null for invalid documents.

    The column is a struct with one variant field per key, or a map of all top-level keys if ``keys`` is empty.
    """
    schema_ddl = _variant_struct_ddl(keys) if keys else "map<string, variant>"
    return _with_parsed(
        df, _parse_json_sql(json_expr, schema_ddl, keys[0] if keys else _SENTINEL_KEY)
    )


def with_json_strings(df: DataFrame, json_expr: str, *keys: str) -> DataFrame:
    """Add a column for each of the top-level ``keys``; null for invalid documents and non-string values."""
    string_cols = {key: F.expr(json_string_sql(f"document.`{key}`")) for key in keys}
    return (
        with_parsed_json(df, json_expr, *keys).withColumns(string_cols).drop("document")
    )


def with_json_string_array(
    df: DataFrame, json_expr: str, key: str, field: str
) -> DataFrame:
    """Add an array column with ``field`` from each element of the top-level array ``key``; non-strings are null."""
    value_sql = json_string_sql(f"try_variant_get(element, '$.{field}')")
    string_array = F.expr(
        f"transform(try_cast(document.`{key}` AS array<variant>), element -> {value_sql})"
    )
    return with_column_evaluated_once(
        with_parsed_json(df, json_expr, key), key, string_array
    ).drop("document")


def with_json_scalars(df: DataFrame, json_expr: str, schema: StructType) -> DataFrame:
    """Add a ``document`` column with the structure of ``schema`` and every leaf field as a string.

    Strings are unescaped, numbers and booleans keep their original text, and any other leaf value becomes null.
    A non-object value where an object is expected becomes a struct of nulls.

    Parsing directly to strings is much faster than using variants, but it cannot distinguish ``[1]`` from
    ``"[1]"`` or preserve ``1.50``. The few documents with such ambiguous values are reparsed using variants.
    """
    leaf_name = next(
        field.name
        for field in schema
        if not isinstance(field.dataType, StructType | ArrayType)
    )
    variant_sql = _parse_json_sql(
        quote_json_numbers_sql(json_expr), _variant_struct_ddl(schema.names), leaf_name
    )
    fields = ", ".join(
        f"{_extract_variant_sql(f'slow.`{field.name}`', field.dataType)} AS `{field.name}`"
        for field in schema
    )
    fallback_sql = _let_sql(
        "slow", variant_sql, f"IF(slow IS NULL, NULL, struct({fields}))"
    )
    result_sql = f"coalesce(IF(fast IS NULL OR {_needs_reparse_sql('fast', schema)}, {fallback_sql}, NULL), fast)"
    return _with_parsed(
        df,
        _let_sql(
            "fast",
            _parse_json_sql(json_expr, _string_schema_ddl(schema), leaf_name),
            result_sql,
        ),
    )


def _variant_struct_ddl(keys) -> str:
    return f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>"


def _string_schema_ddl(dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        return f"struct<{', '.join(f'`{field.name}`: {_string_schema_ddl(field.dataType)}' for field in dtype)}>"
    return (
        f"array<{_string_schema_ddl(dtype.elementType)}>"
        if isinstance(dtype, ArrayType)
        else "string"
    )


def _needs_reparse_sql(expr: str, dtype: StructType | ArrayType) -> str:
    """Build a SQL predicate that checks whether any string nested in ``expr`` may differ from the source JSON."""
    if isinstance(dtype, ArrayType):
        return (
            f"exists({expr}, item -> {_needs_reparse_sql('item', dtype.elementType)})"
        )
    children = {f"{expr}.`{field.name}`": field.dataType for field in dtype}
    nested = {
        child: child_type
        for child, child_type in children.items()
        if isinstance(child_type, StructType | ArrayType)
    }
    leaves = ", ".join(child for child in children if child not in nested)
    conditions = [
        f"exists(array({leaves}), leaf -> leaf RLIKE r'{_AMBIGUOUS_VALUE_PATTERN}')"
    ]
    return " OR ".join(
        conditions
        + [
            _needs_reparse_sql(child, child_type)
            for child, child_type in nested.items()
        ]
    )


def _extract_variant_sql(expr: str, dtype: DataType) -> str:
    """Build SQL that extracts the variant ``expr`` into the structure of ``dtype``. Numbers must already be quoted."""
    if isinstance(dtype, ArrayType):
        return f"transform(try_cast({expr} AS array<variant>), item -> {_extract_variant_sql('item', dtype.elementType)})"
    if isinstance(dtype, StructType):
        fields = ", ".join(
            f"{_extract_variant_sql(f'part.`{field.name}`', field.dataType)} AS `{field.name}`"
            for field in dtype
        )
        struct_sql = _let_sql(
            "part",
            f"try_cast({expr} AS {_variant_struct_ddl(dtype.names)})",
            f"struct({fields})",
        )
        return f"IF({expr} IS NULL OR is_variant_null({expr}), NULL, {struct_sql})"
    return f"IF(schema_of_variant({expr}) IN ('STRING', 'BOOLEAN'), CAST({expr} AS string), NULL)"
