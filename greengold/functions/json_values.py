"""SQL expressions for extracting JSON values from variants without coercing between JSON types."""

# Maps Spark variant types to JSON types.
_JSON_TYPES = """map(
    'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'ARRAY', 'array', 'OBJECT', 'object',
    'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number'
)"""


def json_type_sql(value: str) -> str:
    """Return SQL for the name of the value's JSON type."""
    return f"{_JSON_TYPES}[substring_index(substring_index(schema_of_variant({value}), '<', 1), '(', 1)]"


def json_integer_sql(value: str) -> str:
    """Return SQL that extracts a JSON integer, or null for any other type."""
    return (
        f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS bigint), NULL)"
    )


def json_string_sql(value: str) -> str:
    """Return SQL that extracts a JSON string, or null for any other type."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


def quote_json_numbers_sql(json_expr: str) -> str:
    """Return SQL that quotes every number in JSON text, so that parsing preserves its exact representation."""
    skip_pattern = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+'
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,}\]])"
    return rf"""regexp_replace({json_expr}, r'\G({skip_pattern})({number_pattern})', '$1"$2"')"""
