import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from greengold.operators.articles import clean_dump_lines, parse_responses
from greengold.operators.documents import with_json_strings
from greengold.plans.feeds.snapshots import export_full_snapshot
from greengold.plans.warehouse.audits import location_cap_loss
from greengold.schemas import (
    ARTICLE_SCHEMA,
    AUTHOR_SCHEMA,
    LOCATION_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    struct_of,
)
from greengold.session import create_dataframe
from tests.helpers import AS_OF, row_multiset

# The malformed documents in this file are synthetic test data.
INVALID_JSON_OBJECTS = [
    '{"doi": "cut',
    '{"doi": "a"} trailing',
    '{"doi": "a"}{"doi": "b"}',
    '{"doi": "a"}, {"doi": "b"}',
    '{"doi": "a"}, "year": 1}',
    '{"doi":"b","oa_status":"gold"}], "z_authors": [{"given":"x"}',
    '{"doi":"a","oa_status":"gold"}], "closed": true} junk',
    '{"doi":"a","oa_status":"gold"}, {"doi":"b","oa_status":"gold"}], "z_authors": [{}',
    '{"doi":"a","oa_status":"gold"}, null]}',
    '{"doi": "a",}',
    '{"doi": "a", "unread": [1,,2]}',
    '{"year": 01}',
    '{"year": NaN}',
    "{1: 2}",
    "{'doi': 'a'}",
    '[{"doi": "a"}]',
    '"text"',
    "null",
    "",
]

# (column name, raw JSON value, expected parsed value)
SCALARS = [
    ("year", "2019", "2019"),
    ("year", "2019.0", "2019.0"),
    ("year", "1.50", "1.50"),
    ("year", "-1e3", "-1e3"),
    ("year", "1e999", "1e999"),
    ("year", "-0", "-0"),
    ("year", "9" * 50, "9" * 50),
    ("title", "true", "true"),
    ("title", '["x"]', None),
    ("title", '{"a": 1}', None),
    ("title", '"[1]"', "[1]"),
    ("title", '"{\\"a\\": 1.50}"', '{"a": 1.50}'),
    ("title", '" \\u00e9\\\\n\\n"', " é\\n\n"),
    ("title", '""', ""),
    ("is_oa", '"TRUE"', True),
    ("is_oa", "false", False),
    ("is_oa", '"yes"', None),
    ("is_oa", '"true\\n"', None),
    ("is_oa", "1", None),
    ("data_standard", '"-2"', -2),
    ("data_standard", "2.5", None),
    ("data_standard", "9" * 19, None),
    ("published_date", '"2024-02-29"', date(2024, 2, 29)),
    ("published_date", '"2023-02-29"', None),
    ("published_date", '"2020"', None),
    ("published_date", '"0000-01-01"', None),
    ("updated", '"2023-03-12T02:30:00.25"', datetime(2023, 3, 12, 2, 30, 0, 250000)),
    ("updated", '"2024-01-30T10:00:00Z"', None),
    ("updated", '"2024-01-30 10:00:00"', None),
    ("updated", '"2024-01-30T24:00:00"', None),
    ("updated", '"2024-01-30T10:00:60"', None),
    ("updated", '"2024-01-30T10:00:00.1234567"', None),
]


def texts(spark, lines):
    return create_dataframe(spark, [(line,) for line in lines], struct_of(line=TEXT))


def parse(spark, lines, **options):
    rows_by_line = {
        row.json_data: row
        for row in parse_responses(texts(spark, lines), "line", **options).collect()
    }
    return [rows_by_line[line] for line in lines]


def test_parsed_articles_match_declared_schema(spark):
    parsed_df = parse_responses(texts(spark, ["{}"]), "line").drop("is_document")
    assert parsed_df.schema.simpleString() == ARTICLE_SCHEMA.simpleString()


def test_only_valid_json_objects_are_documents(spark):
    valid_objects = ["{}", ' {"doi": "a"}\t', '{"doi": "a", "doi": "b"}']
    parsed = parse(spark, INVALID_JSON_OBJECTS + valid_objects)
    assert [row.json_data for row in parsed if row.is_document] == valid_objects
    assert [row.doi_url for row in parsed[-3:]] == [
        None,
        "https://doi.org/a",
        "https://doi.org/b",
    ]


def test_snapshot_exports_only_valid_json_objects(spark, make_source):
    valid_json = '{"oa_status": "gold"}'
    source = make_source(
        pub=[
            {"id": text, "response_jsonb": text}
            for text in (*INVALID_JSON_OBJECTS, valid_json)
        ]
    )
    assert row_multiset(export_full_snapshot(spark, source), "line") == row_multiset(
        [valid_json]
    )


def test_duplicate_json_keys_are_parsed_with_default_session_config(spark, make_source):
    default_session = spark.newSession()
    default_session.conf.set("spark.sql.variant.allowDuplicateKeys", False)
    document = '{"oa_locations": [{"endpoint_id": "first", "endpoint_id": "last"}]}'
    losses = location_cap_loss(
        default_session, make_source(pub=[{"id": "a", "response_jsonb": document}])
    )
    assert row_multiset(losses) == row_multiset([("last", 1, 1, 0)])


@pytest.mark.parametrize(
    "neighbour", ['"plain"', '["sends the document down the slow path"]']
)
def test_scalars_preserve_source_text_and_cast_only_exact_formats(spark, neighbour):
    parsed = parse(
        spark,
        [
            f'{{"{column}": {value}, "genre": {neighbour}}}'
            for column, value, _ in SCALARS
        ],
    )
    assert [
        (column, value, row[column]) for row, (column, value, _) in zip(parsed, SCALARS)
    ] == SCALARS


def test_arrays_are_truncated_to_ten_before_dropping_nulls(spark):
    authors = [
        {"given": str(i), "ORCID": "o", "authenticated-orcid": "true"}
        for i in range(12)
    ]
    authors[1] = None
    (article,) = parse(spark, [json.dumps({"z_authors": authors})])
    assert [tuple(author) for author in article.z_authors] == [
        (name, None, "o", True) for name in "023456789"
    ]
    assert article.oa_locations == []


def test_mismatched_json_types_parse_as_null_or_empty(spark):
    document = {
        "best_oa_location": "text",
        "first_oa_location": None,
        "oa_locations": [
            {},
            5,
            None,
            [{"url": "nested"}],
            {"url": "u", "license": ["cc-by"]},
        ],
        "z_authors": {"given": "no list"},
    }
    mismatched, empty = parse(
        spark, [json.dumps(document), '{"z_authors": [""], "best_oa_location": []}']
    )
    null_fields = (None,) * len(LOCATION_SCHEMA)
    assert (
        mismatched.best_oa_location,
        mismatched.first_oa_location,
        mismatched.z_authors,
    ) == (null_fields, None, [])
    assert mismatched.oa_locations == [
        null_fields,
        null_fields,
        null_fields,
        (None, "u", *null_fields[2:]),
    ]
    assert (empty.best_oa_location, empty.z_authors) == (
        null_fields,
        [(None,) * len(AUTHOR_SCHEMA)],
    )


@pytest.mark.parametrize(
    "line",
    ['{"published_date": "soon"}', '{"oa_locations": [{"is_best": "maybe"}]}', "[]"],
)
def test_strict_mode_fails_on_bad_casts_and_non_objects(spark, line):
    with pytest.raises(PySparkException, match="Bad cast|Not a JSON object"):
        parse(spark, [line], strict=True)


def test_strict_mode_accepts_missing_values(spark):
    (article,) = parse(
        spark,
        ['{"is_oa": null, "published_date": ["x"], "data_standard": "2"}'],
        strict=True,
    )
    assert (article.is_oa, article.published_date, article.data_standard) == (
        None,
        None,
        2,
    )


def test_with_json_strings_extracts_only_string_values(spark):
    lines = [
        '{"k": "5"}',
        '{"k": 5}',
        '{"k": true}',
        '{"k": ["a"]}',
        '{"K": "a"}',
        '{"k": "a"',
        '{"x": {"k": "a"}}',
    ]
    assert row_multiset(
        with_json_strings(texts(spark, lines), "line", "k"), "k"
    ) == row_multiset(["5"] + [None] * 6)


def test_clean_dump_lines_unescapes_backslashes_and_drops_blank_lines(spark):
    lines = ["", " \t\x0b\x0c\r", "\u00a0", " a\\ ", "\\" * 3, "\\" * 4]
    cleaned_df = clean_dump_lines(
        create_dataframe(
            spark, [(AS_OF, line) for line in lines], TABLE_SCHEMAS["api_changes"]
        )
    )
    assert row_multiset(cleaned_df) == row_multiset(
        (AS_OF, line) for line in ["\u00a0", " a\\ ", "\\" * 2, "\\" * 2]
    )
