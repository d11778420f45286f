"""Fuzz the parsers with thousands of randomly mutated inputs and compare them with Python's standard library."""

import csv
import io
import json
import random
import re
from datetime import datetime

from pyspark.sql.types import ArrayType

from greengold.operators.documents import with_json_string_array, with_json_scalars
from greengold.operators.requests import parse_client_lines
from greengold.schemas import TEXT, struct_of
from greengold.session import create_dataframe
from greengold.sources.csv_files import parse_csv_bodies, read_csv_files
from tests.helpers import row_multiset, request_line, write_text

NESTED_SCHEMA = struct_of(x=TEXT, y=TEXT)
DOCUMENT_SCHEMA = struct_of(
    a=TEXT, b=TEXT, one=NESTED_SCHEMA, many=ArrayType(NESTED_SCHEMA)
)
DOCUMENTS = [
    '{"a": "t\\"x\\\\", "b": 10, "one": {"x": true, "y": null}, "many": [{"x": "1"}, null, {"y": 2}], "z": [1, {}]}',
    '{"many":[{"x":-0.50},{"x":"[]"}],"a":1e2,"one":{"y":"\\u00e9"}}',
    '{"a": [], "one": 1, "many": [2, {"x": "s"}]}',
]


class RawNumber(str):
    """A JSON number preserved as its original text."""


def generate_mutations(
    seed_texts: list[str], tokens: list[str], count: int
) -> list[str]:
    rng, texts = random.Random(5), set()
    for _ in range(count):
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(text))
            text = (
                text[:start]
                + rng.choice(["", *tokens])
                + text[start + rng.choice([0, 0, 1, 1, 3, 20]) :]
            )
        texts.add(text)
    return sorted(texts)


def mutated_documents(spark):
    texts = generate_mutations(
        DOCUMENTS,
        [*"{}[]\",:\\ 0.e-'\t", "null", '"a": 1,', "[]", '{"x": 3}', "/**/"],
        20_000,
    )
    return texts, create_dataframe(
        spark, [(text,) for text in texts], struct_of(text=TEXT)
    ).repartition(8)


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_int=RawNumber, parse_float=RawNumber)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def conform_to_schema(value, data_type):
    if data_type == TEXT:
        return (
            json.dumps(value)
            if isinstance(value, bool)
            else value if isinstance(value, str) else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [conform_to_schema(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    field_values = value if isinstance(value, dict) else {}
    return (
        None
        if value is None
        else tuple(
            conform_to_schema(field_values.get(field.name), field.dataType)
            for field in data_type
        )
    )


def test_json_scalars_match_reference_parser(spark):
    texts, df = mutated_documents(spark)
    parsed = dict(with_json_scalars(df, "text", DOCUMENT_SCHEMA).collect())
    assert [
        (text, parsed[text])
        for text in texts
        if parsed[text] != conform_to_schema(parse_json_object(text), DOCUMENT_SCHEMA)
    ] == []


def test_json_string_array_matches_reference_parser(spark):
    def extract_strings(text):
        items = (parse_json_object(text) or {}).get("many")
        if not isinstance(items, list):
            return None
        return [
            item["x"] if isinstance(item, dict) and type(item.get("x")) is str else None
            for item in items
        ]

    texts, df = mutated_documents(spark)
    parsed = dict(with_json_string_array(df, "text", "many", "x").collect())
    assert [
        (text, parsed[text]) for text in texts if parsed[text] != extract_strings(text)
    ] == []


def test_parse_client_lines_matches_reference_parser(spark):
    def parse_request(line):
        match = re.match(
            r'(?sa)\d+[ \t]+(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d).*"doi": "([^"]*)"', line
        )
        if not (
            match
            and "logthis:" in line
            and '"email": "extension@client.example"' in line
        ):
            return None
        try:
            return line, datetime.fromisoformat(match[1]), match[2]
        except ValueError:
            return None

    tokens = [*'"\t 0369٣\r ', '"doi": "', '"doi": "é"']
    lines = generate_mutations(
        [request_line("2024-02-29 23:50:50", "10.1/a")], tokens, 10_000
    )
    logs_df = create_dataframe(
        spark,
        [("any file", line) for line in lines],
        struct_of(file_path=TEXT, line=TEXT),
    )
    parsed_df = parse_client_lines(logs_df, keep=["line"])
    assert row_multiset(
        parsed_df.filter("rejected IS NULL").drop("rejected")
    ) == row_multiset(filter(None, map(parse_request, lines)))


def test_csv_readers_round_trip_csv_module_output(spark, tmp_path):
    rng, bodies, expected = random.Random(5), [], []
    for i in range(12):
        header = rng.sample("abc", 3)
        tokens = ['"', ",", "\n", "\r\n", "\\", " ", "\t", "x", "é", "#"]
        records = [
            ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in header]
            for _ in range(300)
        ]
        body = io.StringIO()
        csv.writer(body, lineterminator=["\n", "\r\n"][i % 2], quoting=i % 3).writerows(
            [header, *records]
        )
        write_text(tmp_path / f"{i}.csv", body.getvalue())
        bodies.append((body.getvalue(),))
        expected += [
            tuple(record[header.index(name)] or None for name in "abc")
            for record in records
        ]
    column_mapping = {name: name for name in "abc"}
    assert row_multiset(
        parse_csv_bodies(
            create_dataframe(spark, bodies, struct_of(body=TEXT)), column_mapping
        )
    ) == row_multiset(expected)
    assert row_multiset(
        read_csv_files(spark, tmp_path, column_mapping)
    ) == row_multiset(expected)
