import csv
import io
from unittest.mock import Mock

import pytest

from greengold.plans.registries import directory
from greengold.schemas import LONG, TEXT, struct_of
from greengold.session import create_dataframe
from greengold.sources import csv_files
from greengold.sources.csv_files import (
    parse_csv_bodies,
    read_csv_files,
    read_typed_csv,
    with_row_numbers,
    write_sorted_csv,
)
from tests.helpers import row_multiset, write_text

CSV_HEADERS = {"name": "Journal title", "code": "Code, short"}
BODIES = [
    'Journal title,Other,"Code, short"\nplain,x,1\n\n"a ""b"", c",,"2"\n" two\nlines ",x,""\n,,\nshort\n#hash,x,3',
    '\ufeff"Code, short",Journal title\r\n4,back\\\r\n\r\n5,"ends\\"\r\n 6 , padded \r\n7,5" disk,surplus\r\n',
    '\n"Two\nlines",Journal title\nx,no code\nx,no code\nx,""""\ny,"a\r\nb"\n',
    'Journal title,"Code, short"\r\n"c\r\nd",8\r\n"e\nf",9\n岚,10\r\n   \r\n',
    "Journal title\n",
    'Journal title,"Code, short"\n"\r",11\n"ends in\r",12\n',
    "\r\n" + "other," * 20 + "Journal title\r\n" + "," * 20 + "far right\r\n",
    "",
]


def expected_records():
    for body in BODIES:
        header, *records = [
            row
            for row in csv.reader(io.StringIO(body.lstrip("\ufeff"), newline=""))
            if row
        ] or [[]]
        for record in records:
            yield tuple(
                dict(zip(header, record)).get(column) or None
                for column in CSV_HEADERS.values()
            )


def test_parse_csv_bodies_matches_stdlib_csv(spark):
    bodies = create_dataframe(
        spark, [(body,) for body in [*BODIES, None]], struct_of(body=TEXT)
    )
    assert row_multiset(parse_csv_bodies(bodies, CSV_HEADERS)) == row_multiset(
        expected_records()
    )


def test_plain_and_gzip_files_are_read_with_per_file_headers(spark, tmp_path):
    for i, body in enumerate(BODIES):
        write_text(tmp_path / f"{i}.csv", body)
        write_text(tmp_path / "packed" / f"{i}.csv.gz", body)
    assert row_multiset(read_csv_files(spark, tmp_path, CSV_HEADERS)) == row_multiset(
        2 * list(expected_records())
    )


@pytest.mark.parametrize("name", ["download.csv", "download.csv.gz"])
@pytest.mark.parametrize("fillers", [15, 63])
def test_columns_after_blank_column_are_read(
    spark, make_source, tmp_path, monkeypatch, name, fillers
):
    header = "other," * fillers + "," + ",".join(directory.HEADINGS.values())
    write_text(
        tmp_path / "in" / name,
        f"{header}\n{'x,' * fillers},Annals,,1234-5678,,2001,CC BY\n",
    )
    monkeypatch.setattr(
        csv_files,
        "_records_by_position",
        parse_spy := Mock(wraps=csv_files._records_by_position),
    )
    source = make_source(doaj_journals=[{"title": "Old", "issn": "1234-5678"}])
    synced_df = directory.sync_journal_directory(spark, source, files=tmp_path / "in")
    assert row_multiset(synced_df) == row_multiset(
        [("Annals", None, "1234-5678", None, 2001, "CC BY", "updated")]
    )
    assert parse_spy.call_count == 1


def test_reads_multiline_header_with_widest_line_last(spark, tmp_path):
    write_text(
        tmp_path / "tall.csv",
        '"'
        + "line\n" * 20
        + '",'
        + "," * 70
        + "Journal title\n"
        + "," * 71
        + "found\n",
    )
    assert row_multiset(read_csv_files(spark, tmp_path, CSV_HEADERS)) == row_multiset(
        [("found", None)]
    )


def test_sorted_csv_round_trip_preserves_values_and_order(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    names = [
        'a "b", c',
        "back\\",
        '\\"',
        " padded ",
        "",
        None,
        "null",
        "two\nlines",
        "a\r\nb\r",
        "#",
        "岚😀",
        '"',
    ]
    rows = [
        (f"{prefix}{number:02d}", name, number)
        for prefix in "#Z～😀"
        for number, name in enumerate(names)
    ]
    df = create_dataframe(
        spark, rows[::-1], struct_of(key=TEXT, name=TEXT, number=LONG)
    )
    write_sorted_csv(df, ["key"], f"{tmp_path}/out")
    assert len(list((tmp_path / "out").glob("*.csv"))) > 1
    loaded_df = with_row_numbers(read_typed_csv(spark, tmp_path / "out", df.schema))
    assert row_multiset(loaded_df) == row_multiset(
        (row_number, key, name or None, number)
        for row_number, (key, name, number) in enumerate(rows, 1)
    )


def test_headerless_file_is_loaded_by_position(spark, tmp_path):
    write_text(tmp_path / "counts.csv", 'a,1\n"x ""y"", z",\n')
    loaded_df = read_typed_csv(
        spark, tmp_path, struct_of(name=TEXT, count=LONG), header=False
    )
    assert row_multiset(loaded_df) == row_multiset([("a", 1), ('x "y", z', None)])


@pytest.mark.parametrize("record", ["a,many", "a", "a,1,surplus"])
def test_load_fails_on_malformed_record(spark, tmp_path, record):
    write_text(tmp_path / "bad.csv", f"name,count\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_typed_csv(spark, tmp_path, struct_of(name=TEXT, count=LONG)).collect()
