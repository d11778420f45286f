import random
from datetime import datetime

import pytest

from greengold.plans.registries import archive, directory
from greengold.schemas import TABLE_SCHEMAS
from greengold.session import create_dataframe
from greengold.sources.sinks import TooFewRowsError
from greengold.sources.store import Store
from tests.helpers import AS_OF, ago, row_multiset, write_text


def download_rows(feed, *bodies):
    return [
        {"download_id": i, "feed": feed, "fetched_at": AS_OF, "body": body}
        for i, body in enumerate(bodies)
    ]


def first_matching_rule(existing, incoming):
    """Return the priority and name of the first rule that matches the two journals, or None."""
    for priority, (name, field_index) in enumerate(
        (("issn", 2), ("e_issn", 3), ("title", 0))
    ):
        applies = name != "title" or not any((*existing[2:4], *incoming[2:4]))
        if (
            applies
            and existing[field_index] is not None
            and existing[field_index] == incoming[field_index]
        ):
            return priority, name
    return None


def test_journal_matching_and_merging_agree_with_brute_force(spark):
    rng = random.Random(3)

    def make_random_journal():
        issns = [
            rng.choice([None, None, "hot", str(rng.randrange(40))]) for _ in range(2)
        ]
        return (
            rng.choice([None, *"abcdefgh"]),
            rng.choice([None, "alt"]),
            *issns,
            rng.choice([None, 1, 2]),
            "CC BY",
        )

    existing = [make_random_journal() for _ in range(70)]
    incoming = [make_random_journal() for _ in range(70)]
    expected_matches, expected_merged = [], []
    for old in existing:
        candidates = [
            (rule, new) for new in incoming if (rule := first_matching_rule(old, new))
        ]
        expected_matches += [
            (old[0], *old[2:5], new[0], *new[2:5], rule[1]) for rule, new in candidates
        ]
        if candidates:
            _, new = min(
                candidates,
                key=lambda match: (
                    match[0],
                    [(value is None, value) for value in match[1]],
                ),
            )
            expected_merged.append((*new[:2], *old[2:4], *new[4:], "updated"))
    identifiable = [new for new in incoming if any((new[0], *new[2:4]))]
    expected_merged += [
        (*new, "inserted")
        for new in identifiable
        if not any(first_matching_rule(old, new) for old in existing)
    ]
    input_dfs = [
        create_dataframe(spark, rows, TABLE_SCHEMAS["doaj_journals"])
        for rows in (existing, incoming)
    ]
    assert row_multiset(directory.journal_matches(*input_dfs)) == row_multiset(
        expected_matches
    )
    assert row_multiset(directory.merge_directory(*input_dfs)) == row_multiset(
        expected_merged
    )


def test_directory_and_change_log_are_updated_atomically(
    spark, make_source, target, tmp_path, monkeypatch
):
    source = make_source(
        doaj_journals=[{"title": "Old", "issn": "1", "e_issn": "2", "year": 2010}] * 2
    )
    csv_path = tmp_path / "directory.csv.gz"
    write_text(
        csv_path, ",".join(directory.HEADINGS.values()) + "\nNew,,9,2,2012,CC BY\n"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(directory, "log_entries", lambda *_: 1 / 0)
        directory.sync_journal_directory(
            spark, source, target, as_of=AS_OF, files=csv_path
        )
    assert not Store(spark, source, target).has(directory.DIRECTORY)
    synced_df = directory.sync_journal_directory(
        spark, source, target, as_of=AS_OF, files=csv_path
    )
    assert row_multiset(synced_df) == row_multiset(
        [("New", None, "1", "2", 2012, "CC BY", "updated")] * 2
    )
    change_log_df = directory.log_directory_year_changes(
        spark, source, target, as_of=AS_OF
    ).drop("update_time")
    assert row_multiset(change_log_df) == row_multiset(
        [("1", 2010, 2012), ("2", 2010, 2012)] * 4 + [("XXXX-XXXX", None, None)]
    )


def test_truncated_download_does_not_overwrite_lookup_table(
    spark, make_source, target, tmp_path
):
    body = "PMCID,DOI,Release Date\r\nPMC1,10.1/Ä,live\r\nPMC2,,\r\n"
    source = make_source(saved_downloads=download_rows("pmc_ids", body))
    expected = [("10.1/ä", "pmc1", "live"), (None, "pmc2", None)]
    assert row_multiset(
        archive.load_pmc_lookup(spark, source, target, as_of=ago(days=1))
    ) == row_multiset(expected)
    write_text(tmp_path / "ids.csv", "PMCID,DOI,Release Date\r\n")
    with pytest.raises(TooFewRowsError):
        archive.load_pmc_lookup(
            spark, source, target, as_of=AS_OF, files=tmp_path / "ids.csv"
        )
    assert row_multiset(
        Store(spark, source, target).read("pmcid_lookup")
    ) == row_multiset(expected)


def test_malformed_search_pages_are_reported(spark, make_source, target, caplog):
    valid_pages = [
        '{"esearchresult": {"idlist": ["7", 7, " 9", 1.50, true, null, ["8"]]}}',
        '{"esearchresult": {"idlist": []}}',
    ]
    malformed_pages = [
        '{"error": "busy"}',
        '{"esearchresult": {"idlist": "7"}}',
        "<html>",
        None,
    ]
    source = make_source(
        saved_downloads=download_rows("pmc_search", *valid_pages, *malformed_pages)
    )
    loaded_df = archive.load_pmc_published_versions(spark, source, target, as_of=AS_OF)
    assert row_multiset(loaded_df) == row_multiset(["pmc7", "pmc7", "pmc 9", "pmc1.50"])
    assert row_multiset(
        Store(spark, source, target).read(archive.UNREADABLE_PAGES), "body"
    ) == row_multiset(malformed_pages)
    assert "4 search pages" in caplog.text


def test_existing_ids_keep_their_publication_dates(spark, make_source, target):
    def make_record(record_id, year, endpoint="ep-archive"):
        pmh_id = f"oai:archive.example:{record_id}"
        return {
            "endpoint_id": endpoint,
            "pmh_id": pmh_id,
            "record_timestamp": datetime(year, 1, 1),
        }

    downloads = download_rows(
        "pmc_ids",
        "PMCID,Release Date\nPMC1,live\nPMC2,live\nPMC2,live\nPMC3,2025-01-01\n",
    )
    source = make_source(saved_downloads=downloads, page_new=[make_record(1, 2020)])
    archive.load_pmc_published_dates(spark, source, target, as_of=AS_OF)
    next_batch = [
        make_record(1, 2023),
        make_record(2, 2023),
        make_record(2, 2021, "elsewhere"),
        make_record(3, 2023),
    ]
    for _ in range(2):
        source = make_source(saved_downloads=downloads, page_new=next_batch)
        dates_df = archive.load_pmc_published_dates(spark, source, target, as_of=AS_OF)
    assert row_multiset(
        dates_df, "pmcid", "year(published_date)", "run_no"
    ) == row_multiset([("pmc1", 2020, 1)] + [("pmc2", 2023, 2)] * 2)
