"""Sync the Directory of Open Access Journals (DOAJ) from the CSV in ``files``, or else in ``saved_downloads``.

The directory has no primary key. A stored journal matches a downloaded one if they share the print ISSN,
share the online ISSN, or have no ISSN at all and share the title. Joining on that OR condition would require
a nested loop join, so :data:`_MATCH_KEYS` expresses it as two equi-join keys.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.text import parse_year
from greengold.functions.times import DEFAULT_AS_OF, needs_run_time
from greengold.operators.balance import repeat_rows
from greengold.operators.change_log import log_entries, find_year_changes
from greengold.operators.joins import lookup_join, tiled_join
from greengold.schemas import TABLE_SCHEMAS, TEXT, struct_of
from greengold.sources.csv_files import read_csv_download
from greengold.sources.scratch import stage
from greengold.sources.store import Store

DIRECTORY = "doaj_journals"
YEAR_CHANGES = "doaj_year_changes"

# Maps directory columns to their headers in the downloaded CSV.
HEADINGS = {
    "title": "Journal title",
    "alt_title": "Alternative title",
    "issn": "Journal ISSN (print version)",
    "e_issn": "Journal EISSN (online version)",
    "year": "When did the journal start to publish all content using an open license?",
    "license": "Journal license",
}

# Join keys in priority order. The title is used only when both ISSNs are null, so it can share the print ISSN key.
_MATCH_KEYS = (
    "coalesce('issn:' || issn, IF(e_issn IS NULL, 'title:' || title, NULL))",
    "'e_issn:' || e_issn",
)


def read_downloaded_journals(store: Store, files: str | None) -> DataFrame:
    """Read the directory columns from the downloaded CSV. Years that are not plain numbers become null."""
    return read_csv_download(store, "journal_directory", HEADINGS, files).withColumn(
        "year", parse_year("year")
    )


def journal_matches(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per matching pair of stored and downloaded journals, with its highest-priority match rule."""

    def explode_match_keys(journals: DataFrame, prefix: str) -> DataFrame:
        columns = [
            f"{name} AS {prefix}_{name}" for name in ("title", "issn", "e_issn", "year")
        ]
        return journals.selectExpr(
            f"stack(2, {', '.join(_MATCH_KEYS)}) AS key", *columns
        ).filter("key IS NOT NULL")

    pairs = tiled_join(
        explode_match_keys(stored, "stored"), explode_match_keys(feed, "feed"), ["key"]
    )
    matches = pairs.selectExpr(
        "* EXCEPT (key)", "substring_index(key, ':', 1) AS matched_on"
    )
    return matches.filter(
        "matched_on = 'issn' OR (stored_issn = feed_issn) IS NOT TRUE"
    )


def merge_directory(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge ``feed`` into the stored directory, labelling each resulting row with its ``action``.

    Matched journals keep their ISSNs and take the other columns from the best feed record. Unmatched journals are
    deleted and unmatched feed records inserted. Candidates are deduplicated by key first to avoid join fan-out.
    """
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in HEADINGS)
    best_candidate = F.expr(
        f"min_by(struct(title, alt_title, year, license), struct({nulls_last})) AS candidate"
    )
    matched = stored.withColumn("record", F.lit(None))
    inserts = feed.filter("coalesce(title, issn, e_issn) IS NOT NULL")
    for key in map(F.expr, _MATCH_KEYS):
        candidates = (
            feed.filter(key.isNotNull()).groupBy(key.alias("key")).agg(best_candidate)
        )
        matched = lookup_join(
            matched.withColumn("key", key), candidates, ["key"], "left"
        )
        matched = matched.selectExpr(
            "issn", "e_issn", "title", "coalesce(record, candidate) AS record"
        )
        inserts = lookup_join(
            inserts.withColumn("key", key),
            stored.select(key.alias("key")).distinct(),
            ["key"],
            "left_anti",
        )
    updates = matched.filter("record IS NOT NULL").selectExpr(
        "issn", "e_issn", "record.*", "'updated' AS action"
    )
    return inserts.selectExpr(*HEADINGS, "'inserted' AS action").unionByName(updates)


def directory_year_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``issn, old_year, new_year`` for rows that match on print or online ISSN but differ in year.

    A duplicate ISSN pairs each of its old rows with each new one. ``copies`` holds the number of those pairs,
    so that the stored change log does not grow quadratically.
    """

    def unpivot_issns(journals: DataFrame) -> DataFrame:
        unpivoted = journals.selectExpr(
            "stack(2, 'print', issn, 'online', e_issn) AS (edition, issn)", "year"
        )
        return unpivoted.filter("issn IS NOT NULL")

    return find_year_changes(
        unpivot_issns(old), unpivot_issns(new), ["edition", "issn"]
    ).drop("edition")


def read_directory_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Read the six directory columns from the downloaded CSV, selecting them by header."""
    return read_downloaded_journals(Store(spark, source, target), files)


def match_journals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """List all matches between stored and downloaded journals, to review ambiguous ones before a sync."""
    store = Store(spark, source, target)
    return journal_matches(
        store.read(DIRECTORY), read_downloaded_journals(store, files)
    )


@needs_run_time
def sync_journal_directory(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    files: str | None = None,
) -> DataFrame:
    """Merge the download into the stored directory and log OA start year changes. Returns the directory."""
    store = Store(spark, source, target)
    _sync_once(store, files, as_of)
    return store.read_run(
        DIRECTORY, as_of, struct_of(*TABLE_SCHEMAS[DIRECTORY], action=TEXT)
    )


@needs_run_time
def log_directory_year_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    files: str | None = None,
) -> DataFrame:
    """Return the OA start year changes from the ``as_of`` sync, running that sync first if needed."""
    store = Store(spark, source, target)
    _sync_once(store, files, as_of)
    return repeat_rows(store.read_run(YEAR_CHANGES, as_of), "copies")


def _sync_once(store: Store, files: str | None, as_of: datetime) -> None:
    if store.has(DIRECTORY, as_of):
        return
    stored = store.read(DIRECTORY)
    feed = read_downloaded_journals(store, files)
    with store.commit(as_of) as commit:
        # Stage the feed because the merge scans it several times. Records read from files are already materialized.
        commit.replace(
            DIRECTORY, merge_directory(stored, feed if files else stage(feed))
        )
        changes = directory_year_changes(stored, commit.read(DIRECTORY))
        commit.append(
            YEAR_CHANGES, log_entries(changes, "issn", as_of).fillna({"copies": 1})
        )
