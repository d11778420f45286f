"""Schema definitions. All timestamps are UTC and stored without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def struct_of(*fields: StructField, **extra_fields: DataType) -> StructType:
    """Build a struct from ``fields`` followed by one nullable field per keyword argument."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in extra_fields.items()),
        ]
    )


# An open-access copy of an article, hosted by its publisher or by a repository ("endpoint").
LOCATION_SCHEMA = struct_of(
    updated=TIME,
    url=TEXT,
    url_for_pdf=TEXT,
    url_for_landing_page=TEXT,
    evidence=TEXT,
    license=TEXT,
    version=TEXT,
    host_type=TEXT,
    is_best=FLAG,
    pmh_id=TEXT,
    endpoint_id=TEXT,
    oa_date=DATE,
)

AUTHOR_SCHEMA = struct_of(given=TEXT, family=TEXT, orcid=TEXT, authenticated_orcid=FLAG)

ARTICLE_SCHEMA = struct_of(
    doi=TEXT,
    doi_url=TEXT,
    is_oa=FLAG,
    oa_status=TEXT,
    best_oa_location=LOCATION_SCHEMA,
    first_oa_location=LOCATION_SCHEMA,
    oa_locations=ArrayType(LOCATION_SCHEMA),
    data_standard=LONG,
    title=TEXT,
    year=TEXT,
    journal_is_oa=FLAG,
    journal_is_in_doaj=FLAG,
    journal_issns=TEXT,
    journal_issn_l=TEXT,
    journal_name=TEXT,
    publisher=TEXT,
    published_date=DATE,
    updated=TIME,
    genre=TEXT,
    z_authors=ArrayType(AUTHOR_SCHEMA),
    json_data=TEXT,
)

ARTICLE_COLUMNS = tuple(ARTICLE_SCHEMA.names)

# History records have the same fields, with ``first_oa_location`` moved to the end.
HISTORY_RECORD_SCHEMA = struct_of(
    *(field for field in ARTICLE_SCHEMA if field.name != "first_oa_location"),
    first_oa_location=LOCATION_SCHEMA
)

REQUEST_SCHEMA = struct_of(day=DATE, time=TIME, doi=TEXT)

# Schemas of the jobs' input tables.
TABLE_SCHEMAS = {
    "pub": struct_of(
        id=TEXT,
        updated=TIME,
        last_changed_date=TIME,
        response_jsonb=TEXT,
        crossref_api_raw_new=TEXT,
        scrape_updated=TIME,
        scrape_evidence=TEXT,
        scrape_license=TEXT,
        scrape_pdf_url=TEXT,
        scrape_metadata_url=TEXT,
    ),
    "api_live": ARTICLE_SCHEMA,
    "api_history": struct_of(doi=TEXT, updated=TIME, record=HISTORY_RECORD_SCHEMA),
    "api_changes": struct_of(dump_time=TIME, data=TEXT),
    "daily_export_dates": struct_of(id=TEXT, last_exported_update=TIME),
    "doaj_journals": struct_of(
        title=TEXT, alt_title=TEXT, issn=TEXT, e_issn=TEXT, year=INT, license=TEXT
    ),
    "saved_downloads": struct_of(
        download_id=LONG, feed=TEXT, fetched_at=TIME, body=TEXT
    ),
    "page_new": struct_of(
        page_id=LONG,
        endpoint_id=TEXT,
        pmh_id=TEXT,
        record_timestamp=TIME,
        error=TEXT,
        scrape_updated=TIME,
        scrape_version=TEXT,
        scrape_license=TEXT,
        scrape_pdf_url=TEXT,
        scrape_metadata_url=TEXT,
    ),
    "pdf_url": struct_of(url=TEXT, is_pdf=FLAG, http_status=INT, last_checked=TIME),
    "pub_refresh_result": struct_of(
        id=TEXT, refresh_time=TIME, oa_status_before=TEXT, oa_status_after=TEXT
    ),
    "work_queues": struct_of(
        id=TEXT, queue_name=TEXT, started=TIME, finished=TIME, priority=DOUBLE
    ),
    "request_logs": struct_of(file_path=TEXT, delivered_at=TIME, line=TEXT),
}
