"""Extract the main text of web pages using wrapper induction.

Each host's pages are hash-partitioned into cohorts of bounded size. A wrapper is induced from all pages in a cohort
and then applied to them (see ``wrappers``). The HTML is shuffled once and parsed once, and heavily skewed hosts are
split across as many tasks as needed.
"""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greengold.llm.dom import parse_html
from greengold.llm.tasks import (
    Batches,
    rows_to_batches,
    map_batches,
    iter_rows,
    text_or_empty,
)
from greengold.llm.wrappers import extract_articles
from greengold.operators.joins import size_aware_lookup_join

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_TEXTS_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())]
)


def extract_main_text(
    pages: DataFrame,
    *,
    cohort_pages: int = 64,
    cohort_chars: int = 8 * 2**20,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return ``page_id, url, text`` for each row of ``pages``, where ``text`` has one article block per line.

    Cohorts average at most ``cohort_pages`` pages and are split once they reach ``cohort_chars`` characters of HTML.
    Rows are assigned to cohorts by hash, so the result does not depend on input partitioning.

    Null or empty HTML and pages without an article produce empty text. Pages whose URL is null or has no host are
    processed individually. The output has one row per input row, and duplicate pages do not cause their article to
    be classified as template content. Other columns are ignored, and empty input produces empty output.
    """
    pages_df = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).cast("string").alias("url"),
        F.make_valid_utf8(text_or_empty(html_column)).alias("html"),
    ).withColumn(
        "host", F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    )
    cohort_counts_df = pages_df.groupBy("host").agg(
        F.expr(f"ceil(count(*) / {cohort_pages}) AS cohorts")
    )
    salted_df = size_aware_lookup_join(
        pages_df, cohort_counts_df.filter("cohorts > 1"), ["host"], "left"
    ).selectExpr(
        "host",
        "pmod(xxhash64(page_id, url, html), coalesce(cohorts, 1)) AS cohort",
        "page_id",
        "url",
        "html",
    )

    def extract_texts(batches: Batches) -> Iterator[tuple]:
        for cohort in _batch_pages_by_host(iter_rows(batches), cohort_chars):
            page_ids, urls, html_docs = zip(*cohort)
            yield from zip(
                page_ids,
                urls,
                extract_articles([parse_html(html) for html in html_docs]),
            )

    sorted_df = salted_df.repartition("host", "cohort").sortWithinPartitions(
        *salted_df.columns
    )
    return map_batches(
        sorted_df,
        lambda batches: rows_to_batches(
            extract_texts(batches), _TEXTS_SCHEMA, lambda row: len(row[2])
        ),
        _TEXTS_SCHEMA,
    )


def _batch_pages_by_host(rows: Iterator[tuple], max_chars: int) -> Iterator[list[list]]:
    for (host, _), group in groupby(rows, lambda row: row[:2]):
        cohort, num_chars = [], 0
        for _, _, *page in group:
            cohort.append(page)
            num_chars += len(page[-1]) + 1000
            if not host or num_chars >= max_chars:
                yield cohort
                cohort, num_chars = [], 0
        if cohort:
            yield cohort
