"""Small adversarial tables sampled from edge-case values to force key collisions and boundary timestamps.

All data, including the malformed text, is synthetic.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from pyspark.sql.types import ArrayType, StructType

from greengold.operators.articles import RESPONSE_SCHEMA
from greengold.plans.health.queues import PAUSED_QUEUES, RECORD_QUEUES
from greengold.plans.registries import archive, directory
from greengold.schemas import (
    AUTHOR_SCHEMA,
    DATE,
    DOUBLE,
    FLAG,
    INT,
    LONG,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
)
from tests.helpers import AS_OF, ago, request_line

DOIS = [
    "",
    " ",
    "10.1/É",
    "10.1/é",
    "10.1/a ",
    "null",
    *(f"10.1/{suffix}" for suffix in "aAbBcdefghijklmnopqrstuvwxyz"),
]
ISSNS = ["", "x", " 1000-001x", "1000-001X", *(f"{1000 + i}-0000" for i in range(25))]
STATUSES = ["closed", "closed", "closed", "gold", "green", "Closed", "null", ""]
TEXTS = [
    "",
    " ",
    'a "b", c',
    "back\\",
    "\\\\n",
    "two\nlines",
    "a\r\nb",
    "[1]",
    "{",
    "1.50",
    "岚😀",
    "～",
    "\t#",
]
PUBLISHERS = [
    "Elsevier",
    "elsevieré",
    "Wiley_",
    "Taylor & Francis",
    "taylor francis",
    "SAGE Publications",
    "MDPI",
    "",
]
TIME_BOUNDARIES = [
    ago(hours=hours)
    for hours in (-32, 0, 1, 2, 8, 24, 48, 72, 168, 184, 216, 336, 384, 385, 720)
]
TIMES = [
    boundary + timedelta(microseconds=offset)
    for boundary in TIME_BOUNDARIES
    for offset in (-1, 0, 1)
]
TIMES += [
    datetime(999, 1, 1),
    datetime(1043, 1, 1),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 5),
]
TIMES += [
    datetime(2022, 1, 1),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(9000, 1, 1),
]
LOG_DAYS = [
    "2018-12-31",
    "2019-08-16",
    "2019-08-17",
    *(f"2024-01-{day}" for day in (13, 14, 17, 24, 29, 30)),
]

VALUES_BY_COLUMN = {
    **dict.fromkeys(("id", "doi"), DOIS),
    **dict.fromkeys(("issn", "e_issn"), ISSNS + [None] * 9),
    **dict.fromkeys(("oa_status", "oa_status_before", "oa_status_after"), STATUSES),
    "journal_issn_l": ISSNS[:7],
    "journal_issns": [
        ",",
        *(f"{first}, {second}," for first, second in zip(ISSNS, ISSNS[3:])),
    ],
    "publisher": PUBLISHERS,
    "year": [
        "2020",
        "2021",
        "2022",
        "2024",
        "2025",
        "7",
        "007",
        "0",
        "",
        "-1",
        "2020 ",
        "12345",
    ],
    "endpoint_id": ["ep-archive", "ep-archive", "", "a", "A", "😀", "～"],
    "host_type": ["repository", "publisher"],
    "error": [
        "",
        " ",
        "status_code=403",
        "status\ncode=403",
        "status😀code=403",
        "STATUS_CODE=403",
    ],
    "queue_name": [
        *PAUSED_QUEUES,
        *RECORD_QUEUES,
        "endpoint",
        "unknown",
        *["pub_queue", "pub_refresh_queue"] * 3,
    ],
    "pmh_id": [f"oai:archive.example:{suffix}" for suffix in ("", 1, 2, 3)],
    "pmcid": ["PMC", "PMC1", "pmc1", "1", "PMC2pmc", "PMC3"],
    "release_date": ["live", "live", "Live", "2025-01-01"],
}
VALUES_BY_TYPE = {
    TEXT: TEXTS,
    TIME: TIMES,
    DATE: [date(1, 1, 1), date(2020, 2, 29), date(2021, 5, 1), date(9999, 12, 31)],
    FLAG: [True, False],
    INT: [-1, 0, 200, 200, 2020, 2021],
    LONG: [-1, 2, 2**62],
    DOUBLE: [-0.0, 0.0, 1.0, 1.5, float("inf")],
}


class RowGenerator(random.Random):
    def value(self, data_type, column=""):
        if self.random() < 0.08:
            return None
        if isinstance(data_type, StructType):
            return self.row(data_type)
        if isinstance(data_type, ArrayType):
            return [
                self.value(data_type.elementType)
                for _ in range(self.choice([0, 1, 1, 2, 12]))
            ]
        return self.choice(
            VALUES_BY_COLUMN.get(column, TEXTS)
            if data_type == TEXT
            else VALUES_BY_TYPE[data_type]
        )

    def row(self, schema):
        return {field.name: self.value(field.dataType, field.name) for field in schema}

    def as_json(self, value):
        """Make ``value`` JSON-serializable, occasionally dropping keys or substituting a mistyped value."""
        if self.random() < 0.03:
            return self.choice(
                [[], {}, ["x"], {"url": "x"}, "TRUE", "2020-02-30", 5, 2.5, True]
            )
        if isinstance(value, dict) and list(value) == AUTHOR_SCHEMA.names:
            value = dict(
                zip(("given", "family", "ORCID", "authenticated-orcid"), value.values())
            )
        if isinstance(value, dict):
            return {
                key: self.as_json(item)
                for key, item in value.items()
                if self.random() < 0.97
            }
        if isinstance(value, list):
            return [self.as_json(item) for item in value]
        return value.isoformat() if isinstance(value, date) else value

    def document(self, value, **json_options):
        return self.damaged(
            json.dumps(
                self.as_json(value), ensure_ascii=self.random() < 0.5, **json_options
            )
        )

    def damaged(self, text):
        return self.choice(
            [text] * 25 + ["", " \t", text[:-3], text[1:], text + "}", f" {text} "]
        )

    def csv_body(self, headers):
        columns = self.sample([*headers, "other"], len(headers) + 1)
        body = io.StringIO()
        writer = csv.writer(
            body,
            lineterminator=self.choice(["\n", "\r\n"]),
            quoting=self.choice([0, 1]),
        )
        writer.writerow(headers.get(name, name) for name in columns)
        for _ in range(15):
            writer.writerow(
                [self.value(TEXT, name) for name in columns][
                    : self.choice([0, 2, 9, 9, 9, 9])
                ]
            )
        return body.getvalue()

    def log_row(self):
        day = self.choice(LOG_DAYS)
        hour = self.choice(["00", "00", "23", "24", "7"])
        line = request_line(
            self.choice(TIMES).isoformat(" ", "seconds"), self.choice(DOIS)
        )
        return {
            "file_path": f"logs/{self.choice(['', f'dt={day}/', f'dt={day}/'])}{day}-{hour}.tsv.gz",
            "delivered_at": self.choice(TIMES),
            "line": self.damaged(
                line + self.choice(["", "", "", "\r", ' "doi": "10.1/b"'])
            ),
        }


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    generator = RowGenerator(seed)
    tables = {
        name: [generator.row(schema) for _ in range(200)]
        for name, schema in TABLE_SCHEMAS.items()
    }
    ids = DOIS + [f"10.2/{i}" for i in range(100)]
    tables["pub"] = [row | {"id": doi} for doi, row in zip(ids, tables["pub"])]
    for row in tables["pub"]:
        if row["response_jsonb"]:
            row["response_jsonb"] = generator.document(
                generator.row(RESPONSE_SCHEMA), indent=generator.choice([None, 1])
            )
            row["crossref_api_raw_new"] = generator.document(
                {"reference": [{"DOI": doi} for doi in generator.sample(DOIS, 3)]}
            )
    # Distinct records never share a source document, so ties between versions always resolve deterministically.
    for row in tables["api_history"]:
        if row["record"]:
            row["record"][
                "json_data"
            ] = f"{generator.choice(TEXTS)}{generator.random()}"
    tables["daily_export_dates"] = [
        row | {"id": doi} for doi, row in zip(ids[::2], tables["daily_export_dates"])
    ]
    tables["api_changes"] = [
        {
            "dump_time": AS_OF
            + timedelta(
                days=generator.choice([0, 1, 5]), microseconds=generator.choice([0, 10])
            ),
            "data": generator.document(
                generator.row(RESPONSE_SCHEMA) | {"Extra": 1}
            ).replace("\\", "\\\\"),
        }
        for _ in range(300)
    ]
    tables["doaj_journals"] = tables["doaj_journals"][:30]
    tables["page_new"] = [
        row | {"page_id": page_id} for page_id, row in enumerate(tables["page_new"])
    ]
    tables["pdf_url"] = [row for row in tables["pdf_url"] if row["url"] is not None]
    tables["work_queues"] = [
        row
        for row in tables["work_queues"]
        if None not in (row["id"], row["queue_name"])
    ]
    tables["work_queues"] += [
        {
            "id": day,
            "queue_name": "log_retrieval_run",
            "started": generator.choice(TIMES),
        }
        for day in LOG_DAYS * 3
    ]
    tables["request_logs"] = [generator.log_row() for _ in range(600)]
    body_factories = {
        "journal_directory": lambda: generator.csv_body(directory.HEADINGS),
        "pmc_ids": lambda: generator.csv_body(archive.CSV_HEADERS),
        "pmc_search": lambda: generator.document(
            {"esearchresult": {"idlist": ["1", 3, " 2", None]}}
        ),
        "proxy_stats": lambda: generator.document(
            {"results": [{"clean": generator.choice([25, -25, "25", 2.5, 2**40])}, {}]}
        ),
    }
    tables["saved_downloads"] = [
        {
            "download_id": download_id,
            "feed": feed,
            "fetched_at": generator.choice(TIMES),
            "body": body_factories[feed](),
        }
        for download_id, feed in enumerate(
            [*body_factories] * 4 + ["proxy_stats"] * 20, start=-3
        )
    ]
    return tables
