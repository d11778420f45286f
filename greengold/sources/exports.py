"""Exports, written as directories of gzipped JSON Lines files, and their manifests.

An export's part files are compressed in parallel and can be concatenated into a single valid gzip file.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from greengold.functions.text import is_not_blank, replace_line_breaks
from greengold.functions.times import format_file_timestamp, to_naive_utc
from greengold.schemas import LONG, TEXT, TIME, struct_of
from greengold.session import create_dataframe
from greengold.sources.files import Folder
from greengold.sources.store import Store

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = struct_of(export_name=TEXT, updated=TIME, lines=LONG, bytes=LONG)

_SIZE_AGGREGATES = (
    "count(*) AS lines",
    "coalesce(sum(octet_length(line) + 1), 0) AS bytes",
)


def output_folder(store: Store, output: str | None) -> Folder:
    """Return the export directory for downstream systems: ``output`` if given, otherwise ``<target>/exports``."""
    return Folder(store.spark, output or f"{store.target}/exports")


def measure_lines(lines: DataFrame) -> Row:
    """Return the number of ``lines`` and their uncompressed size in ``bytes``, including line endings."""
    return lines.selectExpr(*_SIZE_AGGREGATES).collect()[0]


@dataclass(frozen=True)
class Export:
    """The export for a single run. ``manifest`` is the name of the table that lists exports of this type."""

    store: Store
    output: str | None
    manifest: str
    prefix: str
    as_of: datetime

    @property
    def name(self) -> str:
        return f"{self.prefix}_{format_file_timestamp(self.as_of)}.jsonl.gz"

    def publish(self, documents: DataFrame, column: str) -> None:
        """Write each non-blank document as one line, then record the export in its manifest.

        Idempotent: a rerun skips any step that has already completed.
        """
        if self.store.has(self.manifest, self.as_of) and self._folder().holds(
            self.name
        ):
            return
        observation = Observation()
        lines = documents.filter(is_not_blank(column)).select(
            replace_line_breaks(column).alias("line")
        )
        lines = lines.observe(observation, *map(F.expr, _SIZE_AGGREGATES))
        if self._folder().publish(
            self.name, lambda path: lines.write.text(path, compression="gzip")
        ):
            metrics = observation.get
        else:
            metrics = measure_lines(self.lines())
        log.info(
            "%s holds %d lines and %d bytes",
            self.name,
            metrics["lines"],
            metrics["bytes"],
        )
        if not self.store.has(self.manifest, self.as_of):
            self._enter(metrics["lines"], metrics["bytes"])

    def lines(self) -> DataFrame:
        """Read the published export as ``export_name, line``."""
        text = self.store.spark.read.text(
            f"{self._folder().path}/{self.name}", lineSep="\n"
        )
        return text.select(
            F.lit(self.name).alias("export_name"), F.col("value").alias("line")
        )

    def _folder(self) -> Folder:
        return output_folder(self.store, self.output)

    def _enter(self, line_count: int, byte_count: int) -> None:
        entry = create_dataframe(
            self.store.spark,
            [(self.name, to_naive_utc(self.as_of), line_count, byte_count)],
            MANIFEST_SCHEMA,
        )
        with self.store.commit(self.as_of) as commit:
            commit.append(self.manifest, entry)
