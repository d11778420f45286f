"""Read directories of line-delimited text files."""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from greengold.session import get_shuffle_partitions

# Once decompressed, a gzip file of this size is about the most that a single task should parse.
LARGE_GZIP_BYTES = 16 * 2**20


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, *columns: Column
) -> DataFrame:
    """Read all lines under ``path`` and select ``columns``, which may reference ``value`` and ``_metadata``.

    Gzip is not splittable, so lines from large gzip files are repartitioned right after decompression. Other
    lines are not shuffled. Files are classified by their metadata, without being opened.
    """
    lines = reader.text(str(path), lineSep="\n", recursiveFileLookup=True)
    is_large_gzip = F.expr(
        f"endswith(_metadata.file_name, '.gz') AND _metadata.file_size > {LARGE_GZIP_BYTES}"
    )
    repartitioned = (
        lines.filter(is_large_gzip)
        .select(*columns)
        .repartition(get_shuffle_partitions(lines.sparkSession))
    )
    return lines.filter(~is_large_gzip).select(*columns).union(repartitioned)
