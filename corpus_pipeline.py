"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages but the last preserve the input columns. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.llm.decontamination import find_contamination
from greengold.llm.language_id import (
    LETTER_PATTERN,
    identify_languages,
    train_language_model,
)
from greengold.llm.packing import pack_documents, explode_pieces
from greengold.llm.pseudonyms import pseudonymize
from greengold.llm.queries import is_held_out, get_pseudonym_key, read_table
from greengold.llm.simhash import drop_near_duplicates
from greengold.operators.balance import ensure_parallelism
from greengold.session import build_session
from greengold.sources.scratch import stage

# The predicted language must be at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct to avoid name collisions with columns that operators add."""
    return docs.select("text", F.struct("*").dropFields("text").alias("row"))


def _unwrap_rows(wrapped_df: DataFrame, docs: DataFrame) -> DataFrame:
    return wrapped_df.select(
        *(
            F.col("text") if name == "text" else F.col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or do not confidently match one of the labelled languages.

    If no training document has a label, only null documents and those without letters are dropped.
    """
    model = train_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN))
    predictions_df = identify_languages(_wrap_rows(ensure_parallelism(docs)), model)
    return _unwrap_rows(
        predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates. Texts without words are one group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(flagged_df.filter(~F.col("contaminated")), docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    pseudonymized_df = pseudonymize(_wrap_rows(docs), get_pseudonym_key(spark))
    if "n_chars" in docs.columns:
        n_chars = F.expr("IF(size(pii_spans) > 0, length(text), row.n_chars)")
        pseudonymized_df = pseudonymized_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unwrap_rows(pseudonymized_df, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents. Return one row per piece, with its position in its sequence and its ids."""
    return explode_pieces(pack_documents(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage_fn) in enumerate(STAGES):
        docs = stage_fn(spark, stage(docs) if index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--source",
        required=True,
        help="folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.source).write.parquet(options.output)
