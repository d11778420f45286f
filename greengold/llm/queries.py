"""Queries that apply the operators to the standard tables stored at ``<source>/<table>.parquet``.

When an operator's output is as large as the corpus, the job reports sizes and digests instead, which can be used
to compare runs.
"""

import hashlib
import logging
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.llm.chat import format_conversations_sorted, parse_turns, unescape
from greengold.llm.decontamination import find_contamination
from greengold.llm.html_extraction import extract_main_text
from greengold.llm.language_id import identify_languages, train_language_model
from greengold.llm.neighbours import nearest_neighbours
from greengold.llm.packing import pack_documents, explode_pieces
from greengold.llm.pseudonyms import pseudonymize
from greengold.llm.repeated_passages import remove_repeated_passages
from greengold.llm.simhash import find_near_duplicate_groups
from greengold.llm.tasks import Batches, rows_to_batches, map_batches, iter_rows
from greengold.llm.token_files import read_token_files, write_token_files
from greengold.operators.balance import ensure_parallelism
from greengold.sources.scratch import scratch_path

# Session config that holds the pseudonymization key. Spark redacts configs with "secret" in their name from logs.
PSEUDONYM_KEY_CONF = "spark.greengold.pseudonym.secret"
_DEMO_KEY = "for trial runs only"

_TOKEN_DIGESTS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")]
)
_CHAT_DIGESTS_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(source).rstrip('/')}/{table}.parquet")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key in ``PSEUDONYM_KEY_CONF``. If unset, log a warning and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (key or _DEMO_KEY).encode()


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out of language model training for evaluation."""
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 13-grams, and flag contaminated documents."""
    contamination = find_contamination(
        ensure_parallelism(read_table(spark, source, "documents")),
        read_table(spark, source, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each piece's position and token id checksum."""
    return explode_pieces(pack_documents(read_table(spark, source, "documents"))).drop(
        "token_ids"
    )


def deduplicated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's sizes and digest after removing 50-byte substrings found in an earlier document."""
    return remove_repeated_passages(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, source, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, source, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    documents = read_table(spark, source, "documents")
    predictions = identify_languages(
        ensure_parallelism(documents),
        train_language_model(documents.filter(~is_held_out())),
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def stored_tokens(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write token ids to the new directory ``output`` (default: scratch), read them back and report checksums."""
    output = output or scratch_path(spark, "tokens")
    write_token_files(read_table(spark, source, "documents"), output)

    def compute_digests(batches: Batches) -> Batches:
        for batch in batches:
            token_ids = batch["token_ids"].flatten().to_numpy().astype("<u4")
            lengths = batch["token_ids"].value_lengths().to_numpy().astype(np.int64)
            checksums = [
                zlib.crc32(doc_tokens)
                for doc_tokens in np.split(token_ids, np.cumsum(lengths))[:-1]
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["start"], lengths, checksums],
                _TOKEN_DIGESTS_SCHEMA,
            )

    return map_batches(
        read_token_files(spark, output), compute_digests, _TOKEN_DIGESTS_SCHEMA
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, and report sizes and digests of each conversation's parsed turns and loss-span text."""

    def compute_digests(batches: Batches) -> Iterator[tuple]:
        for conv_id, parts in groupby(iter_rows(batches), lambda row: row[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            n_chars = 0
            for *_, text, spans in parts:
                messages = parse_turns(text)
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in spans
                )
                turns_hash.update(
                    "".join(
                        f"{role}\n{content}\n" for role, content in messages
                    ).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(messages)
                loss_chars = loss_chars + len(loss_text)
                n_chars = n_chars + len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    # Hashing needs the whole conversation in order, but holds only one part in memory at a time.
    parts = format_conversations_sorted(events)
    return map_batches(
        parts,
        lambda batches: rows_to_batches(
            compute_digests(batches), _CHAT_DIGESTS_SCHEMA, len
        ),
        _CHAT_DIGESTS_SCHEMA,
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Each document's SimHash of 3-word shingles, and the smallest id that links of two bits or fewer lead to."""
    groups = find_near_duplicate_groups(
        ensure_parallelism(read_table(spark, source, "documents"))
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def pseudonymized_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans of the replaced PII."""
    pseudonymized = pseudonymize(
        ensure_parallelism(read_table(spark, source, "documents")),
        get_pseudonym_key(spark),
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(pii_spans)) AS n_replaced", "pii_spans"
    )
