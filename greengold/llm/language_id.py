"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled documents. It predicts language probabilities for each byte,
which are averaged per document. Inference does not require a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greengold.llm.arrays import byte_view, concat_ranges
from greengold.llm.byte_gru import PAD, ByteGru, to_padded_batch
from greengold.llm.tasks import add_columns, text_or_empty

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 1000

_EXCERPT_CHARS = 256
_TRAINING_LANES, _TRAINING_BYTES = 96, 48
# Chunk length and batch size for inference. The batch size keeps the hidden states within the CPU cache.
_LANE_BYTES, _LANES = 128, 512

_PREDICTIONS_SCHEMA = pa.schema(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("lang_scores", pa.list_(pa.float64())),
    ]
)


class LanguageModel(NamedTuple):
    languages: list[str]
    network: ByteGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probabilities as a ``[text, language]`` array, with zeros for empty texts."""
        data, offsets = byte_view(texts)
        lengths = np.diff(offsets)
        chunk_counts = -(-lengths // _LANE_BYTES)
        # Split each text evenly so that no chunk has too little context.
        row_indices = np.repeat(np.arange(len(lengths)), chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        starts, ends = (
            offsets[row_indices]
            + lengths[row_indices] * idx // chunk_counts[row_indices]
            for idx in (chunk_indices, chunk_indices + 1)
        )
        length_order = np.argsort(ends - starts, kind="stable")
        totals = np.zeros((len(lengths), len(self.languages)))
        for batch_start in range(0, len(row_indices) if self.languages else 0, _LANES):
            batch_indices = length_order[batch_start : batch_start + _LANES]
            batch = to_padded_batch(
                data, starts[batch_indices], ends[batch_indices] - starts[batch_indices]
            )
            byte_probs = self.network.probabilities(batch) * (batch != PAD)[:, None]
            np.add.at(totals, row_indices[batch_indices], byte_probs.sum(0).T)
        return np.minimum(totals / np.maximum(lengths, 1)[:, None], 1)


def train_language_model(
    labelled_df: DataFrame,
    *,
    sample_size: int = 8192,
    units: int = 12,
    steps: int = 250,
    seed: int = 0,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on excerpts of at most ``sample_size`` documents, sampled evenly across languages.

    An excerpt is 256 characters starting at a pseudorandom offset. Sampling is based on text hashes, so the model
    does not depend on row order or partitioning. Rows with a null language or no letters are skipped, and
    duplicates count once. If no valid rows remain, the model has no languages.
    """
    sample = _sample_excerpts(
        labelled_df, sample_size, seed, text_column, language_column
    )
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = ByteGru(len(languages), units, rng)
    if len(languages) > 1:
        network.fit(
            _training_batches(*byte_view(sample["excerpt"]), labels, rng), steps
        )
    return LanguageModel(languages.tolist(), network)


def _sample_excerpts(
    labelled_df: DataFrame,
    sample_size: int,
    seed: int,
    text_column: str,
    language_column: str,
) -> pa.Table:
    language = F.col(language_column).cast("string").alias("lang")
    df = labelled_df.select(language, text_or_empty(text_column).alias("text"))
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN))
    counts = (
        df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    stratum_size = F.create_map(
        *(F.lit(value) for row in counts or [("", 0)] for value in row)
    )[F.col("lang")]
    # Approximate the row's rank in a random ordering of the texts in its language.
    approx_rank = (
        F.expr(f"pmod(xxhash64({seed}, text), 1L << 32) / (1L << 32)") * stratum_size
    )
    start = f"1 + pmod(xxhash64({seed + 1}, text), greatest(length(text) - {_EXCERPT_CHARS - 1}, 1))"
    sampled_df = df.withColumn("place", approx_rank).filter(
        F.col("place") <= sample_size / max(len(counts), 1)
    )
    excerpts_df = sampled_df.selectExpr(
        "place", "lang", f"substring(text, int({start}), {_EXCERPT_CHARS}) AS excerpt"
    )
    return (
        excerpts_df.distinct()
        .orderBy(*excerpts_df.columns)
        .limit(sample_size)
        .toArrow()
    )


def _training_batches(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random excerpt chunks and their labels, sampling each language with equal probability."""
    excerpt_lengths = np.diff(offsets)
    weights = 1 / np.bincount(labels)[labels]
    while True:
        indices = rng.choice(len(labels), _TRAINING_LANES, p=weights / weights.sum())
        chunk_lengths = np.minimum(excerpt_lengths[indices], _TRAINING_BYTES)
        batch = to_padded_batch(
            data,
            offsets[indices]
            + rng.integers(excerpt_lengths[indices] - chunk_lengths + 1),
            chunk_lengths,
        )
        yield batch, np.broadcast_to(labels[indices], batch.shape)


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace the columns ``lang_pred, score, lang_scores`` in ``documents``, using only the text.

    ``lang_scores`` holds the probability of each of ``model.languages``. ``lang_pred`` is the most likely language,
    with ties broken alphabetically, and ``score`` is its probability. The prediction is ``UNDETERMINED`` with all
    scores zero if the text is null or has no letters, or if the model has no languages. The output has one row per
    input row.
    """

    def predict(texts: pa.Array) -> pa.RecordBatch:
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        # Round off floating-point differences that depend on the other texts in the batch.
        scores = model.probabilities(texts).round(5) * has_letter[:, None]
        class_scores = np.column_stack([np.zeros(len(texts)), scores])
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            class_scores.argmax(1)
        )
        return pa.record_batch(
            [
                predictions,
                class_scores.max(1),
                pa.array(scores.tolist(), pa.list_(pa.float64())),
            ],
            _PREDICTIONS_SCHEMA,
        )

    return add_columns(
        documents, predict, _PREDICTIONS_SCHEMA, text_or_empty(text_column)
    )
