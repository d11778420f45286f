"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from greengold.llm.tokenizing import read_tokenizer
from greengold.session import create_dataframe

_SYLLABLES = (
    "an ber chi do é fu ga ho ing jö ka lu mi ñe or pa qui ra ß tion u ve wh 岚".split()
)

# Null, empty and blank texts, control characters, a null ID, a duplicate row, and one ID with two texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "\x00\x7f 😀 <|endoftext|> \xa0İ"),
    (None, "a row without an id"),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (9005, "and its id once more"),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the greatest id"),
]


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return create_dataframe(spark, rows, StructType.fromDDL(schema)).repartition(3)


def reference_tokenizer(path: str | None = None) -> Tokenizer:
    tokenizer = Tokenizer.from_str(read_tokenizer(path))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    texts: list[str | None], eos_token_id: int, path: str | None = None
) -> list[list[int]]:
    """Encode each full text directly with the ``tokenizers`` library and append the EOS token."""
    tokenizer = reference_tokenizer(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for text in texts
    ]
