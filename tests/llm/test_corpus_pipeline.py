import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from greengold.sources.scratch import stage
from tests.helpers import row_multiset
from tests.llm.corpora import reference_tokenizer, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Dummy card number for testing.
CARD_NUMBER = "4111111111111111"


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    documents = pq.read_table(source_dir / "documents.parquet").to_pylist()
    benchmark_text = max(
        pq.read_table(source_dir / "benchmark.parquet")["text"].to_pylist(), key=len
    )
    rows = []
    for lang in ("de", "en", "es", "fr"):
        # Reverse the sample's word order so the generated texts contain no benchmark passages.
        words = [
            word
            for row in documents
            if row["lang"] == lang
            for word in row["text"].split()
            if word.isalpha()
        ]
        words = list(dict.fromkeys(reversed(words)))
        rows += [
            (len(rows) + i, " ".join(words[i * 80 :][:80]), lang) for i in range(10)
        ]
    clean_ids = [doc_id for doc_id, _, _ in rows]
    rows += [
        (100, None, "en"),
        (101, "1 2 3", None),
        (102, rows[0][1].replace(" ", "\n"), None),
        rows[1],
    ]
    rows += [
        (103, benchmark_text, None),
        (None, f"{rows[2][1][:200]} {CARD_NUMBER} on 1 May 1990", None),
    ]
    df = table(
        spark, [(*row, None, len(row[1] or "")) for row in rows], DOCUMENT_SCHEMA
    )
    df = df.selectExpr(
        "*",
        "'mine' AS score",
        "'mine' AS row",
        "'mine' AS contaminated",
        "'mine' AS pii_spans",
    )

    dropped_per_stage, input_dtypes = [], df.dtypes
    for _, transform in corpus_pipeline.STAGES[:-1]:
        ids_before = row_multiset(df, "doc_id")
        df = stage(transform(spark, df, source_dir))
        dropped_per_stage.append(ids_before - row_multiset(df, "doc_id"))
        assert df.dtypes == input_dtypes
    assert dropped_per_stage == [
        row_multiset([100, 101]),
        row_multiset([102, 1]),
        row_multiset([103]),
        row_multiset([]),
    ]
    assert row_multiset(df, "score", "row", "contaminated", "pii_spans") == {
        ("mine",) * 4: 41
    }
    assert df.filter("n_chars != length(text)").isEmpty()
    texts_by_id = dict(df.select("doc_id", "text").collect())
    assert [texts_by_id[doc_id] for doc_id in clean_ids] == [
        text for _, text, _ in rows[:40]
    ] and CARD_NUMBER not in texts_by_id[None]

    token_buffers = dict.fromkeys(texts_by_id, b"")
    tokenizer = reference_tokenizer()
    for chunk in (
        corpus_pipeline.STAGES[-1][1](spark, df, source_dir).sort("start").collect()
    ):
        token_buffers[chunk.doc_id] += chunk.token_ids
    assert {
        doc_id: tokenizer.decode(np.frombuffer(buffer, "<u4")[:-1])
        for doc_id, buffer in token_buffers.items()
    } == texts_by_id


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    df = table(
        spark,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(["abc", "1", None])
        ],
        DOCUMENT_SCHEMA,
    )
    assert row_multiset(
        corpus_pipeline.keep_known_languages(spark, df, ""), "doc_id"
    ) == row_multiset([0])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, tmp_path).collect() == []
