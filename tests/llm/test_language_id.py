import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from greengold.llm.byte_gru import PAD, ByteGru
from greengold.llm.language_id import identify_languages, train_language_model
from greengold.llm.queries import is_held_out, predicted_languages, read_table
from tests.helpers import row_multiset
from tests.llm.corpora import table


@pytest.fixture(scope="module")
def documents(sample) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_language_model(
        read_table(spark, sample, "documents").filter(~is_held_out())
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network, (sequences, labels) = ByteGru(3, 4, rng, np.float64), rng.integers(
        3, size=(2, 6, 5)
    )
    sequences[4:, 0] = PAD
    _, gradients = network.gradients(sequences, labels)
    for name, weights in network.weights.items():
        perturbation = rng.normal(0, 1e-6, weights.shape)
        weights += perturbation
        loss_plus = network.gradients(sequences, labels)[0]
        weights -= 2 * perturbation
        loss_minus = network.gradients(sequences, labels)[0]
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = ByteGru(2, 4, np.random.default_rng(0))
    sequences = np.array([[1, 2, 3, PAD], [9, 2, 3, PAD], [1, 2, 9, PAD]]).T
    probabilities = network.probabilities(sequences)
    assert len(set(probabilities[1, 0].round(5))) == 3
    assert probabilities[:3] == pytest.approx(
        network.probabilities(sequences[:3]), abs=1e-6
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, documents, model, tmp_path
):
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    mislabelled_rows = [
        row | {"lang": "xx"} if row["doc_id"] in held_out_labels else row
        for row in reversed(documents)
    ]
    pq.write_table(
        pa.Table.from_pylist(mislabelled_rows), tmp_path / "documents.parquet"
    )
    predictions = predicted_languages(spark, tmp_path).collect()
    assert {row.doc_id for row in predictions if row.held_out} == held_out_labels.keys()
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )
    baseline_df = identify_languages(read_table(spark, tmp_path, "documents"), model)
    assert {row.doc_id: row.score for row in predictions} == pytest.approx(
        dict(baseline_df.select("doc_id", "score").collect()), abs=2e-5
    )


def test_long_text_is_scored_without_truncation(documents, model):
    german, french = (
        " ".join(row["text"] for row in documents if row["lang"] == lang)
        for lang in ("de", "fr")
    )
    (scores,) = model.probabilities(pa.array([german[:50_000] + french[:150_000]]))
    assert dict(zip(model.languages, scores)) == pytest.approx(
        {"de": 0.25, "en": 0, "es": 0, "fr": 0.75}, abs=0.05
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 ?! 😀"), (3, "岚"), (4, "a")]
    predictions = identify_languages(
        table(spark, rows).selectExpr("*", "'old' AS score"), model
    ).collect()
    assert row_multiset(
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ) == row_multiset([(None, 0), (1, 0), (1, 0), (2, 0)])
    assert row_multiset(
        row.doc_id
        for row in predictions
        if row.lang_pred in model.languages and row.score >= 0.25
    ) == row_multiset([3, 4])
    assert identify_languages(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], ("und", 0)),
        ([(None, "abc"), ("en", None), ("en", "1")], ("und", 0)),
        ([("en", "abc")] * 2, ("en", 1)),
    ],
)
def test_training_handles_empty_or_minimal_data(spark, examples, expected):
    model = train_language_model(table(spark, examples, "lang string, text string"))
    assert row_multiset(
        identify_languages(table(spark, [(1, "xyz")]), model), "lang_pred", "score"
    ) == row_multiset([expected])
