import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderlens.llm import queries, toxicity
from orderlens.llm.toxicity import (
    drop_toxic,
    iter_ngram_hashes,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    frame,
    edge_case_documents,
    random_text,
    count_by_columns,
    with_extra_columns,
)

# Fictional insult used as the toxic phrase in tests.
INSULT = "you Grumblefox"
EXAMPLES = [
    (100 + i, f"{random_text(i, 60)} {INSULT * (i % 5 == 0)}", "a") for i in range(150)
]
LABELS = [(doc_id, int(INSULT in text)) for doc_id, text, _ in EXAMPLES]


def train_model(spark, documents, labels, **options):
    return train_toxicity(
        frame(spark, documents),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (2, None),
        (3, 7),
        (4, 0),
        (4, 0),
        (100, 0),
        (999, 1),
    ]
    return train_model(
        spark, EXAMPLES + edge_case_documents(), LABELS + edge_case_labels
    )


def test_held_out_accuracy_on_stored_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(data_dir)).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = [
        row
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
        if scores[row["doc_id"]].held_out
    ]
    # Some low-quality documents are labelled toxic but contain no toxic words, so exclude them from toxic recall.
    labels = [row for row in labels if row["quality"] or not row["toxic"]]
    for label, min_recall in ((1, 0.95), (0, 0.995)):
        assert (
            np.mean(
                [
                    scores[row["doc_id"]].predicted == label
                    for row in labels
                    if row["toxic"] == label
                ]
            )
            >= min_recall
        )


def test_flags_single_insult_in_long_text_but_not_edge_cases(spark, model):
    documents = [
        *edge_case_documents(),
        (50, f"{random_text(50, 100_000)} {INSULT.upper()}", None),
    ]
    docs = with_extra_columns(frame(spark, documents), "Score")
    scored = count_by_columns(
        score_toxicity(docs, model), "doc_id", "score", "predicted"
    )
    assert scored.total() == len(documents)
    assert all(
        0 <= score <= 1 and predicted == (doc_id == 50)
        for doc_id, score, predicted in scored
    )
    assert {score for doc_id, score, _ in scored if doc_id in (1, 2)} == {
        model.score(b"")
    }
    assert count_by_columns(drop_toxic(docs, model), "Score") == {
        ("Score",): len(documents) - 1
    }


def test_features_are_sublinear_tf_scaled_by_log_count_ratios(spark):
    documents = [(doc_id, "x" if doc_id < 30 else "o", "a") for doc_id in range(120)]
    model = train_model(
        spark, documents, [(doc_id, int(text == "x")) for doc_id, text, _ in documents]
    )
    # " x " accounts for all 30 toxic n-grams and none of the 90 clean ones.
    # Smoothing adds one pseudocount, split 0.25 toxic to 0.75 clean.
    log_count_ratio = np.log((30.25 / 30) / (0.75 / 90))
    assert model.features(b"x X")[1][:-1] == pytest.approx(
        [log_count_ratio * (1 + np.log(2))]
    )


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = "ab  c\n\tDé   f ab c"
    normalized = " ab c dé f ab c "
    expected = Counter(
        normalized[start : start + size]
        for size in (3, 4, 5)
        for start in range(len(normalized) - size + 1)
    )
    unchunked_counts = Counter(
        np.concatenate(list(iter_ngram_hashes(text.encode(), range(3, 6))))
    )
    assert sorted(unchunked_counts.values()) == sorted(expected.values())
    monkeypatch.setattr(toxicity, "CHUNK_CHARACTERS", 2)
    assert (
        Counter(np.concatenate(list(iter_ngram_hashes(text.encode(), range(3, 6)))))
        == unchunked_counts
    )


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, label):
    assert (
        round(
            train_model(spark, EXAMPLES, [(100, label), (101, label)]).score(
                b"anything"
            )
        )
        == label
    )


def test_empty_tables(spark):
    untrained_model = train_model(spark, [], [])
    assert untrained_model.score(b"anything") == 0
    assert (
        score_toxicity(frame(spark, []), untrained_model).select("predicted").collect()
        == []
    )
