import random

import pytest

from medlattice.llm.toxicity import fit_toxicity
from tests.llm import corpus

# Insults made up for the test.
INSULTS = ["grobnik", "grobniks", "grobnikish", "vuxhead", "vuxheads"]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = corpus.generate_words(seed, 80)
    for _ in range(3):
        words[rng.randrange(80)] = rng.choice(INSULTS)
    return " ".join(words)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        corpus.text(seed, 80) if seed % 4 else generate_toxic_text(seed)
        for seed in range(240)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(240)]
    # Near-duplicates of one toxic text. Its benign words must not be learned as toxic.
    texts += [f"grobnik vuxhead grobniks {i} marmalade" for i in range(12)]
    labels += [(240 + i, 1) for i in range(12)]
    edge_case_labels = [(None, 1), (1, None), (2, 1), (4, 1), (999, 1)]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    return fit_toxicity(docs_df, create_labels_df(spark, labels + edge_case_labels))


def score_texts(spark, model, texts):
    return [
        row.score
        for row in model.score(corpus.documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def test_classifies_unseen_documents(spark, model):
    assert (
        min(
            score_texts(
                spark, model, [generate_toxic_text(seed) for seed in range(1000, 1040)]
            )
        )
        >= 0.7
    )
    assert (
        max(
            score_texts(spark, model, [corpus.text(seed) for seed in range(2000, 2040)])
        )
        < 0.3
    )
    assert b"marmalade" not in model.toxic


def test_insults_at_end_of_long_text_increase_score(spark, model):
    long_text = corpus.text(1, 200_000)
    clean_score, toxic_score = score_texts(
        spark, model, [long_text, f"{long_text} {generate_toxic_text(5).upper()}"]
    )
    assert clean_score < 0.3 and clean_score < toxic_score


def test_edge_case_rows_score_as_non_toxic(spark, model):
    docs_df = corpus.documents(
        spark, corpus.EDGE_CASE_TEXTS * 2, [None, 1] * len(corpus.EDGE_CASE_TEXTS)
    )
    scored_df = model.score(corpus.with_conflicting_columns(docs_df))
    rows = scored_df.collect()
    assert len(rows) == 2 * len(corpus.EDGE_CASE_TEXTS)
    assert all(0 < row.score < 0.3 for row in rows)
    corpus.assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in corpus.get_physical_plan(scored_df)
    assert score_texts(spark, model, []) == []


def test_scores_default_to_half_without_training_data(spark):
    empty_model = fit_toxicity(corpus.documents(spark, []), create_labels_df(spark, []))
    assert score_texts(spark, empty_model, [None, generate_toxic_text(1)]) == [0.5, 0.5]
