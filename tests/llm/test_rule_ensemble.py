import pytest

from medlattice.llm.labels import labelled_sample
from medlattice.llm.rule_ensemble import (
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    parse_tree_paths,
)
from tests.llm import corpus


def example(seed):
    """Return synthetic text and its label: 1 if clean, 0 if all caps, symbol-heavy or repetitive."""
    words = corpus.generate_words(seed, 30 + seed % 90)
    low_quality_texts = {
        0: " ".join(words).upper(),
        1: "### ".join(words),
        2: " ".join(sorted(words[:3] * 20)),
    }
    return low_quality_texts.get(seed % 8, " ".join(words)), int(seed % 8 > 2)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(400)), strict=True)
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    return fit_rule_ensemble(
        docs, create_labels_df(spark, list(enumerate(labels))), trees=10
    )


def test_classifies_unseen_texts_with_few_rules(spark, model):
    texts, labels = zip(*map(example, range(1000, 1200)), strict=True)
    rows = model.score(corpus.documents(spark, texts)).collect()
    assert sum((row.score >= 0.7) == labels[row.doc_id] for row in rows) >= 196
    assert 0 < len(model.weights) <= 30


def test_scores_edge_case_rows(spark, model):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.text(1, 200_000)]
    docs = corpus.documents(spark, texts * 2, [None, 1] * len(texts))
    rows = model.score(corpus.with_conflicting_columns(docs)).collect()
    assert len(rows) == 2 * len(texts) and all(0 < row.score < 1 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1
    corpus.assert_conflicting_columns_preserved(rows)
    assert model.score(corpus.documents(spark, [])).collect() == []


def test_compiled_rules_handle_boundary_values(spark):
    short_uppercase_rule = Rule((("capital_share", ">", 0.5), ("words", "<=", 2.0)))
    ensemble = RuleEnsemble(0.0, {short_uppercase_rule: -30.0})
    rows = ensemble.score(
        corpus.documents(spark, ["AB CD", "AB cd", "AB CD EF"])
    ).collect()
    assert [round(row.score, 6) for row in rows] == [0, 0.5, 0.5]
    assert (
        str(ensemble) == "+0.000 always\n-30.000 if capital_share > 0.5 and words <= 2"
    )


def test_parses_each_tree_path_into_a_rule():
    debug_string = (
        "  If (feature 0 <= 5.5)\n   If (feature 1 <= 1.0E-4)\n    Predict: 0.0\n"
        "   Else (feature 1 > 1.0E-4)\n    Predict: 1.0\n"
        "  Else (feature 0 > 5.5)\n   Predict: 1.0\n"
    )
    assert list(map(str, parse_tree_paths(debug_string))) == [
        "words <= 5.5",
        "word_length <= 0.0001 and words <= 5.5",
        "word_length > 0.0001 and words <= 5.5",
        "words > 5.5",
    ]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 1), (1, 0)], 0.5)]
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    docs = corpus.documents(spark, [None, ""])
    rows = (
        fit_rule_ensemble(docs, create_labels_df(spark, labels)).score(docs).collect()
    )
    assert [row.score for row in rows] == pytest.approx([score] * 2)


def test_labelled_sample_respects_limit_and_uses_majority_label(spark):
    docs = corpus.documents(spark, ["a", "b", "c", None])
    labels = create_labels_df(
        spark, [(0, 1), (0, 1), (0, 0), (1, 1), (1, 0), (2, None), (3, 0), (None, 1)]
    )
    assert sorted(labelled_sample(docs, labels, "quality", 9).collect()) == [
        (0, "a", 1),
        (3, "", 0),
    ]
    assert labelled_sample(docs, labels, "quality", 1).count() == 1
