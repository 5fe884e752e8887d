import random
import re
import unicodedata
from collections import defaultdict

import pytest

from medlattice.llm.repeats import deduplicate_substrings
from tests.llm import corpus


def reference_units(text, passage_words):
    """Return (word offset, normalized words) for each window, line, paragraph and the full text."""
    normalized = [
        unicodedata.normalize("NFKD", word).lower() for word in corpus.split(text)
    ]
    units = {(i, passage_words) for i in range(len(normalized) - passage_words + 1)}
    for segments in (text.split("\n"), re.split(r"\n[ \t-\r]*\n", text), [text]):
        start = 0
        for count in map(len, map(corpus.split, segments)):
            units.add((start, count))
            start += count
    return [
        (i, tuple(normalized[i : i + count])) for i, count in sorted(units) if count
    ]


def reference_retained_words(texts, line_words, passage_words):
    """Return each text's words outside previously seen units, ignoring coincidental matches."""
    texts_by_unit = defaultdict(set)
    seen = defaultdict(set)
    retained = []
    for text in texts:
        for _, unit in reference_units(text or "", passage_words):
            if len(unit) < line_words:
                texts_by_unit[unit].add(text)
    for text in texts:
        words, removed_positions = corpus.split(text), set()
        for start, unit in reference_units(text or "", passage_words):
            is_coincidental = len(texts_by_unit.get(unit, ())) == 2 and len(unit) < len(
                words
            )
            if text in seen[unit] or (seen[unit] and not is_coincidental):
                removed_positions.update(range(start, start + len(unit)))
            seen[unit].add(text)
        retained.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return retained


def clean_texts(spark, texts, ids=None):
    rows = (
        deduplicate_substrings(corpus.documents(spark, texts, ids))
        .orderBy("doc_id")
        .collect()
    )
    return [row.text for row in rows]


def check(spark, texts, **options):
    rows = (
        deduplicate_substrings(corpus.documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    for original, row, words in zip(
        texts, rows, reference_retained_words(texts, **options), strict=True
    ):
        assert corpus.split(row.text) == words
        assert row.n_removed_words == len(corpus.split(original)) - len(words)
        for start, end in reversed(row.removed):
            original = original[:start] + original[end:]
        assert row.text == original


@pytest.mark.parametrize(("line_words", "passage_words"), [(1, 6), (3, 12)])
def test_overlapping_texts_match_brute_force(spark, line_words, passage_words):
    rng = random.Random(passage_words)
    snippets = [corpus.text(seed, rng.randint(1, 25)) for seed in range(150)]
    snippets += [snippets[0].upper(), "la " * 14, "a b " * 8, "é \U0001f600"]
    texts = [
        "".join(
            rng.choice(snippets) + rng.choice([" ", "\n", " \r\n\n"])
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(60)
    ]
    texts += [*texts[:5], *corpus.EDGE_CASE_TEXTS]
    check(spark, texts, line_words=line_words, passage_words=passage_words)


def test_removes_short_line_shared_by_three_texts_or_repeated_within_one(spark):
    texts = [
        "Menu\na",
        "MENU\nb",
        "menu\nc",
        "again\nagain\nd",
        "Intro\ne",
        *["Intro\nf"] * 2,
    ]
    expected = ["Menu\na", "b", "c", "again\nd", *texts[4:]]
    assert clean_texts(spark, texts, [1, 2, 3, 4, 5, 6, 6]) == expected


def test_removes_duplicate_short_texts_and_paragraphs_of_short_lines(spark):
    paragraph = "\n".join(corpus.text(seed, 8) for seed in range(3))
    texts = [
        "a b\n\nc",
        "a b\n\nc",
        "A b\n\nC",
        f"{paragraph}\n\nx",
        f"y\n\n{paragraph}\n\nz",
    ]
    assert clean_texts(spark, texts) == [texts[0], "", "", texts[3], "y\n\nz"]


def test_finds_duplicate_passage_at_end_of_long_line(spark):
    passage = corpus.text(1, 51)
    texts = [
        f"{corpus.text(2, 200_000)} {passage}",
        f"{corpus.text(3, 200_000)} {passage} end",
    ]
    check(spark, texts, line_words=20, passage_words=50)


def test_removed_spans_index_original_text_and_preserve_line_breaks(spark):
    line = corpus.text(1, 20)
    passage = corpus.text(2, 50)
    texts = [
        f"Title\n{line}\nso {passage} it is",
        f"Title\n{line.upper()}\né {passage}\nlast",
    ]
    first, second = (
        deduplicate_substrings(corpus.documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, first.removed) == (texts[0], [])
    assert second.text == "Title\né\nlast"
    assert [texts[1][a:b] for a, b in second.removed] == [
        f"{line.upper()}\n",
        f" {passage}",
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs = corpus.documents(spark, [corpus.text(1)] * 4, [None, 7, 7, 9])
    rows = (
        deduplicate_substrings(corpus.with_conflicting_columns(docs))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["", corpus.text(1), corpus.text(1), ""]
    corpus.assert_conflicting_columns_preserved(rows)


def test_filtering_result_does_not_reevaluate_udf(spark):
    filtered_df = deduplicate_substrings(corpus.documents(spark, ["a"])).filter(
        "n_removed_words = 0"
    )
    assert corpus.get_physical_plan(filtered_df).count("EvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(corpus.documents(spark, [])).collect() == []
