import random
import re

import pytest
from pyspark.sql import functions as F

from medlattice.llm.licenses import NOTICES, Notice, scan_licenses
from tests.llm import corpus

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_words(text):
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def reference_matches(text):
    words = dict(enumerate(reference_words(text)))
    for start in range(-20, len(words)):
        for notice_index, notice in enumerate(NOTICES):
            mismatches = [
                i for i, word in enumerate(notice.words) if words.get(start + i) != word
            ]
            if len(mismatches) <= notice.tolerance and not any(
                notice.mandatory[i] for i in mismatches
            ):
                yield start, notice_index


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_noisy_notice():
        words = [
            word if rng.random() < 0.9 else "x" for word in rng.choice(NOTICES).words
        ]
        return rng.choice([" ", "-", ",\n"]).join(words[rng.randint(0, 1) :]).title()

    texts = [" ".join(generate_noisy_notice() for _ in range(3)) for _ in range(40)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "cc by nc cc by nc",
        "under the mit licensé",
        "license mit the under",
    ]
    rows = scan_licenses(corpus.documents(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        expected = list(reference_matches(text))
        assert [(match.start, match.notice) for match in row.matches] == expected
        assert row.licenses == sorted(
            {NOTICES[notice_index].label for _, notice_index in expected}
        )
        assert row.n_words == len(reference_words(text))
        assert 0 < row.score <= 1 if expected else row.score == 0
    assert any(0 < match.score < 1 for row in rows for match in row.matches)


def test_finds_notice_at_end_of_long_text_without_python_udf_or_shuffle(spark):
    texts = [f"{corpus.text(1, 200_000)} Released under the MIT License."] * 2
    docs = corpus.documents(spark, texts, [None, None]).withColumn(
        "Score", F.lit("old")
    )
    scanned_df = scan_licenses(corpus.with_conflicting_columns(docs))
    rows = scanned_df.collect()
    assert [(row.matches[0].start, row.licenses, row.score) for row in rows] == [
        (200_001, ["mit"], 1)
    ] * 2
    corpus.assert_conflicting_columns_preserved(rows)
    assert not re.search("Exchange|Python", corpus.get_physical_plan(scanned_df))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(corpus.documents(spark, [])).collect() == []


def test_rejects_notice_without_mandatory_phrase():
    with pytest.raises(ValueError, match="mandatory"):
        Notice("vague", "some rights [reserved]")
