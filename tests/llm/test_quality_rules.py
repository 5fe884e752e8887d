import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest

from medlattice.llm.quality_rules import REPORTED_COUNTS, SMOOTHING, score_quality
from tests.llm import corpus


def reference_counts(text):
    words = corpus.split(text)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeats = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if corpus.split(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )


def ngrams(text):
    punctuation = re.escape(string.punctuation)
    tokens = re.findall(rf"[{punctuation}]+|[^ \t-\r{punctuation}]+", text or "")
    return [*tokens, *pairwise(tokens)]


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a", "b", "é#", "<", " ", " ", "\n", "\r\n", "\x1c", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(100)]
    texts += [*corpus.EDGE_CASE_TEXTS, "a b", "c a b", "c", corpus.text(1, 200_000)]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, texts * 2, [None, 1] * len(texts))
    )
    rows = score_quality(docs, docs.limit(0)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert tuple(row[name] for name in REPORTED_COUNTS) == reference_counts(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert (row.log_ratio, row.kept) == (0, not row.base_failed)
    corpus.assert_conflicting_columns_preserved(rows)


def test_log_ratio_matches_unhashed_multinomials(spark):
    trusted, raw = ["a b, a b c"] * 9, ["a b, a", "c ## d ## d", "d", None] * 5
    trusted_counts, raw_counts = (
        Counter(gram for text in texts for gram in ngrams(text))
        for texts in (trusted, raw)
    )
    scale = trusted_counts.total() / raw_counts.total()
    for row in score_quality(
        corpus.documents(spark, raw), corpus.documents(spark, trusted)
    ).collect():
        log_ratios = [
            math.log(
                (trusted_counts[g] + SMOOTHING) / (raw_counts[g] * scale + SMOOTHING)
            )
            for g in ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(sum(log_ratios) / max(len(log_ratios), 1))


def test_rejects_boilerplate_missed_by_base_rules_and_keeps_unseen_clean_text(spark):
    clean = [corpus.text(seed) for seed in range(100)]
    # Synthetic navigation bars.
    boilerplate = [
        " | ".join(corpus.generate_words(seed, 40)) for seed in range(100, 115)
    ]
    scored_df = score_quality(
        corpus.documents(spark, clean + boilerplate),
        corpus.documents(spark, clean[:40]),
    )
    rows = scored_df.orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True] * 100 + [False] * 15
    assert not all(row.base_failed for row in rows[100:])
    assert "Exchange" not in corpus.get_physical_plan(scored_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(
            corpus.documents(spark, []), corpus.documents(spark, ["a"])
        ).collect()
        == []
    )
