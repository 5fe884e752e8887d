"""Licence notice detection using a positional index of rare words and built-in Spark expressions.

The first pass computes the corpus IDF of every word in the notices. The second looks up each text's
words in an index of the rarest notice words. Postings that agree on a notice's start position form
a candidate, and only candidates are verified word by word. No text is shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.llm.frames import with_derived_columns, let, sanitized_text

# Digits, lowercase letters and all non-ASCII. The negated class is five times slower in Java.
WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Number of postings that must agree on a start position before it is verified.
_MIN_POSTING_HITS = 2


@dataclass(frozen=True)
class Notice:
    """The wording of a licence notice, with its mandatory key phrases in square brackets.

    A match may substitute up to a quarter of the other words. Case and punctuation are ignored.
    """

    label: str
    wording: str

    def __post_init__(self):
        if sum(self.mandatory) < _MIN_POSTING_HITS:
            raise ValueError(
                f"a notice needs {_MIN_POSTING_HITS} mandatory words or more: {self.wording}"
            )

    @property
    def _phrases(self) -> list[list[str]]:
        lowercased = self.wording.translate(str.maketrans(_UPPER, _LOWER))
        return [
            re.findall(WORD_PATTERN, phrase)
            for phrase in re.split(r"[\[\]]", lowercased)
        ]

    @property
    def words(self) -> list[str]:
        """The words of the notice, in order."""
        return [word for phrase in self._phrases for word in phrase]

    @property
    def mandatory(self) -> list[bool]:
        """For each word, whether it belongs to a key phrase."""
        return [
            index % 2 == 1 for index, phrase in enumerate(self._phrases) for _ in phrase
        ]

    @property
    def tolerance(self) -> int:
        """The maximum number of mismatched words allowed."""
        return self.mandatory.count(False) // 4


_FSF_CLAUSE = "as published by the Free Software Foundation, either"

# The short names and the standard notices of widely used licences.
SHORT_NOTICES = (
    Notice("mit", "[under the MIT License]"),
    Notice("apache-2", "[Apache License, Version 2]"),
    Notice("cc-by-nc", "[CC BY-NC]"),
)
NOTICES = (
    *SHORT_NOTICES,
    Notice(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy",
    ),
    Notice("mit", "[SPDX-License-Identifier: MIT]"),
    Notice(
        "apache-2",
        "a copy of the License at http://www.[apache.org/licenses/LICENSE-2].0",
    ),
    Notice("apache-2", "[SPDX-License-Identifier: Apache-2]"),
    Notice("gpl-2", "[GNU General Public License, version 2]"),
    Notice(
        "gpl-2",
        f"under the terms of the [GNU General Public License] {_FSF_CLAUSE} [version 2]",
    ),
    Notice("gpl-2", "[SPDX-License-Identifier: GPL-2]"),
    Notice("gpl-3", "[GNU General Public License, version 3]"),
    Notice(
        "gpl-3",
        f"under the terms of the [GNU General Public License] {_FSF_CLAUSE} [version 3]",
    ),
    Notice("gpl-3", "[SPDX-License-Identifier: GPL-3]"),
    Notice("lgpl", "[GNU Lesser General Public License]"),
    Notice("agpl", "[GNU Affero General Public License]"),
    Notice(
        "mpl-2", "is subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Notice(
        "bsd", "[Redistribution and use in source and binary forms], with or without"
    ),
    Notice("isc", "[Permission to use, copy, modify], and/or distribute this software"),
    Notice(
        "unlicense",
        "[free and unencumbered software] released into the [public domain]",
    ),
    Notice("cc-by", "[CC BY 4.0]"),
    Notice("cc-by", "[Creative Commons Attribution 4.0]"),
    Notice("cc-by-sa", "[CC BY-SA]"),
    Notice("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Notice("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Notice("cc-by-nd", "[CC BY-ND]"),
    Notice("cc0", "[CC0 1.0]"),
    Notice("all-rights-reserved", "[All rights reserved]"),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words``, ``matches``, ``licenses`` and ``score``.

    ``matches`` lists every notice occurrence in text order, including overlapping ones, as
    ``(start, notice, label, score)``. ``start`` is the position of its first word (negative if the
    text begins inside the notice), ``notice`` is its index in ``notices``, and ``score`` is the
    fraction of the notice's IDF weight that matched. The ``licenses`` column holds the sorted
    distinct labels, and the ``score`` column holds the highest match score, or 0.

    Which notices match does not depend on the rest of the corpus. Null and empty texts have no
    words and no matches. All rows, including duplicates, and all other columns are preserved.
    """
    if not notices:
        raise ValueError("there must be a notice to look for")
    idf = _inverse_document_frequencies(
        docs, {word for notice in notices for word in notice.words}
    )

    def scan(words: Column) -> Column:
        candidates = _find_candidate_positions(words, notices, idf)
        matches = F.transform(
            candidates, lambda candidate: _verify_match(words, candidate, notices, idf)
        )
        return F.struct(
            F.size(words).alias("n_words"), F.array_compact(matches).alias("matches")
        )

    return with_derived_columns(
        docs,
        let(_words(), scan),
        lambda result: {
            "n_words": result.n_words.cast("long"),
            "matches": result.matches,
            "licenses": F.sort_array(F.array_distinct(result.matches.label)),
            "score": F.coalesce(F.array_max(result.matches.score), F.lit(0.0)),
        },
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.translate(sanitized_text(), _UPPER, _LOWER), F.lit(WORD_PATTERN), 0
    )


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[str]
) -> dict[str, float]:
    """Return the smoothed IDF of each word, collecting one row per notice word to the driver."""
    matched_words = F.array_distinct(
        F.filter(_words(), lambda word: word.isin(sorted(vocabulary)))
    )
    # Append an empty-string sentinel to every text; its count is the total number of documents.
    occurrences = docs.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    counts = defaultdict(int, occurrences.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + counts[""]) / (1 + counts[word])) for word in vocabulary
    }


def _find_candidate_positions(
    words: Column, notices: Sequence[Notice], idf: dict[str, float]
) -> Column:
    """Return sorted candidates with enough posting hits, encoded as ``start * len(notices) + notice``.

    Enough of each notice's rarest words are indexed that every match contains at least
    ``_MIN_POSTING_HITS`` of them.
    """
    postings = defaultdict(list)
    for notice_index, notice in enumerate(notices):
        rarest_first = sorted(enumerate(notice.words), key=lambda entry: -idf[entry[1]])
        for offset, word in rarest_first[: notice.tolerance + _MIN_POSTING_HITS]:
            postings[word].append(notice_index - offset * len(notices))
    index = F.map_from_arrays(F.lit(list(postings)), F.lit(list(postings.values())))

    def lookup_hits(word: Column, position: Column) -> Column:
        candidates = F.transform(
            index[word], lambda shift: position.cast("long") * len(notices) + shift
        )
        return F.when(word.isin(list(postings)), candidates)

    def filter_by_min_hits(hits: Column) -> Column:
        return F.filter(
            hits,
            lambda candidate, i: candidate == F.get(hits, i + _MIN_POSTING_HITS - 1),
        )

    hits = F.sort_array(F.flatten(F.array_compact(F.transform(words, lookup_hits))))
    return F.array_distinct(let(hits, filter_by_min_hits))


def _verify_match(
    words: Column, candidate: Column, notices: Sequence[Notice], idf: dict[str, float]
) -> Column:
    """Return the match for a candidate, or null if a key phrase or too many other words differ."""
    notice_index = F.pmod(candidate, F.lit(len(notices))).cast("int")
    start = F.floor(candidate / len(notices))
    expected = F.lit([notice.words for notice in notices])[notice_index]
    mandatory = F.lit([notice.mandatory for notice in notices])[notice_index]
    tolerance = F.lit([notice.tolerance for notice in notices])[notice_index]
    label = F.lit([notice.label for notice in notices])[notice_index]
    weights = [[idf[word] for word in notice.words] for notice in notices]
    normalized_weights = F.lit(
        [[weight / sum(row) for weight in row] for row in weights]
    )[notice_index]

    def get_mismatch_offset(word: Column, offset: Column) -> Column:
        return F.when(
            ~word.eqNullSafe(F.get(words, (start + offset).cast("int"))), offset
        )

    def build_match(mismatches: Column) -> Column:
        has_key_phrases = ~F.exists(mismatches, lambda offset: mandatory[offset])
        score = F.aggregate(
            mismatches, F.lit(1.0), lambda acc, offset: acc - normalized_weights[offset]
        )
        fields = {
            "start": start,
            "notice": notice_index,
            "label": label,
            "score": score,
        }
        match = F.struct(*(value.alias(name) for name, value in fields.items()))
        return F.when(has_key_phrases & (F.size(mismatches) <= tolerance), match)

    return let(F.array_compact(F.transform(expected, get_mismatch_offset)), build_match)
