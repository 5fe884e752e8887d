"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that collide with operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "id",
    "entry",
    "_entry",
    "_value",
    "label",
    "count",
    "a.b",
    "_route",
    "draw",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Ünï İ K \U0001f600 é x",
    "\0 a\0b",
    "!!!",
)


def generate_words(seed: int, length: int) -> list[str]:
    """Generate a deterministic, seed-specific sequence of synthetic words."""
    rng = random.Random(seed)
    syllables = ["ba", "de", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu", "wa", "zé"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)]


def text(seed: int, length: int = 100) -> str:
    return " ".join(generate_words(seed, length))


def split(content: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", content or "")


def documents(spark, texts, ids=None) -> DataFrame:
    rows = list(zip(ids or range(len(texts)), texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
