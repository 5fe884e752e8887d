"""Helpers for adding result columns to a DataFrame while preserving its rows and columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.operators.joins import skew_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ColumnBuilder = Callable[[Column], dict[str, Column]]


def sanitized_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_hash_key(text: Column | str = "text") -> Column:
    """Return a 128-bit hash of the text as a struct of two longs, ``high`` and ``low``."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: ColumnBuilder
) -> DataFrame:
    """Add columns from ``build_columns(value)``, evaluating the expensive value once per row."""
    temp_column = unique_column_name(df, "_value")
    # A plain column would be recomputed for every filter that the optimizer pushes down past it.
    computed = df.withColumn(temp_column, F.explode(F.array(value)))
    return computed.withColumns(build_columns(F.col(temp_column))).drop(temp_column)


def with_lookup_columns(
    df: DataFrame, key: Column, lookup: DataFrame, build_columns: ColumnBuilder
) -> DataFrame:
    """Left join ``lookup`` on ``key`` and add the columns from ``build_columns(entry)``.

    ``entry`` is the matching row as a struct, or null if there is no match. ``lookup.key`` must be
    unique. Null fields in a struct key compare equal, and skewed keys are split across tasks.
    """
    entries = lookup.select("key", F.struct(*lookup.drop("key").columns).alias("entry"))
    aliases = [f"column_{i}" for i in range(len(df.columns))]
    keyed = df.select(key, "*").toDF("key", *aliases)
    temp_column = unique_column_name(df, "_entry")
    joined = (
        skew_join(keyed, entries, "key", "left")
        .drop("key")
        .toDF(*df.columns, temp_column)
    )
    return joined.withColumns(build_columns(F.col(temp_column))).drop(temp_column)


def transform_preserving_columns(
    df: DataFrame, input_columns: list[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return its rows with the original columns of ``df``.

    The transform can read and modify ``input_columns``. Other columns pass through under temporary
    aliases so that its output cannot overwrite them.
    """
    aliases = [
        name if name in input_columns else f"carried_{i}"
        for i, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)
