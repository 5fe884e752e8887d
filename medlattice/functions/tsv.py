"""Split and join the fields of tab-separated lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a tab and the following field, either quoted (with "" as an escaped quote) or unquoted.
_FIELD_PATTERN = r'\t("(?:[^"]++|"")*+"(?=\t|\z)|[^\t]*)'
_NEEDS_QUOTES_PATTERN = r'[\t"\r\n]'


def split_plain(line: Column) -> Column:
    """Split a line on tabs, treating quotes as literal characters."""
    return F.split(line, "\t")


def split_quoted(line: Column) -> Column:
    """Split a line on tabs outside quoted fields, and unquote those fields."""
    fields = F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(_FIELD_PATTERN), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        split_plain(line)
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def field_at(fields: Column, position: Column | int) -> Column:
    """Return the field at a zero-based position, or null if it is empty or missing."""
    return F.nullif(F.get(fields, position), F.lit(""))


def join_quoted(columns: Sequence[str]) -> Column:
    """Join columns into a TSV line, quoting only where needed. Nulls become empty fields."""
    return F.concat_ws(
        "\t", *(_quote(F.coalesce(column, F.lit(""))) for column in columns)
    )


def _quote(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(value)
