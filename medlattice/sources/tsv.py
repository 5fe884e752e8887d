"""TSV I/O for any path, glob or Hadoop URI, with two parsing modes.

*Header mode* takes column names from each file's first line and honours quotes.
*Positional mode* splits every line on tabs and treats headers and quotes as ordinary text.
Both leave values as untrimmed strings, read empty or missing fields as null, and drop surplus ones.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from medlattice.functions.tsv import field_at, split_plain, split_quoted
from medlattice.operators.joins import skew_join
from medlattice.scratch import Snapshot
from medlattice.sources.filesystem import as_uri, create_marker, path_exists

log = logging.getLogger(__name__)

# Empty marker file indicating that an export may contain line breaks inside quoted fields.
_MULTILINE_MARKER = "_MULTILINE"

_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ParsedFiles:
    """The result of parsing a set of TSV files.

    ``records`` has ``file_id``, the required columns, and ``extras``: a sorted list of
    ``column=value`` for all other columns. ``refused`` has the ``file_id`` and ``header`` of the
    files rejected for missing a required column.
    """

    records: DataFrame
    refused: DataFrame
    refused_count: int


def recursive_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that lists files recursively, without partition discovery."""
    return spark.read.option("recursiveFileLookup", True)


def read_positional(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read one row per line, mapping the leading fields to ``columns`` by position."""
    split_df = (
        recursive_reader(spark)
        .text(path)
        .select(split_plain(F.col("value")).alias("pieces"))
    )
    return split_df.select(
        *(field_at(F.col("pieces"), i).alias(c) for i, c in enumerate(columns))
    )


def read_with_headers(
    spark: SparkSession, path: str, required: Sequence[str], multiline: bool = False
) -> ParsedFiles:
    """Read files using their own headers, which may differ in column order and count.

    Spark's CSV reader applies one header to all files, so fields are read by position and then
    joined to the per-file headers. ``multiline`` allows line breaks inside quotes and preserves
    whitespace-only lines, but makes files non-splittable (one task reads a whole file). It is
    always enabled for files in a directory created by ``write_tsv``.
    """
    marker_dirs = (path, as_uri(spark, path).rpartition("/")[0])
    multiline = multiline or any(
        path_exists(spark, f"{d}/{_MULTILINE_MARKER}") for d in marker_dirs
    )
    is_valid = has_required_columns(required)
    headers = Snapshot(
        _read_headers(spark, path),
        width=F.max(F.when(is_valid, F.size("header"))),
        refused=F.count_if(~is_valid),
    )
    if headers.metrics["refused"]:
        log.warning(
            "%d file(s) at %s lack one of %s",
            headers.metrics["refused"],
            path,
            required,
        )
    field_names = [
        f"field_{i}" for i in range(headers.metrics["width"] or len(required))
    ]
    raw_df = _read_csv(spark, path, field_names, multiline).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.array(*field_names).alias("fields"),
    )
    records = with_column_positions(raw_df, headers.rows, required).select(
        "file_id",
        *extract_required_fields(required),
        _extract_extra_fields(required).alias("extras"),
    )
    return ParsedFiles(
        records, headers.rows.filter(~is_valid), headers.metrics["refused"]
    )


def _read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool
) -> DataFrame:
    schema = ", ".join(f"{column} string" for column in columns)
    return (
        recursive_reader(spark)
        .schema(schema)
        .options(**_CSV_OPTIONS, multiLine=multiline)
        .csv(path)
    )


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_id, header)``. Relies on one task reading each file's first block in order."""
    lines = (
        recursive_reader(spark)
        .text(path)
        .filter(F.col("_metadata.file_block_start") == 0)
        .select(
            F.col("_metadata.file_path").alias("file_id"),
            F.monotonically_increasing_id().alias("position"),
            "value",
        )
    )
    first_lines = lines.groupBy("file_id").agg(
        F.min_by("value", "position").alias("line")
    )
    return first_lines.select("file_id", split_quoted(F.col("line")).alias("header"))


def has_required_columns(required: Sequence[str]) -> Column:
    """Return a predicate that is true when ``header`` contains every required column."""
    return F.size(F.array_except(F.lit(list(required)), "header")) == 0


def with_column_positions(
    df: DataFrame, headers: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Add each file's ``header`` and ``<column>_at`` positions, dropping rows of rejected files."""
    positions = {
        f"{c}_at": (F.array_position("header", c) - 1).cast("int") for c in required
    }
    return skew_join(
        df,
        headers.filter(has_required_columns(required)).withColumns(positions),
        "file_id",
    )


def extract_required_fields(required: Sequence[str]) -> list[Column]:
    """Extract required columns from ``fields`` at the positions from ``with_column_positions``."""
    return [
        field_at(F.col("fields"), F.col(f"{column}_at")).alias(column)
        for column in required
    ]


def _extract_extra_fields(required: Sequence[str]) -> Column:
    def format_entry(column: Column, value: Column) -> Column:
        return F.when(
            ~column.isin(*required) & (value != ""), F.concat(column, F.lit("="), value)
        )

    entries = F.sort_array(
        F.array_compact(F.zip_with("header", "fields", format_entry))
    )
    return F.when(F.size("header") > len(required), entries).otherwise(F.array())


def write_tsv(df: DataFrame, output_dir: str) -> DataFrame:
    """Write string columns to a new directory as TSV with headers, and return the data read back.

    Nulls and empty strings are both written as empty fields. Raises ``RuntimeError`` if the row
    count read back differs from the count written.
    """
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write
    # Override the comment character: the default causes values starting with '#' to be quoted.
    writer.options(**_CSV_OPTIONS, emptyValue="", lineSep="\n", comment='"').csv(
        output_dir
    )
    create_marker(df.sparkSession, f"{output_dir}/{_MULTILINE_MARKER}")
    read_back = _read_csv(df.sparkSession, output_dir, df.columns, multiline=True)
    expected = observation.get["rows"]
    actual = read_back.count()
    if actual != expected:
        raise RuntimeError(
            f"wrote {expected} records to {output_dir} but read back {actual}"
        )
    return read_back
