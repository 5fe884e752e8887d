"""Helpers to store, publish and restore plan data in a given folder or a new scratch path."""

from pyspark.sql import DataFrame, SparkSession

from medlattice.scratch import scratch_path
from medlattice.sources.archive import restore_files, restore_lines
from medlattice.sources.results import records_to_df, publish
from medlattice.sources.store import GraphStore
from medlattice.sources.tables import Tables

# Default disease id for plans that query a single disease.
DEFAULT_DISEASE = "Disease::DX:1"


def place(spark: SparkSession, folder: str | None, name: str) -> str:
    """Return the output path ``<folder>/<name>``, or a new scratch path if no folder is given."""
    return f"{folder}/{name}" if folder else scratch_path(spark, name)


def open_store(spark: SparkSession, folder: str | None = None) -> GraphStore:
    """Open the graph store under ``folder``, or an empty scratch store if no folder is given."""
    return GraphStore(spark, place(spark, folder, "store"))


def publish_result(
    df: DataFrame, folder: str | None, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame that reads the written files."""
    return publish(df, place(df.sparkSession, folder, name), file_format)


def report(spark: SparkSession, folder: str | None, **counts: int) -> None:
    """Append this run's counts as one JSON line to ``report`` in the plan's folder."""
    records_to_df(spark, [counts]).write.mode("append").json(
        place(spark, folder, "report")
    )


def restore_header_files(
    spark: SparkSession, data_dir: str, *archives: str
) -> list[str]:
    """Restore archived files for header-based parsing and return one folder per archive table."""
    tables = Tables(spark, data_dir)
    return [
        restore_files(tables.read(name), scratch_path(spark, name), codec="gzip")
        for name in archives
    ]


def restore_positional_files(
    spark: SparkSession, data_dir: str, *archives: str
) -> list[str]:
    """Restore archived files for positional parsing and return one folder per archive table."""
    tables = Tables(spark, data_dir)
    return [
        restore_lines(tables.read(name), scratch_path(spark, name)) for name in archives
    ]
