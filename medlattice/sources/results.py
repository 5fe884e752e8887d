"""Helpers for writing results to output folders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, int | str]]
) -> DataFrame:
    """Build a small DataFrame from records of ints and strings, without a Python worker."""

    def to_literal(name: str, value: int | str):
        return (
            F.lit(value)
            .cast("long" if isinstance(value, int) else "string")
            .alias(name)
        )

    structs = (
        F.struct(*(to_literal(*item) for item in record.items())) for record in records
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def publish(df: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder and read it back with the same schema.

    If the folder already exists, the write fails without modifying it. The ``json`` format writes
    one document per line and omits null fields.
    """
    df.write.format(file_format).option("ignoreNullFields", True).save(folder)
    return df.sparkSession.read.schema(df.schema).format(file_format).load(folder)


def publish_sorted(df: DataFrame, folder: str, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition, sort and publish ``df``, so filters on the first sort key skip most files.

    Unlike ``partitionBy``, this produces a small number of evenly sized files and can split a
    skewed value across several of them.
    """
    return publish(
        df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols), folder
    )
