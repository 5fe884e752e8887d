"""Small handwritten test inputs and shared helpers. All IDs, names and events are synthetic."""

import datetime
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medlattice import Graph
from medlattice.sources.filesystem import create_marker
from medlattice.sources.tables import EDGE_SCHEMA, NODE_SCHEMA, SCHEMAS

NODES = """
D1 flu Disease; D2 gout Disease; D3 orphan Disease; D4 acne Disease
C1 alpha Compound; C2 beta Compound; C3 gamma Compound; C4 delta Compound
C5 epsilon Compound; C6 zeta Compound; C7 eta Compound; C8 epsilon Compound
G1 g1 Gene; G2 g2 Gene; G3 g3 Gene
A1 lung Anatomy; A2 joint Anatomy
"""

EDGES = """
D1 DlA A1; D2 DlA A2
A1 AdG G1; A1 AuG G2; A2 AdG G1
A1 AeG G3                                   # a type that no question uses
D1 DaG G1; D1 DaG G2; D1 DaG G9             # G9 is not a node
D4 DaG A1                                   # a neighbour of the wrong kind
C1 CuG G1; C1 CbG G1; C1 CbG G2; C1 CbG G3  # G1 by two types
C1 CtD D1; C1 CtD D1; C1 CpD D1             # a repeat; treats and palliates
C2 CdG G2; C2 CpD D1                        # opposes a disease that it palliates
C3 CdG G1; C3 CuG G2                        # pushes the same way as the anatomy
C4 CbG G1; C4 CuG G3                        # only binds, or regulates an unregulated gene
C5 CuG G1; C8 CdG G2                        # two ids with one name
C6 CtD D2; C6 CpD D4                        # diseases but no genes
C9 CuG G1; C9 CbG G2; C9 CbG G3; C9 CbG G9  # C9 is not a node
"""


def parse_rows(text: str) -> list[tuple]:
    """Parse space-delimited rows separated by ';' or newlines. '-' is null; '#' starts a comment."""
    uncommented_text = ";".join(line.partition("#")[0] for line in text.splitlines())
    rows = (row.split() for row in uncommented_text.split(";") if row.strip())
    return [tuple(None if field == "-" else field for field in row) for row in rows]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so evaluating it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def nodes(spark: SparkSession, text: str) -> DataFrame:
    return create_df(spark, parse_rows(text), NODE_SCHEMA)


def edges(spark: SparkSession, text: str) -> DataFrame:
    return create_df(spark, parse_rows(text), EDGE_SCHEMA)


def create_sample_graph(
    spark: SparkSession, more_nodes: str = "", more_edges: str = ""
) -> Graph:
    return Graph(nodes(spark, NODES + more_nodes), edges(spark, EDGES + more_edges))


def write_graph_files(
    output_dir: Path, node_text: str = NODES, edge_text: str = EDGES
) -> list[str]:
    """Write node and edge TSV files with headers and return their paths."""
    files = {
        "nodes.tsv": f"id name kind; {node_text}",
        "edges.tsv": f"source metaedge target; {edge_text}",
    }
    for name, text in files.items():
        lines = ("\t".join(field or "" for field in row) for row in parse_rows(text))
        (output_dir / name).write_text("\n".join(lines))
    return [str(output_dir / name) for name in files]


def timestamp_at_minute(minutes: int) -> datetime.datetime:
    """Return the timestamp the given number of minutes after midnight UTC on a fixed date."""
    return datetime.datetime(2025, 3, 3, tzinfo=datetime.UTC) + datetime.timedelta(
        minutes=minutes
    )


def create_updates_df(spark: SparkSession, table_name: str, text: str) -> DataFrame:
    """Create a change feed DataFrame from rows like '7 10 12 add C1 CtD D1'.

    Each row holds the update ID, event minute, arrival minute, action and record fields.
    """
    rows = [
        (
            int(update_id),
            timestamp_at_minute(int(event_minute)),
            timestamp_at_minute(int(arrival_minute)),
            action == "remove",
            *fields,
        )
        for update_id, event_minute, arrival_minute, action, *fields in parse_rows(text)
    ]
    return create_df(spark, rows, SCHEMAS[table_name])


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows field by field, nulls first."""

    def sort_key(value):
        return (
            value is not None,
            value if isinstance(value, (str, int, float)) else repr(value),
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def stopping_after_commits(count: int) -> Iterator[None]:
    """Inject a job failure immediately after `count` commits to stored tables."""

    def commit_and_maybe_fail(*args):
        create_marker(*args)
        if mock_create_marker.call_count >= count:
            raise RuntimeError("stopped on purpose")

    with mock.patch("medlattice.sources.store.create_marker") as mock_create_marker:
        mock_create_marker.side_effect = commit_and_maybe_fail
        yield
