"""Load, maintain and query a typed biomedical graph. Every location is a path or a Hadoop URI."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from medlattice.analysis.asking import read_disease_subgraph
from medlattice.analysis.rankings import TOP, rank_files
from medlattice.analysis.reports import REPORTS
from medlattice.ingest.audit import flagged_lines, load_counts
from medlattice.ingest.journal import load_resumably
from medlattice.ingest.loads import load_checked, load_unchecked
from medlattice.ingest.merges import apply_feed, compact_store
from medlattice.ingest.release import publish_release
from medlattice.operators.nodes import create_id_df
from medlattice.plans import catalog
from medlattice.scratch import scratch_scope
from medlattice.session import build_session
from medlattice.sources.archive import archive_files
from medlattice.sources.lookup import index_store
from medlattice.sources.results import publish
from medlattice.sources.store import GraphStore
from medlattice.sources.tables import SCHEMAS, Tables
from medlattice.sources.tsv import write_tsv

log = logging.getLogger(__name__)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load node and edge files into a store."""
    loader = load_checked if args.checked else load_unchecked
    store = GraphStore(spark, args.store)
    print(loader(store, args.nodes, args.edges, args.overwrite, args.multiline))
    index_store(store)


def resume(spark: SparkSession, args: Namespace) -> None:
    """Load node and edge files as a checked graph in batches, going on where it last stopped."""
    store = GraphStore(spark, args.store)
    print(f"{load_resumably(store, args.nodes, args.edges)} relationships created")
    index_store(store)


def release(spark: SparkSession, args: Namespace) -> None:
    """Refresh the standard tables with node and edge files, and publish graph and answers."""
    print(
        publish_release(
            Tables(spark, args.data_dir), args.nodes, args.edges, args.output
        ).folder
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Report on node and edge files, file by file and line by line, without loading them."""
    lines = archive_files(spark, args.nodes), archive_files(spark, args.edges)
    publish(flagged_lines(*lines), f"{args.output}/flagged_lines")
    publish(load_counts(*lines), f"{args.output}/load_counts").show(truncate=False)


def rank(spark: SparkSession, args: Namespace) -> None:
    """Rank compounds and drug counts straight from node and edge files."""
    rankings = rank_files(spark, args.nodes, args.edges, args.output, args.top)
    rankings.orderBy("ranking", "place").show(3 * args.top, truncate=False)


def ask(spark: SparkSession, args: Namespace) -> None:
    """Print the profile or the repurposing candidates of a few diseases in a store."""
    ids = create_id_df(spark, args.disease_ids, "disease_id")
    graph, reading = read_disease_subgraph(
        _load_store(spark, args), args.disease_ids, args.checked
    )
    log.info("opened %d of %d stored bytes", reading.bytes_opened, reading.bytes_stored)
    for answer in sorted(REPORTS[args.question](graph, ids).collect()):
        print(f"[{answer.disease_id}]\n{answer.report}")


def update(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet feed of node or edge updates to a store."""
    store = GraphStore(spark, args.store)
    table = store.nodes if args.subject == "node" else store.edges
    feed = spark.read.schema(SCHEMAS[f"{args.subject}_updates"]).parquet(args.feed)
    print(apply_feed(table, feed, f"{args.store}/rejected_{args.subject}_updates"))
    index_store(store)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a store's nodes, edges and relationships without their exact repeats."""
    store = GraphStore(spark, args.store)
    compact_store(store).groupBy("collection").count().show()
    index_store(store)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a store out as tab-separated files that can be loaded again."""
    store = _load_store(spark, args)
    graph = store.checked_graph() if args.checked else store.graph()
    write_tsv(graph.nodes, f"{args.output}/nodes")
    write_tsv(graph.edges, f"{args.output}/edges")


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made plan over a folder of the standard tables and write its result."""
    plan = catalog()[args.plan].run
    given = {"disease_id": args.disease_id, "folder": args.folder}
    options = {name: value for name, value in given.items() if value}
    if unknown := options.keys() - inspect.signature(plan).parameters.keys():
        raise SystemExit(f"{args.plan} takes no {' or '.join(sorted(unknown))}")
    publish(plan(spark, args.data_dir, **options), args.output, args.format).show()


def _load_store(spark: SparkSession, args: Namespace) -> GraphStore:
    store = GraphStore(spark, args.store)
    edges = store.relationships if args.checked else store.edges
    if not edges.exists():
        raise SystemExit(
            f"nothing is stored at {edges.path}; check the path and --checked"
        )
    return store


def _disease_id(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("a disease id must not be empty")
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="medlattice", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *locations: str, **options
    ) -> argparse.ArgumentParser:
        summary = action.__doc__
        added = commands.add_parser(
            action.__name__, help=summary, description=summary, **options
        )
        added.set_defaults(action=action)
        for location in locations:
            added.add_argument(location)
        return added

    loading = command(load, "nodes", "edges", "store")
    loading.add_argument(
        "--overwrite", action="store_true", help="replace instead of appending"
    )
    loading.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quotes"
    )
    command(resume, "nodes", "edges", "store")
    command(release, "data_dir", "nodes", "edges", "output")
    command(audit, "nodes", "edges", "output")
    command(rank, "nodes", "edges", "output").add_argument(
        "--top", type=int, default=TOP
    )
    asking = command(ask, "store")
    asking.add_argument("question", choices=REPORTS)
    asking.add_argument("disease_ids", nargs="+", type=_disease_id)
    updating = command(update, "store")
    updating.add_argument("subject", choices=["node", "edge"])
    updating.add_argument("feed")
    command(compact, "store")
    for added in (loading, asking, command(export, "store", "output")):
        added.add_argument(
            "--checked", action="store_true", help="only edges whose ends exist"
        )

    plans = catalog()
    listing = "\n".join(f"  {name:28}{plan.purpose}" for name, plan in plans.items())
    running = command(
        run,
        epilog=f"plans:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    running.add_argument("plan", choices=plans, metavar="plan")
    running.add_argument("data_dir")
    running.add_argument("output")
    running.add_argument("--format", choices=["parquet", "json"], default="parquet")
    running.add_argument(
        "--disease-id", type=_disease_id, help="for plans about one disease"
    )
    running.add_argument("--folder", help="for what the plan stores, and its counts")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; its intermediate snapshots are discarded when it ends."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("medlattice").setLevel(logging.INFO)
    with scratch_scope():
        args.action(build_session(), args)
