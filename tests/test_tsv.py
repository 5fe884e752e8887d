"""Tests for reading, archiving and writing TSV files. The malformed lines are synthetic."""

import csv
import gzip
import itertools

import pytest

from medlattice.functions.tsv import join_quoted
from medlattice.graph import NODE_COLUMNS
from medlattice.ingest.audit import flagged_lines, load_counts
from medlattice.sources.tables import NODE_SCHEMA, SCHEMAS
from medlattice.sources.tsv import read_with_headers, read_positional, write_tsv
from tests.samples import create_df, sort_rows, collect_sorted_rows

HEADER = "id\tname\tkind"

# Maps each raw line to the record expected from the header-based reader.
LINES = {
    "N1\t\tGene": ("N1", None, "Gene"),
    "N2\tshort": ("N2", "short", None),
    "N3\tlong\tGene\tsurplus": ("N3", "long", "Gene"),
    'N4\t"a\tb"\tGene': ("N4", "a\tb", "Gene"),
    'N5\t"say ""hi"""\tGene': ("N5", 'say "hi"', "Gene"),
    "N6\t pad \tGene": ("N6", " pad ", "Gene"),
    'N7\t5" x\tGene': ("N7", '5" x', "Gene"),
    '\t""\t"Gene"': (None, None, "Gene"),
    "007\tNA\tnull": ("007", "NA", "null"),
    '#8\tback\\\t"\\"': ("#8", "back\\", "\\"),
    HEADER: NODE_COLUMNS,
}


def write_files(directory, **files):
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / f"{name}.tsv").write_text("".join(f"{line}\n" for line in lines))
    return str(directory)


def create_raw_lines_df(spark, *files):
    rows = [
        (f, n, line)
        for f, lines in enumerate(files, 1)
        for n, line in enumerate(lines, 1)
    ]
    return create_df(spark, rows, SCHEMAS["node_lines"])


def read_records(spark, path, **options):
    return collect_sorted_rows(
        read_with_headers(spark, path, NODE_COLUMNS, **options).records[
            list(NODE_COLUMNS)
        ]
    )


def generate_edge_case_values(alphabet):
    return [
        "".join(v)
        for size in (1, 2, 3)
        for v in itertools.product(alphabet, repeat=size)
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_files(
        tmp_path,
        plain=[HEADER, "A\ta\tGene\tsurplus"],
        wide=["origin\tkind\tid\tname\tedition", "lab\tGene\tB\tb\t07", "\tGene\tC\tc"],
        bare=[HEADER],
        lacking=["id\tname", "D\td", HEADER],
    )
    (tmp_path / "packed.tsv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\nE\te\tGene\r\n".encode())
    )
    result = read_with_headers(spark, tmp_path.as_uri(), NODE_COLUMNS)
    assert collect_sorted_rows(result.records.drop("file_id")) == [
        ("A", "a", "Gene", []),
        ("B", "b", "Gene", ["edition=07", "origin=lab"]),
        ("C", "c", "Gene", []),
        ("E", "e", "Gene", []),
    ]
    assert result.refused_count == 1
    assert result.refused.first().file_id.endswith("lacking.tsv")


def test_read_positional_treats_headers_and_quotes_as_data(spark, tmp_path):
    path = write_files(tmp_path, a=[HEADER, "", 'N4\t"a\tb"\tGene', "N2\tshort"])
    assert collect_sorted_rows(read_positional(spark, path, NODE_COLUMNS)) == [
        (None, None, None),
        ("N2", "short", None),
        ("N4", '"a', 'b"'),
        NODE_COLUMNS,
    ]


@pytest.mark.parametrize("alphabet", ['a"\t \\#,\U0001d538', 'a"\n\r'])
def test_write_tsv_round_trips_with_minimal_quoting(spark, tmp_path, alphabet):
    records = [
        (value, value, value) for value in (None, *generate_edge_case_values(alphabet))
    ]
    df = create_df(spark, [*records, ("", "x", "")], NODE_SCHEMA).coalesce(1)
    output_dir = tmp_path / "nodes"
    expected = sort_rows([*records, (None, "x", None)])
    assert collect_sorted_rows(write_tsv(df, str(output_dir))) == expected
    assert read_records(spark, str(output_dir), multiline=True) == expected
    lines = [
        HEADER,
        *(row[0] for row in df.select(join_quoted(NODE_COLUMNS)).collect()),
    ]
    (part_file,) = output_dir.glob("part-*")
    assert (
        read_records(spark, str(output_dir))
        == read_records(spark, str(part_file))
        == expected
    )
    assert part_file.read_bytes().decode() == "".join(f"{line}\n" for line in lines)


def test_audit_lists_problems_in_order_and_skips_rejected_files(spark):
    nodes = create_raw_lines_df(
        spark,
        [HEADER, "", "A\t", "A\ta\tGene\tmore", '"A"\ta\tGene', "A\ta\tGene", "A\ta"],
        ["id\tname", ""],
    )
    edges = create_raw_lines_df(
        spark, ["source\ttarget\tmetaedge", "A\tB\tGiG", "A\tB\tB"]
    )
    assert collect_sorted_rows(flagged_lines(nodes, edges)) == [
        ("edges", 1, 2, ["readers_differ"], "A\tB\tGiG"),
        ("nodes", 1, 2, ["blank"], ""),
        ("nodes", 1, 3, ["short", "empty_field"], "A\t"),
        ("nodes", 1, 4, ["long"], "A\ta\tGene\tmore"),
        ("nodes", 1, 5, ["readers_differ"], '"A"\ta\tGene'),
        ("nodes", 1, 7, ["short"], "A\ta"),
    ]


def test_load_counts_include_join_fanout_from_duplicate_nodes(spark):
    header = "source\tmetaedge\ttarget"
    nodes = create_raw_lines_df(
        spark, [HEADER, "A\ta\tGene", "", "B\tb\tGene"], [HEADER, "A\ta\tGene"]
    )
    edges = create_raw_lines_df(
        spark, [header, "A\tT\tA", "A\tT\tB", "A\t\tB", "A\tT\tZ"], ["source", "A"]
    )
    assert collect_sorted_rows(load_counts(nodes, edges)) == [
        ("edges", 1, 5, 4, 6, 2),
        ("edges", 2, 2, 0, 0, 0),
        ("nodes", 1, 4, 2, None, None),
        ("nodes", 2, 2, 1, None, None),
    ]
