"""Synthetic dataset made up mostly of edge cases, for comparing plans with their SQL equivalents.

A small pool of IDs is reused across all roles, so that self-loops, duplicate names, ties, empty
strings and nulls occur in every combination.
"""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from medlattice.graph import EDGE_COLUMNS, NODE_COLUMNS
from medlattice.plans.workspace import DEFAULT_DISEASE
from medlattice.sources.tables import SCHEMAS
from tests.samples import timestamp_at_minute

NODE_KINDS = {
    kind[0]: kind for kind in "Anatomy Compound Disease Effect Gene Pathway".split()
}
EDGE_TYPES = "AdG AeG AuG CbG CcE CdG CpD CsC CtD CuG DaG DlA GiG GmP".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " x",
    "x ",
    "007",
    "null",
    "(none)",
    'a"b',
    '"q"',
    "a\tb",
    "#\\",
    "ｚ",
    "𝔸",
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class _MessyDataGenerator(random.Random):
    def id(self):
        if self.random() < 0.2:
            return self.choice([*EDGE_CASE_TEXTS, DEFAULT_DISEASE, DEFAULT_DISEASE])
        return f"n{int(self.expovariate(1 / 14))}"

    def node(self):
        kind = self.choice(
            [*NODE_KINDS.values(), *map(NODE_KINDS.get, "ACDG" * 3), None, "", "gene"]
        )
        return self.id(), self.choice([*EDGE_CASE_TEXTS, *"abcdefghijklmnop"]), kind

    def edge(self):
        return (
            self.id(),
            self.choice([*EDGE_TYPES, *EDGE_TYPES, None, "", "GiG ", "(none)"]),
            self.id(),
        )

    def feed(self, make_row, existing_rows):
        rows = []
        for update_id in range(len(existing_rows) // 2):
            event_minute = 30 * self.randrange(8)
            timestamps = timestamp_at_minute(event_minute), timestamp_at_minute(
                event_minute + self.choice([0, 60, 61, 5000])
            )
            row = self.choice(
                [make_row(), self.choice(existing_rows[: len(existing_rows) // 4])]
            )
            rows.append((update_id, *timestamps, self.random() < 0.3, *row))
        return self.sample(rows + rows[:20], len(rows) + 20)

    def line(self, header, record):
        fields = [
            record.get(column, self.choice(EDGE_CASE_TEXTS)) or "" for column in header
        ]
        fields = [*fields, "surplus"][
            : len(fields) + self.choice([0] * 12 + [-9, -1, 1])
        ]
        line = "\t".join(
            (
                '"' + field.replace('"', '""') + '"'
                if field.startswith('"') or "\t" in field or self.random() < 0.05
                else field
            )
            for field in fields
        )
        return line if line.strip() else ""

    def files(self, make_row, columns, rows_per_file):
        headers = [
            columns,
            columns[::-1],
            (*columns, "origin", "edition"),
            columns[:2],
            (),
        ]
        lines = [(len(headers), 1, "\t".join(columns))]
        for file_id, header in enumerate(headers):
            records = (
                dict(zip(columns, make_row(), strict=True))
                for _ in range(rows_per_file)
            )
            file_lines = [
                "\t".join(header),
                *(self.line(header, record) for record in records),
            ]
            lines += [
                (file_id, line_no, text) for line_no, text in enumerate(file_lines, 1)
            ]
        return self.sample(lines, len(lines))

    def tables(self):
        nodes = [self.node() for _ in range(200)] + [(DEFAULT_DISEASE, None, "Disease")]
        nodes += [("lone", "b", "Disease"), ("lone", None, "Anatomy")]
        edges = [self.edge() for _ in range(2500)]
        edges_to_copy = (edge for edge in edges[:2200] if "n3" in edge)
        edges += [
            tuple("twin" if field == "n3" else field for field in edge)
            for edge in edges_to_copy
        ]
        query_types = ["profile", "profile", "candidates", "candidates", "Profile"]
        requests = [
            (
                n,
                timestamp_at_minute(n),
                timestamp_at_minute(n),
                self.choice(query_types),
                self.id(),
            )
            for n in range(300)
        ]
        label_dates = [datetime.date(2023, 12, 31), datetime.date(2024, 1, 1)]
        return {
            "graph_nodes": nodes + nodes[:20],
            "graph_edges": edges + edges[:200] + [(None, None, None)],
            "node_lines": self.files(self.node, NODE_COLUMNS, 70),
            "edge_lines": self.files(self.edge, EDGE_COLUMNS, 700),
            "node_updates": self.feed(self.node, nodes),
            "edge_updates": self.feed(self.edge, edges),
            "disease_requests": requests + requests[:20],
            "treatment_labels": [
                (
                    n,
                    self.id(),
                    self.id(),
                    self.choice([0, 1, None]),
                    self.choice(label_dates),
                )
                for n in range(400)
            ],
            "edge_types": [
                (t, NODE_KINDS[t[0]], t[1], NODE_KINDS[t[2]], t[0] != t[2])
                for t in EDGE_TYPES
            ],
        }


def write_messy_tables(output_dir: Path, seed: int) -> str:
    """Write all standard tables to `output_dir` as Parquet and return the directory path."""
    for table_name, rows in _MessyDataGenerator(seed).tables().items():
        fields = (field.split() for field in SCHEMAS[table_name].split(", "))
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)
