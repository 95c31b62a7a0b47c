"""Helpers to query a directory of Parquet tables without Spark and to copy it with edge-case rows added."""

from datetime import UTC, datetime, timedelta
from math import inf, nan

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lacuna.sources.tables import SCHEMAS
from tests.dense import clean

TABLE_NAMES = [*SCHEMAS, "embeddings", "lineitem"]
MAX_BIGINT = 2**63 - 1
NOON = datetime(2026, 3, 10, 12, tzinfo=UTC)

DIRTY_CELLS = [
    (None, 1, 1.0),
    (1, None, 1.0),
    (2, 2, None),
    (-1, 2, 1.0),
    (2, -1, 1.0),
    (3, 3, nan),
    (3, 4, inf),
    (3, 5, -inf),
    (900, 1, 0.0),
    (900, 1, -0.0),
    (901, 1, 0.0),
    (901, 1, 3.0),
    (902, 2, 1.5),
    (902, 2, 1.5),
    (910, 0, 2.0),
    (903, 60, 1.0),
    (903, 60, 2.0),
    (MAX_BIGINT, 3, 2.0),
]

# Synthetic test data: deliberately malformed lines, and files with unusual matrix widths or names.
EDGE_CASE_LINES = [
    *(
        ("inbox/bench_small.csv", line)
        for line in ["", ",,", "1,2", "٣,1,2", "1,1,1e999", "1,1,0x10", "1,1,2d"]
    ),
    *(
        ("inbox/bench_small.csv", line)
        for line in ["700,1,1", "+700,01,1.0", "701,1,1", "701,1,2", f"{2**63},1,1"]
    ),
    ("thin.csv", "0,0,1"),
    ("thin.csv", "1,2,1"),
    ("junk.csv", "row,col,value"),
    *(
        ("far out=1%.csv", f"{i},{j},{(i + 1) * (j % 7 + 1)}")
        for i in range(4)
        for j in (0, 3, 10**12)
    ),
    *(
        (name, f"{i},{30 * i},{i + 2}")
        for name in ("", "測定/small.csv", "deep/" * 80)
        for i in range(2)
    ),
]

EDGE_CASE_ROWS = {
    "known_cells": DIRTY_CELLS,
    "wide_cells": [*DIRTY_CELLS, (MAX_BIGINT, MAX_BIGINT, 4.0)],
    "submitted_cells": [(5203, *cell) for cell in DIRTY_CELLS]
    + [(1, 1, 1, nan), (-2, 10**6, 0, 5e-324)],
    "entry_lines": [
        (10**6 + 3 * index, *line) for index, line in enumerate(EDGE_CASE_LINES)
    ],
    "request_lines": [
        (10**6 - 3 * index, *line)
        for index, line in enumerate([*EDGE_CASE_LINES, ("absent.csv", "0,0")])
    ],
    "wide_requests": [(i, j) for i, j, _ in DIRTY_CELLS]
    + [(None, None), (None, None), (MAX_BIGINT, MAX_BIGINT)],
    "cell_requests": [
        *((10**6 + index, i, j, None) for index, (i, j, _) in enumerate(DIRTY_CELLS)),
        (-1, 2, 2**32 + 1, NOON),
        (-2, 2, MAX_BIGINT, NOON),
        (-3, 2, 1, NOON),
        (-4, 2, 2, NOON),
        (-5, 2, 3, NOON),
    ],
    "cell_updates": [
        *(
            (10**6 + index, *cell, False, NOON)
            for index, cell in enumerate(DIRTY_CELLS)
        ),
        (-1, 2, 1, 0.0, False, NOON),
        (-2, 2, 1, 7.0, False, NOON),
        (-2, 2, 1, 7.0, False, NOON),
        (-3, 2, 2, 1.0, False, NOON + timedelta(hours=1)),
        (-4, 2, 3, 1.0, False, NOON + timedelta(hours=1, microseconds=1)),
        (-5, 2, 4, 1.0, False, datetime(1969, 12, 31, 23, tzinfo=UTC)),
        (-6, 950, 1, nan, True, NOON),
        (-7, 2, 5, 1.0, False, None),
    ],
    "prior_rows": [
        (900, None),
        (901, []),
        (902, [1.0, None, nan, inf, 0.0]),
        (-1, [1.0] * 50),
        (MAX_BIGINT, [2.0] * 5),
    ],
    "row_factors": [
        (-1, [1.0] * 8),
        *((2000 + offset, [0.0] * 8) for offset in range(9)),
    ],
    "embeddings": [
        (-1, None),
        (-2, []),
        (-3, [1.0, None]),
        (-4, [nan]),
        (-5, [1.0, 2.0]),
        (-6, [0.5] * 70),
    ],
    "lineitem": [
        {"l_partkey": part_key, "l_quantity": quantity, "l_shipdate": ship_date}
        for part_key, quantity in [
            (None, 1.0),
            (-4, 2.0),
            (9000, 0.0),
            (9001, nan),
            (9002, None),
        ]
        for ship_date in (None, datetime(1995, 12, 31, 23, 59))
    ],
}


class Tables:
    """Expose a directory of Parquet tables as DuckDB views."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._connection = duckdb.connect()
        for name in TABLE_NAMES:
            self._connection.sql(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def query(self, sql):
        return self._connection.sql(sql)

    def rows(self, sql):
        return self.query(sql).fetchall()

    def cells(self, name):
        return clean(self.rows(f"SELECT i, j, value FROM {name}"))


def copy_with_edge_cases(source_dir, target_dir):
    """Copy each table to the target directory, appending its edge-case rows."""
    for name in TABLE_NAMES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [table, rows_with_schema(table, EDGE_CASE_ROWS.get(name, []))]
            ),
            f"{target_dir}/{name}.parquet",
        )
    return target_dir


def rows_with_schema(table, rows):
    """Build an Arrow table from tuples or dicts, using the schema of `table`."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.column_names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, table.schema)
