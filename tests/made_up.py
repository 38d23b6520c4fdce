"""Synthetic input tables for tests. The malformed IDs, offers, dates and log lines are intentional."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from couponcast.sources import tables

SOURCES = {
    source.name: source
    for source in vars(tables).values()
    if isinstance(source, tables.Source)
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<double>": pa.list_(pa.float64()),
}

EDGE_CASE_IDS = [
    None,
    None,
    "",
    "0",
    "007",
    " 7",
    "7\n",
    "７",
    "1",
    "12",
    "23",
    "3",
    "9" * 18,
    "9" * 19,
    "null",
    "é",
    "😀",
]
OFFERS = [
    "35:6",
    "200:5",
    "40:15",
    "0.875",
    "0.665",
    "0.8",
    "0.80",
    "0.005",
    "12:20",
    "1000:1001",
]
EDGE_CASE_OFFERS = [
    None,
    None,
    "",
    "0",
    " 0 ",
    "00",
    "0.0",
    "0:5",
    " 35 : 6 ",
    "35:",
    "1:2:3",
    "\t8:1",
    "8:1\n",
    "NaN",
]
EDGE_CASE_OFFERS += [
    "1e2",
    ".5",
    "５:１",
    "1234567890:1",
    "999999999:1",
    "1:999999999",
    "x" * 2500,
]
EDGE_CASE_DISTANCES = [
    None,
    "",
    "00",
    "010",
    " 1",
    "-1",
    "2.5",
    "far",
    "999999999",
    "9999999999",
]
EDGE_CASE_DATES = [
    None,
    None,
    None,
    "",
    "0",
    "00000000",
    "20240230",
    "20230229",
    "20240229",
    "18991231",
    "19000101",
]
EDGE_CASE_DATES += [
    "99991231",
    "20250315",
    "2024-03-01",
    "202403",
    " 20240301",
    "20240301\n",
    "２０２４０３０１",
    "20241301",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5, 1.0]


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write ``rows`` to a single Parquet file using the declared schema of ``table_name``."""
    columns = SOURCES[table_name].columns
    arrays = [
        pa.array([row[index] for row in rows], ARROW_TYPES[dtype])
        for index, dtype in enumerate(columns.values())
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays, names=list(columns)), path)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]], num_files: int = 3
) -> str:
    """Write each table as a directory of Parquet part files and return the data directory."""
    for table_name, rows in rows_by_table.items():
        for part in range(num_files):
            write_table(
                data_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows[part::num_files],
            )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a table as a list of tuples, for tests that need to modify its rows."""
    return [
        tuple(row.values())
        for row in pq.read_table(SOURCES[table_name].path(data_dir)).to_pylist()
    ]


def generate_adversarial_tables(
    seed: int = 7, size: int = 900
) -> dict[str, list[tuple]]:
    """Generate all input tables in random row order. One user has a third of each log; a sixth duplicates one row."""
    rng = random.Random(seed)

    def maybe_corrupt(value: object, edge_cases: Sequence[object]) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.3 else value

    def random_id(cardinality: int) -> object:
        return (
            "7"
            if rng.random() < 0.3
            else maybe_corrupt(str(rng.randrange(cardinality)), EDGE_CASE_IDS)
        )

    def random_date() -> object:
        return maybe_corrupt(
            (dt.date(2024, 2, 10) + dt.timedelta(rng.randrange(55))).strftime("%Y%m%d"),
            EDGE_CASE_DATES,
        )

    def random_timestamp() -> dt.datetime:
        midnight = dt.datetime(2024, rng.choice([2, 3]), 1, tzinfo=dt.UTC)
        return midnight + dt.timedelta(seconds=rng.randint(-2, 1))

    def make_offline_fields() -> tuple:
        if rng.random() < 1 / 6:
            return ("7", "7", "7", "35:6", "0", "20240302", "20240317")
        offer = maybe_corrupt(rng.choice(OFFERS), EDGE_CASE_OFFERS)
        distance = maybe_corrupt(str(rng.randrange(11)), EDGE_CASE_DISTANCES)
        return (
            random_id(60),
            random_id(25),
            random_id(1500),
            offer,
            distance,
            random_date(),
            random_date(),
        )

    def make_online_fields() -> tuple:
        user_id, merchant_id, coupon_id, offer, _, date_received, date_used = (
            make_offline_fields()
        )
        return (
            user_id,
            merchant_id,
            rng.choice(["0", "1", "2", "01", "", None]),
            coupon_id,
            offer,
            date_received,
            date_used,
        )

    def make_row_ids(count: int) -> list[int]:
        ids = [
            -(2**63),
            2**63 - 1,
            2**53,
            2**53 + 1,
            *rng.sample(range(-50, 2 * size), count - 4),
        ]
        return rng.sample(ids, count)

    def random_number(scale: float = 1.0, digits: int = 2) -> object:
        return maybe_corrupt(
            round(rng.gauss(0.4, 0.4) * scale, digits), EDGE_CASE_NUMBERS
        )

    def make_csv_line(feed: str) -> str:
        values = (
            make_online_fields()
            if feed == "online"
            else make_offline_fields()[: 6 if feed == "scoring" else 7]
        )
        text = ",".join(
            rng.choice(["", "null"]) if value is None else value for value in values
        )
        return maybe_corrupt(
            text,
            [
                "",
                ",,,,,,",
                ",,,,,",
                text[:9],
                f"{text},{text}",
                text.replace(",", ";"),
                f'"{text}"',
            ],
        )

    def make_labeled_samples(length: int, labels: Sequence[int]) -> list[tuple]:
        rows = []
        for sample_id in make_row_ids(size // 8):
            label = rng.choice(labels)
            values = [
                rng.random() + (position % len(labels) == labels.index(label))
                for position in range(length)
            ]
            edge_cases = [
                None,
                [],
                values[:6],
                values[:7],
                values * 3,
                *([value, *values[1:]] for value in EDGE_CASE_NUMBERS),
            ]
            rows.append(
                (
                    sample_id,
                    maybe_corrupt(values, edge_cases),
                    maybe_corrupt(label, [None, label]),
                )
            )
        return rows

    def simulate_redelivery(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rows[::5], len(rows) + len(rows[::5]))

    log_lines = [
        (f"{feed}-{file_index}.csv", line_no, feed, make_csv_line(feed))
        for feed in ("offline", "online", "scoring", "Offline")
        for file_index in range(2)
        for line_no in rng.sample(range(-2, size // 10), size // 12)
    ]
    corrections = [
        (
            change_id,
            rng.randrange(-60, size // 5),
            random_timestamp(),
            *make_offline_fields(),
        )
        for change_id in range(size // 2)
    ]
    return {
        "offline_log": [
            (row_id, *make_offline_fields()) for row_id in make_row_ids(size)
        ],
        "online_log": [
            (row_id, *make_online_fields()) for row_id in make_row_ids(size // 2)
        ],
        "scoring_receipts": [
            (row_id, *make_offline_fields()[:6]) for row_id in make_row_ids(size // 4)
        ],
        "log_lines": simulate_redelivery(
            [*log_lines, ("unnumbered.csv", -3, "scoring", "")]
        ),
        "log_corrections": simulate_redelivery(corrections),
        "logged_scores": [
            (
                row_id,
                random_timestamp(),
                random_number(9, 3),
                random_number(1, 1),
                random_number(),
            )
            for row_id in make_row_ids(size)
        ],
        "feature_rows": [
            (
                row_id,
                *(random_number(10.0**power, 6) for power in range(-3, 6)),
                3e7 + rng.randrange(9),
                None,
                0.1,
            )
            + (rng.choice([1, 0, -1, 2, None]),)
            for row_id in make_row_ids(size // 3)
        ],
        "spend_sequences": make_labeled_samples(28, [-1, 0, 1]),
        "visit_grids": make_labeled_samples(56, [10, 30, 40]),
        "next_receipts": [
            (row_id, *make_offline_fields()[:6]) for row_id in make_row_ids(size // 4)
        ],
    }
