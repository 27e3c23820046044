"""Edge-case rows for every input table. All rows, including the corrupt lines, are synthetic test data."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.schemas import TABLE_SCHEMAS

# Each value is used as both a user ID and a business ID.
IDS = [
    "",
    " ",
    "a,b",
    "two\nlines",
    "cr\rlf\r\n",
    '"quoted"',
    "back\\",
    "#hash",
    "\x00nul",
    "é",
    "é",
    "user_id",
]
STARS = [
    1.0,
    2.0,
    3.0,
    4.5,
    5.0,
    5.0,
    0.0,
    -0.0,
    -2.0,
    64.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
PREDICTORS = ["old_cf", "old_model", "OLD_CF", "", "007", "a/b=c é%", None]
START = datetime(2024, 3, 9, tzinfo=timezone.utc)

CSV_LINES = [
    "u,b,4",
    "u,b,5.,and,more",
    "u,c,.5e1",
    "u,d,-0",
    "#u,b, +3 ",
    '"u,b",3',
    '"u",b\\,2',
    "\x00u,b,1",
    "u,b,1e999",
    "u,b,4d",
    "u,b,0x4",
    "u,b,\t4",
    "u,b,٤",
    "u,b,1_0",
    "u,b,.",
    ",,",
    ",",
    " , ,3",
    "\t",
    "user_id,business_id,stars ",
    "user_id, business_id,4",
]

JSON_LINES = [
    '{"KEY":"plain","STARS":4,"review_count":-3,"useful":0,"fans":9007199254740993}',
    '{"KEY":"\\u00e9","STARS":45e-1,"review_count":1.0,"useful":1e2,"fans":9223372036854775808}',
    '{"KEY":"typed","STARS":"4","review_count":true,"useful":[1],"fans":{"fans":1}}',
    '  {"nested":{"KEY":"inner"},"STARS":3}  ',
    '{"KEY":7}',
    '{"KEY":"twice"}{"KEY":"twice"}',
    '{"KEY":"tail"} and more',
    '{"KEY":"closed"}}',
    "{'KEY':'single'}",
    '[{"KEY":"listed"}]',
    '"text"',
    "{}",
    "   ",
]


def _rows() -> dict[str, list[tuple]]:
    """Return edge-case rows keyed by table name, without the leading row ID column."""
    rng = random.Random(7)

    def random_id_pair() -> tuple:
        return rng.choice([*IDS, None]), rng.choice([*IDS, None])

    def random_timestamp() -> datetime:
        return START + timedelta(
            hours=rng.choice([0, 1, 24, 168, 169]),
            microseconds=rng.choice([-1, 0, 0, 1]),
        )

    def random_count() -> int | None:
        return rng.choice([None, -1, 0, 3, 40, 10**6])

    def render_json_lines(key_field: str, stars_field: str) -> list[tuple]:
        return [
            (line.replace("KEY", key_field).replace("STARS", stars_field),)
            for line in JSON_LINES
        ]

    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=timezone.utc)
    non_positive_ratings = [
        ("sour", "below zero", -2.0),
        ("bitter", "further below", -4.0),
        ("sour", "zero", 0.0),
    ]
    return {
        "ratings": [(*random_id_pair(), rng.choice(STARS)) for _ in range(160)]
        + non_positive_ratings,
        "requests": [(*random_id_pair(), rng.choice(STARS)) for _ in range(90)]
        + [("sour", "further below", 1.0)],
        "user_profiles": [
            (
                random_id_pair()[0],
                random_count(),
                rng.choice(STARS),
                random_count(),
                random_count(),
            )
            for _ in range(20)
        ],
        "business_profiles": [
            (random_id_pair()[0], rng.choice(STARS), random_count()) for _ in range(20)
        ],
        "rating_events": [
            (
                *random_id_pair(),
                rng.choice(STARS),
                rng.choice([random_timestamp(), random_timestamp(), None, pre_epoch]),
                random_timestamp(),
            )
            for _ in range(160)
        ],
        "served_scores": [
            (
                rng.choice(PREDICTORS),
                *random_id_pair(),
                rng.choice(STARS),
                random_timestamp(),
            )
            for _ in range(500)
        ]
        * 2,
        "rating_lines": [(line,) for line in CSV_LINES],
        "pair_lines": [(line,) for line in CSV_LINES],
        "user_lines": render_json_lines("user_id", "average_stars"),
        "business_lines": render_json_lines("business_id", "stars"),
    }


def write_tables_with_edge_cases(source_dir: str, output_dir: Path) -> str:
    """Copy the tables in random row order, adding edge-case rows with negative and very large row IDs."""
    for name, rows in _rows().items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        signs = [1] if name.endswith("_lines") else [1, -1]
        rows_with_ids = [
            (signs[n % len(signs)] * (2**40 + 3 * n), *row)
            for n, row in enumerate(rows)
        ]
        if name == "rating_events":
            rows_with_ids += rows_with_ids[::4]
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows_with_ids], table.schema
        )
        table = pa.concat_tables([table, edge_cases])
        shuffled = table.take(
            random.Random(1).sample(range(table.num_rows), table.num_rows)
        )
        pq.write_table(shuffled, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
