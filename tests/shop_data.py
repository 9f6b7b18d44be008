"""Small test tables. All shoppers, tokens, brands and malformed lines are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartlens import schemas

TABLE_SCHEMAS = {
    "event_log": schemas.RAW_EVENTS_SCHEMA,
    "feed_lines": schemas.FEED_LINES_SCHEMA,
    "event_history": schemas.PREPARED_EVENTS_SCHEMA,
    "event_batch": schemas.PREPARED_EVENTS_SCHEMA,
    "price_scores": schemas.PRICE_SCORES_SCHEMA,
    "purchase_scores": schemas.PURCHASE_SCORES_SCHEMA,
}
HEADER = ",".join(schemas.RAW_COLUMNS)
NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 2, 27, 22, 0, tzinfo=timezone.utc)

# U+FF5E sorts before U+1F6D2 by code point, but after it in UTF-16.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "Acme ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "žø工房",
    "～",
    "\U0001f6d2",
]
EDGE_CASE_TIMESTAMPS = [
    "n/a",
    "",
    "2025-02-30 10:00:00 UTC",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60 UTC",
    "0000-00-00 00:00:00 UTC",
    "01/03/2025 10:00",
    "2025-03-01",
    "2025-03-01 10:00:00 CET",
    "2025-03-01 10:00:00 ",
    "2024-02-29 23:59:59",
    "2025-03-09 02:30:00 UTC",
    "1969-12-31 23:59:59",
]
EDGE_CASE_PRICES = [
    "0",
    "-3.50",
    "12,50",
    "$12.50",
    "n/a",
    "1e3",
    " 7",
    "NaN",
    "+4",
    "007.50",
    "",
]
EDGE_CASE_CATEGORY_PATHS = [
    " Home.LAMP.tall ",
    "solo",
    "a..b",
    "home.",
    ".lamp",
    " ",
    "DÉCOR.Vase",
    "\thome.lamp",
]


def make_raw_event(**overrides):
    """Build a valid raw event with optional field overrides."""
    return {
        "event_time": "2025-03-02 09:30:00 UTC",
        "event_type": "purchase",
        "product_id": "1",
        "category_id": "70",
        "category_code": "home.lamp",
        "brand": "acme",
        "price": "12.50",
        "user_id": "u1",
        "user_session": "s1",
        **overrides,
    }


def make_prepared_event(**overrides):
    """Build a valid prepared event with optional field overrides."""
    return {
        "event_type": "purchase",
        "product_id": "1",
        "brand": "acme",
        "price": 12.5,
        "user_id": "u1",
        "user_session": "s1",
        "product_name": "lamp",
        "category": "home",
        "hour": 9,
        "day": 1,
        "month": 3,
        "year": 2025,
        **overrides,
    }


def format_event_time(offset_seconds):
    """Return the raw timestamp string for ``offset_seconds`` after ``START_TIME``."""
    return f"{START_TIME + timedelta(seconds=offset_seconds):%Y-%m-%d %H:%M:%S} UTC"


def csv_line(record, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        record[name] for name in schemas.RAW_COLUMNS
    )
    return buffer.getvalue().removesuffix("\r\n")


def make_delivery(file_name, offset_days, lines):
    """Build the feed rows, including the header, for a file received at the given day offset."""
    received_at = START_TIME + timedelta(days=offset_days, hours=3)
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "received_at": received_at,
            "line_text": text,
        }
        for line_no, text in enumerate([HEADER, *lines], start=1)
    ]


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def write_tables(data_dir, **tables):
    """Write all six tables as Parquet, empty unless provided, and return the directory path."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_partitioned(data_dir, num_partitions=3, **tables):
    """Write rows round-robin to ``arrival=N`` partitions, so many duplicates span partitions."""
    for name, rows in tables.items():
        for partition_id in range(num_partitions):
            partition_dir = (
                Path(data_dir) / f"{name}.parquet" / f"arrival={partition_id}"
            )
            partition_dir.mkdir(parents=True)
            pq.write_table(
                make_arrow_table(name, rows[partition_id::num_partitions]),
                partition_dir / "part-0.parquet",
            )
    return str(data_dir)


def add_file(data_dir, table_name, rows):
    """Append a Parquet part file to a table's directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def _inject_edge_cases(rng, row, edge_cases):
    for column in row:
        draw = rng.random()
        if draw < 0.02:
            row[column] = None
        elif draw < 0.08 and column in edge_cases:
            row[column] = rng.choice(edge_cases[column])
    return row


def _random_session_id(rng, num_sessions):
    """Return a random session ID, skewed so that a third of rows share one guest session."""
    return "guest" if rng.random() < 1 / 3 else f"s{rng.randrange(num_sessions)}"


def _generate_raw_events(rng, count):
    edge_cases = {
        "event_time": EDGE_CASE_TIMESTAMPS,
        "event_type": ["VIEW", "cart ", "remove_from_cart", ""],
        "category_code": EDGE_CASE_CATEGORY_PATHS,
        "brand": [*EDGE_CASE_TEXTS, "long " * 500],
        "price": EDGE_CASE_PRICES,
        "user_session": ["", " "],
    }
    rows = []
    for _ in range(count):
        session_id = _random_session_id(rng, 150)
        start_seconds = (
            rng.randrange(4) * 86_400
            if session_id == "guest"
            else int(session_id[1:]) * 1_800
        )
        row = make_raw_event(
            event_time=format_event_time(
                start_seconds + rng.randrange(8) * 900 + rng.choice([0, 0, 0, 1])
            ),
            event_type=rng.choice(["view", "view", "cart", "purchase"]),
            product_id=str(rng.randrange(6)),
            category_code=rng.choice(
                ["home.lamp", "home.rug.small", "yard.hose", "yard.lamp"]
            ),
            brand=rng.choice(["acme", "bolt"]),
            price=rng.choice(["10.00", "10.0", "10", "12.50"]),
            user_id=f"user-{session_id[:3]}",
            user_session=session_id,
        )
        rows.append(_inject_edge_cases(rng, row, edge_cases))
    return rows + rng.choices(rows, k=count // 8) + [make_raw_event()] * 40


def _generate_prepared_events(rng, count, num_brands, months):
    edge_cases = {
        "event_type": ["PURCHASE", "remove_from_cart", ""],
        "product_id": ["", "～", "\U0001f6d2"],
        "brand": [*EDGE_CASE_TEXTS, "two\nlines", "long " * 500],
        "price": [NAN, INF, -INF, 0.0, -5.0, 900.0],
        "product_name": ["", "žø工房"],
        "category": ["", "décor"],
        "month": [0, 13, -1],
        "user_id": [""],
    }
    rows = []
    for _ in range(count):
        session_id = _random_session_id(rng, count // 6)
        product_index = min(rng.randrange(24), rng.randrange(24))
        year, month = rng.choice(months)
        row = make_prepared_event(
            event_type=rng.choices(schemas.EVENT_TYPES, [2, 1 + product_index % 4, 4])[
                0
            ],
            product_id=f"p{product_index}",
            brand=f"brand{product_index % num_brands}",
            price=5.0 + product_index * 2.5 + rng.randrange(3),
            user_id=f"user-{session_id[:3]}",
            user_session=session_id,
            product_name=["lamp", "rug", "hose", "vase", "fan", "pan"][
                product_index % 6
            ],
            category=["home", "yard", "kitchen", "tools"][product_index % 4],
            hour=rng.randrange(24),
            day=rng.randrange(1, 8),
            month=month,
            year=year,
        )
        rows.append(_inject_edge_cases(rng, row, edge_cases))
    return rows + rng.choices(rows, k=count // 8)


def _generate_feed_lines(rng, event_log):
    valid_line = csv_line(make_raw_event())
    malformed_lines = [
        "",
        HEADER,
        " ",
        valid_line[:30],
        valid_line + ",extra",
        valid_line.replace("purchase", '"purchase'),
        valid_line.replace("acme", 'ac"me'),
        valid_line.replace("acme", '"ac"me'),
        valid_line.replace("s1", '"s1'),
        ",,,,,,,,",
    ]
    records = _generate_raw_events(rng, 300) + rng.choices(event_log, k=60)
    rows = []
    for day in (1, 2, 4):
        quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
        lines = [
            csv_line(record, rng.choice(quoting_modes))
            for record in rng.choices(records, k=150)
        ]
        rows += make_delivery(f"day-{day}.csv", day, lines + malformed_lines)
        rows += make_delivery(f"day-{day}-again.csv", day, lines[:20])
    return rows


def _generate_scores(rng, count, make_score):
    return [
        {
            "score_id": 3 * i,
            "model_name": model_name,
            "scored_at": START_TIME + timedelta(hours=rng.randrange(60)),
            "category": rng.choice(["home", "yard", "", None]),
            **make_score(model_name),
        }
        for i in range(count)
        for model_name in rng.choices(
            ["main", "coarse", "flat", "broken"], [10, 5, 1, 1]
        )
    ]


def generate_edge_case_tables(seed=7):
    """Generate all six tables with nulls, duplicates, ties, unusual strings and boundary values."""
    rng = random.Random(seed)

    def make_price_score(model_name):
        label = {"flat": 0.1, "broken": NAN}.get(model_name, rng.randrange(400) / 4)
        prediction = 7.0 if model_name == "flat" else label + rng.randrange(-30, 31)
        row = {"label": label, "prediction": prediction}
        edge_cases = {"label": [0.0, INF], "prediction": [NAN, -2.0]}
        return _inject_edge_cases(
            rng, row, {} if model_name in ("flat", "broken") else edge_cases
        )

    def make_purchase_score(model_name):
        probability = (
            rng.randrange(101) / 100 if model_name == "coarse" else rng.random()
        )
        label = {"flat": 0, "broken": -1}.get(
            model_name, int(rng.random() < probability)
        )
        row = {
            "label": label,
            "prediction": int(probability > 0.5),
            "probability": probability,
        }
        return _inject_edge_cases(
            rng, row, {"prediction": [2], "probability": [NAN, 1.5, -0.1, 0.0, 1.0]}
        )

    event_log = _generate_raw_events(rng, 2_400)
    months = [(2023, 11), (2023, 12), (2024, 1), (2024, 5)]
    return {
        "event_log": event_log,
        "feed_lines": _generate_feed_lines(rng, event_log),
        "event_history": _generate_prepared_events(rng, 2_400, 9, months),
        "event_batch": _generate_prepared_events(rng, 600, 12, [(2024, 6)]),
        "price_scores": _generate_scores(rng, 900, make_price_score),
        "purchase_scores": _generate_scores(rng, 900, make_purchase_score),
    }
