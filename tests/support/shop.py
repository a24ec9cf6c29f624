"""Test data builders. All names, orders, files and malformed records are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, TimestampNTZType

from basketworks.schemas import (
    DELIVERY_SCHEMA,
    RUN_LOG_SCHEMA,
    RETAIL_COLUMNS,
    RETAIL_SCHEMA,
    TEXT,
    build_nullable_struct,
)
from basketworks.sources import dataset

START_TIME = datetime(2025, 1, 6, 9)
CSV_HEADER = ",".join(RETAIL_COLUMNS)
NAN, INFINITY = float("nan"), float("inf")

_ID, _TIME = LongType(), TimestampNTZType()
_RETAIL_TYPES = {field.name: field.dataType for field in RETAIL_SCHEMA}

SCHEMAS = {
    dataset.TRANSACTIONS: build_nullable_struct(
        **_RETAIL_TYPES, unnamed=TEXT, operational_notes=TEXT, landed_at=_TIME
    ),
    dataset.RESENDS: DELIVERY_SCHEMA,
    dataset.LANDED_FILES: build_nullable_struct(
        file_id=_ID, bucket=TEXT, object_key=TEXT, landed_at=_TIME, content=BinaryType()
    ),
    dataset.ARRIVAL_NOTICES: build_nullable_struct(
        notice_id=_ID, received_at=_TIME, payload=TEXT
    ),
    dataset.TRACKING_RUNS: RUN_LOG_SCHEMA,
    dataset.PRODUCT_LABELS: build_nullable_struct(
        label_id=_ID, product_name=TEXT, brand=TEXT, product_type=TEXT
    ),
}

_PRODUCT_CATALOG = {
    "Hair Care": (
        "Care",
        ["Lumo Shampoo mint 200 ml", "Lumo shampoo Mint 200 ml", "Veralis Comb"],
    ),
    "Skin Care": ("Care", ["Veralis Cream rose 50g", "Veralls Cream rose 50g"]),
    "Tea": ("Drinks", ["Brisko Tea green 100 g", "Brisko Tea green loose 100 g"]),
    "Nuts, Seeds": ("Drinks", ["Brisko Almonds 1 kg", "almonds"]),
    "Pens": ("Office", ["Inkwell & Sons Pen blue 6-pack", "Inkwell Pen red"]),
}
_EDGE_CASE_NAMES = [
    *(None, "", "   ", "!!! ...", "Wi-Fi + hub (1.5 kg)", "टाटा नमक", "straße Größe"),
    *("Cafélis Mug", "Cafélis Mug", 'a "quoted", back\\slash\\', " two\nlines\r\n\t"),
    *("😀 Mug", "ｚ Mug", "Lumo Kit " + " ".join(f"w{n}" for n in range(400))),
    "Lumo Kit " + " ".join(f"w{n}" for n in range(20, 420)),
]


def make_order_line(order_id="OD-1", product_name="Lumo Shampoo", **changes) -> dict:
    """Build a valid order line, overriding the defaults with ``changes``."""
    defaults = dict(
        order_id=order_id,
        order_date="2025-01-06",
        ship_date="2025-01-08",
        customer_id="CU-1",
        customer_name="Doe, Sam",
        segment="Household",
        city="Northtown",
        state="Uplands",
        region="North",
        category="Care",
        sub_category="Hair Care",
        product_name=product_name,
        list_price=10.0,
        discount=0.1,
        quantity=2,
        sales=18.0,
        profit=4.5,
        payment_mode="Card",
        returned_status="No",
        landed_at=START_TIME,
    )
    return defaults | changes


def to_csv_line(row: dict) -> str:
    """Serialize an order line in the sellers' CSV format."""
    cells = ("" if row[name] is None else str(row[name]) for name in RETAIL_COLUMNS)
    return ",".join(
        '"' + cell.replace('"', '\\"') + '"' if set(cell) & set(',"') else cell
        for cell in cells
    )


def make_csv_file(*rows: dict | str) -> bytes:
    """Build CSV content with a header from order lines; string rows are included verbatim."""
    lines = [row if isinstance(row, str) else to_csv_line(row) for row in rows]
    return "\n".join([CSV_HEADER, *lines, ""]).encode()


def make_landed_file(
    file_id: int, content: bytes, key: str | None = None, **changes
) -> dict:
    """Build a landed file record, overriding the defaults with ``changes``."""
    defaults = dict(
        file_id=file_id, bucket="drop", landed_at=START_TIME, content=content
    )
    return defaults | {"object_key": key or f"{file_id}.csv"} | changes


def write_landing_files(landing_dir: Path, contents_by_key: dict[str, bytes]) -> str:
    """Write files to a landing directory, using their object keys as relative paths."""
    landing_dir.mkdir(exist_ok=True)
    for key, content in contents_by_key.items():
        (landing_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / key).write_bytes(content)
    return str(landing_dir)


def make_notice_payload(*keys: str, bucket: str = "drop") -> str:
    """Build an S3 event notification payload from keys that are already URL-encoded."""
    records = [
        {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}} for key in keys
    ]
    return json.dumps({"Records": records})


def make_notice(
    notice_id: int, payload: str | None, received_at: datetime = START_TIME
) -> dict:
    """Build an arrival notification record."""
    return dict(notice_id=notice_id, received_at=received_at, payload=payload)


def frame(
    spark: SparkSession, rows: list[dict], table: str = dataset.RESENDS
) -> DataFrame:
    """Create a DataFrame with an input table's schema (by default, the retail columns and landed_at)."""
    return spark.createDataFrame(_to_arrow_table(rows, table), SCHEMAS[table])


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for table in dataset.TABLES:
        pq.write_table(
            _to_arrow_table(tables.get(table, []), table),
            dataset.get_table_path(str(data_dir), table),
        )
    return str(data_dir)


def make_edge_case_dataset() -> dict[str, list[dict]]:
    """Build all input tables with nulls, duplicates, ties and malformed data.

    About a third of the order lines have a null order ID.
    """
    rng = random.Random(7)
    lines = _make_typical_lines(rng) + _make_edge_case_lines()
    files = _make_edge_case_files(rng)
    return {
        dataset.TRANSACTIONS: lines,
        dataset.RESENDS: _make_resends(rng, lines),
        dataset.LANDED_FILES: files,
        dataset.ARRIVAL_NOTICES: _make_edge_case_notices(files),
        dataset.TRACKING_RUNS: _make_edge_case_runs(rng),
        dataset.PRODUCT_LABELS: _make_edge_case_labels(),
    }


def _to_arrow_table(rows: list[dict], table: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


def _make_typical_lines(rng: random.Random, num_orders: int = 420) -> list[dict]:
    lines = []
    for order_number in range(num_orders):
        order_time = START_TIME + timedelta(days=rng.randrange(360))
        order_fields = dict(
            order_id=f"OD-{order_number}" if order_number % 3 else None,
            order_date=order_time.strftime(
                rng.choice(["%Y-%m-%d", "%Y-%m-%d", "%d/%m/%Y"])
            ),
            customer_id=f"CU-{rng.choice([0, *rng.sample(range(120), 3)])}",
            region=rng.choice(["North", "North", "South", "north", None]),
            segment=rng.choice(["Household", "Business", ""]),
            payment_mode=rng.choice(["Card", "Cash", None, ""]),
        )
        # Tea and Pens never appear in the same order.
        sub_categories = sorted(_PRODUCT_CATALOG.keys() - {rng.choice(["Tea", "Pens"])})
        for sub_category in rng.sample(sub_categories, rng.randint(1, 3)):
            category, names = _PRODUCT_CATALOG[sub_category]
            line_fields = dict(
                product_name=rng.choice(names + names[:1]),
                category=category,
                sub_category=sub_category,
                list_price=rng.choice([10.0, 10.0, 12.5, 99.0]),
                discount=rng.choice([0.0, 0.1, 0.1, 0.3]),
                sales=rng.choice([18.0, 18.0, 7.25, -3.5]),
                profit=rng.choice([4.5, 4.5, 60.0, -2.0]),
                returned_status=rng.choice(["Yes", "yes", "No", "No", "N", None]),
                landed_at=order_time
                + timedelta(minutes=rng.choice([0, 0, 30, 31, 60_000])),
            )
            lines.append(make_order_line(**order_fields | line_fields))
    return lines + lines[:20]


def _make_edge_case_lines() -> list[dict]:
    amounts = (NAN, INFINITY, -0.0, 0.0, None, 0.1 + 0.2)
    order_dates = (
        None,
        "",
        "2025-02-30",
        "31/12/2024",
        "2025-1-6",
        " 2025-01-06",
        "soon",
    )
    sub_categories = (None, "", " Tea", "tea", "Hair  Care")
    return [
        *(
            make_order_line(f"ON-{n % 7}", name, category=None)
            for n, name in enumerate(_EDGE_CASE_NAMES * 2)
        ),
        *(
            make_order_line("OA-1", sales=value, list_price=value, quantity=None)
            for value in amounts
        ),
        *(
            make_order_line(f"OT-{n}", order_date=order_date)
            for n, order_date in enumerate(order_dates)
        ),
        *(
            make_order_line(f"OS-{n}", "Brisko Oolong", sub_category=sub_category)
            for n, sub_category in enumerate(sub_categories)
        ),
        *(
            make_order_line(key, customer_id=key, quantity=-1)
            for key in ("", " OD-1", "od-1", None)
        ),
        make_order_line(
            "OQ-1",
            discount=1.5,
            quantity=0,
            ship_date="2025-01-01",
            operational_notes=" a,\n ",
        ),
        dict.fromkeys(RETAIL_COLUMNS) | {"landed_at": START_TIME},
    ]


def _make_resends(rng: random.Random, lines: list[dict]) -> list[dict]:
    corrections = [
        row
        | {
            "sub_category": sub_category,
            "landed_at": row["landed_at"] + timedelta(days=delay),
        }
        for row in rng.sample(lines, 150)
        for sub_category, delay in [
            (rng.choice(["Tea", "Soap", None]), rng.choice([-1, 0, 40]))
        ]
    ]
    late_arrival_time = START_TIME + timedelta(days=500)
    new_lines = [
        make_order_line(key, "Sudsy Soap", sub_category="Soap")
        for key in ("OD-1", "OX-1", None)
    ]
    return [
        *corrections,
        *corrections[:10],
        *new_lines,
        make_order_line(None, None, landed_at=late_arrival_time),
    ]


def _make_edge_case_files(rng: random.Random) -> list[dict]:
    valid_csv_line = to_csv_line(make_order_line("OF-1"))
    typical_lines = _make_typical_lines(rng, 60)
    numeric_strings = (
        "1,299.00",
        "10%",
        "1e3",
        "+.5",
        "NaN",
        " 1",
        "2.0",
        "99999999999",
        "1d",
    )
    contents = [
        make_csv_file(*typical_lines[:70]),
        make_csv_file(*typical_lines[50:]),
        make_csv_file(
            *(
                make_order_line(f"ON-{text}", list_price=text, quantity=text)
                for text in numeric_strings
            )
        ),
        make_csv_file(
            valid_csv_line + ",extra",
            "OF-2,2025-01-06",
            CSV_HEADER,
            "",
            make_order_line(None),
            make_order_line("OF-3", None),
        ),
        b"\xef\xbb\xbf"
        + make_csv_file(make_order_line("OF-4", 'Big "Mug", blue'), CSV_HEADER).replace(
            b"\n", b"\r\n"
        ),
        f"\n\n{CSV_HEADER},noise_field,Unnamed\n{valid_csv_line},x,y".encode(),
        f"Order ID,order_id,operational notes\n{to_csv_line(make_order_line('OF-1', quantity=9))}".encode(),
        *(make_csv_file(), b"", b"", b"\n", ("é" * 150).encode()),
        *(
            make_csv_file(make_order_line("OF-5")) + b"\xff",
            make_csv_file(make_order_line("OF-6")) + "é".encode()[:1],
        ),
    ]
    files = [
        make_landed_file(
            n,
            content,
            f"day={n}/a b+é%.csv",
            landed_at=START_TIME + timedelta(days=n % 4 * -30),
        )
        for n, content in enumerate(contents)
    ]
    return [
        *files,
        make_landed_file(50, contents[0], "copy.csv", bucket="other"),
        make_landed_file(51, contents[0], "copy.CSV"),
        make_landed_file(52, make_csv_file(make_order_line("OF-7")), "second.csv"),
        make_landed_file(53, make_csv_file(make_order_line("OF-8")), "100%�.csv"),
    ]


def _make_edge_case_notices(files: list[dict]) -> list[dict]:
    delays = [
        timedelta(seconds=s)
        for s in (0.3175, -60, -60.000001, 900, 900.000001, 500_000)
    ]
    valid_notices = [
        make_notice(
            n,
            make_notice_payload(quote_plus(file["object_key"])),
            file["landed_at"] + delays[n % 6],
        )
        for n, file in enumerate(files[:14])
    ]
    payloads = [
        *(
            None,
            "",
            "[]",
            "null",
            "{}",
            '{"Records": []}',
            '{"Records": null}',
            '{"records": [1]}',
        ),
        *('{"Records": [{}]}', '{"Records": [{"s3": {"bucket": {"name": "drop"}}}]}'),
        *(
            make_notice_payload("copy.CSV")[:-2],
            make_notice_payload("missing.csv", "second.csv"),
            make_notice_payload("100%%FF.csv"),
        ),
    ]
    return (
        valid_notices
        + valid_notices[:3]
        + [make_notice(100 + n, payload) for n, payload in enumerate(payloads)]
    )


def _make_edge_case_runs(rng: random.Random) -> list[dict]:
    metric_values = (0.0, 0.0, 2.5, 2.5, 7.0, None, NAN, INFINITY)
    metric_keys = ("total_rules_discovered", "max_lift_metric", None)
    gold_run_name = "apriori_market_basket_execution"
    return [
        dict(
            run_id=f"{rng.getrandbits(128):032x}",
            experiment=rng.choice(["/nightly", "/nightly", "/trial"]),
            run_name=rng.choice(
                [gold_run_name, gold_run_name, "nlp_tokenization_execution", None]
            ),
            status=rng.choice(["FINISHED", "FINISHED", "FINISHED", "FAILED"]),
            started_at=START_TIME + timedelta(days=rng.randrange(5)),
            params=[
                (name, rng.choice(["0.005", "5e-3", "low", None]))
                for name in rng.choices(["min_support", "min_confidence"], k=n % 4)
            ],
            metrics=[
                (key, rng.choice(metric_values))
                for key in rng.choices(metric_keys, k=n % 5)
            ]
            or None,
        )
        for n in range(150)
    ]


def _make_edge_case_labels() -> list[dict]:
    labels = [
        *(
            (name, *name.split()[:2])
            for _, names in _PRODUCT_CATALOG.values()
            for name in names[:1] * 3
        ),
        ("Inkwell & Sons Pen", "Inkwell & Sons", "Pen"),
        ("Tea by Brisko!!", "Brisko", "Tea"),
        ("spoon", None, "spoon"),
        (None, "Lumo", "Comb"),
        *((name, "", None) for name in _EDGE_CASE_NAMES),
    ]
    return [
        dict(label_id=n, product_name=name, brand=brand, product_type=product_type)
        for n, (name, brand, product_type) in enumerate(labels)
    ]
