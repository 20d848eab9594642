"""Source tables for tests. All names, addresses and corrupted values are synthetic."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.sources.feeds import FEEDS, SALES

STAGED_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "file_kind": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }
)

# The first two are at or before the initial load; the fifth is when sales_channel is introduced.
DELIVERY_TIMES = (
    datetime(2025, 1, 2, 6),
    datetime(2025, 1, 6, 6),
    datetime(2025, 1, 13, 6),
    datetime(2025, 1, 13, 6, 0, 0, 1),
    datetime(2025, 1, 27),
    datetime(2025, 3, 9, 2, 30),
)

_EDGE_CASE_DATES = (
    "n/a|2024-02-30|2024-02-29|31.01.2024|2024-03|2024-1-5|0000-01-01|0001-01-01|1582-10-10"
    "|1970-01-01|2025-01-06|2025-01-07| 2024-06-30 |2024-06-01T23:59:59.999999|2024-06-01 24:00:00"
    "|2024-06-01 10:00|2024-06-01 junk|\t2024-06-01|2023-12-31|2024-01-01|2024-12-31|2024-10-08|"
).split("|")
_EDGE_CASE_NUMBERS = (
    "0|-0.00|0.004|0.005|-0.005|-4.99|.3|3.|+7|1.2E2|1e-2|2.5|-2.5| 12 |9,99|$9.99|15%|two|NaN|0x10"
    "|99999999999999999999|123456789012.34|1_000|\t5|"
).split("|")
_EDGE_CASE_TEXTS = '| |NULL|N/A|unknown|-|Äpfel, "groß"|名前 ✨|\tx|a\\b|\xa0'.split(
    "|"
)
_EDGE_CASE_LINES = (
    "",
    " \t",
    ",",
    '"open,1,2',
    '"a"b,1,2',
    'a"b,"c""d" ,\t""',
    "a;b;c",
    '""",1,2',
)


def write_tables(output_dir, tables):
    """Write all thirteen source tables from lists of dictionaries; omitted tables are empty."""
    schemas = {"staged_csv_lines": STAGED_SCHEMA}
    for feed in FEEDS:
        fields = dict.fromkeys(feed.fields, pa.string())
        added_fields = {"sales_channel": pa.string()} if feed is SALES else {}
        metadata_fields = {"record_id": pa.int64(), "load_ts": pa.timestamp("us")}
        schemas[feed.raw] = schemas[feed.extract] = pa.schema(fields)
        schemas[feed.deliveries] = pa.schema(metadata_fields | fields | added_fields)
    output_dir.mkdir(exist_ok=True)
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_sale(order_id, **fields):
    """Return a raw sales record with valid defaults, overridden by ``fields``."""
    return {
        "order_id": order_id,
        "product_id": "P1",
        "customer_id": "C1",
        "order_date": "2024-01-15",
        "order_amount": "100.00",
        "order_quantity": "1",
        "payment_method": "paypal",
        "discount_applied": "0",
        "shipping_cost": "0",
        "created_at": "2024-01-15 10:00:00",
    } | fields


def make_dirty_tables(seed):
    """Generate small tables with frequent nulls, padding, duplicates and unparseable values."""
    rng = random.Random(seed)
    tables = {"staged_csv_lines": []}
    for feed in FEEDS:
        num_rows = 600 if feed is SALES else 40
        tables[feed.raw] = _random_rows(rng, feed.fields, num_rows)
        deliveries = _random_rows(rng, [*feed.fields, "sales_channel"], num_rows)
        with_ids = zip(
            deliveries, rng.sample(range(-50, 5000), len(deliveries)), strict=True
        )
        tables[feed.deliveries] = [
            _with_delivery_metadata(rng, row, record_id) for row, record_id in with_ids
        ]
        for file_no in range(4):
            lines = [
                _csv_line(rng, row)
                for row in _random_rows(rng, feed.fields, num_rows * file_no // 8)
            ]
            _stage_file(
                tables, f"{feed.file_kind}_{file_no}.csv", feed.file_kind, lines
            )
    _stage_file(tables, "weather_1.csv", "weather", ["a,b,c", ""])
    for feed in FEEDS:
        unchanged = tables[feed.raw][::2] + tables[feed.deliveries][::2]
        tables[feed.extract] = unchanged + _random_rows(
            rng, feed.fields, len(unchanged) // 4
        )
    return tables


def _with_delivery_metadata(rng, row, record_id):
    load_ts = rng.choice(DELIVERY_TIMES)
    if "created_at" in row and rng.random() < 0.5:
        row = row | {"created_at": str(load_ts - timedelta(days=rng.randrange(12)))}
    return row | {"record_id": record_id, "load_ts": load_ts}


def _stage_file(tables, file_name, file_kind, lines):
    staged_rows = tables["staged_csv_lines"]
    for line_no, text in enumerate(["a,header,line", *lines], start=1):
        values = (len(staged_rows), file_name, file_kind, line_no, text)
        staged_rows.append(dict(zip(STAGED_SCHEMA.names, values, strict=True)))


def _csv_line(rng, row):
    def format_field(value):
        quoted = '"' + (value or "").replace('"', '""') + '"'
        return rng.choice([value or "", quoted, f" {quoted}\t"])

    return (
        rng.choice(_EDGE_CASE_LINES)
        if rng.random() < 0.1
        else ",".join(map(format_field, row.values()))
    )


def _random_rows(rng, fields, num_rows):
    rows = [
        {name: _random_value(rng, name) for name in fields} for _ in range(num_rows)
    ]
    return rows + rows[: num_rows // 10]


def _random_value(rng, field):
    typical_value, edge_cases = _choices(rng, field)
    return rng.choices(
        [typical_value, rng.choice(edge_cases), None], weights=[75, 18, 7]
    )[0]


def _choices(rng, field):
    day = date(2025, 1, 5) - timedelta(days=int(700 * rng.random() ** 2))
    match field:
        case "order_id" | "customer_id" | "product_id":
            key = (
                f"{field[0].upper()}{rng.randrange(700 if field == 'order_id' else 30)}"
            )
            padded = (f" {key}", f"{key}  ", f" {key}", f"{key}\t")
            return key, (*padded, key.lower(), "NULL", "")
        case "category_id" | "product_category_id":
            return f"CAT-{rng.randrange(3)}", (" CAT-1", "NULL")
        case "order_date" | "start_date" | "end_date" | "launch_date" | "last_updated":
            return str(day), (*_EDGE_CASE_DATES, "9999-12-31")
        case "created_at":
            return f"{day} 02:{rng.randrange(60):02d}:00", _EDGE_CASE_DATES[:10]
        case "order_amount" | "cost_price" | "retail_price" | "margin_percent":
            return f"{rng.randrange(1, 12000) / 100:.2f}", (
                *_EDGE_CASE_NUMBERS,
                "500",
                "1000",
                "100",
            )
        case "shipping_cost":
            return rng.choice(["0", "4.99", "10.00"]), _EDGE_CASE_NUMBERS
        case "order_quantity" | "stock_level" | "reorder_point":
            return str(rng.randrange(8)), _EDGE_CASE_NUMBERS
        case "discount_applied":
            return (
                rng.choice(["0", "0.15", "0.30", "0.30004", "0.30005", "1"]),
                _EDGE_CASE_NUMBERS,
            )
        case "payment_method":
            return (
                rng.choice(["credit_card", "debit_card", " PayPal "]),
                _EDGE_CASE_TEXTS,
            )
        case "status":
            return rng.choice(["active", "Cancelled", " ACTIVE"]), ("canceled", "")
        case "customer_email":
            return f"Ünal{rng.randrange(25)}@shop.example", (
                " ÜNAL1@shop.example",
                "N/A",
                " ",
            )
        case "category_name":
            return rng.choice(["Books", "Sports", "Home & Garden"]), (
                "books",
                "Unknown",
                "-",
                " ",
            )
        case "discontinued":
            return "false", (" TRUE", "true", "yes", "1")
        case _:
            return f"Some {field} {rng.randrange(9)} ", _EDGE_CASE_TEXTS
