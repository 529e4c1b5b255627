"""Synthetic test data generators. All listings are fictional, and malformed lines are intentional."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rentmark.schema import ATTRIBUTE_TYPES, RAW_PAIR_TYPES
from rentmark.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2023, 3, 31)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
# Keep cardinality low so that ties are frequent.
_VALUE_POOLS = {
    "int": [-1, 0, 1, 1, 2, 10, 11],
    "double": [0.0, 0.25, 1.0, 2.5, 3.5, 7.0, 9.5],
    "boolean": [True, False],
    "string": ["", "Север", "СЕВЕР", "Север ", "￮", "😀"],
    "price": [
        -5000.0,
        0.0,
        172500.0,
        800000.0,
        950000.0,
        *[float(rent) for rent in range(30000, 90000, 2500)],
    ],
    "area_total": [0.0, 30.0, 36.0, 36.1, 42.1, 48.0, 140.0],
    "commission": [0.0, 100.0, 25000.0],
    "deposit": [0.0, 50000.0, 300000.0],
    "amenities": [
        "",
        "[]",
        "['Плита', 'Плита']",
        "['Мебельнакухне','Фитнес']",
        "['Стиральная машина', 'плита']",
    ],
    "infrastructure": [
        "['Парковка', 'Фитнес']",
        "['Детский сад', 'Школа \"1\", \\\\']",
    ],
}


def write_parquet(rows: list[dict], table: str, path: Path | str) -> None:
    """Write rows to Parquet using the schema of the given input table."""
    fields = [field.split(" ") for field in TABLE_SCHEMAS[table].split(", ")]
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
        ),
        path,
    )


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_parquet(tables.get(table, []), table, table_path(str(directory), table))
    return str(directory)


def make_raw_pair(
    object_: dict,
    analog: dict,
    valued_at: datetime | None,
    valid_from: datetime | None = None,
    **extra_columns,
) -> dict:
    """Build a raw pair row from an object listing and an analog listing."""
    row = {f"a_{name}": value for name, value in object_.items()}
    row |= {f"b_{name}": value for name, value in analog.items()}
    row["a_target"] = row.pop("a_price", None)
    return {
        **row,
        "a_actual_dt": valued_at,
        "b_valid_from": valid_from,
        **extra_columns,
    }


def csv_line(values: list) -> str:
    """Serialize values as one CSV record, quoting where needed."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_edge_case_pairs(
    rng: random.Random, n_rows: int, n_listings: int
) -> list[dict]:
    """Generate skewed pairs: one object has about a third of the rows, and one row is heavily duplicated."""

    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def make_listing(offer_id: int) -> dict:
        pools = {
            name: _VALUE_POOLS.get(name) or _VALUE_POOLS[dtype]
            for name, dtype in ATTRIBUTE_TYPES.items()
            if name != "offer_id"
        }
        return {
            "offer_id": 2**40 + offer_id,
            **{name: maybe_null(rng.choice(pool)) for name, pool in pools.items()},
        }

    def make_timestamp(first_day: int) -> datetime | None:
        day = first_day + rng.choice([0, 0, 0, 40])
        return maybe_null(START + timedelta(days=day, hours=rng.choice([0, 23])))

    rows = []
    for _ in range(n_rows):
        object_id = 0 if rng.random() < 1 / 3 else rng.randrange(n_listings // 2)
        valued_at = None if object_id == 7 else make_timestamp(object_id // 3 * 15)
        analog = make_listing(rng.randrange(n_listings))
        rows.append(
            make_raw_pair(
                make_listing(object_id),
                analog,
                valued_at,
                make_timestamp(0),
                b_valid_to=make_timestamp(60),
            )
        )
    return rows + rng.sample(rows, n_rows // 10) + [rows[0]] * (n_rows // 10)


def make_edge_case_lines(rng: random.Random) -> list[dict]:
    """Generate extracts with varying headers and every type of invalid line, including a headerless and a header-only file."""
    columns = list(RAW_PAIR_TYPES)
    headers = {
        1: columns,
        2: ["", *sorted(columns), "note", "note"],
        3: columns[:10] + columns[14:],
        4: columns,
        5: columns,
    }
    invalid_cells = [
        ("a_rooms", "2.5"),
        ("a_rooms", "3000000000"),
        ("b_price", "Infinity"),
        ("b_price", "1e999"),
        ("b_price", " 1"),
        ("b_price", "1d"),
        ("a_haggle", "true"),
        ("a_actual_dt", "2023-02-30"),
        ("a_actual_dt", "2023-05"),
        ("a_offer_id", "NULL"),
    ]
    valid_cells = [
        ("a_rooms", "3.0"),
        ("b_price", "4.5e4"),
        ("b_price", "nan"),
        ("a_actual_dt", "2023-05-31"),
    ]
    lines = []
    for file_id, header in headers.items():
        rows = make_edge_case_pairs(rng, 40, 40)
        rows += [{**rows[1], name: cell} for name, cell in invalid_cells + valid_cells]
        records = [csv_line([row.get(name) for name in header]) for row in rows]
        records += [
            "",
            csv_line(header),
            records[0][:50],
            records[0] + ",extra",
            records[0] + '"',
            records[1],
        ]
        numbered_lines = dict(
            enumerate([csv_line(header), *([] if file_id == 5 else records)], start=1)
        )
        numbered_lines.pop(1 if file_id == 4 else 9, None)
        extract_name = ["pairs_april", "pairs 100%/май+"][file_id % 2]
        file_metadata = {"file_id": file_id, "extract_name": extract_name}
        lines += [
            {**file_metadata, "line_no": line_no, "line_text": text}
            for line_no, text in numbered_lines.items()
        ]
    rng.shuffle(lines)
    return lines


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate edge-case rows for all five input tables."""
    rng = random.Random(1)
    delivery_times = [START + timedelta(days=day) for day in (3, 43, 300)]
    treatments = [
        "keep",
        "delete",
        "mean",
        "median",
        "mode",
        "change",
        "Mean",
        "0",
        "-2.5",
        "True",
        "",
        None,
    ]
    configs = [
        (None, None, None, None),
        ("median", None, None, []),
        ("median", 2, 6.0, ["area_total_diff"]),
        ("min", None, 0.0, None),
        ("max", 4, None, ["quality_diff", "repair_class_id_diff", "area_total_diff"]),
        ("mean", 0, None, None),
        ("mean", -1, None, ["quality_diff"]),
        ("median", 5000, None, ["area_total_diff"]),
        ("mean", 3, None, None),
        ("mean", 3, None, []),
        ("Mean", 3, None, None),
        ("mean", 3, None, ["price_diff"]),
        ("mean", 3, None, ["area_total_diff", None]),
    ]
    config_columns = (
        "config_id",
        "agg_function",
        "analogs_num",
        "max_area_total_diff",
        "sort_by",
    )
    return {
        "analog_pairs": make_edge_case_pairs(rng, 500, 80),
        "pair_arrivals": [
            {**row, "delivered_at": rng.choice(delivery_times)}
            for row in make_edge_case_pairs(rng, 150, 120)
        ],
        "extract_lines": make_edge_case_lines(rng),
        "fill_policies": [
            {
                "policy_name": f"policy_{i}",
                "attribute_name": name,
                "treatment": treatment,
            }
            for i, treatment in enumerate(treatments)
            for name in [*ATTRIBUTE_TYPES, "metro_minutes"]
        ],
        "baseline_configs": [
            dict(zip(config_columns, (config_id, *config)))
            for config_id, config in enumerate(configs)
        ],
    }


def market(n_objects: int, seed: int = 2) -> list[dict]:
    """Generate five months of pairs with rents based on area and quality, plus nulls, duplicates and a few rent outliers."""
    rng = random.Random(seed)

    def make_listing(offer_id: int) -> dict:
        area = round(rng.uniform(25, 100), 1)
        quality = round(rng.uniform(1, 5), 2)
        rent = round(900 * area * (0.7 + 0.12 * quality) * rng.gauss(1, 0.03), -2)
        return {
            "offer_id": offer_id,
            "price": rng.choices([rent, None, 0.0, rent * 10], [97, 1, 1, 1])[0],
            "area_total": area,
            "quality": None if rng.random() < 0.05 else quality,
            "n_photos": rng.randrange(30),
            "source": 1,
            "rooms": rng.choices([2, 3, 31, None], [48, 48, 2, 2])[0],
            "ceiling_height_fillna_own": 2.7,
            "house_guid": rng.choice([None, *[f"house-{i}" for i in range(30)]]),
            "region": "Север",
            "amenities": rng.choice(_VALUE_POOLS["amenities"]),
        }

    analogs = [make_listing(10_000 + i) for i in range(400)]
    rows = []
    for i in range(n_objects):
        object_, valued_at = make_listing(i), START + timedelta(
            days=1 + 150 * i / n_objects
        )
        rows += [
            make_raw_pair(object_, analog, valued_at, START)
            for analog in rng.sample(analogs, 14)
        ]
    return rows + rows[::40]
