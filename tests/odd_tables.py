"""Small synthetic input tables covering nulls, duplicates, ties and malformed text.

Shop 1 has most of the rows. Shop 2 has constant weather, shop 3 has no weather, shop 4 has no valid
till rows, and shop 5 has only weather, forecasts and uploads.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

HISTORY_START = date(2024, 1, 1)
TODAY = date(2026, 3, 28)
PAST_RUN_DATES = [date(2026, 2, 21), date(2026, 2, 28)]
ITEM_IDS = [
    "A",
    "B",
    "a",
    "É",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{HOT PEPPER}",
    " A",
    "",
]
ITEM_NAMES = [
    "Tea",
    "tea ",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    'Pie, 9" \\',
    "",
    "a\nb",
    None,
]

SALES_HEADER = "transaction_id,date,item_id,item_name,quantity"
SALES_CSVS = [
    f"{SALES_HEADER}\n1,2026-03-02,A,Tea,2\n2,2026/3/3,A,Tea,3\n\n3,2026-03-03,B, Bun ,-1\n",
    f'\N{BYTE ORDER MARK}{SALES_HEADER}\r\n\r\n1,2026-03-02,A,"Pie, 9"" wide",1\r\n'
    "2,2026-03-04,A,Tea",
    '\n"quantity","item_name","item_id","date","transaction_id",x\n"4","Tea","A","2026-02-01","",',
    f"{SALES_HEADER}\n1,2026-02-30,A,Tea,1\n2,2026-03-02,A,Tea,two\n3,2026-03-02,A,Tea,1,extra\n"
    "4,2026-3-2,A,Tea,1\n5,2026-03-02,A,Tea,2147483648\n6,2026-03-02,A,Tea, 1\n7,NA,A,N/A,nan\n"
    "8,2026-03-02,A,Tea,2147483647\n9,2026-03-02,A,Tea,2147483647\n,,,,\n",
    SALES_HEADER + "".join(f"\n{n},2026-01-05,B,Item {n // 17},1" for n in range(80)),
    SALES_HEADER,
]
STOCK_CSVS = [
    "item_id,item_name,current_stock\nA,Tea,5\nA,Tea,\nB,Bun,-2\n,Loose,3\n",
    "current_stock,snapshot_date,item_id,item_name\r\n9,2026/3/28,A,Tea,x\r\n\r\n"
    "1.5,28.3.,a\r\n7,,A",
    "item_id,item_name,current_stock\n",
]
SEMICOLON_CSV = SALES_HEADER.replace(",", ";") + "\n1;2"
INVALID_CSVS = [None, "", "\n", SEMICOLON_CSV, "Item_ID, item_name\nA,B"]

WEATHER_PAYLOADS = [
    '{"data":[{"temp":4.25,"rain":{"1h":0.00625},"weather":[{"description":" mist"}]},{"temp":1}]}',
    '{"data":[{"temp":-0.05,"rain":{"3h":2},"weather":[{},{"description":"second"}]}]}',
    '{"data":[{"temp":1.15,"rain":null,"weather":null}]}',
    '{"data":[{"rain":{"1h":1}}]}',
    '{"data":[null]}',
    '{"data":null}',
    " {} ",
]
INVALID_WEATHER_PAYLOADS = [
    *(
        '{"data":[]}',
        '{"data":[{"temp":3,"weather":[]}]}',
        '{"data":[{"temp":3',
        '{"data":null} x',
    ),
    *("[{}]", "null", "{'data':null}", "<html>", "", None),
]


def _till_rows(rng: random.Random) -> list[dict]:
    edge_case_dates = [
        date(2023, 12, 31),
        HISTORY_START,
        date(2024, 2, 29),
        date(2027, 1, 2),
        None,
    ]
    rows = []
    for _ in range(1500):
        sale_date = TODAY - timedelta(rng.randrange(-2, 70))
        received_date = sale_date + timedelta(rng.choice([0, 0, 0, 1, 30, -1]))
        row = {
            "transaction_id": rng.choice([None, "", *[f"R{rng.randrange(900)}"] * 8]),
            "shop_id": rng.choice([1, 1, 1, 1, 2, 3]),
            "sale_date": (
                sale_date if rng.random() > 0.04 else rng.choice(edge_case_dates)
            ),
            "item_id": rng.choice([*ITEM_IDS, "A", "A", None]),
            "item_name": rng.choice([*ITEM_NAMES, "Tea", "Tea"]),
            "quantity": rng.choice([1, 1, 1, 2, 3, 0, -1, -3, 25, None]),
            "source_file": rng.choice(
                [f"sales_{received_date:%b_%Y}.csv".lower()] * 9 + ["till.csv"]
            ),
            "received_at": datetime.combine(received_date, time(rng.choice([0, 23]))),
        }
        rows += [row] * rng.choice([1, 1, 1, 1, 3])
    base_row = {**rows[0], "shop_id": 1, "sale_date": date(2026, 3, 16), "quantity": 2}
    next_day_row = {**base_row, "sale_date": date(2026, 3, 17)}
    return [
        *rows,
        {**base_row, "item_id": "once", "item_name": "Once"},
        *[
            {**day_row, "item_id": "flat", "item_name": "Flat"}
            for day_row in (base_row, next_day_row)
        ],
        {**base_row, "item_id": "zero", "item_name": "Zero"},
        {**next_day_row, "item_id": "zero", "item_name": "Zero", "quantity": -2},
        {**base_row, "shop_id": 4, "sale_date": None},
    ]


def _stock_counts(rng: random.Random) -> list[dict]:
    rows = [
        {
            "shop_id": shop_id,
            "run_date": run_date,
            "item_id": item_id,
            "item_name": rng.choice(ITEM_NAMES),
            "current_stock": rng.choice(
                [None, -2, 0, 5, 10, 15, 20, 30, 45, 2**31 - 1]
            ),
        }
        for shop_id in (1, 2, 3, 4)
        for run_date in (*PAST_RUN_DATES, TODAY)
        for item_id in (*ITEM_IDS, "once", "flat", "zero", "new", None)
        for _ in range(rng.choice([0, 1, 2, 2, 3]))
    ]
    return [{"stock_row_id": row_id, **row} for row_id, row in enumerate(rows)]


def _generate_issued_forecasts(rng: random.Random) -> list[dict]:
    forecast_values = [
        Decimal(text) for text in ("0.0", "0.1", "1.0", "2.5", "2.5", "5.0")
    ]
    return [
        {
            "shop_id": shop_id,
            "run_date": run_date,
            "item_id": item_id,
            "item_name": rng.choice(ITEM_NAMES),
            "forecast_date": run_date + timedelta(day_offset),
            "forecast_baseline": rng.choice(forecast_values),
            "forecast_weather": rng.choice(forecast_values),
        }
        for shop_id in (1, 2, 3, 5)
        for run_date in PAST_RUN_DATES[: 1 if shop_id == 3 else 2]
        for item_id in ITEM_IDS
        for day_offset in range(shop_id == 2, rng.choice([2, 4, 8, 14, 14, 14]))
        if rng.random() > 0.2
    ]


def _weather_days(rng: random.Random) -> list[dict]:
    def sample_temperature() -> float | None:
        return rng.choice([None, 30.1, *[rng.randrange(60) / 10] * 8])

    return [
        {
            "shop_id": shop_id,
            "weather_date": TODAY + timedelta(day_offset),
            "temp_avg": 7.7 if shop_id == 2 else sample_temperature(),
            "temp_max": rng.randrange(200) / 10,
            "precipitation": rng.choice([None, 0.0, -0.0, 0.1, 1.5, 1.6, 8.0, 8.1]),
            "condition_text": rng.choice(
                [None, "", "Rain", "rain", "Rain ", "Clear", "Clear"]
            ),
            "source_name": rng.choice(["station", "grid"]),
        }
        for shop_id in (1, 2, 5)
        for day_offset in range(-75, 14)
        if rng.random() > 0.1
    ]


def _generate_weather_responses(rng: random.Random) -> list[dict]:
    """Cover every day for shop 1. Leave shop 2 a one-day gap that a later date must not mask."""
    responses = [
        (1, day_offset, 200, rng.choice(WEATHER_PAYLOADS))
        for day_offset in [*range(831), *range(700, 840)]
    ]
    responses += [
        (2, day_offset, 200, WEATHER_PAYLOADS[0])
        for day_offset in range(832)
        if day_offset != 825
    ]
    responses += [
        (shop_id, 825, 200, payload)
        for shop_id in (1, 2, 3)
        for payload in INVALID_WEATHER_PAYLOADS
    ]
    responses += [(2, 825, status, WEATHER_PAYLOADS[0]) for status in (None, 500)]
    rng.shuffle(responses)
    return [
        {
            "reply_id": reply_id,
            "shop_id": shop_id,
            "weather_date": HISTORY_START + timedelta(day_offset),
            "fetched_at": datetime.combine(TODAY, time(rng.randrange(2))),
            "http_status": status,
            "payload": payload,
        }
        for reply_id, (shop_id, day_offset, status, payload) in enumerate(responses)
    ]


def _generate_upload_files(rng: random.Random) -> list[dict]:
    file_names = [
        "sales_mar_2026.csv",
        "sales_feb_2026.csv",
        "sales__2026.csv",
        "sales_2026.csv",
    ]
    file_names += [
        "sales_fair_2025.csv",
        "sales_stall_2025.csv",
        "Sales_Mar_2026.csv",
        "till.csv",
    ]
    files = []
    for upload_id in range(40):
        upload_metadata = {
            "upload_id": upload_id,
            "shop_id": rng.choice([1, 1, 2, 3, 5]),
            "uploaded_at": datetime.combine(TODAY, time(rng.randrange(3))),
        }
        for role in rng.sample(["stock", "sales", "sales"], 3):
            valid_csvs = SALES_CSVS if role == "sales" else STOCK_CSVS
            csv_text = rng.choice(valid_csvs if rng.random() > 0.1 else INVALID_CSVS)
            file_name = rng.choice(file_names)
            files.append(
                {
                    **upload_metadata,
                    "file_role": role,
                    "file_name": file_name,
                    "csv_text": csv_text,
                }
            )
    return [{"file_id": file_id, **file} for file_id, file in enumerate(files)]


def _generate_vectors(rng: random.Random, files: list[dict]) -> dict[str, list[dict]]:
    """Generate vectors with few directions and varied norms so similarities tie and hit thresholds."""
    item_vectors = [[1, 0, 0, 0], [5, 0, 0, 0], [4, 3, 0, 0], [3, 0, 0, 4]]
    query_vectors = [
        *item_vectors,
        [3, 0, 4, 0],
        [1, 0, 1, 0],
        [1, 1, 1, 1],
        [0, 0, 0, 1],
        [-1, -1, -1, 0],
        None,
    ]
    profile_keys = [
        (shop_id, item_id)
        for shop_id in (1, 2, 4)
        for item_id in (*ITEM_IDS[:5], "zero", "new")
    ]
    notes = [
        ("schema", [0, 1, 0, 0]),
        ("boundary", [0, 0, 1, 0]),
        ("boundary", [0, 0, 1, 1]),
    ]
    return {
        "upload_vectors": [
            {
                "file_id": file["file_id"],
                "column_vector": rng.choice([*query_vectors, *[[0, 2, 0, 0]] * 30]),
                "item_vector": rng.choice([*query_vectors, *item_vectors]),
            }
            for file in files
            if rng.random() > 0.1
        ],
        "item_profiles": [
            {
                "profile_id": 100 - index,
                "shop_id": shop_id,
                "item_id": item_id,
                "doc_text": f"Item {item_id} \N{HOT PEPPER} " * 12,
                "embedding": rng.choice(item_vectors),
                "base_txn": rng.choice([None, 0, 3, 3]),
                "weather_sensitivity": rng.choice([None, -0.5, 0.9, 0.2]),
            }
            for index, (shop_id, item_id) in enumerate(profile_keys)
        ],
        "domain_notes": [
            {
                "note_id": note_id,
                "category": category,
                "doc_text": category,
                "embedding": vector,
            }
            for note_id, (category, vector) in enumerate(notes)
        ],
    }


def generate_input_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    files = _generate_upload_files(rng)
    return {
        "till_rows": _till_rows(rng),
        "stock_counts": _stock_counts(rng),
        "issued_forecasts": _generate_issued_forecasts(rng),
        "weather_days": _weather_days(rng),
        "weather_replies": _generate_weather_responses(rng),
        "upload_files": files,
        **_generate_vectors(rng, files),
    }
