"""Small delivery archives for tests. All names, addresses and malformed values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse import load_config

JAN, FEB, MAR, APR = (datetime(2026, month, 1, 2) for month in (1, 2, 3, 4))

_TIMESTAMP_TYPE = pa.timestamp("us")
_SCHEMAS = {
    **{
        f"raw_{spec.name}": {
            **dict.fromkeys(spec.columns, pa.string()),
            "delivered_at": _TIMESTAMP_TYPE,
        }
        for spec in load_config().enabled_sources
    },
    "payment_files": [
        ("file_id", pa.int64()),
        ("content", pa.string()),
        ("delivered_at", _TIMESTAMP_TYPE),
    ],
    "events": [
        ("event_id", pa.int64()),
        ("ts", _TIMESTAMP_TYPE),
        ("user_id", pa.int64()),
        ("event_type", pa.string()),
        ("value", pa.float64()),
        ("props", pa.string()),
    ],
}


def write_table(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows to Parquet with an archive table's schema. Missing fields are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(_SCHEMAS[table])), path)


def write_archive(folder: Path, **rows: Sequence[dict]) -> str:
    """Write a complete archive. Omitted tables are written empty."""
    for table in _SCHEMAS:
        write_table(
            folder / f"{table}.parquet", table, rows.get(table.removeprefix("raw_"), [])
        )
    return str(folder)


def make_txn(
    txn_id: str | None, delivered_at: datetime = FEB, **overrides: str | None
) -> dict:
    """Build a raw transaction from valid defaults and the given ``overrides``."""
    defaults = {
        "account_id": "A1",
        "txn_ts": "2026-01-15 10:00:00",
        "amount": "10.00",
        "txn_type": "debit",
        "channel": "card",
        "merchant_category": "cafe",
        "status": "posted",
    }
    return {"txn_id": txn_id, **defaults, **overrides, "delivered_at": delivered_at}


# A minimal banking dataset that passes every check, with one CSV file per source.
VALID_CSV_FILES = {
    "customers": "customer_id,email,segment\nC1,ada@bank.example,Plus\nC2,bo@bank.example,Campus\n",
    "accounts": "account_id,customer_id,status,balance\nA1,C1,Active,100\nA2,C2,Closed,50\n",
    "transactions": (
        "txn_id,account_id,txn_ts,amount,txn_type,channel,status\n"
        "T1,A1,2026-01-15 10:00:00,10.00,debit,card,posted\n"
    ),
    "loans": "loan_id,customer_id,product,outstanding_balance,days_past_due\nL1,C1,Auto,900,95\n",
    "credit_bureau": "customer_id,report_date,credit_score\nC2,2025-12-31,700\n",
}

_BLANK_VALUES = [None, "", "   "]
_TEXT_EDGE_CASES = [
    *_BLANK_VALUES,
    *(
        " padded ",
        "\ttab",
        "\xa0wide\xa0",
        'say "hi"',
        "a,b",
        "back\\slash\\",
        "#first",
    ),
    *("two\nlines", "carriage\r\nreturn", "Ørjan", "￮", "\U0001f3e6", "x" * 3000),
]
_BAD_NUMBERS = [*_BLANK_VALUES, "n/a", "$5.00", "1,012.50", "9" * 20]
_BAD_DATES = [*_BLANK_VALUES, "0000-00-00", "2025-02-30", "03/14/2025"]
# Covers deliveries on the same day, a microsecond apart, and after the last customer delivery.
_DELIVERY_SCHEDULES = {
    "customers": [JAN, FEB, MAR, APR],
    "accounts": [FEB, MAR + timedelta(hours=1), APR],
    "transactions": [
        JAN,
        FEB,
        MAR,
        APR - timedelta(hours=1),
        APR,
        APR + timedelta.resolution,
    ],
    "loans": [JAN, JAN + timedelta(days=9), FEB, MAR, APR + timedelta(days=1)],
    "credit_bureau": [FEB, MAR],
}


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows with ties, boundary values, malformed fields and skewed keys.

    Each hot key accounts for about a third of its table.
    """
    rng = random.Random(seed)

    def pick(typical: Sequence, edge_cases: Sequence = _BLANK_VALUES):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical)

    def random_id(prefix: str, max_id: int):
        number = 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)
        return pick(
            [f"{prefix}{number}"],
            [*_BLANK_VALUES, f" {prefix}{number}", prefix.lower()],
        )

    def random_amount():
        typical = [f"{rng.randint(0, 50_000) / 100:.2f}", "100", " 7.005 ", "0"]
        return pick(typical, [*_BAD_NUMBERS, "-3.335", "9999999999999999.99", "1e2"])

    def random_date():
        typical = f"{rng.choice([2024, 2025])}-{rng.choice(['01-31', '06-30', '07-01', '12-31'])}"
        return pick([typical, f" {typical} ", f"{typical} 00:00:00"], _BAD_DATES)

    def random_timestamp():
        dates = [
            "2025-02-03",
            "2025-04-30",
            "2025-05-01",
            "2025-12-30",
            "2025-12-31",
            "2026-03-31",
        ]
        times = ["00:00:00", "10:00:00", "10:59:59.250", "11:00", "23:59:59"]
        typical = f"{rng.choice(dates)}{rng.choice(' T')}{rng.choice(times)}"
        return pick(
            [typical], [*_BAD_DATES, "2025-05-01T01:30:00+02:00", "2025-05-01 25:61:00"]
        )

    def random_integer(*values: int):
        return pick([str(value) for value in values], [*_BAD_NUMBERS, "36.0", " 07 "])

    row_factories = {
        "customers": lambda: {
            "customer_id": random_id("C", 60),
            "first_name": pick(["Ada", " Ada ", "Bo"], _TEXT_EDGE_CASES),
            "last_name": pick(["Lind"], _TEXT_EDGE_CASES),
            "email": pick([f" User{rng.randint(1, 400)}@Bank.example "]),
            "state": pick(["ny", "NY "]),
            "signup_date": pick(["2024-05-05"], _BAD_DATES),
            "segment": pick(
                ["Plus", "Plus", "Campus"], [*_BLANK_VALUES, "plus", "Plus "]
            ),
        },
        "accounts": lambda: {
            "account_id": random_id("A", 60),
            "customer_id": random_id("C", 70),
            "account_type": pick(["Checking", "Savings"], _TEXT_EDGE_CASES),
            "open_date": random_date(),
            "status": pick(["Active", "Active", "Closed"], [*_BLANK_VALUES, "active"]),
            "balance": random_amount(),
        },
        "transactions": lambda: {
            "txn_id": random_id("T", 500),
            "account_id": random_id("A", 70),
            "txn_ts": random_timestamp(),
            "amount": random_amount(),
            "txn_type": pick(["debit", "debit", "credit"], [*_BLANK_VALUES, "DEBIT"]),
            "channel": pick(["card", "card", "ach"], [*_BLANK_VALUES, "CARD"]),
            "merchant_category": pick(["cafe", "books, music"], _TEXT_EDGE_CASES),
            "status": pick(
                ["posted", "posted", "declined"],
                [*_BLANK_VALUES, "posted ", "reversed"],
            ),
        },
        "loans": lambda: {
            "loan_id": random_id("L", 90),
            "customer_id": random_id("C", 70),
            "product": pick(["Auto", "Personal"], [*_BLANK_VALUES, "auto"]),
            "principal": random_amount(),
            "interest_rate": pick(
                ["4.25", "19.995", "-0.5"], [*_BAD_NUMBERS, "1250", "12.5%"]
            ),
            "origination_date": random_date(),
            "term_months": random_integer(24, 60),
            "outstanding_balance": random_amount(),
            "days_past_due": random_integer(0, 0, 0, -3, 1, 29, 30, 59, 60, 89, 90),
        },
        "credit_bureau": lambda: {
            "customer_id": random_id("C", 70),
            "report_date": random_date(),
            "credit_score": random_integer(
                299, 300, 579, 580, 669, 670, 850, 851, -2147483648, 2147483647
            ),
            "total_debt": random_amount(),
            "delinquencies_24m": random_integer(0, 1, 5),
        },
    }
    tables = {}
    for name, make_row in row_factories.items():
        rows = [
            {**make_row(), "delivered_at": ts}
            for ts in _DELIVERY_SCHEDULES[name]
            for _ in range(120)
        ]
        tables[name] = rows + rng.sample(rows, 30)
    # Add deliveries that consist of a single all-null row.
    for name in ("customers", "transactions", "loans"):
        for days in (-40, 20):
            tables[name].append({"delivered_at": JAN + timedelta(days=days)})

    def generate_payment_csv(extra_columns: Sequence[str]) -> str:
        columns = [*row_factories["transactions"](), *extra_columns]
        rng.shuffle(columns)
        lines = [",".join(pick([name], [name.upper()]) for name in columns)]
        for _ in range(rng.choice([0, 5, 40])):
            values = {
                **row_factories["transactions"](),
                "merchant_category": pick(["books, music"]),
            }
            fields = [values.get(name, pick(["USD", "EUR"])) or "" for name in columns]
            fields = [f'"{field}"' if "," in field else field for field in fields]
            malformed_rows = [fields[:4], [*fields, "", "spare"], [], columns]
            lines.append(",".join(pick([fields], malformed_rows)))
        newline = rng.choice(["\n", "\r\n"])
        return pick([""], [newline]) + newline.join(lines) + rng.choice([newline, ""])

    added_columns = {
        FEB: [],
        MAR: ["currency"],
        APR: ["currency", "terminal.id", "", "note to self"],
    }
    files = [
        (generate_payment_csv(extra), ts)
        for ts, extra in added_columns.items()
        for _ in range(5)
    ]
    files += [("", FEB), ("\n\n", MAR), ("txn_id,never_filled,_own", APR), ("", JAN)]
    tables["payment_files"] = [
        {"file_id": file_id, "content": content, "delivered_at": ts}
        for file_id, (content, ts) in enumerate(files)
    ]
    tables["events"] = [
        {
            "event_id": pick([1, rng.randint(1, 40)], [None]),
            "ts": pick([JAN, JAN + timedelta.resolution], [None]),
            "user_id": pick([1, 2], [None]),
            "event_type": pick([" view ", "clé"]),
            "value": pick(
                [1.005, 2.675, -0.125], [None, float("nan"), float("inf"), 1e17]
            ),
            "props": pick(['{"k": 1}'], _TEXT_EDGE_CASES),
        }
        for _ in range(150)
    ]
    return tables
