"""A small synthetic banking dataset with a high rate of edge cases.

One hot-key account appears in a third of the rows, and one row is heavily duplicated. Timestamps use a coarse
grid to produce ties and hit window boundaries exactly. Every column has nulls and extreme values.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import local_timestamp
from transfer_risk.features.table import FEATURES
from transfer_risk.sources import tables

SCHEMAS = {
    "transfers": tables.TRANSFERS_SCHEMA,
    "card_txns": tables.CARD_TXNS_SCHEMA,
    "transfer_scores": tables.TRANSFER_SCORES_SCHEMA,
    "transfer_corrections": tables.TRANSFER_CORRECTIONS_SCHEMA,
    "saved_model": tables.SAVED_MODEL_SCHEMA,
}

# The last two sort one way by code point and the other way in UTF-16.
ACCOUNTS = [
    *"abcdefghijklmnop",
    "A",
    "a ",
    "",
    "o'hara",
    'say "\\n"',
    "@a",
    "～",
    "\U0001f4b3",
]
MERCHANT_TYPES = [
    "Food",
    "food",
    "Food ",
    "",
    "Caf\u00e9",
    "Cafe\u0301",
    "Аптека",
    *[f"type {n}" for n in range(6)],
]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    -0.5,
    -250.0,
    2.0**40,
]
MIDNIGHT_TIMESTAMPS = [
    local_timestamp(f"{day} 00:00")
    for day in ("01-20", "02-01", "02-15", "03-01", "03-16", "03-29")
]


class RandomDataGenerator(random.Random):
    """Generates random field values and rows."""

    def mostly(self, typical_value, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else typical_value

    def account(self):
        typical_account = "hub" if self.random() < 0.37 else self.choice(ACCOUNTS)
        return self.mostly(typical_account, None, f"rare {self.randrange(40)}")

    def moment(self):
        step = self.choice(
            [timedelta(minutes=10), timedelta(hours=1), timedelta(hours=6)]
        )
        aligned_ts = self.choice(MIDNIGHT_TIMESTAMPS) + step * self.randint(-7, 7)
        epsilon = timedelta(microseconds=1)
        return self.mostly(
            aligned_ts,
            None,
            aligned_ts - epsilon,
            aligned_ts + epsilon,
            datetime(1970, 1, 1, tzinfo=UTC) - step,
        )

    def amount(self):
        # Multiples of 0.25 are exact in floating point, so amounts that cancel sum to zero in any order.
        return self.mostly(
            self.choice([80.0, 100.0, self.randrange(1, 4000) / 4]), *EDGE_CASE_AMOUNTS
        )

    def transfer(self):
        amount = self.amount()
        label = int(self.random() < (0.3 if amount and amount > 700 else 0.03))
        parties_and_time = self.account(), self.moment(), self.account()
        return (
            *parties_and_time,
            amount,
            self.mostly("RUB", None, "", "rub"),
            self.mostly(label, None, 2, -1),
        )

    def payment(self):
        merchant_id = self.mostly(self.randrange(6), None, -(2**63), 2**63 - 1)
        merchant_type = self.mostly(self.choice(MERCHANT_TYPES), None)
        outcome = self.mostly(self.random() < 0.7, None)
        cardholder = self.account()
        event_time = self.moment()
        card = self.mostly("k", None)
        return (
            cardholder,
            event_time,
            card,
            merchant_id,
            merchant_type,
            self.amount(),
            "RUB",
            self.mostly("RU", None, "KZ"),
            outcome,
        )


def make_tables(seed: int = 0, size: int = 900) -> dict[str, list[tuple]]:
    rng = RandomDataGenerator(seed)
    transfer_rows = [rng.transfer() for _ in range(size)]
    transfer_rows += [("hub", local_timestamp("02-15 01:00"), "a", 100.0, "RUB", 0)] * (
        size // 10
    )
    rng.shuffle(transfer_rows)
    transfers = [(_transfer_id(i), *row) for i, row in enumerate(transfer_rows)]
    card_txns = [rng.payment() for _ in range(size)]
    card_txns += [
        (
            "hub",
            local_timestamp("02-15 00:30"),
            "k",
            1,
            "Food",
            2.0**42,
            "RUB",
            "RU",
            False,
        )
    ] * (size // 3)
    return {
        "card_txns": card_txns,
        "transfer_scores": _scores(rng, transfers, size * 3 // 4),
        "transfer_corrections": _make_corrections(rng, size // 8),
        "saved_model": _make_model_rows(rng),
        "transfers": rng.sample(transfers, len(transfers)),
    }


def _transfer_id(index: int) -> int:
    return 7 * index - 50


def _scores(
    rng: RandomDataGenerator, transfers: list[tuple], sample_size: int
) -> list[tuple]:
    scorers = {
        "coarse": lambda label: round(rng.betavariate(2 + 3 * (label == 1), 3), 1),
        "Coarse": lambda label: rng.random() ** (1 if label == 1 else 9),
        "flat": lambda label: 0.5,
        "": lambda label: rng.choice([-3.0, -0.0, 0.0, 0.9, 0.99, 7.0]),
    }
    scores = [
        (
            transfer_id,
            name,
            event_time,
            label,
            rng.mostly(scorer(label), None, math.nan, math.inf),
        )
        for name, scorer in scorers.items()
        for transfer_id, _, event_time, *_, label in rng.sample(transfers, sample_size)
    ]
    degenerate_cases = [
        ("no fraud", 0, 2),
        ("only fraud", 1, 2),
        ("no val", 0, 20),
        ("no label", None, 2),
    ]
    for name, label, day in degenerate_cases:
        scores += [
            (i, name, local_timestamp(f"03-{day:02d} 12:00"), label, i / 20)
            for i in range(20)
        ]
    return scores


def _make_corrections(rng: RandomDataGenerator, count: int) -> list[tuple]:
    """Generate corrections, including several per transfer, unknown transfer ids and duplicate deliveries."""
    corrections = []
    for correction_id in range(count):
        transfer_id = _transfer_id(rng.randrange(count) * rng.choice([1, 12]))
        issued_at = rng.moment()
        is_void = rng.mostly(False, True, True, None)
        corrections.append(
            (correction_id, transfer_id, issued_at, is_void, *rng.transfer())
        )
    return corrections + corrections[:5]


def _make_model_rows(rng: RandomDataGenerator) -> list[tuple]:
    """Generate model rows with an infinite scale, a zero scale, an unknown feature and a missing feature."""
    scales = {name: 1e9 if "amount" in name else 40.0 for name in FEATURES[3:]}
    return [
        *[
            (name, rng.uniform(-1, 1), scale, rng.uniform(-1, 1))
            for name, scale in scales.items()
        ],
        ("amount", 0.0, math.inf, 1.0),
        ("event_hour", 12.0, 0.0, 0.5),
        ("Amount", 0.0, 1.0, 9.0),
        ("intercept", 3.0, 2.0, -1.0),
    ]


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in SCHEMAS.items():
        connection = duckdb.connect()
        connection.execute(
            f"CREATE TABLE typed ({ddl.replace('timestamp', 'timestamptz')})"
        )
        schema = connection.table("typed").to_arrow_table().schema
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
