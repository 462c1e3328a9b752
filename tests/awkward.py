"""Small synthetic test tables with a high rate of edge cases.

Low-cardinality values cause duplicate IDs and timestamp ties. Skewed foreign keys point to one hot
key a third of the time. Any value may be null, and some timestamps fall in a daylight saving gap.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from random import Random

from salesmart.schemas import (
    CSV_FILES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDER_CHANGES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLER_CHANGES,
    SELLERS,
    TRANSLATIONS,
    get_column_names,
)

TEXTS = (
    "",
    " ",
    "NA",
    "null",
    "\\N",
    'a "quoted", text',
    "back\\slash\\",
    "two\nlines",
    "windows\r\nlines\r",
    "\ttabbed ",
    "Café bom",
    "CAFÉ ruim 2x \U0001f600",
    "#hash, bom",
    '"',
)
_DAYS = (
    "2023-01-01",
    "2023-03-12",
    "2023-12-31",
    "2024-02-29",
    "2024-03-10",
    "2024-08-31",
    "2024-10-20",
    "2024-11-25",
    "2024-11-28",
    "2024-11-29",
    "2024-11-29",
    "2024-11-30",
    "2024-12-10",
)
_SECONDS = (0, 1_800, 1_800.5, 3_600, 5_401, 43_200, 86_399.999999)
_AMOUNTS = (0.0, -5.0, 0.01, 0.1, 0.2, 10.004, 10.006, 19.99, 33.33, 100.0, 12_345.67)
_STATUSES = (
    "created",
    "approved",
    " Approved ",
    "shipped",
    "DELIVERED",
    "canceled ",
    "",
)
_CITIES = ("são vale", "são vale", "SAO  VALE", "sao-vale ", "sao val", " ", "")
_STATES = ("AV", "av", " AV", "BQ", "")
_PREFIXES = ("01001", "01002", "1001", "50000", "50001", "88888", "99999", "")
_POINTS = (
    (8.5, -40.2),
    (8.6, -40.1),
    (8.9, -40.4),
    (-8.5, 40.2),
    (0.0, 0.0),
    (90.0, 180.0),
    (8.5, -220.0),
)
_CATEGORIES = ("toys", "Toys", "toys ", "café", "tools", "\U0001f600", "～", "")
# Deliberately corrupted CSV fields.
_BAD_FIELDS = (
    "1e3",
    " 7",
    "7\n",
    "1.5",
    "40.0",
    "NaN",
    "N/A",
    "2024-02-30 00:00:00",
    "2024-01-01",
)


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(self, values: Sequence):
        return None if self.random.random() < 0.06 else self.random.choice(values)

    def key(self, prefix: str, count: int, hot_key_rate: float = 0.0) -> str | None:
        if self.random.random() < hot_key_rate:
            return f"{prefix}0"
        malformed_keys = [f"{prefix.upper()}1", f"{prefix}1 ", ""]
        return self.pick(
            [*(f"{prefix}{index}" for index in range(count)), *malformed_keys]
        )

    def moment(self) -> datetime:
        day = datetime.fromisoformat(self.random.choice(_DAYS))
        return day + timedelta(seconds=self.random.choice(_SECONDS))

    def after(self, start: datetime) -> datetime | None:
        return self.pick(
            [start + timedelta(hours=hours) for hours in (-30, 0, 5, 120, 121, 720)]
        )

    def address(self) -> tuple:
        return self.pick(_PREFIXES), self.pick(_CITIES), self.pick(_STATES)

    def order(self, hot_key_rate: float = 0.0) -> tuple:
        purchased_at = self.moment()
        ids = self.key("o", 150, hot_key_rate), self.key("c", 40, 1 / 3)
        lifecycle_timestamps = [self.after(purchased_at) for _ in range(4)]
        return (
            *ids,
            self.pick(_STATUSES),
            self.pick([purchased_at]),
            *lifecycle_timestamps,
        )

    def item(self) -> tuple:
        return (
            self.key("o", 160, 1 / 3),
            self.pick(["1", "2", "10"]),
            self.key("p", 45, 1 / 3),
            self.key("s", 12, 1 / 3),
            self.after(self.moment()),
            self.pick(_AMOUNTS),
            self.pick(_AMOUNTS),
        )

    def payment(self) -> tuple:
        return (
            self.key("o", 160),
            self.pick([1.0, 2.0]),
            self.pick(["voucher", " Voucher", "credit_card", "", " "]),
            self.pick([-1, 0, 1, 3, 7, 24, 25, 999]),
            self.pick(_AMOUNTS),
        )

    def review(self) -> tuple:
        created_at = self.moment()
        ids = self.key("r", 100), self.key("o", 160)
        texts = self.pick(TEXTS), self.pick(TEXTS)
        return (
            *ids,
            self.pick(range(7)),
            *texts,
            self.pick([created_at]),
            self.after(created_at),
        )

    def customer(self) -> tuple:
        return self.key("c", 40), self.key("b", 35), *self.address()

    def seller(self, hot_key_rate: float = 0.0) -> tuple:
        return self.key("s", 14, hot_key_rate), *self.address()

    def product(self) -> tuple:
        measures = (self.pick([0, 10, 40]) for _ in range(7))
        return self.key("p", 42), self.pick(_CATEGORIES), *measures

    def point(self) -> tuple:
        zip_prefix, city, state = self.address()
        lat, lng = self.random.choice(_POINTS)
        return zip_prefix, self.pick([lat]), self.pick([lng]), city, state

    def translation(self) -> tuple:
        return self.pick(_CATEGORIES), self.pick(["games", "Games", "hardware"])

    def rows(self, make_row, count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        rows += self.random.choices(rows, k=count // 10)
        self.random.shuffle(rows)
        return rows

    def log(self, make_row, count: int) -> list[tuple]:
        change_ids = iter(range(count))
        return self.rows(
            lambda: (next(change_ids), self.moment(), *make_row(1 / 3)), count
        )

    def csv_field(self, value: object) -> str:
        if self.random.random() < 0.02:
            value = self.random.choice(_BAD_FIELDS)
        if isinstance(value, datetime):
            value = value.replace(microsecond=0)
        text = self.random.choice(["", "\\N"]) if value is None else str(value)
        if self.random.random() < 0.3 or any(char in text for char in ',"\r\n'):
            return '"' + text.replace('"', '""') + '"'
        return text

    def csv_file(self, table: str, rows: Sequence[tuple]) -> str:
        lines = [",".join(get_column_names(table))]
        for row in rows:
            fields = self.random.choices(
                [row, row[:-1], (*row, "extra"), ()], [40, 1, 1, 1]
            )[0]
            lines.append(",".join(map(self.csv_field, fields)))
        return "\n".join(lines) + self.random.choice(["", "\n", "\n\n"])


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        ORDERS: generator.rows(generator.order, 220),
        ITEMS: generator.rows(generator.item, 600),
        PAYMENTS: generator.rows(generator.payment, 200),
        REVIEWS: generator.rows(generator.review, 200),
        CUSTOMERS: generator.rows(generator.customer, 70),
        SELLERS: generator.rows(generator.seller, 22),
        PRODUCTS: generator.rows(generator.product, 70),
        GEOLOCATION: generator.rows(generator.point, 40),
        TRANSLATIONS: generator.rows(generator.translation, 10),
    }
    files = [
        (f"{table}_{index}.csv", table, generator.csv_file(table, file_rows))
        for table, rows in tables.items()
        for index, file_rows in enumerate([rows[::2], rows[1::2], []])
    ]
    return {
        **tables,
        CSV_FILES: files,
        ORDER_CHANGES: generator.log(generator.order, 400),
        SELLER_CHANGES: generator.log(generator.seller, 120),
    }
