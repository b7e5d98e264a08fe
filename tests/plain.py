"""The rules for reading values in plain Python, for brute-force comparisons."""

import math
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

from kerbledger.schemas import PAYMENT_ID_COLUMNS


def read_time(text: str | None) -> datetime | None:
    if not re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return datetime.strptime(text, "%d/%m/%Y %H:%M")
    except ValueError:
        return None


def read_number(text: str | None) -> float | None:
    unsigned = re.sub(r"\A[+-]", "", (text or "").strip(" "))
    digits = unsigned.replace(".", "", 1)
    return float(text) if digits.isascii() and digits.isdigit() else None


def read_duration(text: str | None) -> int | None:
    number = read_number(text)
    return (
        int(number) if number is not None and -(2**31) <= int(number) < 2**31 else None
    )


def read_cents(amount: float | None) -> int | None:
    if amount is None or not math.isfinite(amount):
        return None
    cents = int(Decimal(repr(amount)).scaleb(2).to_integral_value(ROUND_HALF_UP))
    return cents if abs(cents) < 10**10 else None


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@cache
def payments(data_dir: str) -> list[SimpleNamespace]:
    """The Silver rows with all ids, plus `cents`, `paid_at`, `day` and `monday`."""
    found = []
    for row in read_rows(data_dir, "silver_transactions"):
        if all(row[name] is not None for name in PAYMENT_ID_COLUMNS):
            paid_at = read_time(row["terminal_date"])
            day = paid_at and paid_at.date()
            monday = day and day - timedelta(days=day.weekday())
            times = {"paid_at": paid_at, "day": day, "monday": monday}
            found.append(
                SimpleNamespace(**row, **times, cents=read_cents(row["amount"]))
            )
    return found


def dated_payments(data_dir: str) -> list[SimpleNamespace]:
    return [payment for payment in payments(data_dir) if payment.paid_at]


def group_rows(rows, *names: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(*names)(row)].append(row)
    return dict(groups)
