"""Nine synthetic payments spanning one week's boundaries, with totals that can be checked by hand."""

from datetime import datetime

from tests.support import bronze_row

RUN_TIME = datetime(2024, 1, 22, 8)

_PARK_CODES = {"IRL_Dublin": 3734, "IRL_Cork": 1044}
_COLUMNS = (
    "park_name",
    "meter_code",
    "zone_desc",
    "meter_date",
    "payment_mean",
    "amount",
    "total_duration",
    "paid_duration",
)
_VALUES = [
    ("IRL_Dublin", 1, "Red", "14/01/2024 23:59", "COINS", "9.0", "1800", "1800"),
    ("IRL_Dublin", 1, "Red", "15/01/2024 09:00", "CARD", "1.00", "3599", "3540"),
    ("IRL_Dublin", 1, "Red", "15/01/2024 10:00", "card", "1.01", "3600", "3600"),
    ("IRL_Dublin", 2, "Blue", "17/01/2024 12:00", "COINS", None, None, None),
    ("IRL_Dublin", 2, "Blue", "17/01/2024 13:00", "Coins", "4.0", "8100", "8100"),
    ("IRL_Cork", 1, "Red", "20/01/2024 08:00", "APP", "2.5", "59", "59"),
    ("IRL_Cork", None, "Red", "21/01/2024 23:59", "CARD", "5.0", "90000", "7200"),
    ("IRL_Cork", 1, "Green", "22/01/2024 07:00", None, "3.0", "1800", "1500"),
    ("IRL_Cork", 1, "Red", None, "COINS", "7.0", "1800", "1800"),
]
NINE_PAYMENTS = [
    bronze_row(
        system_id=row_id,
        park_code=_PARK_CODES[values[0]],
        **dict(zip(_COLUMNS, values))
    )
    for row_id, values in enumerate(_VALUES, start=1)
]

EXPECTED_MONDAY_TO_SUNDAY = [
    ("IRL_Cork", 7.5, 1, 3.75, 60.0, 1, 0),
    ("IRL_Dublin", 6.01, 4, 2.0, 85.0, 2, 2),
]
EXPECTED_TUESDAY_TO_MONDAY = [
    ("IRL_Cork", 10.5, 2, 3.5, 48.0, 1, 0),
    ("IRL_Dublin", 4.0, 2, 4.0, 135.0, 0, 2),
]
