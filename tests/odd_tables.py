"""Synthetic test tables with many ties, nulls, boundary values and deliberately malformed text."""

import json
import random
import re
from datetime import datetime, timedelta

from kerbledger.schemas import BRONZE_HEADERS, GOLD_LABELS
from tests.support import bronze_row, csv_text, format_meter_time, silver_row

BAD_TIMES = [
    "",
    "31/02/2024 10:15",
    "29/02/2023 10:15",
    "1/2/2024 9:05",
    "17/01/2024 24:00",
    "17/01/2024 10:15\n",
    " 17/01/2024 10:15",
    "17/01/2024 10:15:30",
    "\u0661\u0667/01/2024 10:15",
    "01/01/0000 00:00",
]
PARK_NAMES = [
    "IRL_Cork",
    "IRL_cork",
    "IRL_Cork ",
    "Cork",
    "IRL_",
    "IRL_Du\u0301n",
    "IRL_D\u00fan",
]
PARK_NAMES += ["", 'IRL_"A/B", =%\\', " "]
ADDRESSES = ["1 Quay"] * 3 + [
    '"The Yard" 2\\3, x',
    "#5 \U0001f697",
    "\uff5e",
    " ",
    "a\\",
    "",
]
METHODS = ["APP", "CARD ", " coins", "", "cARD"]
NUMBER_TEXTS = ["n/a", "2,50", "1e2", "NaN", "", " ", ".", "+", "1.2.3", "\t2", "2\n"]
NUMBER_TEXTS += ["\uff12", "1d", "+2", ".5", "5.", " 3.5 ", "007", "0", "-0.0"]
NUMBER_TEXTS += ["1.005", "2.675", "99999999999"]
AMOUNTS = [
    0.0,
    0.004,
    0.005,
    1.005,
    2.675,
    -1.005,
    -3.0,
    1e-7,
    1e7,
    99999999.995,
    float("nan"),
]
BASE_TIMESTAMPS = [
    datetime(2024, 1, 14, 23, 50),
    datetime(2024, 1, 21, 23, 55),
    datetime(2024, 1, 31, 23, 0),
    datetime(2024, 2, 29, 0, 0),
    datetime(2024, 3, 3, 23, 40),
    datetime(2024, 3, 31, 0, 45),
    datetime(2023, 10, 29, 0, 45),
]


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, default, edge_cases, probability=0.12):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def with_nulls(self, row: dict, spare=()) -> dict:
        return {
            k: v if k in spare else self.pick(v, [None], 0.03) for k, v in row.items()
        }

    def times(self) -> list[str]:
        choice = self.random.choice
        paid_at = choice(BASE_TIMESTAMPS) + timedelta(
            minutes=choice([0, 1, 2, 3, 9, 10, 11, 15, 40, 41, 70])
        )
        if self.random.random() < 0.5:
            paid_at = datetime(2024, 1, 1, 9) + timedelta(
                days=self.random.randrange(35)
            )
        lag = choice([-5, 0, 60, 480, 490, 1440, 1441, 14 * 1440, 43200, 43201])
        duration = choice([-1, 0, 1, 59, 60, 61, 62, 1500, 10080, 10081])
        return [
            self.pick(format_meter_time(paid_at, minutes=m), BAD_TIMES, 0.05)
            for m in (0, lag, duration)
        ]

    def shared_values(self) -> dict:
        choice = self.random.choice
        return {
            "system_id": self.pick(self.random.randrange(600), [7, -7, 2**62], 0.1),
            "park_code": choice([1, 1, 1, 2, -3]),
            "printed_id": self.pick(
                self.random.randrange(1000, 1400), [9998, 9999, 1000, -5]
            ),
            "zone_desc": self.pick("Red", ["red", "Blue", ""], 0.25),
            "circuit_desc": self.pick("On-street", ["Off-street", ""]),
            "address": choice(ADDRESSES),
        }

    def silver(self) -> dict:
        choice = self.random.choice
        paid_at, received_at, ends_at = self.times()
        terminal_code = choice([1, 1, 2, 3, self.random.randrange(30)])
        default_method = self.pick(
            "Coins", ["Card"], 0.06 if terminal_code == 2 else 0.7
        )
        row = silver_row(
            **self.shared_values(),
            terminal_code=terminal_code,
            terminal_date=paid_at,
            server_time=received_at,
            end_date=ends_at,
            payment_mean=self.pick(default_method, METHODS),
            amount=self.pick(choice([2.0, 2.0, 2.01, 4.5]), AMOUNTS),
            total_duration_in_mins=choice([0, 59, 60, 61]),
            paid_duration_in_mins=choice([-1, 0, 29, 30, 60, 60, 119, 120, 240]),
            park=self.pick(
                choice(PARK_NAMES), ["two\nlines", "two\r\nlines", "cr\ronly"]
            ),
            banking_id=self.pick(
                f"b{self.random.randrange(3000)}", ["", " ", "same"], 0.2
            ),
            user_type=choice([1, 2]),
            free_duration=choice([0, 15, -1]),
            terminal_description=self.pick("1-Cork", ["", "2-Cork"]),
        )
        return self.with_nulls(row, spare=("total_duration", "paid_duration"))

    def bronze(self, faulty: bool) -> dict:
        choice = self.random.choice
        paid_at, received_at, ends_at = self.times()
        row = bronze_row(
            **self.shared_values(),
            meter_code=choice([1, 1, 2, 3, self.random.randrange(30)]),
            meter_date=paid_at,
            server_date=received_at,
            end_date=ends_at,
            payment_mean=self.pick(choice(["CARD", "COINS", "coins"]), METHODS),
            amount=self.pick(choice(["2.0", "2.01", "4.5"]), NUMBER_TEXTS, 0.3),
            total_duration=self.pick(
                "90000", ["3599", "3599.1", "2147483648", "n/a", ""], 0.4
            ),
            paid_duration=self.pick(
                choice(["3599.9", "59", "60", "-0.9"]), NUMBER_TEXTS
            ),
            free_duration=self.pick("15", NUMBER_TEXTS),
            park_name=self.pick(
                choice(PARK_NAMES), ["two\nlines", "two\r\nlines", "cr\ronly"]
            ),
            meter_desc=self.pick("1-Cork", ["", "2-Cork"]),
        )
        if faulty:
            invalid_values = [
                {"amount": "-0.001"},
                {"free_duration": "-1"},
                {"paid_duration": "90001"},
            ]
            row |= self.pick({}, [*invalid_values, {"total_duration": "-61"}])
        return self.with_nulls(row)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def upload(self) -> str:
        choice = self.random.choice
        headers = list(BRONZE_HEADERS)
        if self.random.random() < 0.5:
            self.random.shuffle(headers)
        header_variants = [
            headers[1:],
            [*headers, "AMOUNT"],
            ["", 'A,"B"', *headers],
            ["amount", *headers[3:]],
            [f"{headers[0]} ", *headers[1:]],
        ]
        headers = self.pick(headers, header_variants, 0.4)
        null_ids = dict.fromkeys(["system_id", "park_code", "meter_code"])
        id_overrides = self.pick({}, [{"system_id": ""}, null_ids], 0.2)
        rows = [
            self.bronze(faulty=True) | id_overrides for _ in range(choice([0, 1, 2, 6]))
        ]
        single_line_rows = [
            {k: re.sub("[\r\n]", "", str(v)) for k, v in row.items() if v}
            for row in rows
        ]
        lines = csv_text(single_line_rows, headers).split("\n")[:-1]
        lines += self.pick(
            [], [["1,2"], [" "], ["", ""], ["," * 30 + "x"], ['"",""']], 0.3
        )
        prefix = self.pick("", ["\ufeff", "\n\r\n", "\ufeff\r\n"], 0.3)
        newline = choice(["\n", "\r\n"])
        return prefix + newline.join(lines) + choice([newline, ""])

    def export_files(self) -> list[tuple]:
        contents = [self.upload() for _ in range(80)] + ["", "", "\n", "\ufeff"]
        contents += self.random.choices(contents, k=30)
        return [
            (f"raw/{index}.csv", datetime(2024, 4, self.random.choice([1, 2])), content)
            for index, content in enumerate(contents)
        ]

    def known_terminals(self) -> list[tuple]:
        choice = self.random.choice
        return list(
            dict.fromkeys(
                (
                    self.random.randrange(40),
                    choice([1, 2, 9]),
                    "1-Cork",
                    choice(ADDRESSES),
                    "Red",
                )
                + (
                    self.pick("On-street", [None, ""]),
                    datetime(2023, choice([10, 11]), 2),
                )
                for _ in range(90)
            )
        )

    def report_objects(self) -> list[tuple]:
        header = ",".join(GOLD_LABELS.values())
        report = f'\ufeff\n{header}\r\n"A, ""B""",1.5,3,.5, 60 ,2,1\n\n,x,3.0\n \nC,1,2,3,4,5,6,7'
        folder_names = ["w/", "w", "w_/", "bare/", "head/", "nil/", 5, ["w/"], ""]
        pointers = [json.dumps({"folder_name": name}) for name in folder_names] + [
            "{}",
            "null",
            "",
        ]
        pointers += [
            '{"Folder_Name": "w/"}',
            '{"folder_name": "w/"} x',
            "{'folder_name': 'w/'}",
        ]
        pointers += [
            '[{"folder_name": "w/"}]',
            '"w/"',
            '{"folder_name": "w',
            "{}, {}",
            None,
        ]
        pointers += [' {"a": {"folder_name": "nil/"},\n "folder_name": "w\\/"}\n']
        files = {"w/b.csv": header + "\nlater", "w/a.csv": report, "w/A.CSV": ""}
        files |= {"bare/_SUCCESS": "", "head/a.csv": header + "\n\n", "nil/a.csv": ""}
        return [
            (f"store-{index}", f"weekly_summary/{key}", body, datetime(2023, 11, 6))
            for index, pointer in enumerate(pointers)
            for key, body in (files | {"latest_report.json": pointer}).items()
            if body is not None
        ]

    def tables(self) -> dict[str, list]:
        return {
            "silver_transactions": self.with_repeats(
                [self.silver() for _ in range(1500)]
            ),
            "meter_exports": self.with_repeats(
                [self.bronze(faulty=False) for _ in range(900)]
            ),
            "resent_exports": self.with_repeats(
                [self.bronze(faulty=True) for _ in range(600)]
            ),
            "export_files": self.export_files(),
            "known_terminals": self.known_terminals(),
            "known_parks": [
                (1, name, datetime(2023, 10, 2)) for name in ("IRL_Cork", None)
            ],
            "report_objects": self.report_objects(),
        }
