"""Generate a small raw dataset of adversarial inputs. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

CODES = [
    "100",
    "100",
    "100",
    "012",
    "12",
    "12.0",
    "X1",
    "x1",
    "é7",
    "𝟙9",
    "ｚ",
    "7/8",
    " 100",
    "12\xa0",
    "\tX1 ",
]
MISSING_CODES = [None, "", " ", "NA", "null"]
INVALID_DATES = [
    None,
    "",
    "31-02-2024",
    "1-1-24",
    "2024/01/05",
    "01-01-1677",
    "1 -01-2024",
    "05-Foo-2024",
    "05-01/2024",
]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "1d",
    "0x1p3",
    "1,000",
    "12%",
    "1e999",
    "1.2.3",
    "१२",
    "-",
    ".",
]
LABELS = ["a", "A", " a", "NA", " NA", None, 'say "x", y', "two\r\nlines", "é"]
TRANSACTION_TYPES = [
    "SIP",
    "S.I.P.",
    "sip",
    "Lump–Sum",
    "ONE_TIME",
    "Sell",
    "withdrawal ",
    "switch",
    "ＳＩＰ",
    "N/A",
    " ",
]
KYC_STATUSES = ["Verified", " VERIFIED\xa0", "pending", "done", None]
EXPENSE_RATIOS = [
    "1.5%",
    "0.001",
    "0.0009",
    "2.5",
    "2.51",
    "100",
    "101",
    "0",
    "-1",
    "1%.2%",
    " 3 % ",
    "high",
    None,
]


class AdversarialDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "fund_master": [self.master_row() for _ in range(25)],
            "nav_history": [
                (self.code(), self.date(), self.number(), self.pick(LABELS))
                for _ in range(700)
            ],
            "investor_transactions": self.with_copies(
                [self.transaction() for _ in range(2500)]
            ),
            "scheme_performance": self.with_copies(
                [self.performance() for _ in range(250)]
            ),
            "feed_schemes": [
                ("A&B (G)", "100"),
                ("A B [G]", "100"),
                ("Été ½", "X1"),
                ("***", "7/8"),
                ("None", "0"),
            ],
            "nav_payloads": self.with_copies(
                [self.payload(fetch_id) for fetch_id in range(60)]
            ),
            "delivery_files": self.delivery_files(),
        }

    def mostly(self, default, edge_cases):
        return default if self.random.random() < 0.9 else self.pick(edge_cases)

    def with_copies(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def code(self):
        return self.mostly(self.pick(CODES), MISSING_CODES)

    def date(self):
        day = date(2024, 3, 31) - timedelta(days=int(900 * self.random.random() ** 2))
        formats = [
            "%d-%m-%Y",
            "%d/%m/%Y",
            "%Y-%m-%dT10:00",
            " %d-%b-%Y ",
            f"{day.day}-{day.month}-%Y x\ny",
        ]
        return self.mostly(day.strftime(self.pick(formats)), INVALID_DATES)

    def number(self):
        value = self.pick([10, 10, 12.5, 500, round(self.random.uniform(5, 20), 3)])
        variants = [f"{value}", f" {value}\xa0", f"+{value}", f"{value}e0", f"0{value}"]
        return self.mostly(
            self.pick(variants), [*INVALID_NUMBERS, "0", "-3", ".5", "5."]
        )

    def master_row(self):
        name = self.pick(
            ["Alder", " ALDER ", "Birch", " ", None, *(f"Fund {n}" for n in range(25))]
        )
        code = self.mostly(self.pick(CODES[:10]), MISSING_CODES)
        fund_house = self.pick(["H", "H", "h", None])
        category = self.pick(["Equity", "Debt", "NA"])
        return code, name, fund_house, category, self.pick(LABELS), "Low"

    def transaction(self):
        investor = self.pick(["P", "P", "P", "p", "P ", "Q", "R", None, "NULL"])
        numbers = (self.number() for _ in range(3))
        return (
            self.code(),
            investor,
            self.date(),
            self.pick(TRANSACTION_TYPES),
            *numbers,
            self.pick(LABELS),
            self.pick(KYC_STATUSES),
        )

    def performance(self):
        return (
            self.code(),
            self.date(),
            *(self.number() for _ in range(6)),
            self.pick(EXPENSE_RATIOS),
            self.number(),
        )

    def payload(self, fetch_id):
        nav_records = [
            self.mostly(
                {"date": self.date(), "nav": self.number()},
                [{}, {"date": self.date(), "nav": 7.25, "Nav": "é"}],
            )
            for _ in range(self.random.randint(1, 25))
        ]
        text = json.dumps(
            {"meta": self.pick([None, {}]), "data": nav_records},
            indent=self.pick([None, 2]),
        )
        invalid_bodies = [
            None,
            text[:-1],
            text + "]",
            "[]",
            '{"data": [{}]}',
            '{"meta": 1, "data": []}',
            '{"meta": 1, "data": [{}, 1]}',
        ]
        body = self.pick(invalid_bodies) if self.random.random() < 0.3 else text
        fetched_at = datetime(
            2024, 4, self.random.randint(1, 3), self.pick([0, 23]), 30
        )
        return (
            fetch_id,
            self.pick([*CODES, "NA"]),
            fetched_at,
            self.mostly(200, [None, 399, 400]),
            body,
        )

    def delivery_files(self):
        columns_by_file = {
            "fund_master.csv": [
                ("Scheme Code", self.code),
                ("AMC", self.label),
                ("Name", self.label),
            ],
            "Fund Master.csv": [
                ("amfi_code", self.code),
                ("fund_house", self.label),
                ("Sub Category", self.label),
            ],
            "nav_history.csv": [
                ("code", self.code),
                ("nav_date", self.date),
                ("NAV", self.number),
            ],
            "investor_transactions.csv": [
                ("Trade Date", self.date),
                ("Amount", self.number),
                ("TYPE", lambda: self.pick(TRANSACTION_TYPES)),
                ("Investor State", self.label),
                ("units", self.number),
                ("Price", self.number),
            ],
            "scheme_performance.csv": [
                ("amfi_code", self.code),
                ("Expense (%)", lambda: self.pick(EXPENSE_RATIOS)),
                ("1y %", self.number),
                ("RETURN", self.number),
            ],
            ".csv": [("n", lambda: self.pick(["1", " -2", "+3"])), ("n", lambda: None)],
            "notes.CSV": [("text", self.label)],
        }
        files = [
            (delivery_id, name, self.csv_text(columns))
            for delivery_id in range(30)
            for name, columns in columns_by_file.items()
            if self.random.random() < 0.6
        ]
        return [
            (file_id, *file)
            for file_id, file in enumerate([*files, (30, "readme.txt", "")])
        ]

    def label(self):
        return self.pick(LABELS)

    def csv_text(self, columns):
        def format_field(value):
            should_quote = value is not None and (
                self.random.random() < 0.2 or any(char in value for char in '",\r\n')
            )
            return '"' + value.replace('"', '""') + '"' if should_quote else value or ""

        columns = self.random.sample(
            columns, self.mostly(len(columns), [max(len(columns) - 1, 1)])
        )
        records = [
            [format_field(generate()) for _, generate in columns]
            for _ in range(self.pick([0, 3, 12]))
        ]
        lines = [
            [name for name, _ in columns],
            *(self.mostly(r, [r[:1], []]) for r in self.with_copies(records)),
        ]
        newline = self.pick(["\n", "\r\n", "\r"])
        text = (
            self.pick(["", "\N{BYTE ORDER MARK}", newline])
            + newline.join(map(",".join, lines))
            + self.pick(["", newline])
        )
        return self.mostly(
            text,
            ["", newline, f'{text}{newline}"open', text + newline + "," * len(columns)],
        )
