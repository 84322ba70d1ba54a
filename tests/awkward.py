"""Small input tables covering edge cases.

All values are synthetic, including the deliberately corrupted text.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from daywright.sources.inputs import SCHEMAS

BANK = 260108287
INT_MAX = 2**31 - 1
INT_MIN = -(2**31)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

BOUNDARY_DAYS = [
    date.fromisoformat(text)
    for text in (
        "0001-01-01 1582-10-10 1899-12-30 1899-12-31 1900-01-01 1900-01-02 1900-02-28 2000-02-29"
        " 2000-12-31 2011-12-30 2099-11-30 2099-12-24 2099-12-30 2099-12-31 2100-01-01 9999-12-31"
    ).split()
]
BUSY_DAYS = [
    date.fromisoformat(text)
    for text in (
        "2020-07-03 2021-05-31 2021-12-31 2023-01-01 2023-11-05 2024-02-29 2024-03-10 2024-07-01"
        " 2024-08-31 2024-12-31"
    ).split()
]

EDGE_CASE_RULES = [
    (1 << 28, -5, "Early Bird", "fixed", 1, 1, None, None),
    (1 << 29, 20, "Year's End", "sun_to_mon", 12, 31, None, None),
    (1 << 30, 20, "Leap Eve", "sat_to_fri", 2, 29, 9, 9),
    (1 << 31, 20, "", "fixed", 12, 31, None, None),
    (1 << 32, 19, 'Fifth "Friday" \\ 🗓', "nth_weekday", 8, 3, 5, 5),
    (1 << 33, 19, "Last Friday", "last_weekday", 8, None, 5, INT_MAX),
    (1 << 34, 21, "Wrong Case", "Fixed", 3, 3, None, None),
    (1 << 35, 21, "No Such Day", "sat_to_fri", 4, 31, None, None),
    (1 << 36, 21, "No Such Month", "fixed", 13, 1, None, None),
    (1 << 37, 21, "No Such Week", "nth_weekday", 6, None, 1, INT_MAX),
    (1 << 38, 21, "No Kind", None, 6, 6, None, None),
    (1 << 62, 22, "Leap Morrow", "sun_to_mon", 2, 29, None, None),
    (4096, 1, "Reserved Bit", "fixed", 6, 7, None, None),
    (3 << 28, 1, "Two Bits", "fixed", 6, 8, None, None),
    (-(2**63), 1, "Sign Bit", "fixed", 6, 9, None, None),
]
# These rules leave February with no business days and delay the first business day of March.
CLOSING_RULES = [
    (
        1 << (28 + n),
        19,
        f"Winter Break {n}",
        "fixed",
        2 + n // 29,
        n % 29 + 1,
        None,
        None,
    )
    for n in range(35)
]

ZONES = [
    *(
        "America/New_York",
        "Europe/Berlin",
        "Pacific/Apia",
        "Pacific/Kiritimati",
        "Etc/GMT+12",
    ),
    *(
        "Asia/Kathmandu",
        "UTC",
        "GMT+0",
        "ROC",
        "Mars/Olympus",
        "+01:00",
        "PST",
        "utc",
        "",
        None,
    ),
]
UNPARSEABLE_DATES = [
    *(
        None,
        "",
        " ",
        "2023-02-29",
        "2024-1-5",
        "20241301",
        "13/1/2024",
        "0/1/2024",
        "1/1/24",
    ),
    *(
        "2024-01-05\n",
        "\t2024-01-05",
        "2024-01-05T00",
        "２０２４0105",
        "+2024-01-05",
        "001/1/2024",
    ),
]
INVALID_KEYS = [0, -20240101, 20230229, 20241301, 20240100, 2024011, INT_MAX, INT_MIN]
FLAGS = [
    None,
    "",
    " ",
    "0",
    "0",
    "false",
    " FALSE ",
    "1",
    " True",
    "yes",
    "falſe",
    "1\n",
    "\t1",
]
NAMES = [None, None, None, "", "  ", "Snow", "🗓" * 100, "x" * 101, "\t"]


def write_table(
    data_dir: Path, name: str, rows: list[tuple], part: str | None = None
) -> None:
    """Write rows to the Parquet table ``name``, as an additional part file if ``part`` is set."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path = data_dir / f"{name}.parquet"
    if part is not None:
        path /= f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables, leaving any omitted table empty."""
    for name in SCHEMAS:
        write_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


class EdgeCaseTables:
    """Generate random rows for every input table, concentrated near holidays and boundary dates."""

    def __init__(self, seed: int, rules: list[tuple] = EDGE_CASE_RULES):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.between = self.random.randint
        self.rules = rules

    def all(self) -> dict[str, list[tuple]]:
        return {name: getattr(self, name)() for name in SCHEMAS}

    def day(self) -> date | None:
        chance = self.random.random()
        if chance < 0.15:
            return None if chance < 0.04 else self.pick(BOUNDARY_DAYS)
        return self.pick(BUSY_DAYS) + timedelta(
            self.pick([0, 1, 3, 12]) * self.between(-3, 3)
        )

    def after(self, day: date | None, max_days: int) -> date | None:
        if day is None or not 1900 <= day.year <= 2099 or self.random.random() < 0.15:
            return self.day()
        return day + timedelta(self.between(-2, max_days))

    def moment(self, day: date | None) -> datetime | None:
        time_of_day = time(
            self.random.randrange(24), self.pick([0, 0, 30, 59]), self.pick([0, 0, 59])
        )
        return day and datetime.combine(
            day, self.pick([time_of_day, time_of_day, time_of_day, time.min, time.max])
        )

    def key(self, day: date | None) -> int | None:
        if self.random.random() < 0.1:
            return self.pick(INVALID_KEYS)
        return day and day.year * 10000 + day.month * 100 + day.day

    def date_text(self, day: date | None) -> str | None:
        if day is None or self.random.random() < 0.08:
            return self.pick(UNPARSEABLE_DATES)
        iso_date = day.isoformat()
        us_dates = [
            f"{day.month}/{day.day}/{day.year}",
            f"{day.month:02}/{day.day:02}/{day.year}",
        ]
        return self.pick(
            [iso_date, f"  {iso_date} ", iso_date.replace("-", ""), *us_dates]
        )

    def account(self) -> int | None:
        return self.pick([1, 1, None, 999, *(self.between(-2, 40) for _ in range(8))])

    def cents(self) -> int | None:
        return self.pick(
            [None, 0, -1, 7, 10**15 + 1, -(10**15), self.between(-999, 99999)]
        )

    def mask(self) -> int:
        custom_bits = sum(
            bit for bit, *_ in self.rules if bit >= 2**28 and bit.bit_count() == 1
        )
        subset = self.random.getrandbits(63) & (BANK | custom_bits)
        return self.pick(
            [
                BANK,
                BANK | custom_bits,
                BANK | custom_bits,
                subset,
                subset,
                subset,
                0,
                1,
                2,
                4096,
                -1,
            ]
        )

    def holiday_rules(self) -> list[tuple]:
        return self.rules

    def schedules(self) -> list[tuple]:
        hours = [(540, 1020)] * 5 + [
            (0, 1440),
            (600, 600),
            (900, 60),
            (None, 60),
            (0, None),
        ]
        hours += [(-1, 600), (0, 1441), (INT_MIN, INT_MAX), (0, 0)]
        return [
            (n, f"desk {n}", self.mask(), ZONES[n % len(ZONES)], *self.pick(hours))
            for n in range(24)
        ]

    def calendar_requests(self) -> list[tuple]:
        rows = [(0, date(1900, 1, 1), date(2099, 12, 31), BANK)]
        for n in range(1, 70):
            start = self.day()
            end = self.after(start, self.pick([0, 40, 500]))
            if start and end and 1900 <= start.year < end.year - 5 < 2095:
                start, end = end, start
            rows.append((n, start, end, None if n % 23 == 0 else self.mask()))
        return rows

    def branch_days(self) -> list[tuple]:
        rows = [(9, "never", "0", "0", None, None)]
        for branch, start in enumerate(
            [date(2023, 12, 20), date(2099, 11, 1), date(1899, 12, 25)]
        ):
            for day in (start + timedelta(n) for n in range(110)):
                is_closed = day.month == 2 + branch or (day.month, day.day) in [
                    (12, 25),
                    (1, 1),
                ]
                flags = str(day.weekday() >= 5), str(int(is_closed))
                key = f"{day:%Y%m%d} "
                rows.append(
                    (branch, self.date_text(day), *flags, key, self.pick(NAMES))
                )
        for _ in range(400):
            day = self.day()
            flags = (self.pick(FLAGS), self.pick(FLAGS))
            key = self.pick([None, "", "00000000", "2024010５", str(self.key(day))])
            rows.append(
                (self.between(3, 7), self.date_text(day), *flags, key, self.pick(NAMES))
            )
        return [
            (n, *row)
            for n, row in zip(self.random.sample(range(-9, 9000), len(rows)), rows)
        ]

    def accounts(self) -> list[tuple]:
        segments = ["retail", "Retail", "retail ", "", None]
        return [
            (n, None if n == 7 else n % 26, self.pick(segments), self.day(), self.day())
            for n in range(-2, 38)
        ]

    def payments(self) -> list[tuple]:
        rows = []
        for payment_id in [*range(-70, 630), 2**63 - 1, -(2**63)]:
            day = self.day()
            received_at = self.moment(self.after(day, 45) or date(2024, 7, 1))
            value_date_key = self.key(self.after(day, 3))
            settled_date = self.after(day, 9)
            channel = self.pick(
                ["card", "CARD", "card ", "", None, "a channel with a long name"]
            )
            account_ids = self.account(), self.account()
            details = (
                value_date_key,
                settled_date,
                self.cents(),
                channel,
                self.pick(NAMES),
            )
            rows.append(
                (payment_id, *account_ids, self.moment(day), received_at, *details)
            )
        rows += self.random.choices(rows, k=60) + [rows[100]] * 400
        self.random.shuffle(rows)
        self.booked_at = {row[0]: row[3] for row in rows}
        return rows

    def payment_fixes(self) -> list[tuple]:
        rows = []
        for fix_id in self.random.sample(range(-5, 2000), 500):
            payment_id = self.pick([30, self.between(-90, 200), self.between(-90, 200)])
            booked_at = self.booked_at.get(payment_id) or datetime(2024, 1, 1)
            issued_at = self.pick(
                [booked_at, self.moment(self.after(booked_at.date(), 6)) or booked_at]
            )
            corrections = (
                self.account(),
                self.moment(self.day()),
                self.day(),
                self.cents(),
            )
            rows.append(
                (
                    fix_id,
                    payment_id,
                    issued_at,
                    self.random.random() < 0.3,
                    *corrections,
                )
            )
        return rows

    def payment_feed(self) -> list[tuple]:
        amounts = [
            "12.50",
            " -0.00",
            "-12.05 ",
            "0007.10",
            "9" * 13 + ".99",
            "9" * 14 + ".99",
        ]
        amounts += ["1.5", ".50", "+1.00", "1,000.00", "1.00\n", "١.00", ""]
        rows = []
        for line_id in self.random.sample(range(-5, 2000), 500):
            valid_reference = f"R{self.between(0, 149)}"
            reference = self.pick(
                ["A", "a", " A ", "", " ", '"'] + [valid_reference] * 8
            )
            amount = self.pick(amounts[:5] * 3 + amounts)
            line = f"{reference}|{self.date_text(self.day())}|{amount}"
            suffix = self.pick(
                ["|note", "|", "|two\nlines", '|"quoted', "|\\", "", "|a\\|b", "||"]
            )
            rows.append(
                (
                    line_id,
                    "drop.txt",
                    self.pick([line + suffix] * 15 + [None, "", "|||"]),
                )
            )
        return rows

    def service_cases(self) -> list[tuple]:
        sla_options = [
            None,
            0,
            -1,
            -5,
            1,
            1,
            2,
            3,
            5,
            20,
            45,
            300,
            99999,
            INT_MAX,
            INT_MIN,
        ]
        rows = []
        for case_id in range(500):
            day, sla_days = self.day(), self.pick(sla_options)
            depends_on = self.pick(
                [None, None, 0, case_id, 9999, self.random.randrange(500)]
            )
            if case_id < 150:
                day = self.pick(BUSY_DAYS)
                sla_days = self.pick(sla_options[:9])
                depends_on = case_id - 1
            elif case_id < 170:
                depends_on = 150 + (case_id + 1) % 13
            closed_date = self.after(day, self.pick([0, 9, 150]))
            topic = self.pick(["dispute", "Dispute", "", None])
            timestamps = self.moment(day), self.moment(closed_date)
            rows.append(
                (case_id, self.account(), topic, *timestamps, sla_days, depends_on)
            )
        return rows

    def standing_orders(self) -> list[tuple]:
        steps = [1, 1, 1, 2, 7, 400, None, 0, -1, INT_MAX]
        units = [
            "day",
            "week",
            "month",
            "month",
            "quarter",
            "year",
            " WEEK ",
            "weeks",
            "",
            None,
        ]
        rows = []
        for plan_id in range(150):
            start = self.day()
            recurrence = (
                start,
                self.after(start, 1500),
                self.pick(steps),
                self.pick(units),
            )
            rows.append(
                (
                    plan_id,
                    self.account(),
                    *recurrence,
                    self.pick([None, -3, 10**12, 250]),
                )
            )
        return rows

    def balance_reports(self) -> list[tuple]:
        rows = []
        for report_id in self.random.sample(range(-5, 2000), 400):
            account = self.between(0, 30)
            day = (
                self.day()
                if account < 8
                else self.after(BUSY_DAYS[account % 10], account)
            )
            rows.append(
                (
                    report_id,
                    account,
                    self.key(day),
                    self.pick([self.cents(), 2**63 - 1]),
                )
            )
        return rows + [
            (5000, 31, 20240831, 5),
            (5001, 32, 20240330, 5),
            (5002, 32, 20240331, 6),
        ]

    def monthly_targets(self) -> list[tuple]:
        rows = []
        for target_id in self.random.sample(range(-5, 2000), 300):
            date_key = self.key(self.day())
            month_key = self.pick(
                [date_key and date_key // 100] * 8 + [date_key, 202400, 202413]
            )
            cents = self.pick([self.cents(), self.cents(), 2**63 - 1, -(2**63)])
            rows.append((target_id, self.account() or 0, month_key, cents))
        return rows

    def orders(self) -> list[tuple]:
        prices = [
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
            -0.0,
            0.25,
            1234.56,
            -99.99,
        ]
        priorities = ["1-URGENT", "1-urgent", None]
        return [
            (
                key,
                1,
                "O",
                self.pick(prices),
                self.moment(self.day()),
                self.pick(priorities),
            )
            for key in range(200)
        ]

    def lineitem(self) -> list[tuple]:
        rows = []
        for _ in range(700):
            key = self.pick([5, *self.random.sample(range(220), 2)])
            line_number = self.pick([1, 2, None])
            rows.append(
                (
                    key,
                    1,
                    1,
                    line_number,
                    1.0,
                    1.0,
                    0.0,
                    0.0,
                    "N",
                    "O",
                    self.moment(self.day()),
                )
            )
        return rows + rows[:30]

    def events(self) -> list[tuple]:
        return [
            (n % 250, self.moment(self.day()), 1, "click", 1.0, None)
            for n in range(300)
        ]
