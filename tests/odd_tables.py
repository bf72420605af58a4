"""Generate small input tables with many edge cases. All values, including names and SSNs, are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from lendwatch.sources import schemas
from lendwatch.sources.schemas import Source
from tests.support import write_source

SKEWED_CUSTOMER_ID = 9_000_000_001

_DAYS = [
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 31),
    date(2025, 2, 14),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2025, 8, 9),
    date(2025, 10, 1),
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -3.5, 1e12]
_EDGE_CASE_SCORES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    0.29,
    0.5,
    0.57,
    0.58,
    1.0,
    -0.2,
    1.7,
]
_CATEGORY_LEVELS = (
    ["Fair"] * 12
    + ["Weak"] * 9
    + [None, None, "fair", "Fair ", "", "_", "é", "é", "～", "😀"]
)
_TEXT_VALUES = {
    "annual_income": [
        *("52000.5", "__10__", "4.5e3", " 39000.5 ", "+1_0", "-7", "1.", ".5", "1e999"),
        *(
            None,
            "_",
            "",
            "1,000",
            "1d",
            "0x1p3",
            "nan",
            "Infinity",
            "١٢",
            "12\n",
            "1 2",
        ),
    ],
    "credit_history_age": [
        *(
            "10 Years and 9 Months",
            "1 Year",
            "7 Months",
            "2 Months and 3Years",
            "1.5 Years",
            "007 Years",
        ),
        *(
            None,
            "3 years",
            "junk",
            "",
            "178956971 Years",
            "99999999999999999999 Months",
        ),
    ],
}
_CSV_FIELDS = [
    *(
        "12",
        "12.0",
        " 7 ",
        "+5",
        "-0",
        "12.5",
        "3000000000",
        "99999999999999999999",
        "1e3",
        "1e999",
        '"8"',
    ),
    *(
        "2026-04-01",
        " 2026-04-02 ",
        "2026-04-31",
        "2026-4-1",
        "1/4/2026",
        '"2026-04-03"',
    ),
    *(
        "",
        "NA",
        '"N/A"',
        " NA",
        "nan",
        "#N/A",
        '""',
        '"a, b"',
        '"say ""hi"""',
        "1_0",
        "1d",
        '"1,000"',
        "Ünï",
    ),
]
_RUN_IDS = [
    "20250101_030000",
    "20250330_023000",
    "20251301_000000",
    "20260401_030000",
    "007",
    "1 a/b=c",
    "",
]
_MODELS = [
    "logistic_regression",
    "random_forest",
    "gradient_boosted_trees",
    "a_NEW model",
]


def write_edge_case_tables(data_dir: Path, rows: int, seed: int = 0) -> None:
    """Write all nine input tables with about ``rows`` rows each.

    The data is skewed: about a third of the rows belong to one customer. Large loans default more often;
    no other feature is predictive.
    """
    generator = _TableGenerator(random.Random(seed), rows)
    for source in (
        schemas.LEDGER,
        schemas.APPLICATIONS,
        *schemas.CUSTOMER_FEEDS.values(),
    ):
        write_source(data_dir, source, generator.feed(source))
    for source in (
        schemas.LOAN_SCORES,
        schemas.ARCHIVED_SCORES,
        schemas.HOLDOUT_SCORES,
    ):
        write_source(data_dir, source, generator.scores())
    write_source(data_dir, schemas.CSV_LINES, generator.csv_lines())


class _TableGenerator:
    def __init__(self, rng: random.Random, rows: int) -> None:
        self.chance, self.rows = rng, rows
        self.loans = [self.terms(loan_id) for loan_id in range(rows // 3 + 1)]

    def sometimes(
        self, default: object, alternatives: list, probability: float = 0.05
    ) -> object:
        return (
            self.chance.choice(alternatives)
            if self.chance.random() < probability
            else default
        )

    def day(self) -> date | None:
        return self.sometimes(self.chance.choice(_DAYS), [None])

    def time(self) -> datetime:
        return datetime.combine(
            self.chance.choice(_DAYS), datetime.min.time()
        ) + timedelta(hours=self.chance.choice([-1, 0, 23, 24]))

    def customer(self) -> int | None:
        customer_id = self.sometimes(self.chance.randrange(self.rows // 12 + 1), [None])
        return self.sometimes(customer_id, [SKEWED_CUSTOMER_ID], 1 / 3)

    def terms(self, loan_id: int) -> dict:
        return {
            "loan_id": loan_id,
            "customer_id": self.customer(),
            "loan_start_date": self.day(),
            "loan_amt": self.sometimes(
                250.0 * self.chance.randint(1, 40), [None, math.nan, math.inf]
            ),
            "tenure": self.chance.choice([3, 6, 12]),
        }

    def cell(self, name: str, dtype: str) -> object:
        if name == "customer_id":
            return self.customer()
        if dtype == "double":
            return self.sometimes(
                self.chance.randint(0, 400) / 4, _EDGE_CASE_NUMBERS, 0.2
            )
        if dtype == "int":
            return self.sometimes(self.chance.randint(0, 5), [None, -9, 2**31 - 1], 0.2)
        return (
            self.day()
            if dtype == "date"
            else self.chance.choice(_TEXT_VALUES.get(name, _CATEGORY_LEVELS))
        )

    def feed(self, source: Source) -> list[dict]:
        rows = []
        for row_seq in range(self.rows):
            row = {
                name: self.cell(name, dtype)
                for name, dtype in source.delivered_columns.items()
            }
            if "loan_id" in row:
                row |= self.chance.choice(self.loans)
                row |= self.sometimes(
                    {}, [{"tenure": None}, {"tenure": 24}, {"loan_id": None}], 0.1
                )
                arrears = self.sometimes(
                    0.0, [0.01, 80.0], 0.5 if (row["loan_amt"] or 0) > 6000 else 0.02
                )
                row["overdue_amt"] = self.sometimes(arrears, _EDGE_CASE_NUMBERS, 0.15)
            if (row.get("snapshot_date") or date.max) < date(2025, 7, 1):
                row |= {"fe_19": 0.1, "fe_20": None, "payment_behaviour": None}
            rows.append({**row, "row_seq": row_seq, "loaded_at": self.time()})
        return self.with_copies(rows)

    def scores(self) -> list[dict]:
        rows = [
            {
                **self.chance.choice(self.loans),
                "loan_id": self.chance.randrange(self.rows // 2 + 1),
                "run_id": self.chance.choice(_RUN_IDS),
                "model_name": self.chance.choice(_MODELS),
                "target_default": self.sometimes(
                    self.chance.randint(0, 1), [None, 2, -1], 0.15
                ),
                "prediction_score": self.sometimes(
                    self.chance.randint(1, 999) / 1000, _EDGE_CASE_SCORES, 0.4
                ),
                "scored_at": self.time(),
            }
            for _ in range(self.rows)
        ]
        return self.with_copies(rows)

    def csv_lines(self) -> list[dict]:
        lines = []
        for line_id in range(self.rows):
            feed, source = self.chance.choice(list(schemas.RAW_FEEDS.items()))
            n_columns = len(source.delivered_columns)
            fields = self.chance.choices(
                _CSV_FIELDS,
                k=self.sometimes(n_columns, [0, 1, n_columns - 1, n_columns + 1], 0.3),
            )
            text = ",".join(fields) + self.sometimes("", ['"cut off', ","], 0.1)
            file_name = f"{feed}_{self.chance.randrange(2)}.csv"
            lines.append(
                {
                    "line_id": line_id,
                    "feed": feed,
                    "file_name": file_name,
                    "line_text": text,
                }
            )
        return self.chance.sample(lines, len(lines))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.chance.sample(rows, len(rows) // 10)
        return self.chance.sample(rows, len(rows))
