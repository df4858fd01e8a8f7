"""Builders for small test datasets. All names and values, including the corrupt ones, are synthetic."""

import csv
import io
import random
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.operators.shaping import create_local_dataframe
from starmart.schemas import (
    DIM_COMPANY,
    DIM_DATES,
    DIM_SALARIES,
    ETL_LOG,
    FACT,
    POSTINGS,
    Batch,
)
from starmart.sources.dataset import (
    LANDING_FILES,
    RAW_COMPANIES,
    RAW_COMPANY_INDUSTRIES,
    RAW_POSTINGS,
)

DATASET_SCHEMAS = {
    "postings": RAW_POSTINGS,
    "company_industries": RAW_COMPANY_INDUSTRIES,
    "companies": RAW_COMPANIES,
    "landing_files": LANDING_FILES,
    "stored_fact": FACT.schema,
    "stored_companies": DIM_COMPANY.schema,
    "stored_salaries": DIM_SALARIES.schema,
    "stored_dates": DIM_DATES.schema,
    "etl_log": ETL_LOG.schema,
}

# Nine postings that together cover every ordering rule of the star schema.
SMALL_LANDING = {
    "postings.csv": """\
job_id,company_id,company_name,views,applies,remote_allowed,min_salary,med_salary,max_salary,\
pay_period,listed_time,application_type
101,1,Acme,200,50,1,80000,,120000,YEARLY,1713397508000.0,offsite
102,2,Borealis,40,,,,25,,HOURLY,1704067199999.0,onsite
103,,,10,1,1,10,,20,HOURLY,1704067200000.0,onsite
103,1,Acme,10,5,1,10,,20,HOURLY,1704067200000.0,onsite
104,3,Acme,0,3,1,20,,30,HOURLY,1681775108000.0,onsite
105,1,Acme Inc,0,0,0,,90000,,YEARLY,1710037800000.0,offsite
101,1,Acme,999,9,,1,,2,YEARLY,1713397508000.0,offsite
106,2,Borealis,,4,,50000,,,YEARLY,1719792000000.0,onsite
107,1.0,Acme,8.0,4,1,,60000,,YEARLY,1719792000000.0,offsite
""",
    "lookups/company_industries.csv": "company_id,industry\n1,Software\n2,Retail\n2,Logistics\n9,Mining\n",
    "lookups/companies.csv": "company_id,company_size\n1,7\n2,\n9,1\n",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    'say "hi"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "back\\",
    "#1",
    "É",
]
EDGE_CASE_COUNTS = [
    None,
    "",
    "0",
    "0.0",
    " 17 ",
    "+3",
    "-1",
    "8.5",
    "n/a",
    "1,204",
    "１２",
    "5\n",
    "1e3",
    "9" * 16,
]
EDGE_CASE_MILLIS = [
    None,
    -1.0,
    0.0,
    1709166295.0,
    1710037800999.0,
    253402300800000.0,
    1e300,
]
EDGE_CASE_DATES = [
    None,
    "",
    "NaT",
    "2023-02-30",
    "2023-2-3",
    "2023-02-03 ",
    "2023-02-03T00:00",
]
EDGE_CASE_LOG_TIMES = [
    None,
    "soon",
    "2024-03-10 24:00:00",
    "2024-3-10 09:00:00",
    "2024-03-10 02:30:00",
]
EDGE_CASE_MESSAGES = [
    None,
    "appended 5 new rows into DimDates",
    "Appended 5 new rows into DimDates\n",
    "Appended 1234567890123 new rows into DimDates",
    "Appended 007 new rows into Elsewhere",
]


def make_df(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def table(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Build a DataFrame from dicts. Omitted columns are null, but ``row_seq`` defaults to the input order."""
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def make_batch(spark: SparkSession, postings, industries=(), companies=()) -> Batch:
    return Batch(
        table(spark, RAW_POSTINGS, *postings),
        table(spark, RAW_COMPANY_INDUSTRIES, *industries),
        table(spark, RAW_COMPANIES, *companies),
    )


def write_tree(root: Path, files: dict[str, str]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def read_tree(root) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(root).rglob("*") if path.is_file()}


@contextmanager
def unreadable(paths):
    """Temporarily overwrite files with zeros to verify that a job does not read them."""
    contents = {
        path: path.read_bytes()
        for path in (Path(str(uri).removeprefix("file:")) for uri in paths)
    }
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    """Write a dataset with nulls, duplicates, ties, orphan rows, hot keys and edge-case strings."""
    generator = _EdgeCaseRowGenerator(seed)
    postings = generator.in_sequence(generator.posting, 400)
    return write_dataset(
        folder,
        postings=postings,
        company_industries=generator.in_sequence(generator.lookup, 70),
        companies=generator.in_sequence(generator.lookup, 50),
        landing_files=generator.landing_files(),
        stored_fact=[generator.fact(job_id) for job_id in range(-450, 50)],
        stored_companies=[
            generator.lookup() | {"company_id": key} for key in range(30)
        ],
        stored_salaries=[generator.pay() | {"salary_id": key} for key in range(390)],
        stored_dates=[generator.listing() | {"date_id": key} for key in range(390)],
        etl_log=[generator.log_entry() | {"log_id": 3 * key} for key in range(200)],
    )


def _make_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        {"row_seq": position} | row for position, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


class _EdgeCaseRowGenerator(random.Random):
    def mostly(self, typical_value, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.25 else typical_value

    def key(self, limit: int, hot: int = 7) -> int:
        return hot if self.random() < 1 / 3 else self.randrange(limit)

    def in_sequence(self, make_row, num_rows: int) -> list[dict]:
        """Generate rows plus 10% duplicates, with unordered ``row_seq`` values across the 64-bit range."""
        rows = [make_row() for _ in range(num_rows)]
        rows += self.sample(rows, num_rows // 10)
        offsets = (-(2**62), -100, 2**16 - 100, 2**40 - 100, 2**62)
        return [
            row | {"row_seq": self.choice(offsets) + index}
            for index, row in enumerate(rows)
        ]

    def lookup(self) -> dict:
        return {
            "company_id": self.mostly(self.randrange(45), [None, 7, *range(8)]),
            "company_name": self.mostly(
                f"Firm {self.randrange(150)}", [*EDGE_CASE_TEXTS, " firm 1", "é"]
            ),
            "company_size": self.mostly(
                str(self.randint(1, 7)), [*EDGE_CASE_TEXTS, "7.0", " 3"]
            ),
            "industry": self.mostly(f"Trade {self.randrange(14)}", EDGE_CASE_TEXTS),
        }

    def pay(self) -> dict:
        amounts = {
            name: self.mostly(
                self.randint(40, 60) * 1000.0, [None, None, 0.0, -0.0, -5.0, 12.25, 5e7]
            )
            for name in ("min_salary", "med_salary", "max_salary")
        }
        terms = {
            "pay_period": self.mostly(
                "YEARLY", [None, "", " hourly ", "WEEKLY", "MONTHLY", "SHIFT"]
            ),
            "currency": self.mostly("USD", [None, "", "usd ", "uſd", "USD"]),
            "compensation_type": self.mostly("BASE", EDGE_CASE_TEXTS),
        }
        return self.mostly(
            amounts | terms, [{}, {"med_salary": 0.0}, {"med_salary": -0.0}]
        )

    def traits(self) -> dict:
        return {
            "remote_allowed": self.choice([None, 0, 1, 2]),
            "sponsored": self.choice([None, 0, 1, -1]),
            "application_type": self.mostly("offsite", EDGE_CASE_TEXTS),
            "formatted_work_type": self.choice([None, "", "Full time"]),
        }

    def posting(self) -> dict:
        timestamps_ms = {
            name: self.mostly(1709e9 + self.randrange(2 * 10**9), EDGE_CASE_MILLIS)
            for name in ("listed_time", "expiry", "closed_time")
        }
        posting_fields = {
            "drop_date": date(2024, 3, self.choice([1, 2, 5, 9, 10, 11, 20])),
            "job_id": self.mostly(self.key(400, hot=77), [None, *range(60, 70)]),
            "company_id": self.mostly(self.key(60), [None, 3]),
            "views": self.mostly(f"{self.randrange(90)}.0", EDGE_CASE_COUNTS),
            "applies": self.mostly(str(self.randrange(9)), EDGE_CASE_COUNTS),
            "title": self.mostly(self.choice(["Head Baker", "Clerk"]), EDGE_CASE_TEXTS),
        }
        return (
            self.lookup() | self.pay() | self.traits() | timestamps_ms | posting_fields
        )

    def fact(self, job_id: int) -> dict:
        return self.traits() | {
            "job_id": job_id,
            "company_id": self.key(33),
            "salary_id": self.key(400),
            "date_id": self.key(410),
            "views": self.mostly(self.randrange(70), [0, -1, 64, 2**33 - 1]),
            "applies": self.mostly(self.randrange(9), [0, -1]),
            "apply_rate": self.mostly(
                self.randrange(9) * 12.5, [None, None, -100.0, 600.0]
            ),
            "salary_variation": self.choice([None, -1.5, 2e7]),
        }

    def listing(self) -> dict:
        listed_at = datetime(2023, 6, 1) + timedelta(
            seconds=self.randrange(300 * 86_400)
        )
        listed_at = self.mostly(
            listed_at, [datetime(2024, 3, 10, 2, 30), datetime(2023, 1, 31, 23, 59, 59)]
        )
        row = {
            "listed_time": listed_at,
            "cal_time": f"{listed_at:%H:%M:%S}",
            "cal_date": self.mostly(f"{listed_at:%Y-%m-%d}", EDGE_CASE_DATES),
            "cal_month": self.mostly(listed_at.month, [None]),
            "cal_quarter": (listed_at.month + 2) // 3,
            "cal_year": listed_at.year,
        }
        return self.mostly(row, [{}, row, row])

    def log_entry(self) -> dict:
        offset = timedelta(
            days=self.choice([0, 1, 4, 12]), minutes=30 * self.randrange(48)
        )
        logged_at = datetime(2024, 3, 9) + offset + timedelta(seconds=self.randrange(2))
        name = self.choice(["FactJobPostings", "DimDates", "DimCompany"])
        return {
            "logged_at": self.mostly(str(logged_at), EDGE_CASE_LOG_TIMES),
            "table_name": self.mostly(name, EDGE_CASE_TEXTS),
            "log_action": self.mostly("INSERT", EDGE_CASE_TEXTS),
            "description": self.mostly(
                f"Appended {self.randrange(3)} new rows into {name}", EDGE_CASE_MESSAGES
            ),
        }

    def csv_file(self, make_row, columns: list[str], num_rows: int) -> str:
        header = self.sample(columns, len(columns))
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=self.choice(["\n", "\r\n"])
        )
        writer.writerow(header)
        for _ in range(num_rows):
            fields = list(map(make_row().get, header))
            writer.writerow(
                self.mostly(fields, [fields, [], fields[:-1], [*fields, ""]])
            )
        return buffer.getvalue()

    def landing_files(self) -> list[dict]:
        columns = POSTINGS.fieldNames()
        files = {
            "postings.csv": self.csv_file(self.posting, columns, 60),
            "b/postings.csv": "\n\r\n"
            + self.csv_file(self.posting, [*columns[:9], "Sponsored"], 40),
            "B +%20 [1]/x=1/postings.csv": self.csv_file(
                self.posting, columns, 40
            ).rstrip("\r\n"),
            "header only/postings.csv": self.csv_file(self.posting, columns[:3], 0),
            "blank/postings.csv": "\n\n",
            "failed/postings.csv": "",
            "b/Postings.csv": self.csv_file(self.posting, columns, 3),
            "b/postings.CSV": self.csv_file(self.posting, columns, 3),
            "b/postings.old.csv": self.csv_file(self.posting, columns, 3),
            "a/companies.csv": self.csv_file(
                self.lookup, ["company_id", "company_name"], 10
            ),
            "b/companies.csv": self.csv_file(
                self.lookup, ["company_id", "company_size"], 30
            ),
            "c/company_industries.csv": self.csv_file(
                self.lookup, ["company_id", "industry"], 50
            ),
            "c/kinds.csv": 'flag,count,ratio,"a ""b""",none\n TRUE,-3 ,1e5,x\nfalse,+4,2,,NA\n',
        }
        return [
            {
                "file_path": path,
                "arrived_at": datetime(2024, 3, self.randint(1, 28)),
                "file_text": text,
            }
            for path, text in files.items()
        ]
