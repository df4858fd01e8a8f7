"""Schemas for the three raw sources and the five warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable fields from ``base_schemas``, then ``columns``, deduplicated by name."""
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The columns that a load reads from each raw source.
POSTINGS = build_schema(
    job_id=BIGINT,
    company_id=BIGINT,
    views=BIGINT,
    applies=BIGINT,
    remote_allowed=INT,
    max_salary=DOUBLE,
    min_salary=DOUBLE,
    med_salary=DOUBLE,
    pay_period=STRING,
    currency=STRING,
    compensation_type=STRING,
    company_name=STRING,
    listed_time=DOUBLE,
    application_type=STRING,
    formatted_work_type=STRING,
    sponsored=INT,
)
COMPANY_INDUSTRIES = build_schema(company_id=BIGINT, industry=STRING)
COMPANIES = build_schema(company_id=BIGINT, company_size=STRING)
SOURCES = {
    "postings": POSTINGS,
    "company_industries": COMPANY_INDUSTRIES,
    "companies": COMPANIES,
}
LOOKUP_SOURCES = ("company_industries", "companies")


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: name, primary key and schema."""

    name: str
    key: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name != self.key]


# The warehouse tables.
FACT = Table(
    "FactJobPostings",
    "job_id",
    build_schema(
        job_id=BIGINT,
        company_id=BIGINT,
        views=BIGINT,
        applies=BIGINT,
        remote_allowed=INT,
        salary_id=BIGINT,
        apply_rate=DOUBLE,
        salary_variation=DOUBLE,
        date_id=BIGINT,
        sponsored=INT,
        application_type=STRING,
        formatted_work_type=STRING,
    ),
)
DIM_COMPANY = Table(
    "DimCompany",
    "company_id",
    build_schema(
        company_id=BIGINT, company_name=STRING, company_size=STRING, industry=STRING
    ),
)
DIM_SALARIES = Table(
    "DimSalaries",
    "salary_id",
    build_schema(
        salary_id=BIGINT,
        min_salary=DOUBLE,
        med_salary=DOUBLE,
        max_salary=DOUBLE,
        pay_period=STRING,
        currency=STRING,
        compensation_type=STRING,
    ),
)
# cal_date is stored as a string because rows from earlier loads contain invalid dates, and stored
# rows are immutable.
DIM_DATES = Table(
    "DimDates",
    "date_id",
    build_schema(
        date_id=BIGINT,
        listed_time=TIMESTAMP,
        cal_time=STRING,
        cal_date=STRING,
        cal_month=INT,
        cal_quarter=INT,
        cal_year=INT,
    ),
)
ETL_LOG = Table(
    "ETLLog",
    "log_id",
    build_schema(
        log_id=BIGINT,
        logged_at=STRING,
        table_name=STRING,
        log_action=STRING,
        description=STRING,
    ),
)

# Aliases for the calendar and log columns, used by hand-written SQL and older exports.
SHORT_NAMES = {
    "Time": "cal_time",
    "Date": "cal_date",
    "Month": "cal_month",
    "Quarter": "cal_quarter",
    "Year": "cal_year",
    "id": "log_id",
    "timestamp": "logged_at",
    "action": "log_action",
}

DIMENSIONS = (DIM_COMPANY, DIM_SALARIES, DIM_DATES)
STAR_TABLES = (FACT, *DIMENSIONS)
WAREHOUSE_TABLES = (*STAR_TABLES, ETL_LOG)


@dataclass(frozen=True)
class Batch:
    """The three raw sources of one load.

    Besides its schema columns, each source has ``row_seq``: a unique, non-null sequence number that
    increases in source order. It alone determines which row is "first" or "latest",
    so no result depends on how Spark orders or partitions the rows.
    """

    postings: DataFrame
    company_industries: DataFrame
    companies: DataFrame


@dataclass(frozen=True)
class Star:
    """The job postings fact table and its three dimensions."""

    fact: DataFrame
    companies: DataFrame
    salaries: DataFrame
    dates: DataFrame

    def __getitem__(self, table: Table) -> DataFrame:
        return (self.fact, self.companies, self.salaries, self.dates)[
            STAR_TABLES.index(table)
        ]

    @property
    def dimensions_by_key(self) -> dict[str, DataFrame]:
        return {table.key: self[table] for table in DIMENSIONS}
