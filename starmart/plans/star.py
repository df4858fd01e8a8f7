"""Build the star schema from a raw batch.

The schema is defined on the *joined rows*: the postings, left-joined to both lookups and numbered
in source order. That row number is the surrogate key of both the salary and date dimensions. A company
with several lookup rows fans out its postings, but no table needs the wide join to be materialized.
Each posting's fan-out factor (``copies``) and the ``row_no`` of its first joined row are sufficient.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)

from starmart.functions.dates import calendar_parts, epoch_timestamp
from starmart.functions.measures import apply_rate, salary_variation
from starmart.functions.numbers import fill_zero, to_integer
from starmart.operators.dedup import first_per_key
from starmart.operators.joins import JoinType, lookup_join, star_join
from starmart.operators.numbering import expand_runs, number_rows
from starmart.operators.shaping import stack
from starmart.schemas import (
    DIM_COMPANY,
    DIM_DATES,
    DIM_SALARIES,
    FACT,
    POSTINGS,
    STAR_TABLES,
    Batch,
    Star,
)
from starmart.storage import materialize, materialize_all

# Posting columns required by the fact table and by the salary and date dimensions, respectively.
FACT_INPUTS = (
    *(name for name in FACT.columns if name in POSTINGS.names),
    "min_salary",
    "max_salary",
)
DIMENSION_INPUTS = (*DIM_SALARIES.attributes, "listed_time")
JOB_INPUTS = sorted({*FACT_INPUTS, *DIMENSION_INPUTS})
# Postings whose row_seq differs only in this many low bits share a partition during deduplication.
BUCKET_BITS = 12
ROWS_PER_JOIN_TASK = 250_000


def clean_postings(postings: DataFrame) -> DataFrame:
    """Parse string-typed count columns and add any missing schema columns as nulls."""
    dtypes = dict(postings.dtypes)
    parsed_counts = {
        name: to_integer(name)
        for name in ("views", "applies")
        if dtypes.get(name) == "string"
    }
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in POSTINGS
        if field.name not in dtypes
    }
    return postings.withColumns(parsed_counts | missing_cols)


def deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Keep the first posting per ``job_id``, dropping the job if that posting has a null ``company_id``.

    The job is dropped even if a later duplicate has a ``company_id``.
    """
    deduplicated = first_per_key(postings.filter("job_id IS NOT NULL"), ["job_id"])
    return deduplicated.filter("company_id IS NOT NULL")


def get_first_per_company(source: DataFrame, column: str) -> DataFrame:
    """Return ``column`` from each company's first row in ``source``, even if the value is null."""
    company_rows = source.filter("company_id IS NOT NULL").select(
        "company_id", "row_seq", column
    )
    return first_per_key(company_rows, ["company_id"]).drop("row_seq")


def lookup_row_counts(batch: Batch) -> DataFrame:
    """Count each company's rows in the two lookups as ``industry_rows`` and ``company_rows``."""
    industries = batch.company_industries.selectExpr(
        "company_id", "true AS is_industry"
    )
    return (
        industries.union(batch.companies.selectExpr("company_id", "false"))
        .filter("company_id IS NOT NULL")
        .groupBy("company_id")
        .agg(
            expr("count_if(is_industry) AS industry_rows"),
            expr("count_if(NOT is_industry) AS company_rows"),
        )
    )


def number_postings(batch: Batch, start: int = 1) -> DataFrame:
    """Return cleaned postings with their join fan-out (``copies``) and first ``row_no``."""
    fan_out = (
        lookup_row_counts(batch)
        .selectExpr(
            "company_id",
            "greatest(industry_rows, 1) * greatest(company_rows, 1) AS copies",
        )
        .filter("copies > 1")
    )
    postings = clean_postings(batch.postings)
    joined = lookup_join(
        postings, materialize(fan_out), "company_id", "left", spread_by="row_seq"
    )
    return number_rows(
        joined.fillna({"copies": 1}), "row_no", start=start, span="copies"
    )


def number_jobs(
    batch: Batch,
    columns: Iterable[str],
    start: int = 1,
    existing_jobs: DataFrame | None = None,
) -> DataFrame:
    """Return ``columns`` and ``row_no`` for the deduplicated jobs, excluding ``existing_jobs``."""
    postings = clean_postings(batch.postings).select("row_seq", *columns)
    return _select_new_jobs(postings, number_postings(batch, start), existing_jobs)


def _select_new_jobs(
    postings: DataFrame, numbered: DataFrame, existing_jobs: DataFrame | None
) -> DataFrame:
    """Deduplicate as ``deduplicate_postings`` does, drop ``existing_jobs`` and add ``row_no`` from ``numbered``.

    Rows are selected using only the key columns. The other columns go through one shuffle and one sort,
    which keep adjacent postings co-located. Their dense row numbers then compress well, and validating
    them as keys needs almost no shuffle.
    """
    first_keys = numbered.groupBy("job_id").agg(
        *(F.min(name).alias(name) for name in ("row_seq", "row_no"))
    )
    if existing_jobs is not None:
        first_keys = first_keys.join(existing_jobs.hint("merge"), "job_id", "left_anti")
    keys = ["row_seq", "job_id"]
    payload = struct(*(name for name in postings.columns if name not in keys))
    valid_payload = when(isnotnull("company_id"), payload)
    return (
        stack(
            [
                postings.filter("job_id IS NOT NULL AND company_id IS NOT NULL"),
                first_keys,
            ]
        )
        .withColumn("_range", shiftright("row_seq", BUCKET_BITS))
        .repartition("_range")
        .groupBy("_range", *keys)
        .agg(
            first(valid_payload, ignorenulls=True).alias("_row"),
            F.min("row_no").alias("row_no"),
        )
        .filter("_row IS NOT NULL AND row_no IS NOT NULL")
        .select("job_id", "_row.*", "row_no")
    )


def join_lookups(batch: Batch, columns: Sequence[str]) -> DataFrame:
    """Left-join ``columns`` of each posting to every industry and size row of its company.

    ``row_no`` is a gapless sequence in source order of the posting, then the industry row,
    then the company row. A null ``company_id`` never matches.
    """

    def index_lookup(lookup: DataFrame, column: str, index_col: str) -> DataFrame:
        lookup_rows = lookup.filter("company_id IS NOT NULL").select(
            "company_id", "row_seq", column
        )
        return number_rows(lookup_rows, index_col, start=0, by=["company_id"]).drop(
            "row_seq"
        )

    lookups = materialize_all(
        index_lookup(batch.company_industries, "industry", "industry_place"),
        index_lookup(batch.companies, "company_size", "company_place"),
        lookup_row_counts(batch),
    )
    joined = number_postings(batch)
    for lookup in lookups:
        joined = lookup_join(
            joined,
            lookup,
            "company_id",
            "left",
            spread_by="row_seq",
            keys_like=batch.postings,
        )
    offset_expr = (
        "nvl(industry_place, 0) * greatest(company_rows, 1) + nvl(company_place, 0)"
    )
    return joined.selectExpr(
        f"row_no + {offset_expr} AS row_no",
        "row_seq",
        *columns,
        "company_id",
        "industry",
        "company_size",
    )


def dim_company(batch: Batch) -> DataFrame:
    """Build one dimension row per company that has a posting, using its first name, size and industry."""
    return (
        get_first_per_company(clean_postings(batch.postings), "company_name")
        .join(
            get_first_per_company(batch.companies, "company_size"), "company_id", "left"
        )
        .join(
            get_first_per_company(batch.company_industries, "industry"),
            "company_id",
            "left",
        )
    )


def company_tuples(batch: Batch) -> DataFrame:
    """Return the distinct (id, name, size, industry) tuples of the joined rows, including conflicts."""
    names = (
        clean_postings(batch.postings)
        .select("company_id", "company_name")
        .dropna(subset="company_id")
    )
    tuples = names.distinct()
    for lookup, column in (batch.companies, "company_size"), (
        batch.company_industries,
        "industry",
    ):
        values = lookup.select("company_id", column).distinct()
        tuples = lookup_join(
            tuples,
            values,
            "company_id",
            "left",
            spread_by="company_name",
            keys_like=names,
        )
    return tuples.select(DIM_COMPANY.columns)


def dim_salaries(numbered: DataFrame) -> DataFrame:
    """Build the salary dimension: one row per joined row, including duplicate and empty salaries."""
    expanded = expand_runs(numbered, "salary_id", "copies", "row_no")
    return expanded.select("salary_id", *DIM_SALARIES.attributes)


def dim_dates(numbered: DataFrame) -> DataFrame:
    """Build the date dimension: one row per joined row rather than one per calendar day."""
    listed_time = epoch_timestamp("listed_time").alias("listed_time")
    expanded = expand_runs(numbered, "date_id", "copies", "row_no").select(
        "date_id", listed_time
    )
    return expanded.withColumns(calendar_parts("listed_time"))


def build_measure_columns() -> dict[str, Column]:
    """Return the fact table's count and rate expressions. The counts must already be parsed.

    The rate is computed before null counts are filled with 0, so an unknown rate stays null.
    """
    return {
        "apply_rate": apply_rate("applies", "views"),
        "views": fill_zero("views"),
        "applies": fill_zero("applies"),
    }


def build_fact_rows(jobs: DataFrame) -> DataFrame:
    """Build one fact row for each numbered posting."""
    row_no = col("row_no")
    derived_cols = {
        "salary_id": row_no,
        "date_id": row_no,
        "salary_variation": salary_variation("max_salary", "min_salary"),
    }
    return jobs.withColumns(derived_cols | build_measure_columns()).select(FACT.columns)


def fact_job_postings(batch: Batch) -> DataFrame:
    """Build the fact table with one row per job. Its salary and date keys have gaps."""
    return build_fact_rows(number_jobs(batch, FACT_INPUTS))


def build_star(batch: Batch, resolve_companies: bool = True) -> Star:
    """Build the four star schema tables for a batch, staged in scratch space for repeated reads.

    With ``resolve_companies=False`` the company dimension comes from ``company_tuples`` and may
    contain duplicate company ids.
    """
    companies = dim_company(batch) if resolve_companies else company_tuples(batch)
    return stage_star_with_all_postings(number_postings(batch), companies)


def stage_star(jobs: DataFrame, companies: DataFrame) -> Star:
    """Materialize numbered jobs and their companies in scratch space and build a star schema from them."""
    jobs, companies = materialize_all(jobs, companies)
    postings = jobs.withColumn("copies", lit(1))
    return Star(
        build_fact_rows(jobs), companies, dim_salaries(postings), dim_dates(postings)
    )


def stage_star_with_all_postings(
    postings: DataFrame, companies: DataFrame, existing_jobs: DataFrame | None = None
) -> Star:
    """Stage a star schema like ``stage_star``, with salary and date rows for all numbered ``postings``.

    The numbered postings are materialized once and reused to select the jobs not in ``existing_jobs``.
    """
    projected = postings.select("row_seq", "row_no", "copies", *JOB_INPUTS)
    postings, companies = materialize_all(projected, companies)
    jobs = _select_new_jobs(
        postings.select("row_seq", *FACT_INPUTS), postings, existing_jobs
    )
    return Star(
        materialize(build_fact_rows(jobs)),
        companies,
        dim_salaries(postings),
        dim_dates(postings),
    )


def with_dimensions(
    fact: DataFrame, how: JoinType = "inner", **dimensions: DataFrame
) -> DataFrame:
    """Join the fact table to ``dimensions``, passed by join key. Handles skewed keys and large dimensions.

    The company dimension is joined last to avoid shuffling its long strings with the fact rows.
    """
    ordered_dims = {
        key: dimensions[key]
        for key in sorted(dimensions, key=lambda key: key == DIM_COMPANY.key)
    }
    return star_join(
        fact, ordered_dims, how, spread_by=FACT.key, rows_per_task=ROWS_PER_JOIN_TASK
    )


def trim_dimensions(star: Star, strays: DataFrame | None = None) -> Star:
    """Prune the salary and date dimensions to the key ranges of the fact table.

    Each load assigns keys above all existing ones, so jobs from recent loads can skip the older
    files. ``strays`` holds extra fact rows with arbitrary keys, which are added with their dimension rows.
    """
    keys = DIM_SALARIES.key, DIM_DATES.key
    key_ranges = star.fact.selectExpr(
        [f"array(min({key}), max({key})) AS {key}" for key in keys]
    ).first()

    def prune_dimension(dimension: DataFrame, key: str) -> DataFrame:
        in_range = col(key).between(*key_ranges[key])
        if strays is None:
            return dimension.filter(in_range)
        out_of_range_rows = dimension.filter(~in_range.eqNullSafe(True))
        referenced_rows = lookup_join(
            out_of_range_rows, strays.select(key).distinct(), key, spread_by=key
        )
        return stack([dimension.filter(in_range), materialize(referenced_rows)])

    fact = star.fact if strays is None else stack([star.fact, strays])
    return Star(
        fact, star.companies, *map(prune_dimension, (star.salaries, star.dates), keys)
    )


def row_counts(star: Star, count_col: str) -> DataFrame:
    """Return the row count for each ``table_name`` in the column ``count_col``."""
    return stack(
        star[table].selectExpr(
            f"'{table.name}' AS table_name", f"count(*) AS {count_col}"
        )
        for table in STAR_TABLES
    )
