"""SQL expressions and common table expressions (CTEs) shared across queries."""


def parse_integer_sql(expr: str) -> str:
    return rf"try_cast(regexp_extract({expr}, '^ *([+-]?[0-9]{{1,15}})(\.[0-9]*)? *$', 1) AS BIGINT)"


def parse_double_sql(expr: str) -> str:
    return rf"try_cast(regexp_extract({expr}, '^ *([+-]?[0-9]{{1,15}}(\.[0-9]*)?) *$', 1) AS DOUBLE)"


def null_if_missing_sql(expr: str) -> str:
    null_tokens = "'', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None'"
    return f"CASE WHEN {expr} NOT IN ({null_tokens}) THEN {expr} END"


def parse_epoch_millis_sql(millis: str) -> str:
    return f"""CASE WHEN {millis} >= 0 AND {millis} < 253402300800000
                    THEN make_timestamp(floor({millis})::BIGINT // 1000 * 1000000) END"""


# The raw sources, in the format that the STAR CTEs below expect.
RAW_SOURCES = f"""
raw_postings AS (
    SELECT * REPLACE ({parse_integer_sql("views")} AS views, {parse_integer_sql("applies")} AS applies)
    FROM postings),
raw_industries AS (FROM company_industries),
raw_companies AS (FROM companies)"""

STAR = f"""
joined AS (
    SELECT p.*, i.industry, c.company_size,
           row_number() OVER (ORDER BY p.row_seq, i.row_seq, c.row_seq) AS row_no
    FROM raw_postings p
    LEFT JOIN raw_industries i ON i.company_id = p.company_id
    LEFT JOIN raw_companies c ON c.company_id = p.company_id),
jobs AS (
    FROM joined WHERE job_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY job_id) AND company_id IS NOT NULL),
fact AS (
    SELECT job_id, company_id, coalesce(j.views, 0) AS views, coalesce(j.applies, 0) AS applies,
           remote_allowed, row_no AS salary_id,
           j.applies / nullif(j.views, 0) * 100 AS apply_rate,
           max_salary - min_salary AS salary_variation, row_no AS date_id,
           sponsored, application_type, formatted_work_type
    FROM jobs j),
dim_company AS (
    SELECT company_id, company_name, company_size, industry FROM joined
    WHERE company_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY company_id)),
dim_salaries AS (
    SELECT row_no AS salary_id, min_salary, med_salary, max_salary, pay_period, currency,
           compensation_type
    FROM joined),
dim_dates AS (
    SELECT date_id, t AS listed_time, strftime(t, '%H:%M:%S') AS cal_time, t::DATE AS cal_date,
           month(t)::INT AS cal_month, quarter(t)::INT AS cal_quarter, year(t)::INT AS cal_year
    FROM (SELECT row_no AS date_id, {parse_epoch_millis_sql("listed_time")} AS t FROM joined))"""

BATCH = f"{RAW_SOURCES}, {STAR}"

# The warehouse after the batch has been loaded into the stored tables.
LOADED = f"""{BATCH},
last_key AS (
    SELECT coalesce(max(salary_id), 0) FROM (
        SELECT salary_id FROM stored_fact UNION ALL SELECT date_id FROM stored_fact UNION ALL
        SELECT salary_id FROM stored_salaries UNION ALL SELECT date_id FROM stored_dates)),
unseen AS (FROM fact ANTI JOIN stored_fact USING (job_id)),
unseen_companies AS (
    FROM dim_company ANTI JOIN stored_companies USING (company_id) WHERE EXISTS (FROM unseen)),
loaded_fact AS (
    SELECT *, false AS is_new FROM stored_fact
    UNION ALL BY NAME
    SELECT * REPLACE (salary_id + (FROM last_key) AS salary_id,
                      date_id + (FROM last_key) AS date_id), true AS is_new
    FROM unseen),
loaded_companies AS (FROM stored_companies UNION ALL BY NAME FROM unseen_companies),
loaded_salaries AS (
    SELECT salary_id, med_salary FROM stored_salaries
    UNION ALL
    SELECT salary_id + (FROM last_key), med_salary
    FROM dim_salaries SEMI JOIN unseen USING (salary_id)),
loaded_dates AS (
    SELECT date_id, listed_time FROM stored_dates
    UNION ALL
    SELECT date_id + (FROM last_key), listed_time FROM dim_dates SEMI JOIN unseen USING (date_id))"""

SNAPSHOT = """
snapshot AS (
    FROM stored_fact
    JOIN stored_companies USING (company_id)
    JOIN stored_salaries USING (salary_id)
    JOIN stored_dates USING (date_id))"""

TOP_POSTINGS = rf"""{SNAPSHOT},
top_ten AS (
    SELECT industry, count(*) AS postings FROM snapshot WHERE industry IS NOT NULL
    GROUP BY industry ORDER BY postings DESC, industry LIMIT 10),
top_postings AS (
    SELECT *, try_cast(cal_date AS DATE) AS day FROM snapshot SEMI JOIN top_ten USING (industry)
    WHERE regexp_full_match(cal_date, '\d{{4}}-\d\d-\d\d') AND day IS NOT NULL)"""

LOG_ENTRIES = r"""
entries AS (
    SELECT *, try_cast(message.n AS BIGINT) AS reported_rows, message.t AS reported_table,
           CASE WHEN regexp_full_match(logged_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(logged_at, '%Y-%m-%d %H:%M:%S') END AS entry_time
    FROM (SELECT *, regexp_extract(description, '^Appended (\d{1,12}) new rows into ([A-Za-z]+)$',
                                   ['n', 't']) AS message
          FROM etl_log))"""

CSV_RECORDS = r"""
csv_files AS (
    SELECT file_path, regexp_extract(file_path, '([^/]*)\.csv$', 1) AS table_name,
           [rtrim(line, chr(13)) FOR line IN regexp_extract_all(file_text, '(?:"[^"]*"|[^"\n])+')
            IF line <> chr(13)] AS texts,
           [[CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
             FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)]
            FOR line IN texts] AS lines,
           coalesce(lines[1], []) AS header
    FROM landing_files WHERE file_path LIKE '%.csv' AND file_text <> ''),
csv_records AS (
    SELECT *, len(fields) <= len(header) AS accepted
    FROM (SELECT file_path, table_name, header, unnest(lines[2:]) AS fields,
                 unnest(texts[2:]) AS record_text, generate_subscripts(lines[2:], 1) AS record_no
          FROM csv_files))"""


def csv_field_sql(column_name: str) -> str:
    return null_if_missing_sql(f"fields[list_position(header, '{column_name}')]")


CSV_POSTINGS = f"""{CSV_RECORDS},
csv_postings AS (
    SELECT file_path, record_no,
           {parse_integer_sql(csv_field_sql("job_id"))} AS job_id,
           {parse_integer_sql(csv_field_sql("company_id"))} AS company_id,
           {parse_integer_sql(csv_field_sql("views"))} AS views,
           {parse_integer_sql(csv_field_sql("applies"))} AS applies,
           try_cast({parse_integer_sql(csv_field_sql("remote_allowed"))} AS INT) AS remote_allowed,
           {parse_double_sql(csv_field_sql("max_salary"))} AS max_salary,
           {parse_double_sql(csv_field_sql("min_salary"))} AS min_salary,
           {parse_double_sql(csv_field_sql("med_salary"))} AS med_salary,
           {csv_field_sql("pay_period")} AS pay_period,
           {csv_field_sql("currency")} AS currency,
           {csv_field_sql("compensation_type")} AS compensation_type,
           {csv_field_sql("company_name")} AS company_name,
           {parse_double_sql(csv_field_sql("listed_time"))} AS listed_time,
           {csv_field_sql("application_type")} AS application_type,
           {csv_field_sql("formatted_work_type")} AS formatted_work_type,
           try_cast({parse_integer_sql(csv_field_sql("sponsored"))} AS INT) AS sponsored
    FROM csv_records WHERE accepted AND table_name = 'postings')"""

# Equivalent of RAW_SOURCES, parsed from the CSV files in the landing folder.
CSV_SOURCES = f"""{CSV_POSTINGS},
raw_postings AS (SELECT *, (file_path, record_no) AS row_seq FROM csv_postings),
lookups AS (
    SELECT table_name, (file_path, record_no) AS row_seq,
           {parse_integer_sql(csv_field_sql("company_id"))} AS company_id,
           {csv_field_sql("industry")} AS industry, {csv_field_sql("company_size")} AS company_size
    FROM csv_records WHERE accepted),
raw_industries AS (FROM lookups WHERE table_name = 'company_industries'),
raw_companies AS (FROM lookups WHERE table_name = 'companies')"""
