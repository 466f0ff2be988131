"""SQL spellings of the column rules, used by the reference SQL of each report.

The reference SQL (DuckDB dialect) states what a report returns in plain SQL;
the tests run it over the same tables and compare it with the Spark job.
"""

# Test day read as YYYY-MM-DD, YYYY/MM/DD or YYYYMMDD; anything else is NULL.
TEST_DAY_SQL = (
    "CASE WHEN regexp_full_match({c}, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}|[0-9]{{8}})') "
    "THEN CAST(try_strptime(replace(replace({c}, '-', ''), '/', ''), '%Y%m%d') AS DATE) END")

# Record id without its final '|<digits>' suffix.
PLATE_ID_SQL = r"regexp_replace({c}, '\|[0-9]+$', '')"

# Digits after the final '|', NULL if there are none.
WELL_NUMBER_SQL = r"nullif(regexp_extract({c}, '\|([0-9]+)$', 1), '')"

# Model in report form: upper case, registered-trademark sign removed.
MODEL_SQL = "upper(replace({c}, '®', ''))"

# 'MM-yyyy' month label and first day of the month.
MONTH_LABEL_SQL = "strftime({c}, '%m-%Y')"
MONTH_START_SQL = "CAST(date_trunc('month', {c}) AS DATE)"


def test_day_sql(c: str) -> str:
    return TEST_DAY_SQL.format(c=c)


def plate_id_sql(c: str) -> str:
    return PLATE_ID_SQL.format(c=c)


def well_number_sql(c: str) -> str:
    return WELL_NUMBER_SQL.format(c=c)


def model_sql(c: str) -> str:
    return MODEL_SQL.format(c=c)


def month_label_sql(c: str) -> str:
    return MONTH_LABEL_SQL.format(c=c)


def month_start_sql(c: str) -> str:
    return MONTH_START_SQL.format(c=c)
