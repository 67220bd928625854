"""DuckDB equivalents of the loan mart step queries."""

from ledgerflow.plans.loans import DEALS_WITHOUT_HOLIDAYS, HOLIDAYS_WITHOUT_DEALS
from ledgerflow.queries.loans_sql import (
    HOLIDAYS_NOT_IN_MART,
    LOAN_HOLIDAY_MART,
    QUARTER_END,
    YEAR_END,
    effective_on_sql,
    loan_mart_sql,
)

VALID_OPEN_ENDED = (
    f"SELECT * FROM deal_info WHERE {effective_on_sql('deal_info', QUARTER_END)}"
)

PROJECT_RENAME = f"""
    SELECT {QUARTER_END} AS as_of, deal_rk, deal_num AS deal_number, deal_sum
    FROM ({VALID_OPEN_ENDED})"""

LEFT_EQUI_JOIN = f"""
    SELECT deal_rk, loan_holiday_type_cd, product_rk, product_name FROM ({LOAN_HOLIDAY_MART})"""

VALIDITY_INTERSECTION = f"""
    SELECT deal_rk, effective_from_date, effective_to_date FROM ({LOAN_HOLIDAY_MART})"""

ANTI_JOIN = "SELECT * FROM loan_holiday ANTI JOIN deal_info USING (deal_rk)"

NULL_AWARE_ANTI_JOIN = HOLIDAYS_NOT_IN_MART

UNION_ALL = f"""
    SELECT '{DEALS_WITHOUT_HOLIDAYS}' AS issue, deal_rk, effective_from_date
    FROM deal_info ANTI JOIN loan_holiday USING (deal_rk)
    UNION ALL
    SELECT '{HOLIDAYS_WITHOUT_DEALS}', deal_rk, effective_from_date FROM ({ANTI_JOIN})"""

CREATE_TABLE_AS = (
    f"SELECT * FROM loan_holiday WHERE {effective_on_sql('loan_holiday', QUARTER_END)}"
)

APPEND_ROWS = f"{loan_mart_sql(YEAR_END)} UNION ALL {LOAN_HOLIDAY_MART}"

ROWS_LOADED = " UNION ALL ".join(
    f"SELECT 'loan_holiday_info' AS table_name, count(*) AS records_loaded FROM ({loan_mart_sql(as_of)})"
    for as_of in (YEAR_END, QUARTER_END)
)
