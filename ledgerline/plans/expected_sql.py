"""DuckDB SQL stating what the jobs of :mod:`ledgerline.plans.jobs` return.

The tests run each statement with DuckDB over the same export files
(registered as views under their names: ``gl_raw``, ``ar_raw``, ...) and
compare the rows with the Spark job's.  The SQL is written independently of
the Spark code: dates are matched by shape and parsed with ``strptime``,
amounts are guarded by a number pattern before the cast, and exact means and
percentages are computed in integer cents.  Constants are named for the job
whose result they state.
"""

from __future__ import annotations

from ledgerline.functions.text import MISSING_TOKENS, WHITESPACE

AS_OF = "DATE '2026-01-01'"

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUMBER = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
_CASED_RUNS = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
_WS_CLASS = "".join("\\x{%x}" % ord(c) for c in WHITESPACE)


def _na(c: str) -> str:
    return f"CASE WHEN {c} = '' OR {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def _date(t: str) -> str:
    """t: trimmed text."""
    return (
        "CAST(COALESCE("
        rf"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d') END, "
        rf"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN COALESCE(try_strptime({t}, '%m/%d/%Y'), try_strptime({t}, '%d/%m/%Y')) END, "
        rf"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN try_strptime({t}, '%d-%b-%Y') END, "
        rf"CASE WHEN regexp_full_match({t}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') "
        f"THEN COALESCE(try_strptime({t}, '%B %d, %Y'), try_strptime({t}, '%b %d, %Y')) END"
        ") AS DATE)"
    )


def _date_time(t: str) -> str:
    """Timestamp: the date forms at midnight, or ISO date with time of day."""
    with_time = (
        rf"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}[ T][0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"THEN try_strptime(replace({t}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
    )
    return f"COALESCE(CAST({_date(t)} AS TIMESTAMP), {with_time})"


def _amount(t: str, symbols: str = "[$,]") -> str:
    """t: trimmed text; NULL for NULL, empty, '0' or unreadable."""
    r = f"regexp_replace({t}, '{symbols}', '', 'g')"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = '' OR {t} = '0' THEN NULL "
        f"WHEN regexp_full_match({r}, '{_NUMBER}') THEN try_cast(trim({r}) AS DECIMAL(18,2)) END"
    )


_CURRENCY = "[$£€," + _WS_CLASS + "]"


def _title(t: str) -> str:
    return (
        f"CASE WHEN {t} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({t}, '{_CASED_RUNS}'), lambda x: upper(x[1]) || lower(x[2:])), '') END"
    )


def _digits(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '[^0-9]', '', 'g'), '')"


_GL_COLS = ["Date", "Transaction_ID", "Account_Code", "Account_Name", "Description", "Debit", "Credit", "Department", "Notes"]
_AR_COLS = ["Invoice_Date", "Invoice_Number", "Customer_Name", "Amount_Due", "Amount_Paid", "Due_Date", "Status", "Notes"]


def _raw(table: str, cols: list[str]) -> str:
    return "SELECT " + ", ".join(f"{_na(c)} AS {c}" for c in cols) + f" FROM {table}"


def _not_all_null(cols: list[str]) -> str:
    return "NOT (" + " AND ".join(f"{c} IS NULL" for c in cols) + ")"


def _all_blank(cols: list[str]) -> str:
    return "(" + " AND ".join(f"({c} IS NOT NULL AND {_strip(c)} = '')" for c in cols) + ")"


GL_NA = _raw("gl_raw", _GL_COLS)
AR_NA = _raw("ar_raw", _AR_COLS)

_GL_KEPT = (
    f"SELECT DISTINCT * FROM ({GL_NA}) r WHERE {_not_all_null(_GL_COLS)} "
    f"AND NOT {_all_blank(['Date', 'Account_Code', 'Debit', 'Credit'])}"
)
_GL_TYPED = f"""
SELECT {_date(_strip('Date'))} AS date,
       NULLIF({_strip('Transaction_ID')}, '') AS transaction_id,
       {_digits('Account_Code')} AS account_code,
       {_title(_strip('Account_Name'))} AS account_name,
       {_title(_strip('Description'))} AS description,
       COALESCE({_amount(_strip('Debit'))}, 0)::DECIMAL(18,2) AS debit,
       COALESCE({_amount(_strip('Credit'))}, 0)::DECIMAL(18,2) AS credit,
       {_title(_strip('Department'))} AS department,
       {_title(f"NULLIF({_strip('Notes')}, '')")} AS notes
FROM ({_GL_KEPT}) k
"""
CLEAN_LEDGER_CTE = f"""clean_ledger AS (
  SELECT date, transaction_id, account_code, account_name, description, debit, credit,
         CAST(credit - debit AS DECIMAL(18,2)) AS net_amount, department, notes
  FROM ({_GL_TYPED}) t
  WHERE date IS NOT NULL AND account_code IS NOT NULL
)"""

_AR_KEPT = (
    f"SELECT DISTINCT * FROM ({AR_NA}) r WHERE {_not_all_null(_AR_COLS)} "
    f"AND NOT {_all_blank(['Invoice_Date', 'Customer_Name', 'Amount_Due'])}"
)
_AR_TYPED = f"""
SELECT {_date(_strip('Invoice_Date'))} AS invoice_date,
       NULLIF({_strip('Invoice_Number')}, '') AS invoice_number,
       {_title(_strip('Customer_Name'))} AS customer_name,
       ({_amount(_strip('Amount_Due'))})::DECIMAL(18,2) AS amount_due,
       COALESCE({_amount(_strip('Amount_Paid'))}, 0)::DECIMAL(18,2) AS amount_paid,
       {_date(_strip('Due_Date'))} AS due_date,
       {_title(_strip('Status'))} AS status,
       {_title(f"NULLIF({_strip('Notes')}, '')")} AS notes
FROM ({_AR_KEPT}) k
"""
CLEAN_RECEIVABLES_CTE = f"""clean_receivables AS (
  SELECT invoice_date, invoice_number, customer_name, amount_due, amount_paid,
         CAST(amount_due - amount_paid AS DECIMAL(18,2)) AS balance_outstanding, due_date, status,
         CAST(date_diff('day', invoice_date, {AS_OF}) AS INTEGER) AS days_outstanding, notes
  FROM ({_AR_TYPED}) t
  WHERE invoice_date IS NOT NULL AND amount_due IS NOT NULL
)"""


def _mapped_ledger_cte(table: str, date: str, code: str, debit: str, credit: str, name: str | None, dept: str | None) -> str:
    code_expr = f"upper({_strip(_na(code))})"
    name_expr = _title(_strip(_na(name))) if name else code_expr
    dept_expr = _title(_strip(_na(dept))) if dept else "'General'"
    debit_expr = f"COALESCE({_amount(_strip(_na(debit)), _CURRENCY)}, 0)::DECIMAL(18,2)"
    credit_expr = f"COALESCE({_amount(_strip(_na(credit)), _CURRENCY)}, 0)::DECIMAL(18,2)"
    return f"""mapped_ledger AS (
  SELECT CAST(posted_at AS DATE) AS date, account_code, debit, credit, net_amount, account_name, department
  FROM (
    SELECT DISTINCT posted_at, account_code, debit, credit, CAST(credit - debit AS DECIMAL(18,2)) AS net_amount,
           account_name, department
    FROM (
      SELECT {_date_time(_strip(_na(date)))} AS posted_at, {code_expr} AS account_code,
             {debit_expr} AS debit, {credit_expr} AS credit, {name_expr} AS account_name, {dept_expr} AS department
      FROM {table}
    ) p WHERE posted_at IS NOT NULL
  ) d
)"""


GL_EXPORT_CTE = _mapped_ledger_cte("gl_export", "Posting_Date", "Nominal_Code", "Paid_Out", "Paid_In", "Account_Name", "Cost_Centre")
GL_EXPORT_MIN_CTE = _mapped_ledger_cte("gl_export_min", "Txn_Date", "Acct_No", "Debit", "Credit", None, None)
GL_RAW_MAPPED_CTE = _mapped_ledger_cte("gl_raw", "Date", "Account_Code", "Debit", "Credit", None, "Department")

MAPPED_RECEIVABLES_CTE = f"""mapped_receivables AS (
  SELECT CAST(invoiced_at AS DATE) AS invoice_date, customer_name, amount_due, amount_paid, status,
         CAST(amount_due - amount_paid AS DECIMAL(18,2)) AS balance_outstanding,
         CAST(date_diff('day', CAST(invoiced_at AS DATE), {AS_OF}) AS INTEGER) AS days_outstanding
  FROM (
    SELECT DISTINCT * FROM (
      SELECT {_date_time(_strip(_na('Issue_Date')))} AS invoiced_at,
             {_title(_strip(_na('Debtor')))} AS customer_name,
             ({_amount(_strip(_na('Gross')), _CURRENCY)})::DECIMAL(18,2) AS amount_due,
             COALESCE({_amount(_strip(_na('Received')), _CURRENCY)}, 0)::DECIMAL(18,2) AS amount_paid,
             {_title(_strip(_na('Stage')))} AS status
      FROM ar_export
    ) p WHERE invoiced_at IS NOT NULL AND amount_due IS NOT NULL
  ) d
)"""

_REV = "account_code IN ('4000', '4100') AND credit > 0"
_EXP = "account_code IN ('5000', '5100', '5200', '5300', '5400') AND debit > 0"
_OPEN = "status IN ('Open', 'Overdue', 'Partial')"
_BUCKET = (
    "CASE WHEN days_outstanding <= 30 THEN '0-30 Days' WHEN days_outstanding <= 60 THEN '31-60 Days' "
    "WHEN days_outstanding <= 90 THEN '61-90 Days' ELSE '90+ Days' END"
)


def _pct(cur: str, prev: str) -> str:
    """Half-away-from-zero percentage to one place from exact integer cents."""
    a = f"CAST(({cur} - {prev}) * 100 AS HUGEINT)"
    b = f"CAST({prev} * 100 AS HUGEINT)"
    tenths = f"sign({a}) * ((abs({a}) * 2000 + abs({b})) // (2 * abs({b})))"
    return f"CASE WHEN {prev} IS NULL OR {prev} = 0 THEN NULL ELSE CAST(CAST({tenths} AS DECIMAL(38,0)) / 10 AS DECIMAL(20,1)) END"


def _mean(sum_expr: str, n_expr: str) -> str:
    """Half-away-from-zero mean to two places from exact integer cents."""
    c = f"CAST(({sum_expr}) * 100 AS HUGEINT)"
    return f"CAST(CAST(sign({c}) * ((abs({c}) * 2 + {n_expr}) // (2 * {n_expr})) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))"


def _monthly_revenue(cte: str, source: str) -> str:
    return (
        f"WITH {cte} SELECT strftime(date, '%Y-%m') AS month, CAST(sum(credit) AS DECIMAL(18,2)) AS total_revenue, "
        f"CAST(count(*) AS BIGINT) AS transaction_count FROM {source} WHERE {_REV} GROUP BY 1"
    )


def _mom(cte: str, source: str) -> str:
    return f"""WITH {cte}, rev AS (
  SELECT strftime(date, '%Y-%m') AS month, CAST(sum(credit) AS DECIMAL(18,2)) AS total_revenue
  FROM {source} WHERE {_REV} GROUP BY 1
), lagged AS (
  SELECT month, total_revenue, lag(total_revenue) OVER (ORDER BY month) AS prev_month_revenue FROM rev
)
SELECT month, total_revenue, prev_month_revenue,
       CAST(total_revenue - prev_month_revenue AS DECIMAL(18,2)) AS mom_variance,
       {_pct('total_revenue', 'prev_month_revenue')} AS mom_variance_pct
FROM lagged"""


def _rolling(cte: str, source: str, strict: bool) -> str:
    mean = _mean("s", "n")
    value = f"CASE WHEN n = 3 THEN {mean} END" if strict else mean
    return f"""WITH {cte}, net AS (
  SELECT strftime(date, '%Y-%m') AS month, CAST(sum(net_amount) AS DECIMAL(18,2)) AS net_cash_flow
  FROM {source} GROUP BY 1
), framed AS (
  SELECT month, net_cash_flow,
         sum(net_cash_flow) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s,
         count(*) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
  FROM net
)
SELECT month, net_cash_flow, {value} AS rolling_3m_avg FROM framed"""


def _expense_breakdown(cte: str, source: str) -> str:
    return (
        f"WITH {cte} SELECT strftime(date, '%Y-%m') AS month, account_name, "
        f"CAST(sum(debit) AS DECIMAL(18,2)) AS total_expense FROM {source} WHERE {_EXP} GROUP BY 1, 2"
    )


def _aging(cte: str, source: str) -> str:
    return (
        f"WITH {cte} SELECT {_BUCKET} AS aging_bucket, CAST(count(*) AS BIGINT) AS invoice_count, "
        f"CAST(sum(balance_outstanding) AS DECIMAL(18,2)) AS total_outstanding FROM {source} WHERE {_OPEN} GROUP BY 1"
    )


def _top(cte: str, source: str) -> str:
    return (
        f"WITH {cte} SELECT customer_name, CAST(count(*) AS BIGINT) AS open_invoices, "
        f"CAST(sum(balance_outstanding) AS DECIMAL(18,2)) AS total_outstanding FROM {source} WHERE {_OPEN} "
        "GROUP BY 1 ORDER BY total_outstanding DESC, customer_name ASC NULLS FIRST LIMIT 10"
    )


def _kpis(ledger_cte: str, ledger: str, ar_cte: str | None, ar: str | None) -> str:
    ar_part = (
        f"(SELECT COALESCE(sum(CASE WHEN {_OPEN} THEN balance_outstanding END), 0) FROM {ar})"
        if ar
        else "0"
    )
    ar_count = f"(SELECT count(*) FROM {ar})" if ar else "0"
    ctes = ledger_cte + (f", {ar_cte}" if ar_cte else "")
    return f"""WITH {ctes}, rev AS (
  SELECT strftime(date, '%Y-%m') AS month, sum(credit) AS total_revenue FROM {ledger} WHERE {_REV} GROUP BY 1
), mom AS (
  SELECT month, {_pct('total_revenue', 'prev')} AS pct
  FROM (SELECT month, total_revenue, lag(total_revenue) OVER (ORDER BY month) AS prev FROM rev) x
), totals AS (
  SELECT
    CAST(COALESCE((SELECT sum(credit) FROM {ledger} WHERE {_REV}), 0) AS DECIMAL(18,2)) AS total_revenue,
    CAST(COALESCE((SELECT sum(debit) FROM {ledger} WHERE {_EXP}), 0) AS DECIMAL(18,2)) AS total_expenses,
    CAST(COALESCE((SELECT sum(net_amount) FROM {ledger}), 0) AS DECIMAL(18,2)) AS net_cash_flow,
    CAST({ar_part} AS DECIMAL(18,2)) AS outstanding_ar,
    {ar_count} AS n_ar,
    CAST(COALESCE((SELECT pct FROM mom WHERE pct IS NOT NULL ORDER BY month DESC LIMIT 1), 0) AS DECIMAL(20,1)) AS pct
)
SELECT total_revenue, total_expenses, net_cash_flow, outstanding_ar,
       CASE WHEN n_ar = 0 THEN NULL WHEN outstanding_ar > 10000 THEN 'Needs follow-up' ELSE 'On track' END AS ar_flag,
       pct AS latest_revenue_mom_pct
FROM totals"""


CLEAN_LEDGER_SQL = f"WITH {CLEAN_LEDGER_CTE} SELECT * FROM clean_ledger"
CLEAN_RECEIVABLES_SQL = f"WITH {CLEAN_RECEIVABLES_CTE} SELECT * FROM clean_receivables"
CLEAN_LEDGER_MAPPED_SQL = f"WITH {GL_EXPORT_CTE} SELECT * FROM mapped_ledger"
CLEAN_LEDGER_MINIMAL_EXPORT_SQL = f"WITH {GL_EXPORT_MIN_CTE} SELECT * FROM mapped_ledger"
CLEAN_RECEIVABLES_MAPPED_SQL = f"WITH {MAPPED_RECEIVABLES_CTE} SELECT * FROM mapped_receivables"
SCAN_RAW_EXPORT_SQL = GL_NA

MONTHLY_REVENUE_SQL = _monthly_revenue(CLEAN_LEDGER_CTE, "clean_ledger")
MOM_VARIANCE_SQL = _mom(CLEAN_LEDGER_CTE, "clean_ledger")
MONTHLY_NET_CASH_FLOW_SQL = (
    f"WITH {CLEAN_LEDGER_CTE} SELECT strftime(date, '%Y-%m') AS month, "
    "CAST(sum(net_amount) AS DECIMAL(18,2)) AS net_cash_flow FROM clean_ledger GROUP BY 1"
)
ROLLING_CASHFLOW_SQL = _rolling(CLEAN_LEDGER_CTE, "clean_ledger", strict=False)
EXPENSE_BREAKDOWN_SQL = _expense_breakdown(CLEAN_LEDGER_CTE, "clean_ledger")
EXPENSE_BREAKDOWN_PREVIEW_SQL = f"""WITH {CLEAN_LEDGER_CTE}, b AS (
  SELECT strftime(date, '%Y-%m') AS month, account_name, CAST(sum(debit) AS DECIMAL(18,2)) AS total_expense
  FROM clean_ledger WHERE {_EXP} GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY month, total_expense DESC, account_name ASC NULLS FIRST) AS INTEGER) AS position,
       month, account_name, total_expense
FROM b ORDER BY position LIMIT 20"""
DEPARTMENT_EXPENSE_BREAKDOWN_SQL = f"""WITH {CLEAN_LEDGER_CTE}
SELECT strftime(date, '%Y-%m') AS month, department, CAST(sum(debit) AS DECIMAL(18,2)) AS total_expense
FROM clean_ledger WHERE {_EXP} GROUP BY 1, 2"""
OVERDUE_BY_DUE_DATE_SQL = f"""WITH {CLEAN_RECEIVABLES_CTE}, late AS (
  SELECT date_diff('day', due_date, DATE '2026-01-01') AS days, balance_outstanding FROM clean_receivables WHERE {_OPEN}
)
SELECT CASE WHEN days IS NULL THEN 'No Due Date' WHEN days <= 30 THEN '0-30 Days' WHEN days <= 60 THEN '31-60 Days'
            WHEN days <= 90 THEN '61-90 Days' ELSE '90+ Days' END AS aging_bucket,
       count(*) AS invoice_count, CAST(sum(balance_outstanding) AS DECIMAL(18,2)) AS total_outstanding
FROM late GROUP BY 1"""
AR_AGING_SQL = _aging(CLEAN_RECEIVABLES_CTE, "clean_receivables")
TOP_CUSTOMERS_SQL = _top(CLEAN_RECEIVABLES_CTE, "clean_receivables")
BATCH_KPIS_SQL = _kpis(CLEAN_LEDGER_CTE, "clean_ledger", CLEAN_RECEIVABLES_CTE, "clean_receivables")
VARIANCE_DIRECTION_SQL = (
    f"SELECT month, mom_variance, CASE WHEN mom_variance >= 0 THEN 'growth' ELSE 'decline' END AS direction "
    f"FROM ({MOM_VARIANCE_SQL}) m WHERE mom_variance IS NOT NULL"
)
REVENUE_POSTINGS_SQL = f"WITH {CLEAN_LEDGER_CTE} SELECT * FROM clean_ledger WHERE {_REV}"
EXPENSE_POSTINGS_SQL = f"WITH {CLEAN_LEDGER_CTE} SELECT * FROM clean_ledger WHERE {_EXP}"
OPEN_INVOICES_SQL = f"WITH {CLEAN_RECEIVABLES_CTE} SELECT * FROM clean_receivables WHERE {_OPEN}"
INVOICE_AGING_DETAIL_SQL = (
    f"WITH {CLEAN_RECEIVABLES_CTE} SELECT invoice_number, customer_name, invoice_date, days_outstanding, "
    f"{_BUCKET} AS aging_bucket, balance_outstanding, COALESCE({_OPEN}, false) AS is_open FROM clean_receivables"
)
CUSTOMER_AGING_MATRIX_SQL = (
    f"WITH {CLEAN_RECEIVABLES_CTE} SELECT customer_name, {_BUCKET} AS aging_bucket, CAST(count(*) AS BIGINT) AS invoice_count, "
    f"CAST(sum(balance_outstanding) AS DECIMAL(18,2)) AS total_outstanding FROM clean_receivables WHERE {_OPEN} GROUP BY 1, 2"
)
REVENUE_BREAKDOWN_SQL = (
    f"WITH {CLEAN_LEDGER_CTE} SELECT strftime(date, '%Y-%m') AS month, account_code, "
    f"CAST(sum(credit) AS DECIMAL(18,2)) AS total_revenue, CAST(count(*) AS BIGINT) AS transaction_count "
    f"FROM clean_ledger WHERE {_REV} GROUP BY 1, 2"
)
EXPENSE_MOM_VARIANCE_SQL = f"""WITH {CLEAN_LEDGER_CTE}, e AS (
  SELECT strftime(date, '%Y-%m') AS month, CAST(sum(debit) AS DECIMAL(18,2)) AS total_expense
  FROM clean_ledger WHERE {_EXP} GROUP BY 1
), l AS (SELECT month, total_expense, lag(total_expense) OVER (ORDER BY month) AS prev_total_expense FROM e)
SELECT month, total_expense, prev_total_expense,
       CAST(total_expense - prev_total_expense AS DECIMAL(18,2)) AS variance,
       {_pct('total_expense', 'prev_total_expense')} AS variance_pct
FROM l"""
ACCOUNT_BALANCES_SQL = (
    f"WITH {CLEAN_LEDGER_CTE} SELECT account_code, max(account_name) AS account_name, CAST(count(*) AS BIGINT) AS postings, "
    "CAST(sum(debit) AS DECIMAL(18,2)) AS total_debit, CAST(sum(credit) AS DECIMAL(18,2)) AS total_credit, "
    "CAST(sum(net_amount) AS DECIMAL(18,2)) AS net_amount FROM clean_ledger GROUP BY account_code"
)
TABLE_ROW_COUNTS_SQL = (
    f"WITH {CLEAN_LEDGER_CTE}, {CLEAN_RECEIVABLES_CTE} "
    "SELECT 'general_ledger' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM clean_ledger "
    "UNION ALL SELECT 'accounts_receivable', CAST(count(*) AS BIGINT) FROM clean_receivables"
)
LEDGER_DATE_RANGE_SQL = f"WITH {CLEAN_LEDGER_CTE} SELECT min(date) AS min_date, max(date) AS max_date FROM clean_ledger"
LOAD_TYPED_LEDGER_SQL = (
    f"WITH {CLEAN_LEDGER_CTE} SELECT CAST(row_number() OVER (ORDER BY date NULLS FIRST, transaction_id NULLS FIRST, "
    "account_code NULLS FIRST, account_name NULLS FIRST, description NULLS FIRST, debit NULLS FIRST, credit NULLS FIRST, "
    "net_amount NULLS FIRST, department NULLS FIRST, notes NULLS FIRST) AS BIGINT) AS id, * FROM clean_ledger"
)
LOAD_TYPED_RECEIVABLES_SQL = (
    f"WITH {CLEAN_RECEIVABLES_CTE} SELECT CAST(row_number() OVER (ORDER BY invoice_date NULLS FIRST, invoice_number NULLS FIRST, "
    "customer_name NULLS FIRST, amount_due NULLS FIRST, amount_paid NULLS FIRST, balance_outstanding NULLS FIRST, "
    "due_date NULLS FIRST, status NULLS FIRST, days_outstanding NULLS FIRST, notes NULLS FIRST) AS BIGINT) AS id, * "
    "FROM clean_receivables"
)
BATCH_LOAD_AND_REPORT_SQL = TABLE_ROW_COUNTS_SQL
RELOAD_SNAPSHOT_SQL = (
    f"WITH {CLEAN_RECEIVABLES_CTE} SELECT invoice_date, invoice_number, customer_name, amount_due, amount_paid, "
    "balance_outstanding, due_date, status, "
    "CAST(date_diff('day', invoice_date, DATE '2026-06-30') AS INTEGER) AS days_outstanding, notes FROM clean_receivables"
)
RAW_DUPLICATE_GROUPS_SQL = (
    f"SELECT *, CAST(count(*) AS BIGINT) AS copies FROM ({GL_NA}) r WHERE {_not_all_null(_GL_COLS)} "
    f"AND NOT {_all_blank(['Date', 'Account_Code', 'Debit', 'Credit'])} "
    f"GROUP BY ALL HAVING count(*) >= 2"
)


def _distinct_audit(parts: list[tuple[str, str, str]], parse) -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{label}' AS source, {_na(col)} AS raw_text FROM {table}" for label, table, col in parts
    )
    return (
        f"SELECT source, raw_text, {parse('raw_text')}, CAST(count(*) AS BIGINT) AS occurrences "
        f"FROM ({unions}) u GROUP BY source, raw_text"
    )


DATE_PARSE_AUDIT_SQL = _distinct_audit(
    [("gl_raw.Date", "gl_raw", "Date"), ("ar_raw.Invoice_Date", "ar_raw", "Invoice_Date"), ("ar_raw.Due_Date", "ar_raw", "Due_Date")],
    lambda t: f"{_date(_strip(t))} AS parsed_date",
)
AMOUNT_PARSE_AUDIT_SQL = _distinct_audit(
    [
        ("gl_raw.Debit", "gl_raw", "Debit"),
        ("gl_raw.Credit", "gl_raw", "Credit"),
        ("ar_raw.Amount_Due", "ar_raw", "Amount_Due"),
        ("ar_raw.Amount_Paid", "ar_raw", "Amount_Paid"),
    ],
    lambda t: f"({_amount(_strip(t))})::DECIMAL(18,2) AS parsed",
)
CURRENCY_AMOUNT_PARSE_AUDIT_SQL = _distinct_audit(
    [
        ("gl_export.Paid_Out", "gl_export", "Paid_Out"),
        ("gl_export.Paid_In", "gl_export", "Paid_In"),
        ("ar_export.Gross", "ar_export", "Gross"),
        ("ar_export.Received", "ar_export", "Received"),
    ],
    lambda t: f"({_amount(_strip(t), _CURRENCY)})::DECIMAL(18,2) AS parsed",
)
TITLE_CASE_AUDIT_SQL = (
    "SELECT * FROM ("
    + _distinct_audit(
        [
            ("gl_raw.Account_Name", "gl_raw", "Account_Name"),
            ("gl_raw.Department", "gl_raw", "Department"),
            ("ar_raw.Customer_Name", "ar_raw", "Customer_Name"),
            ("ar_raw.Status", "ar_raw", "Status"),
        ],
        lambda t: f"{_title(_strip(t))} AS cleaned",
    )
    + ") a WHERE raw_text IS NOT NULL"
)
ACCOUNT_CODE_NORMALIZATION_SQL = (
    f"SELECT {_na('Account_Code')} AS raw_code, {_digits(_na('Account_Code'))} AS batch_code, "
    f"upper({_strip(_na('Account_Code'))}) AS mapped_code, CAST(count(*) AS BIGINT) AS occurrences FROM gl_raw GROUP BY 1"
)
MAPPED_MONTHLY_REVENUE_SQL = _monthly_revenue(GL_EXPORT_CTE, "mapped_ledger")
MAPPED_MOM_VARIANCE_SQL = _mom(GL_EXPORT_CTE, "mapped_ledger")
MAPPED_ROLLING_CASHFLOW_SQL = _rolling(GL_EXPORT_CTE, "mapped_ledger", strict=True)
MAPPED_EXPENSE_BREAKDOWN_SQL = _expense_breakdown(GL_EXPORT_CTE, "mapped_ledger")
MAPPED_AR_AGING_SQL = _aging(MAPPED_RECEIVABLES_CTE, "mapped_receivables")
MAPPED_TOP_CUSTOMERS_SQL = _top(MAPPED_RECEIVABLES_CTE, "mapped_receivables")
EXECUTIVE_SUMMARY_SQL = _kpis(GL_EXPORT_CTE, "mapped_ledger", MAPPED_RECEIVABLES_CTE, "mapped_receivables")
EXECUTIVE_SUMMARY_LEDGER_ONLY_SQL = _kpis(GL_EXPORT_MIN_CTE, "mapped_ledger", None, None)
PROFILE_REVENUE_COMPARISON_SQL = f"""WITH {CLEAN_LEDGER_CTE}, {GL_RAW_MAPPED_CTE},
b AS (SELECT strftime(date, '%Y-%m') AS month, CAST(sum(credit) AS DECIMAL(18,2)) AS v FROM clean_ledger WHERE {_REV} GROUP BY 1),
m AS (SELECT strftime(date, '%Y-%m') AS month, CAST(sum(credit) AS DECIMAL(18,2)) AS v FROM mapped_ledger WHERE {_REV} GROUP BY 1)
SELECT COALESCE(b.month, m.month) AS month, b.v AS batch_revenue, m.v AS mapped_revenue,
       CAST(b.v - m.v AS DECIMAL(18,2)) AS difference
FROM b FULL OUTER JOIN m ON b.month = m.month"""
ACCOUNT_CATALOG_SQL = f"""SELECT account_code,
       CASE WHEN name IS NULL THEN account_code ELSE account_code || ' — ' || name END AS label
FROM (
  SELECT upper({_strip(_na('Nominal_Code'))}) AS account_code, max({_title(_strip(_na('Account_Name')))}) AS name
  FROM gl_export GROUP BY 1
) c WHERE account_code IS NOT NULL"""

_GL_REASON = f"""CASE WHEN {_date(_strip('Date'))} IS NULL THEN 'bad_date'
                      WHEN {_digits('Account_Code')} IS NULL THEN 'no_code' END"""
_AR_REASON = f"""CASE WHEN {_date(_strip('Invoice_Date'))} IS NULL THEN 'bad_date'
                      WHEN ({_amount(_strip('Amount_Due'))}) IS NULL THEN 'no_amount' END"""


def _quarantine(na_sql: str, cols: list[str], critical: list[str], reason: str) -> str:
    col_list = ", ".join(cols)
    return f"""WITH r AS ({na_sql}),
ruled AS (
  SELECT *, CASE WHEN {' AND '.join(f'{c} IS NULL' for c in cols)} THEN 'all_null'
                 WHEN {_all_blank(critical)} THEN 'blank_critical' END AS rule FROM r
),
grouped AS (SELECT {col_list}, count(*) AS copies FROM ruled WHERE rule IS NULL GROUP BY ALL)
SELECT {col_list}, rule AS reason FROM ruled WHERE rule IS NOT NULL
UNION ALL
SELECT {col_list}, 'duplicate' FROM grouped, range(copies - 1)
UNION ALL
SELECT * FROM (SELECT {col_list}, {reason} AS reason FROM grouped) g WHERE reason IS NOT NULL"""


LEDGER_QUARANTINE_SQL = _quarantine(GL_NA, _GL_COLS, ["Date", "Account_Code", "Debit", "Credit"], _GL_REASON)
RECEIVABLES_QUARANTINE_SQL = _quarantine(AR_NA, _AR_COLS, ["Invoice_Date", "Customer_Name", "Amount_Due"], _AR_REASON)


def _audit(quarantine_sql: str, clean_cte: str, clean: str, table: str, last: str) -> str:
    return f"""WITH {clean_cte}, q AS ({quarantine_sql})
SELECT (SELECT count(*) FROM {table}) AS raw_rows,
       count(*) FILTER (WHERE reason = 'all_null') AS all_null_rows,
       count(*) FILTER (WHERE reason = 'blank_critical') AS blank_critical_rows,
       count(*) FILTER (WHERE reason = 'duplicate') AS duplicate_rows,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date_rows,
       count(*) FILTER (WHERE reason = '{last}') AS {last}_rows,
       (SELECT count(*) FROM {clean}) AS clean_rows
FROM q"""


LEDGER_CLEANING_AUDIT_SQL = _audit(LEDGER_QUARANTINE_SQL, CLEAN_LEDGER_CTE, "clean_ledger", "gl_raw", "no_code")
RECEIVABLES_CLEANING_AUDIT_SQL = _audit(
    RECEIVABLES_QUARANTINE_SQL, CLEAN_RECEIVABLES_CTE, "clean_receivables", "ar_raw", "no_amount"
)

SECTION_TOTALS_SQL = f"""WITH {CLEAN_LEDGER_CTE}, posted AS (
  SELECT *, year(date) AS year, strftime(date, '%Y-%m') AS month,
         CASE WHEN account_code IN ('4000', '4100') THEN 'Revenue'
              WHEN account_code IN ('5000', '5100', '5200', '5300', '5400') THEN 'Expenses' ELSE 'Other' END AS section
  FROM clean_ledger),
levels AS (
  SELECT 'All' AS level, NULL AS year, NULL AS month, NULL AS section, NULL AS department, debit, credit, net_amount FROM posted
  UNION ALL SELECT 'Year', year, NULL, NULL, NULL, debit, credit, net_amount FROM posted
  UNION ALL SELECT 'Month', year, month, NULL, NULL, debit, credit, net_amount FROM posted
  UNION ALL SELECT 'Section', year, month, section, NULL, debit, credit, net_amount FROM posted
  UNION ALL SELECT 'Department', year, month, section, department, debit, credit, net_amount FROM posted)
SELECT level, year, month, section, department, count(*) AS postings,
       sum(debit) AS total_debit, sum(credit) AS total_credit, sum(net_amount) AS net_amount
FROM levels GROUP BY ALL"""
INCOME_STATEMENT_SQL = f"""WITH {CLEAN_LEDGER_CTE}, posted AS (
  SELECT strftime(date, '%Y-%m') AS month, 'Revenue' AS section, account_code, credit AS amount FROM clean_ledger WHERE {_REV}
  UNION ALL
  SELECT strftime(date, '%Y-%m'), 'Expenses', account_code, debit FROM clean_ledger WHERE {_EXP}
), lines AS (
  SELECT month, section, account_code, sum(amount) AS amount FROM posted GROUP BY ALL
  UNION ALL
  SELECT month, s.section, 'All', coalesce(sum(amount) FILTER (WHERE posted.section = s.section), 0)
  FROM posted, (VALUES ('Revenue'), ('Expenses')) s(section) GROUP BY month, s.section
  UNION ALL
  SELECT month, 'Profit', 'All', sum(CASE section WHEN 'Revenue' THEN amount ELSE -amount END) FROM posted GROUP BY month
)
SELECT a.month, a.section, a.account_code, CAST(a.amount AS DECIMAL(18,2)) AS amount, CAST(sum(b.amount) AS DECIMAL(18,2)) AS year_to_date
FROM lines a JOIN lines b
  ON a.section = b.section AND a.account_code = b.account_code AND left(a.month, 4) = left(b.month, 4) AND b.month <= a.month
GROUP BY a.month, a.section, a.account_code, a.amount"""

REVENUE_RECONCILIATION_SQL = f"""WITH {CLEAN_LEDGER_CTE}, {CLEAN_RECEIVABLES_CTE}, both_sides AS (
  SELECT strftime(date, '%Y-%m') AS month, 0 AS n, 0 AS invoiced, credit AS booked FROM clean_ledger WHERE {_REV}
  UNION ALL
  SELECT strftime(invoice_date, '%Y-%m'), 1, amount_due, 0 FROM clean_receivables
)
SELECT month, CAST(sum(n) AS BIGINT) AS invoice_count, CAST(sum(invoiced) AS DECIMAL(18,2)) AS invoiced,
       CAST(sum(booked) AS DECIMAL(18,2)) AS booked_revenue, CAST(sum(invoiced) - sum(booked) AS DECIMAL(18,2)) AS difference
FROM both_sides GROUP BY month"""

REVENUE_DECLINE_RUNS_SQL = f"""WITH mom AS ({MOM_VARIANCE_SQL}), placed AS (
  SELECT *, row_number() OVER (ORDER BY month) AS place FROM mom
), runs AS (
  SELECT *, place - row_number() OVER (ORDER BY month) AS run FROM placed WHERE mom_variance < 0
)
SELECT min(month) AS first_month, max(month) AS last_month, count(*) AS months, arg_min(prev_month_revenue, month) AS revenue_before,
       arg_max(total_revenue, month) AS revenue_after, CAST(sum(mom_variance) AS DECIMAL(18,2)) AS revenue_change
FROM runs GROUP BY run HAVING count(*) >= 3"""

CUSTOMER_STATEMENTS_SQL = f"""WITH {CLEAN_RECEIVABLES_CTE}
SELECT customer_name, invoice_date, invoice_number, due_date, balance_outstanding,
       CAST(sum(balance_outstanding) OVER (PARTITION BY customer_name ORDER BY invoice_date) AS DECIMAL(18,2)) AS running_balance
FROM clean_receivables WHERE {_OPEN}"""

# words of a name; all but the legal suffix make the company's key
CUSTOMER_NAME_GROUPS_SQL = f"""WITH {CLEAN_RECEIVABLES_CTE}, names AS (
  SELECT customer_name, count(*) AS open_invoices, CAST(sum(balance_outstanding) AS DECIMAL(18,2)) AS total_outstanding,
         list_filter(regexp_split_to_array(lower(customer_name), '[{_WS_CLASS}]+'), lambda w: w <> '') AS words
  FROM clean_receivables WHERE {_OPEN} AND customer_name IS NOT NULL GROUP BY customer_name
), companies AS (
  SELECT *, array_to_string(CASE
      WHEN len(words) > 1 AND regexp_replace(words[-1], '\\.$', '') IN ('ltd', 'inc', 'llc', 'llp', 'partners') THEN words[:-2]
      WHEN len(words) > 2 AND words[-2] = '&' AND words[-1] IN ('co', 'co.') THEN words[:-3]
      ELSE words END, '') AS company
  FROM names
)
SELECT company, customer_name, open_invoices, total_outstanding,
       CAST(sum(total_outstanding) OVER (PARTITION BY company) AS DECIMAL(18,2)) AS company_outstanding
FROM companies QUALIFY count(*) OVER (PARTITION BY company) > 1"""

REPEATED_INVOICE_NUMBERS_SQL = f"""WITH {CLEAN_RECEIVABLES_CTE}
SELECT invoice_number, count(*) AS invoice_count, CAST(sum(balance_outstanding) AS DECIMAL(18,2)) AS total_outstanding,
       CAST(sum(balance_outstanding) - max(balance_outstanding) AS DECIMAL(18,2)) AS possible_excess
FROM clean_receivables WHERE {_OPEN} AND invoice_number IS NOT NULL GROUP BY invoice_number HAVING count(*) > 1"""


def monthly_results_sql(ctes: str, source: str, revenue: str = _REV, expenses: str = _EXP) -> str:
    """Revenue, expenses and net per month of the ledger ``source``."""
    return f"""WITH {ctes}
SELECT strftime(date, '%Y-%m') AS month, CAST(coalesce(sum(credit) FILTER (WHERE {revenue}), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(coalesce(sum(debit) FILTER (WHERE {expenses}), 0) AS DECIMAL(18,2)) AS total_expenses,
       CAST(sum(net_amount) AS DECIMAL(18,2)) AS net_cash_flow
FROM {source} GROUP BY 1"""


CLIENT_PORTFOLIO_RESULTS_SQL = " UNION ALL ".join(
    f"SELECT '{client}' AS client, * FROM ({monthly_results_sql(cte, source)})"
    for client, cte, source in [
        ("gl_raw", CLEAN_LEDGER_CTE, "clean_ledger"),
        ("gl_export", GL_EXPORT_CTE, "mapped_ledger"),
        ("gl_export_min", GL_EXPORT_MIN_CTE, "mapped_ledger"),
    ]
)

# Job name -> SQL stating its result.
RECEIVABLES_AGING_HISTORY_SQL = f"""
WITH {CLEAN_RECEIVABLES_CTE}, month_ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end FROM generate_series(DATE '2010-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)
), owed AS (
  SELECT month_end, date_diff('day', invoice_date, month_end) AS age,
         CASE WHEN month_end < greatest(due_date, invoice_date) THEN amount_due
              WHEN status <> 'Paid' THEN balance_outstanding END AS balance
  FROM clean_receivables JOIN month_ends ON invoice_date <= month_end
  WHERE status IN ('Paid', 'Open', 'Overdue', 'Partial')
)
SELECT month_end,
       CASE WHEN age <= 30 THEN '0-30 Days' WHEN age <= 60 THEN '31-60 Days' WHEN age <= 90 THEN '61-90 Days' ELSE '90+ Days' END AS aging_bucket,
       count(*) AS invoice_count, CAST(sum(balance) AS DECIMAL(18,2)) AS total_outstanding
FROM owed WHERE balance IS NOT NULL GROUP BY ALL
"""

_DEFAULT_EXPENSES = "account_code IN ('5000', '5100', '5200', '5300', '5400') AND debit > 0"
_WORDING = f"regexp_replace(description, '[0-9{_WS_CLASS}]', '', 'g')"

DUPLICATE_PAYMENTS_SQL = f"""
WITH {CLEAN_LEDGER_CTE}, expenses AS (
  SELECT account_code, {_WORDING} AS wording, debit, date FROM clean_ledger WHERE {_DEFAULT_EXPENSES}
), dated AS (
  SELECT *, date - lag(date) OVER (PARTITION BY account_code, wording, debit ORDER BY date) AS gap FROM expenses
), grouped AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > 7)
    OVER (PARTITION BY account_code, wording, debit ORDER BY date, gap DESC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS grp FROM dated
)
SELECT account_code, wording, debit, min(date) AS first_date, max(date) AS last_date, count(*) AS postings,
       CAST(debit * (count(*) - 1) AS DECIMAL(18,2)) AS possible_excess
FROM grouped GROUP BY account_code, wording, debit, grp HAVING count(*) > 1
"""

UNUSUAL_AMOUNTS_SQL = f"""
WITH {CLEAN_LEDGER_CTE}, usual AS (
  SELECT account_code, quantile_disc(abs(net_amount), 0.5) AS usual_amount FROM clean_ledger WHERE net_amount <> 0 GROUP BY 1
)
SELECT date, transaction_id, account_code, description, net_amount, usual_amount
FROM clean_ledger JOIN usual USING (account_code) WHERE abs(net_amount) > 20 * usual_amount
"""

UNUSUAL_ACCOUNT_PAIRS_SQL = f"""
WITH {CLEAN_LEDGER_CTE}, lines AS (
  SELECT DISTINCT transaction_id, account_code FROM clean_ledger WHERE transaction_id IS NOT NULL
), counted AS (
  SELECT * FROM lines WHERE transaction_id IN (SELECT transaction_id FROM lines GROUP BY 1 HAVING count(*) > 1)
), codes AS (SELECT account_code, count(*) AS n FROM counted GROUP BY 1)
SELECT x.account_code, y.account_code AS other_code, count(*) AS journals,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT transaction_id) FROM counted) / (CAST(any_value(a.n) AS DOUBLE) * any_value(b.n)) AS lift
FROM counted x JOIN counted y ON x.transaction_id = y.transaction_id AND x.account_code < y.account_code
JOIN codes a ON a.account_code = x.account_code JOIN codes b ON b.account_code = y.account_code
GROUP BY 1, 2
"""

EXPECTED_SQL = {
    "receivables_aging_history": RECEIVABLES_AGING_HISTORY_SQL,
    "duplicate_payments": DUPLICATE_PAYMENTS_SQL,
    "unusual_amounts": UNUSUAL_AMOUNTS_SQL,
    "unusual_account_pairs": UNUSUAL_ACCOUNT_PAIRS_SQL,
    "clean_ledger": CLEAN_LEDGER_SQL,
    "clean_receivables": CLEAN_RECEIVABLES_SQL,
    "clean_ledger_mapped": CLEAN_LEDGER_MAPPED_SQL,
    "clean_ledger_minimal_export": CLEAN_LEDGER_MINIMAL_EXPORT_SQL,
    "clean_receivables_mapped": CLEAN_RECEIVABLES_MAPPED_SQL,
    "scan_raw_export": SCAN_RAW_EXPORT_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "mom_variance": MOM_VARIANCE_SQL,
    "monthly_net_cash_flow": MONTHLY_NET_CASH_FLOW_SQL,
    "rolling_cashflow": ROLLING_CASHFLOW_SQL,
    "expense_breakdown": EXPENSE_BREAKDOWN_SQL,
    "expense_breakdown_preview": EXPENSE_BREAKDOWN_PREVIEW_SQL,
    "ar_aging": AR_AGING_SQL,
    "department_expense_breakdown": DEPARTMENT_EXPENSE_BREAKDOWN_SQL,
    "overdue_by_due_date": OVERDUE_BY_DUE_DATE_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "batch_kpis": BATCH_KPIS_SQL,
    "variance_direction": VARIANCE_DIRECTION_SQL,
    "revenue_postings": REVENUE_POSTINGS_SQL,
    "expense_postings": EXPENSE_POSTINGS_SQL,
    "open_invoices": OPEN_INVOICES_SQL,
    "invoice_aging_detail": INVOICE_AGING_DETAIL_SQL,
    "customer_aging_matrix": CUSTOMER_AGING_MATRIX_SQL,
    "revenue_breakdown": REVENUE_BREAKDOWN_SQL,
    "expense_mom_variance": EXPENSE_MOM_VARIANCE_SQL,
    "account_balances": ACCOUNT_BALANCES_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "ledger_date_range": LEDGER_DATE_RANGE_SQL,
    "load_typed_ledger": LOAD_TYPED_LEDGER_SQL,
    "load_typed_receivables": LOAD_TYPED_RECEIVABLES_SQL,
    "batch_load_and_report": BATCH_LOAD_AND_REPORT_SQL,
    "reload_snapshot": RELOAD_SNAPSHOT_SQL,
    "raw_duplicate_groups": RAW_DUPLICATE_GROUPS_SQL,
    "date_parse_audit": DATE_PARSE_AUDIT_SQL,
    "amount_parse_audit": AMOUNT_PARSE_AUDIT_SQL,
    "currency_amount_parse_audit": CURRENCY_AMOUNT_PARSE_AUDIT_SQL,
    "title_case_audit": TITLE_CASE_AUDIT_SQL,
    "account_code_normalization": ACCOUNT_CODE_NORMALIZATION_SQL,
    "mapped_monthly_revenue": MAPPED_MONTHLY_REVENUE_SQL,
    "mapped_mom_variance": MAPPED_MOM_VARIANCE_SQL,
    "mapped_rolling_cashflow": MAPPED_ROLLING_CASHFLOW_SQL,
    "mapped_expense_breakdown": MAPPED_EXPENSE_BREAKDOWN_SQL,
    "mapped_ar_aging": MAPPED_AR_AGING_SQL,
    "mapped_top_customers": MAPPED_TOP_CUSTOMERS_SQL,
    "executive_summary": EXECUTIVE_SUMMARY_SQL,
    "executive_summary_ledger_only": EXECUTIVE_SUMMARY_LEDGER_ONLY_SQL,
    "profile_revenue_comparison": PROFILE_REVENUE_COMPARISON_SQL,
    "account_catalog": ACCOUNT_CATALOG_SQL,
    "ledger_quarantine": LEDGER_QUARANTINE_SQL,
    "receivables_quarantine": RECEIVABLES_QUARANTINE_SQL,
    "ledger_cleaning_audit": LEDGER_CLEANING_AUDIT_SQL,
    "receivables_cleaning_audit": RECEIVABLES_CLEANING_AUDIT_SQL,
    "income_statement": INCOME_STATEMENT_SQL,
    "section_totals": SECTION_TOTALS_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "revenue_decline_runs": REVENUE_DECLINE_RUNS_SQL,
    "customer_statements": CUSTOMER_STATEMENTS_SQL,
    "customer_name_groups": CUSTOMER_NAME_GROUPS_SQL,
    "repeated_invoice_numbers": REPEATED_INVOICE_NUMBERS_SQL,
    "client_portfolio_results": CLIENT_PORTFOLIO_RESULTS_SQL,
}
