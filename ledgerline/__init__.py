"""ledgerline: cleaning and reporting on messy accounting exports with Spark.

Raw general-ledger and accounts-receivable exports (any headers, any text)
are cleaned into typed tables and turned into monthly revenue, variance,
rolling cash flow, expense breakdowns, receivables aging, top customers and
headline figures, all as composable DataFrame operations built from native
Spark expressions.
"""

__version__ = "0.1.0"
