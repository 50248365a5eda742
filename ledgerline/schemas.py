"""Fixed schemas of the raw extracts.

Money is decimal(18,2) in EUR, ratios decimal(9,4), flags int 0/1. Raw transaction
dates arrive as text and are parsed by the cleaning step.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(9, 4)
SCORE = T.DecimalType(5, 1)
TOTAL = T.DecimalType(28, 2)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", T.StringType()), ("full_name", T.StringType()), ("birth_year", T.IntegerType()),
    ("region", T.StringType()), ("segment", T.StringType()), ("annual_income", MONEY),
    ("tenure_months", T.IntegerType()), ("vulnerability_flag", T.IntegerType()),
    ("data_classification", T.StringType()),
)

ACCOUNTS = _schema(
    ("account_id", T.StringType()), ("customer_id", T.StringType()), ("account_type", T.StringType()),
    ("open_date", T.DateType()), ("status", T.StringType()), ("opening_balance", MONEY),
)

LOANS = _schema(
    ("loan_id", T.StringType()), ("customer_id", T.StringType()), ("product_type", T.StringType()),
    ("original_principal", MONEY), ("outstanding_balance", MONEY), ("interest_rate", RATIO),
    ("monthly_payment", MONEY), ("days_past_due", T.IntegerType()), ("missed_payments_12m", T.IntegerType()),
    ("credit_limit", MONEY), ("utilisation_ratio", RATIO),
)

LOAN_SNAPSHOTS = _schema(
    ("loan_id", T.StringType()), ("customer_id", T.StringType()), ("snapshot_date", T.DateType()),
    ("outstanding_balance", MONEY), ("credit_limit", MONEY), ("utilisation_ratio", RATIO),
    ("days_past_due", T.IntegerType()), ("missed_payments_12m", T.IntegerType()),
    ("defaulted_next_12m", T.IntegerType()), ("ingest_seq", T.LongType()),
)

TRANSACTIONS = _schema(
    ("transaction_id", T.StringType()), ("account_id", T.StringType()), ("transaction_date", T.StringType()),
    ("transaction_type", T.StringType()), ("category", T.StringType()), ("amount", MONEY),
    ("balance_after", MONEY), ("channel", T.StringType()), ("is_reversed", T.IntegerType()),
    ("received_at", T.TimestampType()), ("ingest_seq", T.LongType()),
)

BALANCE_SNAPSHOTS = _schema(
    ("snapshot_date", T.DateType()), ("account_id", T.StringType()), ("closing_balance", MONEY),
    ("ingest_seq", T.LongType()),
)

ACCOUNT_STATUS_HISTORY = _schema(
    ("account_id", T.StringType()), ("snapshot_date", T.DateType()), ("status", T.StringType()), ("ingest_seq", T.LongType()),
)

REGION_ACCESS = _schema(("user_name", T.StringType()), ("region", T.StringType()))

RAW_TABLES = {
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "loans": LOANS,
    "loan_snapshots": LOAN_SNAPSHOTS,
    "account_transactions": TRANSACTIONS,
    "balance_snapshots": BALANCE_SNAPSHOTS,
    "account_status_history": ACCOUNT_STATUS_HISTORY,
    "region_access": REGION_ACCESS,
}
