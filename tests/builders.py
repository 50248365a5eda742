"""Small raw extracts written by tests, with the production schemas."""

import datetime as dt
import os
from decimal import Decimal

from ledgerline.schemas import RAW_TABLES


def write_raw(spark, folder, table, rows):
    """Write ``rows`` (dicts; missing columns are NULL) as ``<folder>/<table>.parquet``."""
    schema = RAW_TABLES[table]
    data = [tuple(r.get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def ratio(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def tx(tid, account, date, amount, seq, category="Groceries", reversed_=0, ttype=None):
    return {"transaction_id": tid, "account_id": account, "transaction_date": date,
            "transaction_type": ttype or ("Credit" if amount >= 0 else "Debit"), "category": category,
            "amount": money(amount), "balance_after": None, "channel": "App", "is_reversed": reversed_,
            "received_at": dt.datetime(2025, 1, 1), "ingest_seq": seq}


def customer(cid, region="North", segment="Core", vulnerable=0, name="Test Person"):
    return {"customer_id": cid, "full_name": name, "birth_year": 1980, "region": region, "segment": segment,
            "annual_income": money(30000), "tenure_months": 12, "vulnerability_flag": vulnerable,
            "data_classification": "SYNTHETIC"}


def account(aid, cid, opening=100, open_date=dt.date(2020, 1, 1)):
    return {"account_id": aid, "customer_id": cid, "account_type": "Current", "open_date": open_date,
            "status": "Active", "opening_balance": money(opening)}


def write_bank(spark, folder, customers=(), accounts=(), transactions=(), balances=(), loans=(), loan_snaps=(),
               access=(), statuses=()):
    write_raw(spark, folder, "customers", list(customers))
    write_raw(spark, folder, "accounts", list(accounts))
    write_raw(spark, folder, "account_transactions", list(transactions))
    write_raw(spark, folder, "balance_snapshots", list(balances))
    write_raw(spark, folder, "loans", list(loans))
    write_raw(spark, folder, "loan_snapshots", list(loan_snaps))
    write_raw(spark, folder, "region_access", list(access))
    write_raw(spark, folder, "account_status_history", list(statuses))
