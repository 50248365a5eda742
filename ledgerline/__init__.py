"""ledgerline: retail-banking data cleaning, reconciliation, risk scoring and reporting on Spark.

Every job is a composition of DataFrame transformations over raw bank extracts
(customers, accounts, loans, loan snapshots, transactions, balance snapshots).
``ledgerline.plans`` holds the named jobs, ``ledgerline.operators`` the reusable
DataFrame building blocks, ``ledgerline.functions`` column expressions,
``ledgerline.sources`` readers and writers, and ``ledgerline.streaming`` the
incremental loaders.
"""

__version__ = "0.1.0"
