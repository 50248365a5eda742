"""Default-probability model: complete, in range, and accurate on later (held-out) months."""

import os

from pyspark.sql import functions as F

from ledgerline.plans.bank import Bank
from ledgerline.plans.model import FEATURES, TRAIN_CUTOFF, out_of_time_auc, build_model_features, \
    score_default_model, train_default_model
from tests.conftest import data_root


def test_scores_every_snapshot_and_ranks_later_defaults(spark):
    bank = Bank(spark, os.path.join(data_root(), "sf0.1"))
    features = build_model_features(bank).cache()
    model = train_default_model(features)
    scored = score_default_model(model, features).cache()
    keys = bank.loan_snapshots.select("loan_id", "snapshot_date")
    assert scored.count() == keys.count() == scored.select("loan_id", "snapshot_date").distinct().count()
    bad = scored.filter(F.col("default_probability").isNull() | (F.col("default_probability") < 0)
                        | (F.col("default_probability") > 1))
    assert bad.count() == 0
    later_defaults = features.filter((F.col("snapshot_date") > F.lit(TRAIN_CUTOFF)) & (F.col("label") == 1)).count()
    assert later_defaults >= 200
    assert out_of_time_auc(features, scored) >= 0.70


def test_protected_attributes_are_not_features():
    assert not {"region", "segment"} & set(FEATURES)


def test_without_two_label_classes_every_row_gets_the_base_rate(spark, scratch):
    import datetime as dt

    from ledgerline.plans.model import default_risk_model
    from tests.builders import account, customer, money, ratio, write_bank

    # Made-up loan history whose labelled rows are all non-defaults.
    snaps = [{"loan_id": "L1", "customer_id": "C1", "snapshot_date": d, "outstanding_balance": money(100),
              "credit_limit": money(200), "utilisation_ratio": ratio(0.5), "days_past_due": 0,
              "missed_payments_12m": 0, "defaulted_next_12m": label, "ingest_seq": i}
             for i, (d, label) in enumerate([(dt.date(2024, 7, 31), 0), (dt.date(2024, 8, 31), 0),
                                             (dt.date(2026, 6, 30), None)])]
    write_bank(spark, scratch, customers=[customer("C1")], accounts=[account("A1", "C1")], loan_snaps=snaps)
    got = default_risk_model(spark, scratch).collect()
    assert len(got) == 3 and {r.default_probability for r in got} == {0.0}
