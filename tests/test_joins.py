"""Mapping joins give the same rows whether the mapping is broadcast or salted."""

from ledgerline.operators.joins import join_mapping


def test_salted_join_equals_broadcast_join(spark):
    big = spark.createDataFrame([(i, ["North", "South", "East", None][i % 4]) for i in range(400)],
                                "loan_id int, region string")
    mapping = spark.createDataFrame([("u1", "North"), ("u1", "South"), ("u2", "North"), ("u3", "West")],
                                    "user_name string, region string")
    broadcast = join_mapping(big, mapping, ["region"])
    salted = join_mapping(big, mapping, ["region"], row_limit=0, salts=7, salt_from=["loan_id"])
    assert sorted(broadcast.collect()) == sorted(salted.select(*broadcast.columns).collect())
    assert broadcast.count() == 300
