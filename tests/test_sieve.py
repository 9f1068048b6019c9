from builders import case, notifications

from pyspark.sql import functions as F

from sentinela.operators.clean import dedupe_resent_notifications
from sentinela.operators.sieve import repeated, sieve, sift


def test_every_key_passes_its_sieve_and_most_others_do_not(spark):
    rows = spark.range(20_000).withColumn("key", F.when(F.col("id") > 0, F.xxhash64("id")))
    kept = sieve(rows.where("id % 10 = 1").select("key"))
    passed, held = ({r.id for r in sift(rows, F.col("key"), kept, side).select("id").collect()} for side in (True, False))
    assert passed >= set(range(1, 20_000, 10)) and len(passed) < 2_100
    assert held == set(range(20_000)) - passed and 0 in held


def test_repeated_values(spark):
    assert [r.id for r in repeated(spark.createDataFrame([(1,), (2,), (1,)], "id long")).collect()] == [1]


def test_notifications_sent_once_are_not_shuffled(spark):
    rows = [case(521880, 2000000.0 + i, 201401) for i in range(200)]
    found = dedupe_resent_notifications(notifications(spark, rows + rows[-1:]).coalesce(1)).collect()
    assert [r.ID_UNIDADE for r in found] == [r["ID_UNIDADE"] for r in rows]
