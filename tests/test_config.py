from wattlake.config import PARTS, prepare_session


def test_shuffles_have_more_parts_than_the_session_gives_them(spark):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < PARTS
    plan = prepare_session(spark).range(10).selectExpr("id % 3 AS k").groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and f", {PARTS})" in plan


def test_shares_that_the_session_chose_stay(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.getAll.get(key)
    spark.conf.set(key, "7m")
    try:
        prepare_session(spark)
        assert spark.conf.get(key) == "7m"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
