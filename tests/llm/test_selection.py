from pyspark.sql import functions as F

from keyfall.llm.selection import split_by_keys


def test_no_key_is_missed_and_few_others_are_taken(spark):
    df = spark.range(-3000, 3000).withColumn("key", F.xxhash64("id"))
    keys = df.where("id % 10 = 0").select("key")
    some, others = split_by_keys(df, F.col("key"), keys)
    assert some.columns == others.columns == df.columns
    taken = {r.id for r in some.collect()}
    assert {i for i in range(-3000, 3000) if i % 10 == 0} <= taken and len(taken) < 620
    assert taken | {r.id for r in others.collect()} == set(range(-3000, 3000))
    assert split_by_keys(df, F.col("key"), keys.limit(0))[1].count() == 6000
