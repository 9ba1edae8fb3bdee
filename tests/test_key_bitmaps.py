"""Key bitmaps, and orphaned keys found without shuffling the facts."""

from pyspark.sql import functions as F
from salesloom.operators.key_bitmaps import with_possible_members


def test_no_member_is_missed_and_few_others_pass(spark):
    keys = spark.range(40_000).select((F.col("id") % 20_000).cast("string").alias("a"), F.when(F.col("id") % 7 > 0, F.col("id") % 7).alias("b"))
    members = keys.where("a % 100 = 0")
    found = with_possible_members(keys, members, ["a", "b"], "possible")
    assert found.columns == ["a", "b", "possible"] and found.count() == 40_000
    assert found.where("a % 100 = 0 AND NOT possible").count() == 0
    assert found.where("a % 100 <> 0 AND possible").count() < 40
    assert with_possible_members(keys, members.limit(0), ["a", "b"], "possible").where("possible").count() == 0
