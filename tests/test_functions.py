"""Small column helpers on odd values."""

from pyspark.sql import functions as F

from tessera.functions import round_half_up, safe_ratio, split_field


def value(spark, column):
    return spark.range(1).select(column).first()[0]


def test_split_field(spark):
    assert [value(spark, split_field(F.lit("a,,c"), ",", i)) for i in range(4)] == ["a", "", "c", None]
    assert value(spark, split_field(F.lit("a,b,c"), ",", 1, limit=2)) == "b,c"
    assert value(spark, split_field(F.lit(None).cast("string"), ",", 0)) is None


def test_round_half_up(spark):
    assert [value(spark, round_half_up(F.lit(x), 1)) for x in (0.25, -0.25, 2.0)] == [0.3, -0.3, 2.0]


def test_safe_ratio(spark):
    assert value(spark, safe_ratio(F.lit(3), F.lit(2))) == 1.5
    assert value(spark, safe_ratio(F.lit(3), F.lit(0))) is None
    assert value(spark, safe_ratio(F.lit(3), F.lit(0), default=0.0)) == 0.0
