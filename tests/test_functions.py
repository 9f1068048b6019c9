from pyspark.sql import functions as F

from sentinela.functions import (
    cast_unit_id,
    city_key,
    classify_vs_mean,
    floor_cases,
    make_year_week,
    normalize_municipality_id,
    recode_classification,
    recode_disease,
    size_bucket,
    split_week,
    split_year,
    year_week_label,
)
from sentinela.functions.codes import normalize_municipality_ids


def _one(spark, values, typ, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_cast_unit_id_text_and_numbers(spark):
    assert _one(spark, ["5126770.0", "12.9", "x", None], "string", cast_unit_id) == [5126770, 12, None, None]
    assert _one(spark, [5126770.0, -12.9, None], "double", cast_unit_id) == [5126770, -12, None]


def test_normalize_municipality_id(spark):
    got = _one(spark, [5218805, 521880, 999999, 1000000], "long", normalize_municipality_id)
    assert got == [521880, 521880, 999999, 100000]
    assert normalize_municipality_ids(["5218805", 521880]) == [521880]


def test_city_key_words_and_accents(spark):
    names = ["  rio   VERDE ", "são joão del-rei", "", "a b c", None]
    assert _one(spark, names, "string", city_key) == ["RioVerde", "SãoJoãoDel-rei", "", "ABC", None]


def test_year_week_split_and_label(spark):
    df = spark.createDataFrame([(201301,), (202053,)], "yw int")
    rows = df.select(split_year(F.col("yw")).alias("y"), split_week(F.col("yw")).alias("w")).collect()
    assert [(r.y, r.w) for r in rows] == [(2013, 1), (2020, 53)]
    back = spark.createDataFrame([(2013, 7), (2020, 53)], "y int, w int").select(
        make_year_week(F.col("y"), F.col("w")).alias("yw"), year_week_label(F.col("y"), F.col("w")).alias("label")
    )
    assert [(r.yw, r.label) for r in back.collect()] == [(201307, "201307"), (202053, "202053")]


def test_size_bucket_and_floor(spark):
    assert _one(spark, [0, 5, 6, 10, 11], "long", size_bucket) == [5, 5, 10, 10, 15]
    assert _one(spark, [0, 1, 7], "long", floor_cases) == [1, 1, 7]


def test_classify_vs_mean_tie_is_below(spark):
    df = spark.createDataFrame([(0, 0.0), (2, 2.0), (3, 2.0)], "c long, m double")
    got = [r[0] for r in df.select(classify_vs_mean(F.col("c"), F.col("m"))).collect()]
    assert got == ["below", "below", "above"]
    got = [r[0] for r in df.select(classify_vs_mean(F.col("c"), F.col("m"), 2.0)).collect()]
    assert got == ["below", "below", "below"]


def test_recodes_are_whole_value(spark):
    assert _one(spark, ["A90", "A92", "a90", " A90", "A920", None], "string", recode_disease) == [
        "1", "2", "a90", " A90", "A920", None]
    assert _one(spark, ["Dengue", "Chikungunya", "Discarded/Inconclusive", "dengue ", None], "string",
                recode_classification) == ["1", "2", "3", "dengue ", None]
