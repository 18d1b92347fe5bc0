import random

from pyspark.sql import functions as F
from staffscope.functions.numeric import round_like_python


def test_python_rounding_on_random_doubles(spark):
    rng = random.Random(11)
    values = [rng.uniform(-200, 1000) for _ in range(3000)]
    # Exact binary ties and near-ties around two-decimal boundaries.
    values += [k / 8 for k in range(-400, 4000)]
    values += [round(rng.uniform(0, 100), 3) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_like_python(F.col("x"), 2)).collect()]
    assert got == [round(v, 2) for v in values]
