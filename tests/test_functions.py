import datetime as dt

from pyspark.sql import functions as F

from staffscope.functions import dates
from staffscope.functions.sql_functions import register_sql_functions


def test_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT calculate_t_score(4.1, 3.5, 0.6) AS t, calculate_t_score(2.8, 3.4, 0.7) AS u, "
                    "categorize_psycap(5.0) AS a, categorize_psycap(4.7) AS b, categorize_psycap(3.9) AS c, "
                    "categorize_psycap(NULL) AS d").first()
    assert abs(row.t - 60.0) < 1e-9 and abs(row.u - 41.428571428571) < 1e-9
    assert (row.a, row.b, row.c, row.d) == ("High", "Medium", "Low", "Low")


def test_date_dimension(spark):
    dim = dates.date_dimension(spark)
    assert dim.count() == (dates.DATE_DIM_END - dates.DATE_DIM_START).days + 1
    first = dim.filter(F.col("date_id") == 20200101).first()
    assert first.full_date == dt.date(2020, 1, 1) and first.day_of_week == 3 and not first.is_weekend
    assert first.month_name == "January  " and first.day_name == "Wednesday" and first.quarter == 1
    sunday = dim.filter(F.col("date_id") == 20200105).first()
    assert sunday.day_of_week == 0 and sunday.is_weekend and sunday.day_name == "Sunday   "
