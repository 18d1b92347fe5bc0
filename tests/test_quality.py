import pytest
from pyspark.sql import functions as F

from staffscope import jobs
from staffscope.plans import quality
from tests.oracle import assert_same_rows

ORACLES = [
    ("null_check", quality.NULL_CHECK_SQL),
    ("duplicate_keys", quality.DUPLICATE_KEYS_SQL),
    ("accepted_values_check", quality.ACCEPTED_VALUES_CHECK_SQL),
    ("rating_range_check", quality.RATING_RANGE_CHECK_SQL),
    ("orphan_check", quality.ORPHAN_CHECK_SQL),
    ("length_bounds_check", quality.LENGTH_BOUNDS_CHECK_SQL),
    ("schema_gate", quality.SCHEMA_GATE_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql_on_odd_tables(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_schema_gate_rejects_missing_and_empty(spark, sf001):
    t = jobs.Tables(spark, sf001)
    tables = {"org_units": t.org_units.drop("cost_center").withColumnRenamed("location", "Location"),
              "positions": t.positions.limit(0), "pay_bands": t.pay_bands.withColumn("extra", F.lit(1))}
    got = {r.table_name: (list(r.missing_columns), r.passed) for r in quality.schema_gate(tables).collect()}
    assert got == {"org_units": (["cost_center", "location"], False), "positions": ([], False),
                   "pay_bands": ([], True)}
    with pytest.raises(quality.SchemaGateError):
        quality.schema_gate(tables, raise_on_failure=True)
