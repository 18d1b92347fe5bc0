import json
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from staffscope import jobs
from staffscope.functions import scoring
from staffscope.plans import psychometrics as psy
from tests.oracle import assert_same_rows

INBOX = "id bigint, employee_code string, assessment_type string, assessment_date date, raw_data string, " \
        "processed boolean, created_at timestamp_ntz"


def inbox(spark, rows):
    """Rows of (id, type, payload); payloads are made up for the test."""
    return spark.createDataFrame(
        [(i, "EMP0000000001", kind, None, body if isinstance(body, str) or body is None else json.dumps(body),
          False, None) for i, kind, body in rows], INBOX)


def test_percentile_cuts_match_normal_cdf(spark):
    ts = spark.range(0, 10001).select((F.col("id") / 100.0).alias("t"))
    got = {r.t: r.p for r in ts.select("t", scoring.normal_percentile(F.col("t")).alias("p")).collect()}
    nd = NormalDist()
    bad = [t for t, p in got.items() if p != round(100 * nd.cdf((t - 50) / 10))]
    assert not bad


def test_python_rounding(spark):
    df = spark.createDataFrame([(4.325,), (4.625,), (2.675,), (41.245,)], "x double")
    got = [r[0] for r in df.select(scoring.psycap_composite(F.col("x"), F.col("x"), F.col("x"), F.col("x"))).collect()]
    assert got == [round(x, 2) for x in (4.325, 4.625, 2.675, 41.245)]


def test_big_five_known_answers(spark):
    df = inbox(spark, [
        (1, "BigFive", {"openness": 4.5, "conscientiousness": 3.2, "extraversion": 4.1, "agreeableness": 3.8,
                        "neuroticism": 2.1}),
        (2, "BigFive", {"openness": 3.5, "conscientiousness": 4.8, "extraversion": 2.1, "agreeableness": 4.2,
                        "neuroticism": 1.5}),
        (3, "BigFive", {"openness": "4.0", "conscientiousness": None, "extraversion": True, "agreeableness": "x"}),
        (4, "BigFive", '{"openness": 4.5, "consc'),
        (5, "BIGFIVE", {"openness": 4.5}),
        (6, "BigFive", "[1, 2]"),
    ])
    got = {r.staging_id: r for r in psy.big_five_scores(df).collect()}
    assert sorted(got) == [1, 2, 3]
    r1, r2, r3 = got[1], got[2], got[3]
    assert (r1.openness_t_score, r1.openness_percentile) == (66.67, 95)
    assert (r1.conscientiousness_t_score, r1.conscientiousness_percentile) == (40.0, 16)
    assert (r1.neuroticism_t_score, r1.neuroticism_percentile) == (41.25, 19)
    assert (r2.openness_t_score, r2.openness_percentile) == (50.0, 50)
    assert (r2.extraversion_t_score, r2.extraversion_percentile) == (31.43, 3)
    assert r3.openness == 4.0 and r3.conscientiousness is None and r3.extraversion is None
    assert r3.agreeableness is None and r3.agreeableness_t_score is None and r3.agreeableness_percentile is None


def test_zero_deviation_scores_fifty_and_db_variant_fails(spark):
    df = inbox(spark, [(1, "BigFive", {"openness": 4.0})])
    got = psy.big_five_sample_scored(df, norms={"openness": (3.5, 0.0)}).collect()[0]
    assert got.openness_t_score == 50.0
    with pytest.raises(Exception):
        psy.big_five_db_t_scores(df, norms={"openness": (3.5, 0.0)}).collect()


def test_psycap_examples(spark):
    df = inbox(spark, [
        (1, "PsyCap", {"hope": 4.1, "self_efficacy": 4.2, "resilience": 4.3, "optimism": 4.7}),
        (2, "PsyCap", {"hope": 4.5, "self_efficacy": 5.0, "resilience": 4.2, "optimism": 4.8}),
        (3, "PsyCap", {"hope": 7.0, "self_efficacy": 5.0, "resilience": 4.2, "optimism": 4.8}),
        (4, "PsyCap", {"hope": 4.0, "efficacy": 5.0, "resilience": 4.2, "optimism": 4.8}),
        (5, "PsyCap", {"hope": 3.7, "self_efficacy": 3.7, "resilience": 3.7, "optimism": 3.7}),
    ])
    scored = {r.staging_id: r for r in psy.psycap_scores(df).collect()}
    assert (scored[1].psycap_composite, scored[1].psycap_category) == (4.33, "Medium")
    assert (scored[2].psycap_composite, scored[2].psycap_category) == (4.62, "High")
    assert scored[4].psycap_composite is None and scored[4].psycap_category is None
    reasons = {r.staging_id: r.reason for r in psy.psycap_validation(df).collect()}
    assert reasons == {3: "out_of_range", 4: "missing"}
    valid, _ = psy.psycap_strict(df)
    assert sorted(r.staging_id for r in valid.collect()) == [1, 2, 5]
    audit = {r.staging_id: (r.app_category, r.db_category, r.differs) for r in psy.psycap_category_audit(df).collect()}
    assert audit[5] == ("Medium", "Low", True)


def test_strengths_example(spark):
    df = inbox(spark, [(1, "PsyCap", {"hope": 5.5, "self_efficacy": 4.5, "resilience": 3.0, "optimism": 4.0})])
    r = psy.psycap_strengths(df).collect()[0]
    assert (r.hope_level, r.self_efficacy_level, r.resilience_level, r.optimism_level) == \
        ("Strength", "Average", "Weakness", "Average")


def test_holland_ties_follow_riasec(spark):
    df = inbox(spark, [(1, "Holland", {"realistic": 3, "investigative": 5, "artistic": 5, "social": 3,
                                       "enterprising": 1, "conventional": 5}),
                       (2, "Holland", {"realistic": 3})])
    got = psy.holland_code_derivation(df).collect()
    assert [(r.staging_id, r.holland_code_full) for r in got] == [(1, "IAC")]


ORACLES = [
    ("big_five_scores", psy.BIG_FIVE_SCORES_SQL),
    ("sample_norms", psy.SAMPLE_NORMS_SQL),
    ("psycap_scores", psy.PSYCAP_SCORES_SQL),
    ("psycap_validation", psy.PSYCAP_VALIDATION_SQL),
    ("psycap_strengths", psy.PSYCAP_STRENGTHS_SQL),
    ("psycap_category_audit", psy.PSYCAP_CATEGORY_AUDIT_SQL),
    ("psycap_distribution", psy.PSYCAP_DISTRIBUTION_SQL),
    ("dark_tetrad_composite", psy.DARK_TETRAD_COMPOSITE_SQL),
    ("holland_code_derivation", psy.HOLLAND_CODE_DERIVATION_SQL),
    ("big_five_department_norms", psy.BIG_FIVE_DEPARTMENT_NORMS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_scoring_matches_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf01), sf01, sql)


def test_sample_scored_uses_fitted_norms(spark, sf01):
    norms = {r.trait: (r.mean, r.std) for r in jobs.sample_norms(spark, sf01).collect()}
    fitted = jobs.big_five_sample_scored(spark, sf01)
    explicit = psy.big_five_sample_scored(jobs.Tables(spark, sf01).assessment_inbox, norms=norms)
    assert sorted(map(tuple, fitted.collect())) == sorted(map(tuple, explicit.collect()))


def test_db_t_scores_round_to_app_scores(spark, sf01):
    db = jobs.big_five_db_t_scores(spark, sf01)
    app = jobs.big_five_scores(spark, sf01)
    joined = db.join(app, "staging_id").select(
        *[(scoring.round_like_python(F.col(f"{t}_t_db"), 2).eqNullSafe(F.col(f"{t}_t_score"))).alias(t)
          for t in psy.TRAITS])
    assert all(all(r) for r in joined.collect())
