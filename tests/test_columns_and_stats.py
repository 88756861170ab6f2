import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.functions import special
from cohortlab.functions.columns import erfc_nonneg, parse_double, strip_probe_suffix, two_sided_normal_p
from cohortlab.functions.quantiles import exact_percentiles, percentile_exceeds


def test_erfc_matches_math(spark):
    zs = [0.0, 0.1, 0.5, 1.0, 1.96 / math.sqrt(2), 3.0, 6.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(erfc_nonneg(F.col("z"))).collect()]
    for z, g in zip(zs, got):
        assert g == pytest.approx(math.erfc(z), rel=2e-7)


def test_two_sided_p_of_1_96(spark):
    p = spark.createDataFrame([(1.96,)], "s double").select(two_sided_normal_p(F.col("s"))).first()[0]
    assert round(p, 6) == 0.049996


def test_probe_suffix_and_parsing(spark):
    df = spark.createDataFrame([("ENSG1_at",), ("1_s_at",), ("a_atb_at",)], "p string")
    assert [r[0] for r in df.select(strip_probe_suffix(F.col("p"))).collect()] == ["ENSG1", "1_s", "ab"]
    texts = spark.createDataFrame([(" 1.5\r",), ("",), ("null",), ("NaN",), ("x",)], "t string")
    assert [r[0] for r in texts.select(parse_double(F.col("t"))).collect()] == [1.5, None, None, None, None]


@pytest.mark.parametrize("limit", [2, 1000])
def test_exact_percentiles_match_numpy(spark, limit):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(100, 30, 3000), np.full(50, 42.0), [1e6]])
    data = [("a", float(v)) for v in vals] + [("b", 1.0), ("b", 2.0), ("b", 51.0), ("b", None)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r["g"]: r["v"] for r in exact_percentiles(df, ["g"], "v", 0.95, bins=16, exact_limit=limit).collect()}
    assert got["a"] == pytest.approx(np.percentile(vals, 95), rel=1e-12)
    assert got["b"] == pytest.approx(46.1)


def test_percentile_decision(spark):
    df = spark.createDataFrame([("b", 1.0), ("b", 2.0), ("b", 51.0), ("c", 10.0), ("c", 1024.0)],
                               "g string, v double")
    got = {r[0]: r[1] for r in df.groupBy("g").agg(percentile_exceeds(F.col("v"), 0.95, 50.0)).collect()}
    assert got == {"b": False, "c": True}


def test_special_functions():
    xs = np.array([0.3, 1.0, 2.5, 40.0])
    assert np.allclose(special.gammaln(xs), [math.lgamma(x) for x in xs], atol=1e-12)
    assert special.trigamma(1.0) == pytest.approx(math.pi ** 2 / 6, rel=1e-10)
