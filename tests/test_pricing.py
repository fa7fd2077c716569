import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from helpers import line, lines_df
from tillwise.functions.stats import chi_square_survival, correlation_p_value
from tillwise.operators import pricing as P


def test_p_value_closed_forms(spark):
    df = spark.createDataFrame([(0.5, 4, 2.0, 2)], "r double, n bigint, h double, k int")
    row = df.select(correlation_p_value("r", "n").alias("p"), chi_square_survival("h", F.col("k")).alias("q")).collect()[0]
    assert abs(row.p - 0.5) < 1e-12
    assert abs(row.q - math.exp(-1)) < 1e-12


def _random_lines(spark, seed=7, n=400):
    rnd = random.Random(seed)
    rows = [
        line(ticket=i, item=f"I{rnd.randint(0, 5)}", price=rnd.choice([0.5, 1.0, 1.0, 2.5, 3.0, 7.0, 12.0]), units=rnd.choice([1, 1, 2, 3, 6]))
        for i in range(n)
    ]
    return rows, lines_df(spark, rows)


def test_spearman_matches_pandas(spark):
    rows, df = _random_lines(spark)
    got = P.price_units_spearman(df).collect()[0]
    pdf = pd.DataFrame({"p": [r[7] for r in rows], "u": [float(r[6]) for r in rows]})
    rho = pdf["p"].rank().corr(pdf["u"].rank())
    assert got.n == len(rows) and abs(got.rho - rho) < 1e-9


def test_pearson_and_trend_match_numpy(spark):
    rows, df = _random_lines(spark)
    x = np.array([r[7] for r in rows])
    y = np.array([float(r[6]) for r in rows])
    got = P.price_units_pearson(df).collect()[0]
    assert abs(got.r - np.corrcoef(x, y)[0, 1]) < 1e-9
    slope, intercept = np.polyfit(x, y, 1)
    tr = P.price_units_trend(df).collect()[0]
    assert abs(tr.slope - slope) < 1e-9 and abs(tr.intercept - intercept) < 1e-9


def test_kruskal_matches_formula(spark):
    rows, df = _random_lines(spark, seed=9)
    got = P.price_units_kruskal(df).collect()[0]
    pdf = pd.DataFrame({"p": [r[7] for r in rows], "u": [float(r[6]) for r in rows]})
    edges = np.quantile(pdf["p"], [0.25, 0.5, 0.75])
    pdf["q"] = [1 + sum(e < v for e in edges) for v in pdf["p"]]
    pdf["r"] = pdf["u"].rank()
    n = len(pdf)
    s = sum(g["r"].sum() ** 2 / len(g) for _, g in pdf.groupby("q"))
    ties = sum(t ** 3 - t for t in pdf["u"].value_counts())
    h = (12 / (n * (n + 1)) * s - 3 * (n + 1)) / (1 - ties / (n ** 3 - n))
    assert got.groups == pdf["q"].nunique() and abs(got.h_statistic - h) < 1e-9


def test_price_variation_classes(spark):
    rows = [line(item="F", price=2.0, ticket=i) for i in range(5)]
    rows += [line(item="L", price=p, ticket=10 + i) for i, p in enumerate([2.0, 2.0, 2.0, 2.0, 2.1])]
    rows += [line(item="V", price=p, ticket=20 + i) for i, p in enumerate([1.0, 2.0, 3.0, 4.0, 5.0])]
    rows += [line(item="S", price=1.0, ticket=30 + i) for i in range(4)]
    got = {r.item_id: r.price_type for r in P.price_variation(lines_df(spark, rows)).collect()}
    assert got == {"F": "Fixed", "L": "Low Variation", "V": "Variable"}
