"""Risk factors of hospital admission: a logistic regression on counted combinations.

The factors take few values, so all notifications come down to a table of distinct
combinations with their counts, whatever the volume.  Each Newton step sums the gradient
and the information matrix over that table; only these sums reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.operators.clean import distinct_notifications
from sentinela.session import checkpoint_root

CONDITIONS = ["DIABETES", "HEMATOLOG", "HEPATOPAT", "RENAL", "HIPERTENSA", "ACIDO_PEPT", "AUTO_IMUNE"]
FACTORS = [*CONDITIONS, "age_decades", "sex_2"]
STEPS = 50


def admission_counts(raw: DataFrame) -> DataFrame:
    """Distinct notifications per combination of factors and admission (1 or 0), as ``n``.

    Only those with known admission, sex and an age in years count.  A condition that isn't
    marked present counts as absent.
    """
    age = F.col("NU_IDADE_N")
    known = raw.where(F.col("HOSPITALIZ").isin(1, 2) & F.col("CS_SEXO").isin(1, 2) & age.between(4000, 4150))
    rows = distinct_notifications(known, "HOSPITALIZ", "CS_SEXO", "NU_IDADE_N", *CONDITIONS)
    present = [F.coalesce(F.col(c) == 1, F.lit(False)).cast("double").alias(c) for c in CONDITIONS]
    return rows.select(
        (F.col("HOSPITALIZ") == 1).cast("double").alias("admitted"), *present, ((age - 4000) / 10).alias("age_decades"),
        (F.col("CS_SEXO") == 2).cast("double").alias("sex_2")).groupBy("admitted", *FACTORS).agg(F.count("*").cast("double").alias("n"))


def fit_logistic(counts: DataFrame, outcome: str, factors: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients, intercept first, and their standard errors by maximum likelihood; None without a finite maximum.

    ``counts`` has one row per combination of ``outcome`` (0 or 1) and ``factors``, with its number ``n``.
    """
    x = [F.lit(1.0), *map(F.col, factors)]
    size = len(x)
    upper = np.triu_indices(size)

    def sums(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood, gradient and information matrix at ``b``."""
        score = sum((v * float(c) for v, c in zip(x, b)), F.lit(0.0))
        rows = counts.withColumn("p", 1 / (1 + F.exp(-score)))
        sign = 1 - 2 * F.col(outcome)
        likelihood = -F.col("n") * (F.greatest(F.lit(0.0), sign * score) + F.log1p(F.exp(-F.abs(score))))
        weight = F.col("n") * F.col("p") * (1 - F.col("p"))
        row = rows.agg(
            F.sum(likelihood), *(F.sum(F.col("n") * (F.col(outcome) - F.col("p")) * v) for v in x),
            *(F.sum(weight * x[i] * x[j]) for i, j in zip(*upper))).first()
        information = np.zeros((size, size))
        information[upper] = row[1 + size:]
        return row[0], np.array(row[1:1 + size]), information + np.triu(information, 1).T

    b = np.zeros(size)
    best, gradient, information = sums(b)
    for _ in range(STEPS):
        try:
            step = np.linalg.solve(information, gradient)
        except np.linalg.LinAlgError:
            return None
        value, *rest = sums(b + step)
        while not value >= best - 1e-9 * abs(best) and np.abs(step).max() > 1e-12:
            step /= 2
            value, *rest = sums(b + step)
        b, best, (gradient, information) = b + step, value, rest
        if np.abs(step).max() < 1e-9:
            return b, np.sqrt(np.diag(np.linalg.inv(information)))
    return None


def hospitalization_risk_factors(raw: DataFrame) -> DataFrame:
    """Odds ratio of hospital admission for each factor, adjusted for the others, with its 95% interval.

    The factors are seven existing conditions, ten years of age, and female sex.  One
    with a single value in all notifications has nulls, as all have where the data fit no
    finite model.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    counts = admission_counts(raw).checkpoint()
    spread = counts.agg(*(F.min(c) < F.max(c) for c in FACTORS)).first()
    varied = [c for c, varies in zip(FACTORS, spread) if varies]
    fit = fit_logistic(counts, "admitted", varied) if not counts.isEmpty() else None
    found = {}
    if fit:
        for factor, b, error in zip(varied, fit[0][1:].tolist(), fit[1][1:].tolist()):
            found[factor] = [math.exp(b + k * error) for k in (0, -1.96, 1.96)]
    return spark.createDataFrame([(c, *found.get(c, (None,) * 3)) for c in FACTORS], "factor string, odds_ratio double, ci_lo double, ci_hi double")
