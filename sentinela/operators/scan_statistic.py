"""Space-time scan: groups of nearby municipalities where cases have lately piled up.

Every circle around a municipality and every span of recent weeks is scored by a
likelihood ratio: its cases against what it would have if time and place were unrelated.
The best circles that share no municipality are the clusters.  How much chance alone
would give is found by dealing the same days out to the same cases at random, many
times over, and scanning each outcome in the same way.

Cases come down to one row per municipality.  Distances, circles and choices are joins and
windows on these; the random outcomes are spread over all tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.earth import EARTH_KM, chord_km, cube, great_circle_km
from sentinela.operators.clean import distinct_notifications
from sentinela.schema import MUNICIPALITY
from sentinela.session import checkpoint_root

HISTORY_DAYS = 364
SPANS = [7 * i for i in range(1, 9)]
RADIUS_KM = 150.0
LEAST_SCORE = 5.0
OUTCOMES = 999


def recent_cases(accepted: DataFrame, centers: DataFrame, as_of: dt.date) -> DataFrame:
    """municipality_id, total, recent (cases of each of ``SPANS``), lat and lon of municipalities with cases in the last year."""
    days = F.datediff(F.lit(as_of), "DT_NOTIFIC")
    rows = distinct_notifications(accepted.where(days.between(1, HISTORY_DAYS)), "ID_MUNICIP", "DT_NOTIFIC").withColumn("days", days)
    counts = rows.groupBy(F.col("ID_MUNICIP").alias(MUNICIPALITY)).agg(
        F.count("*").alias("total"), F.array(*(F.count(F.when(F.col("days") <= s, 1)) for s in SPANS)).alias("recent"))
    located = centers.where("center_lat is not null and center_lon is not null")
    return counts.join(located, MUNICIPALITY).select(MUNICIPALITY, "total", "recent", F.col("center_lat").alias("lat"), F.col("center_lon").alias("lon"))


def circle_members(cities: DataFrame, radius_km: float) -> DataFrame:
    """center, km and the columns of ``cities`` for every municipality within the radius of another, itself included."""
    side = chord_km(radius_km) * (1 + 1e-9)
    steps = F.explode(F.array(*(F.struct(*(F.lit(s // 3 ** i % 3 - 1).alias(k) for i, k in enumerate("xyz"))) for s in range(27))))
    placed = cities.withColumn("cube", cube(F.col("lat"), F.col("lon"), side))
    around = placed.select(F.col(MUNICIPALITY).alias("center"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "cube", steps.alias("step")).withColumn(
        "cube", F.struct(*((F.col(f"cube.{k}") + F.col(f"step.{k}")).alias(k) for k in "xyz")))
    km = great_circle_km(*map(F.col, ("_lat", "_lon", "lat", "lon")))
    return around.join(placed, "cube").withColumn("km", km).where(F.col("km") <= radius_km).drop("cube", "step", "_lat", "_lon")


def _score(n: Column, e: Column, total: Column) -> Column:
    """Log-likelihood ratio of ``n`` cases where ``e`` are expected, of ``total``; null unless there are more."""
    rest = total - n
    return F.when(n > e, n * F.ln(n / e) + F.when(rest > 0, rest * F.ln(rest / (total - e))).otherwise(0.0))


def scored_circles(members: DataFrame, sums: DataFrame) -> DataFrame:
    """Each row of ``members`` with the smallest circle of its center that holds it, as its best span scores.

    ``size`` is the circle's number of municipalities.  ``circle`` is a struct ordered by score, then
    smallest center, fewest municipalities and shortest span.
    """
    within = Window.partitionBy("center").orderBy("km").rangeBetween(Window.unboundedPreceding, 0)
    grown = members.select(
        "center", MUNICIPALITY, F.count("*").over(within).alias("size"), F.sum("total").over(within).alias("cases"),
        *(F.sum(F.col("recent")[i]).over(within).alias(f"recent{i}") for i in range(len(SPANS)))).crossJoin(F.broadcast(sums))
    circles = []
    for i, span in enumerate(SPANS):
        n, e = F.col(f"recent{i}"), F.col("cases") * F.col("all_recent")[i] / F.col("all")
        circles.append(F.struct(
            _score(n, e, F.col("all")).alias("score"), (-F.col("center")).alias("_center"), (-F.col("size")).alias("_size"), F.lit(-span).alias("_span"),
            n.alias("cases"), e.alias("expected")))
    return grown.select("center", MUNICIPALITY, "size", F.greatest(*circles).alias("circle"))


def best_separate_circles(rows: DataFrame, least: float) -> DataFrame:
    """municipality_id and circle of the best circle, the best that shares no municipality with it, and so on.

    ``rows`` are ``scored_circles``.  A circle that is the best of all that touch any of its
    municipalities is sure to be chosen, so each round takes all of those at once.
    """
    rows = rows.withColumn("circle", F.when(F.col("circle.score") >= least, F.col("circle"))).checkpoint()
    larger = Window.partitionBy("center").orderBy(F.desc("size")).rangeBetween(Window.unboundedPreceding, 0)
    chosen = rows.select(MUNICIPALITY, "circle").limit(0)
    while not rows.where("circle is not null").isEmpty():
        best = rows.withColumn("circle", F.max("circle").over(larger)).groupBy(MUNICIPALITY).agg(F.max("circle").alias("circle"))
        whole = best.groupBy("circle").agg(F.count("*").alias("n")).where(F.col("n") == -F.col("circle._size")).select("circle")
        taken = best.join(whole, "circle").select(MUNICIPALITY, "circle").checkpoint()
        chosen = chosen.unionByName(taken)
        cut = rows.join(taken.select(MUNICIPALITY), MUNICIPALITY).groupBy("center").agg(F.min("size").alias("cut"))
        rows = rows.join(cut, "center", "left").where("cut is null or size < cut").drop("cut").checkpoint()
    return chosen


def chance_scores(cities: DataFrame, sums: DataFrame, radius_km: float, outcomes: int) -> np.ndarray:
    """The highest score in each of ``outcomes`` random dealings of the days to the cases, in order.

    Municipalities, at most those of the country, are sent to every task as a few numbers each.
    """
    spark = cities.sparkSession
    table = cities.groupBy("lat", "lon").agg(F.sum("total").alias("total")).orderBy("lat", "lon").toPandas()
    recent = np.diff(np.array(sums.first()["all_recent"]), prepend=0)
    total, lat, lon = table["total"].to_numpy(), np.radians(table["lat"].to_numpy()), np.radians(table["lon"].to_numpy())
    points = spark.sparkContext.broadcast(np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]))

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach, near = chord_km(radius_km) / EARTH_KM, []
        for point in points.value:
            apart = np.linalg.norm(points.value - point, axis=1)
            inside = np.flatnonzero(apart <= reach)
            near.append(inside[np.argsort(apart[inside], kind="stable")])
        order, starts = np.concatenate(near), np.cumsum([0, *map(len, near)])[:-1]
        sizes = np.array([len(x) for x in near])

        def circles(cases: np.ndarray) -> np.ndarray:
            grown = np.cumsum(cases[order])
            return grown - np.repeat(grown[starts] - cases[order[starts]], sizes)

        all_, everyone = circles(total), total.sum()
        for batch in found:
            best = []
            for number in batch.column(0).to_pylist():
                random, left, dealt, top = np.random.default_rng(number), total.copy(), np.zeros(len(total), np.int64), 0.0
                for days, so_far in zip(recent, np.cumsum(recent)):
                    week = random.multivariate_hypergeometric(left, days, method="marginals")
                    left, dealt = left - week, dealt + week
                    n, e = circles(dealt).astype(float), all_ * so_far / everyone
                    n, e = n[n > e], e[n > e]
                    rest = everyone - n
                    scores = n * np.log(n / e) + rest * np.log(np.where(rest > 0, rest, 1) / np.where(rest > 0, everyone - e, 1))
                    top = max(top, scores.max(initial=0.0))
                best.append(top)
            yield pa.RecordBatch.from_arrays([pa.array(best, pa.float64())], ["score"])

    tasks = max(spark.sparkContext.defaultParallelism, outcomes // 50)
    return np.sort(spark.range(0, outcomes, 1, tasks).mapInArrow(batches, "score double").toPandas()["score"].to_numpy())


def space_time_clusters(
    accepted: DataFrame, centers: DataFrame, as_of: dt.date, radius_km: float = RADIUS_KM, min_score: float = LEAST_SCORE, outcomes: int = OUTCOMES
) -> DataFrame:
    """The municipalities of each cluster of recent cases before ``as_of``, with the cluster's figures.

    ``accepted`` holds the notifications that count, ``centers`` a point per municipality; those without
    one take no part.  Columns: municipality_id, center_municipality_id, span_days, cases and
    expected (of the whole cluster in its span), score, and p_value: the share of ``outcomes``
    random dealings, the real one included, that reach this score.
    """
    checkpoint_root(accepted.sparkSession)
    cities = recent_cases(accepted, centers, as_of).checkpoint()
    sums = cities.agg(F.sum("total").alias("all"), F.array(*(F.sum(F.col("recent")[i]) for i in range(len(SPANS)))).alias("all_recent"))
    chosen = best_separate_circles(scored_circles(circle_members(cities, radius_km), sums), min_score)
    by_chance = chance_scores(cities, sums, radius_km, outcomes) if not chosen.isEmpty() else np.zeros(0)
    reached = F.size(F.filter(F.lit(by_chance.tolist()) if len(by_chance) else F.array().cast("array<double>"), lambda s: s >= F.col("circle.score") - 1e-9))
    return chosen.select(
        MUNICIPALITY, (-F.col("circle._center")).alias("center_municipality_id"), (-F.col("circle._span")).alias("span_days"),
        "circle.cases", "circle.expected", "circle.score", ((1 + reached) / (1 + outcomes)).alias("p_value"))
