"""The weekly update: newly landed extracts taken into the stored clean, counts and panel stages.

A small log under the stage root records which extracts were taken in.  An update
cleans the rows of all others, appends them to the clean stage, adds their counts to
the counts stage and builds the panel anew from the counts, each only for
municipalities with new clean rows.  Stored notifications are neither read nor
rewritten, so a week costs what the week brought.

The log names the extracts before the stages change and again when all have.  If
an update stops between the two, the next one finds its extracts begun but not done.  It
then replaces what they left in the clean stage, where each added row names its
extract, and counts the municipalities concerned from the clean stage again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.operators.clean import clean_notifications
from sentinela.operators.counts import filter_valid_units, unit_week_counts
from sentinela.operators.panel import DEFAULT_YEARS, unit_week_panel
from sentinela.plans.build import unit_points
from sentinela.schema import MUNICIPALITY, UNIT, YEAR_WEEK
from sentinela.session import checkpoint_root
from sentinela.sources.stages import ARRIVAL, add_to_stage, read_stage, stage_path, write_stage

LOG = "taken_extracts"
LOG_SCHEMA = "extract_id long, done boolean"
EXTRACT = "EXTRACT_ID"


def taken_extracts(spark: SparkSession, root: str) -> DataFrame:
    """extract_id and done of every extract that updates of ``root`` took in, or began to."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(stage_path(root, LOG))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], LOG_SCHEMA)
    return log.groupBy("extract_id").agg(F.max("done").alias("done"))


def _record(extracts: DataFrame, root: str, done: bool) -> None:
    extracts.select("extract_id", F.lit(done).alias("done")).coalesce(1).write.mode("append").json(stage_path(root, LOG))


def refresh_city_results(
    spark: SparkSession, root: str, raw: DataFrame, municipalities: DataFrame, registry: DataFrame, geocodes: DataFrame,
    built_upto: int = 0, years: tuple[int, int] = DEFAULT_YEARS,
) -> DataFrame:
    """Take the extracts of ``raw`` that the stages under ``root`` lack into all three, and report what changed.

    ``raw`` may hold old extracts beside new ones, in any order; ``built_upto`` is the last
    extract in the stages as ``build_city_results`` stored them.  An extract is taken in once
    and as a whole.  Afterwards the stages equal a build from scratch over all extracts,
    and municipalities without new clean rows keep their files.

    Returns one row per municipality with new clean rows: new_notifications (such rows),
    new_cases (growth of its panel's cases), changed_weeks (weeks whose total grew) and
    first_changed_week (null if none).  Another run at once returns none.

    One update may run at a time.  A root that ``merge_extracts`` keeps current has the counts of
    extracts that its clean stage lacks; use one or the other.
    """
    checkpoint_root(spark)
    log = taken_extracts(spark, root).checkpoint()
    done = log.where("done").select(F.col("extract_id").alias(EXTRACT))
    landed = raw.where(F.col(EXTRACT) > built_upto).join(done, EXTRACT, "left_anti")
    extracts = landed.select(F.col(EXTRACT).alias("extract_id")).distinct().checkpoint()
    if extracts.isEmpty():
        return _report(clean_notifications(landed.limit(0)))
    interrupted = not log.where("not done").join(extracts, "extract_id", "left_semi").isEmpty()

    arrival = F.format_string("extract %d", EXTRACT).alias(ARRIVAL)
    fresh = clean_notifications(landed, municipalities, keep=[arrival]).checkpoint()
    ids = fresh.select(F.col("ID_MUNICIP").alias(MUNICIPALITY)).distinct().checkpoint()
    _record(extracts, root, done=False)
    add_to_stage(fresh, root, "clean", repeated=interrupted)
    if interrupted:
        touched = read_stage(spark, root, "clean").join(ids.withColumnRenamed(MUNICIPALITY, "ID_MUNICIP"), "ID_MUNICIP", "left_semi")
        counts = unit_week_counts(touched)
    else:
        stored = read_stage(spark, root, "counts").join(ids, MUNICIPALITY, "left_semi")
        counts = stored.unionByName(unit_week_counts(fresh)).groupBy(MUNICIPALITY, UNIT, YEAR_WEEK).agg(F.sum("cases").alias("cases"))
    counts = counts.checkpoint()
    write_stage(counts, root, "counts")
    valid = filter_valid_units(counts)
    write_stage(unit_week_panel(valid, unit_points(valid, municipalities, registry, geocodes), years), root, "panel")
    _record(extracts, root, done=True)
    return _report(fresh)


def _report(fresh: DataFrame) -> DataFrame:
    """What the clean rows ``fresh`` added to each municipality."""
    added = filter_valid_units(unit_week_counts(fresh)).groupBy(MUNICIPALITY).agg(
        F.sum("cases").alias("new_cases"), F.count_distinct(YEAR_WEEK).cast("int").alias("changed_weeks"), F.min(YEAR_WEEK).alias("first_changed_week"))
    rows = fresh.groupBy(F.col("ID_MUNICIP").alias(MUNICIPALITY)).agg(F.count("*").alias("new_notifications"))
    return rows.join(added, MUNICIPALITY, "left").select(
        MUNICIPALITY, "new_notifications", F.coalesce("new_cases", F.lit(0)).cast("long").alias("new_cases"),
        F.coalesce("changed_weeks", F.lit(0)).alias("changed_weeks"), "first_changed_week")
