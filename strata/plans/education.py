"""School enrolment analytics: ingest yearly CSV files, profile, clean
(standardise, impute by grade, clip), and build the gold tables, two of them
random-forest feature importances.

Input: ``enrollment_files`` (rows as read from the yearly files).

*School* means ``(school_id, school_name, district)``; *school-year* adds
``academic_year``. Every mean is an unweighted mean over rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from strata.functions.scalar import (band, clip, lookup, strip_whitespace, title_case_runs,
                                     uniform_in_range)
from strata.operators.models import forest_importances
from strata.operators.quality import profile_rows
from strata.operators.quantiles import approx_quantile, exact_quantile
from strata.operators.ranking import rank_desc
from strata.operators.relational import first_last_change, period_growth
from strata.session import materialize, new_run_dir
from strata.sources.files import csv_directory_scan, csv_header_groups, read_table
from strata.sources.sinks import writes_table

INDICATORS = [
    "median_exam_score", "pass_percentage", "fail_percentage", "distinction_percentage",
    "attendance_rate", "avg_internal_score", "exam_participation_rate", "remedial_percentage",
    "student_teacher_ratio", "digital_access_percentage", "scholarship_percentage",
    "learning_growth_index", "subject_pass_rate", "skill_index",
]
BASE_COLUMNS = ["school_id", "school_name", "district", "academic_year", "grade", "gender",
                "enrolled_students", "avg_exam_score"]

ENROLLMENT_SCHEMA = StructType(
    [StructField("school_id", StringType()), StructField("school_name", StringType()),
     StructField("district", StringType()), StructField("academic_year", IntegerType()),
     StructField("grade", IntegerType()), StructField("gender", StringType()),
     StructField("enrolled_students", DoubleType()), StructField("avg_exam_score", DoubleType())]
    + [StructField(c, DoubleType()) for c in INDICATORS]
    + [StructField("source_file", StringType())])
COLUMNS = [f.name for f in ENROLLMENT_SCHEMA.fields]

# Columns a file must provide for ingestion to accept the folder.
CORE_COLUMNS = ["school_id", "academic_year", "district", "grade", "gender"]

# Lower-cased gender spellings and the value they stand for; others become NULL.
GENDER_CODES = {"male": "Male", "m": "Male", "female": "Female", "f": "Female"}

# Filled per grade with the grade's mean, and with its exact median.
MEAN_FILLED = ["avg_exam_score", "pass_percentage", "attendance_rate"]
MEDIAN_FILLED = ["enrolled_students", "learning_growth_index"]

# Valid ranges that cleaning clips to.
CLIP_RANGES = {"avg_exam_score": (0.0, 100.0), "pass_percentage": (0.0, 100.0),
               "attendance_rate": (0.0, 100.0), "learning_growth_index": (0.0, 1.0)}

# Stand-in indicator ranges (low, high, decimal places) for files without measurements.
STAND_IN_RANGES = {
    "median_exam_score": (55, 95, 1), "pass_percentage": (65, 98, 1),
    "distinction_percentage": (5, 35, 1), "attendance_rate": (70, 100, 1),
    "avg_internal_score": (50, 90, 1), "exam_participation_rate": (75, 100, 1),
    "remedial_percentage": (5, 30, 1), "student_teacher_ratio": (15, 50, 1),
    "digital_access_percentage": (30, 95, 1), "scholarship_percentage": (10, 65, 1),
    "subject_pass_rate": (65, 98, 1), "skill_index": (35, 95, 1),
    "learning_growth_index": (0.1, 0.9, 2),
}

SCHOOL = ["school_id", "school_name", "district"]
SCHOOL_YEAR = SCHOOL + ["academic_year"]

# Yearly enrolment target the attainment table measures against.
ANNUAL_TARGET = 500_000_000.0


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enrollment_files").select(*COLUMNS)


# --------------------------------------------------------------------------- ingest

def ingest_enrollment(spark: SparkSession, csv_dir: str, raw_path: str) -> DataFrame:
    """Combine every top-level CSV file of ``csv_dir`` by column name, tag rows
    with their file name, validate, and append them to the raw table at
    ``raw_path`` as one batch. Fails, writing nothing, when there are no files,
    no rows, or a core column is absent. Returns the appended rows."""
    groups = csv_header_groups(spark, csv_dir)
    seen = {name for header in groups for name in header}
    missing = [c for c in CORE_COLUMNS if c not in seen]
    if missing:
        raise ValueError(f"core columns absent from every file: {missing}")
    rows = csv_directory_scan(spark, csv_dir, ENROLLMENT_SCHEMA, groups=groups)
    if rows.isEmpty():
        raise ValueError(f"no rows in {csv_dir}")
    batch = f"{raw_path}/batch={uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(batch)
    return spark.read.parquet(batch).select(*COLUMNS)


def seeded_indicators_frame(raw: DataFrame, seed: int = 40) -> DataFrame:
    """Replace the indicators by repeatable stand-ins drawn from each row's base
    columns, file name, the seed and the column name."""
    keys = [F.col(c) for c in BASE_COLUMNS + ["source_file"]]
    drawn = {c: uniform_in_range(keys, seed, c, lo, hi, places)
             for c, (lo, hi, places) in STAND_IN_RANGES.items()}
    out = raw.withColumns(drawn)
    out = out.withColumn("fail_percentage", F.round(F.lit(100.0) - F.col("pass_percentage"), 1))
    return out.select(*COLUMNS)


def seeded_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return seeded_indicators_frame(_raw(spark, data_dir))


# --------------------------------------------------------------------------- clean

def grade_fill_values(std: DataFrame) -> DataFrame:
    """Per non-NULL grade: means of ``MEAN_FILLED`` and exact medians of
    ``MEDIAN_FILLED``, from values before clipping."""
    graded = std.where(F.col("grade").isNotNull())
    fills = graded.groupBy("grade").agg(*[F.avg(c).alias(f"__fill_{c}") for c in MEAN_FILLED])
    long = graded.select("grade", F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
        for c in MEDIAN_FILLED])).alias("m")).select("grade", "m.*")
    medians = exact_quantile(long, "value", 0.5, by=["grade", "metric"], out="median")
    wide = medians.groupBy("grade").agg(*[
        F.max(F.when(F.col("metric") == c, F.col("median"))).alias(f"__fill_{c}")
        for c in MEDIAN_FILLED])
    return fills.join(wide, "grade", "left")


def clean_frame(raw: DataFrame) -> DataFrame:
    """Standardise gender and district, fill missing measures per grade, then
    clip to valid ranges. One row per input row; nothing is deduplicated.

    There is one row of fill values per grade, so adaptive execution can join
    them without shuffling the large table.
    """
    std = raw.withColumns({
        "gender": lookup(F.lower("gender"), GENDER_CODES),
        "district": title_case_runs(strip_whitespace("district")),
    })
    joined = std.join(grade_fill_values(std), "grade", "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"__fill_{c}")) for c in MEAN_FILLED + MEDIAN_FILLED}
    out = joined.withColumns(filled)
    out = out.withColumns({c: clip(c, lo, hi) for c, (lo, hi) in CLIP_RANGES.items()})
    return out.select(*COLUMNS)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver enrolment table (rebalanced into evenly sized files) and
    return it as read back."""
    path = f"{new_run_dir(spark, 'education')}/silver_enrollment"
    write_compacted(clean_frame(_raw(spark, data_dir)), path)
    return spark.read.parquet(path).select(*COLUMNS)


def write_compacted(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with files of an even, advisory size (AQE rebalance)."""
    df.hint("rebalance").write.mode("overwrite").parquet(path)
    return path


def _e(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_frame(_raw(spark, data_dir))


# --------------------------------------------------------------------------- marts

def _avg(spec: Mapping[str, str]) -> list[Column]:
    return [F.avg(src).alias(out) for out, src in spec.items()]


def yearly_enrollment_frame(e: DataFrame) -> DataFrame:
    return (e.groupBy("academic_year").agg(F.sum("enrolled_students").alias("total_enrollment"))
            .orderBy("academic_year"))


def gender_enrollment_frame(e: DataFrame) -> DataFrame:
    return e.groupBy("gender").agg(F.sum("enrolled_students").alias("total_enrollment"))


def grade_enrollment_frame(e: DataFrame) -> DataFrame:
    return (e.groupBy("grade").agg(F.sum("enrolled_students").alias("total_enrollment"))
            .orderBy("grade"))


def district_enrollment_frame(e: DataFrame) -> DataFrame:
    return (e.groupBy("district").agg(F.sum("enrolled_students").alias("total_enrollment"))
            .orderBy(F.col("total_enrollment").desc_nulls_last(), "district"))


def score_by_year_frame(e: DataFrame) -> DataFrame:
    return e.groupBy("academic_year").agg(*_avg({"avg_exam_score": "avg_exam_score"})) \
        .orderBy("academic_year")


def pass_rate_by_district_frame(e: DataFrame) -> DataFrame:
    return (e.groupBy("district").agg(*_avg({"avg_pass_rate": "pass_percentage"}))
            .orderBy(F.col("avg_pass_rate").desc_nulls_last(), "district"))


def attendance_vs_performance_frame(e: DataFrame) -> DataFrame:
    return e.groupBy("district").agg(*_avg({"avg_attendance": "attendance_rate",
                                            "avg_exam_score": "avg_exam_score"}))


def growth_by_year_frame(e: DataFrame) -> DataFrame:
    return (e.groupBy("academic_year").agg(*_avg({"avg_learning_growth": "learning_growth_index"}))
            .orderBy("academic_year"))


def skill_by_district_frame(e: DataFrame) -> DataFrame:
    return (e.groupBy("district").agg(*_avg({"avg_skill_index": "skill_index"}))
            .orderBy(F.col("avg_skill_index").desc_nulls_last(), "district"))


def school_performance_frame(e: DataFrame) -> DataFrame:
    return e.groupBy(*SCHOOL_YEAR).agg(*_avg({
        "avg_exam_score": "avg_exam_score", "avg_pass_rate": "pass_percentage",
        "avg_attendance": "attendance_rate", "avg_learning_growth": "learning_growth_index",
        "avg_skill_index": "skill_index"}))


def high_performing_frame(perf: DataFrame, min_pass: float = 80.0,
                          min_attendance: float = 85.0) -> DataFrame:
    return perf.where((F.col("avg_pass_rate") >= min_pass)
                      & (F.col("avg_attendance") >= min_attendance))


def school_metrics_frame(e: DataFrame) -> DataFrame:
    return e.groupBy(*SCHOOL_YEAR).agg(*_avg({
        "avg_attendance": "attendance_rate", "avg_pass_rate": "pass_percentage",
        "avg_learning_growth": "learning_growth_index", "avg_skill_index": "skill_index",
        "avg_digital_access": "digital_access_percentage", "avg_remedial": "remedial_percentage"}))


def dropout_risk_frame(metrics: DataFrame) -> DataFrame:
    """Weighted risk from six means; ``High`` from 0.35, ``Medium`` from 0.20,
    else ``Low`` (a NULL score included)."""
    score = (F.lit(0.25) * (1 - F.col("avg_attendance") / 100)
             + F.lit(0.25) * (1 - F.col("avg_pass_rate") / 100)
             + F.lit(0.15) * (1 - F.col("avg_learning_growth"))
             + F.lit(0.15) * (1 - F.col("avg_skill_index") / 100)
             + F.lit(0.10) * (1 - F.col("avg_digital_access") / 100)
             + F.lit(0.10) * (F.col("avg_remedial") / 100))
    return (metrics.withColumn("dropout_risk_score", score)
            .withColumn("risk_level", band("dropout_risk_score",
                                           [(0.35, "High"), (0.20, "Medium")], "Low")))


def school_stability_frame(e: DataFrame) -> DataFrame:
    return e.groupBy(*SCHOOL).agg(
        F.avg("avg_exam_score").alias("exam_mean_score"),
        F.stddev_samp("avg_exam_score").alias("exam_standard_deviation_score"),
        F.avg("pass_percentage").alias("mean_pass_rate"),
        F.stddev_samp("pass_percentage").alias("pass_rate_standard_deviation"))


def school_improvement_frame(e: DataFrame) -> DataFrame:
    """Per school, last-year minus first-year mean of pass rate, growth and
    skill, where a measure's first and last years are those it is present in."""
    yearly = e.where(F.col("school_id").isNotNull()).groupBy(*SCHOOL_YEAR).agg(
        F.avg("pass_percentage").alias("__pass"), F.avg("learning_growth_index").alias("__growth"),
        F.avg("skill_index").alias("__skill"))
    return first_last_change(yearly, SCHOOL, "academic_year", {
        "pass_rate_change": "__pass", "learning_growth_change": "__growth",
        "skill_index_change": "__skill"})


def learning_trajectory_frame(improvement: DataFrame) -> DataFrame:
    g = F.col("learning_growth_change")
    kind = (F.when(g > 0.10, "Fast Improver").when(g > 0.02, "Slow Improver")
            .when(g < -0.02, "Declining").otherwise("Stagnant"))
    return improvement.withColumn("trajectory_type", kind)


def remedial_impact_frame(e: DataFrame) -> DataFrame:
    return e.groupBy(*SCHOOL).agg(*_avg({
        "avg_remedial": "remedial_percentage", "avg_pass_rate": "pass_percentage",
        "avg_learning_growth": "learning_growth_index"}))


def district_performance_gap_frame(e: DataFrame) -> DataFrame:
    return (e.groupBy("district").agg(F.max("pass_percentage").alias("best_school_pass_rate"),
                                      F.min("pass_percentage").alias("worst_school_pass_rate"))
            .withColumn("performance_gap",
                        F.col("best_school_pass_rate") - F.col("worst_school_pass_rate")))


def district_profile_frame(e: DataFrame) -> DataFrame:
    return e.groupBy("district").agg(*_avg({
        "avg_enrollment": "enrolled_students", "avg_pass_rate": "pass_percentage",
        "avg_digital_access": "digital_access_percentage", "avg_skill_index": "skill_index"}))


def resource_efficiency_frame(e: DataFrame) -> DataFrame:
    return e.groupBy("district").agg(*_avg({
        "avg_student_teacher_ratio": "student_teacher_ratio", "avg_pass_rate": "pass_percentage",
        "avg_learning_growth": "learning_growth_index"}))


def district_growth_momentum_frame(e: DataFrame) -> DataFrame:
    return (e.groupBy("district", "academic_year")
            .agg(*_avg({"avg_learning_growth": "learning_growth_index"}))
            .orderBy("district", "academic_year"))


def enrollment_vs_performance_frame(e: DataFrame) -> DataFrame:
    return e.groupBy(*SCHOOL_YEAR).agg(*_avg({"avg_enrollment": "enrolled_students",
                                              "avg_pass_rate": "pass_percentage"}))


def early_warning_frame(e: DataFrame) -> DataFrame:
    return e.groupBy(*SCHOOL).agg(*_avg({
        "avg_attendance": "attendance_rate", "avg_exam_participation": "exam_participation_rate",
        "avg_remedial": "remedial_percentage"}))


def school_score_frame(metrics: DataFrame) -> DataFrame:
    score = (F.lit(0.35) * F.col("avg_pass_rate") + F.lit(0.25) * F.col("avg_attendance")
             + F.lit(0.20) * F.lit(100.0) * F.col("avg_learning_growth")
             + F.lit(0.20) * F.col("avg_skill_index"))
    return metrics.withColumn("school_score", score)


def school_ranking_frame(scores: DataFrame) -> DataFrame:
    """Overall and within-district ranks (gaps after ties, NULL scores last),
    all years together, computed without a single-partition window."""
    scores = materialize(scores)
    ranked = rank_desc(scores, "school_score", out="overall_rank")
    ranked = rank_desc(ranked, "school_score", by=["district"], out="district_rank")
    return ranked.select(*scores.columns, "overall_rank", "district_rank")


def enrollment_vs_target_frame(yearly: DataFrame, target: float = ANNUAL_TARGET) -> DataFrame:
    actual = F.col("total_enrollment")
    return yearly.select(
        "academic_year", actual.alias("actual_enrollment"),
        F.lit(float(target)).alias("target_enrollment"),
        (F.lit(float(target)) - actual).alias("gap"),
        (actual / F.lit(float(target))).alias("attainment_ratio"))


GROWTH_FEATURES = {
    "averageattendance": "attendance_rate", "averagepassrate": "pass_percentage",
    "averageexamscore": "avg_exam_score", "averagelearninggrowth": "learning_growth_index",
    "averageskillindex": "skill_index", "averagedigitalaccess": "digital_access_percentage",
    "averagescholarship": "scholarship_percentage",
    "averagestudentteacherratio": "student_teacher_ratio",
}

RISK_FEATURES = {
    "averageattendance": "attendance_rate", "averagepass_rate": "pass_percentage",
    "averageexam_score": "avg_exam_score", "averagelearning_growth": "learning_growth_index",
    "averageskill_index": "skill_index", "averagedigital_access": "digital_access_percentage",
    "averageremedial": "remedial_percentage",
    "averageexam_participation": "exam_participation_rate",
    "averagestudent_teacher_ratio": "student_teacher_ratio",
}

# Means whose lower quartile marks a school at risk (all but the exam score).
RISK_RULE_FEATURES = [f for f in RISK_FEATURES if f != "averageexam_score"]


def cohort_progression_frame(e: DataFrame) -> DataFrame:
    """Students of each school and year who have a cohort one grade higher a year later,
    and how many that cohort holds. Cohorts without a successor are left out."""
    cohorts = (e.where(F.col("school_id").isNotNull() & F.col("grade").isNotNull()).groupBy("school_id", "academic_year", "grade")
               .agg(F.coalesce(F.sum("enrolled_students"), F.lit(0.0)).alias("size")))
    later = cohorts.select("school_id", (F.col("academic_year") - 1).alias("academic_year"),
                           (F.col("grade") - 1).alias("grade"), F.col("size").alias("next_size"))
    students, following = F.sum("size"), F.sum("next_size")
    return (cohorts.join(later, ["school_id", "academic_year", "grade"]).groupBy("school_id", "academic_year")
            .agg(F.count(F.lit(1)).alias("cohorts"), students.alias("students"), following.alias("next_year_students"),
                 F.when(students != 0, following / students).alias("progression_rate")))


def growth_features_frame(e: DataFrame) -> DataFrame:
    """Per school and year: enrolment, its growth from the previous recorded
    year, and eight means; rows with any NULL are dropped."""
    keyed = e.where(F.col("school_id").isNotNull() & F.col("academic_year").isNotNull())
    yearly = keyed.groupBy("school_id", "academic_year").agg(
        F.coalesce(F.sum("enrolled_students"), F.lit(0.0)).alias("total_enrollment"),
        *_avg(GROWTH_FEATURES))
    grown = period_growth(yearly, ["school_id"], "academic_year", "total_enrollment",
                          prev_name="prev_enrollment", growth_name="enrollmentgrowth")
    return grown.dropna(how="any")


def risk_labels_frame(e: DataFrame, quantile: float = 0.25) -> DataFrame:
    """Per school id: nine means and ``dropout_risk`` = 1 when any of eight is at
    or below its exact lower quartile over schools (NULL never triggers)."""
    means = materialize(
        e.where(F.col("school_id").isNotNull()).groupBy("school_id").agg(*_avg(RISK_FEATURES)))
    long = means.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("metric"), F.col(f).alias("value")) for f in RISK_RULE_FEATURES
    ])).alias("m")).select("m.*")
    cutoffs = {r["metric"]: r["cutoff"] for r in
               exact_quantile(long, "value", quantile, by=["metric"], out="cutoff").collect()}
    at_risk = F.lit(False)
    for f in RISK_RULE_FEATURES:
        if cutoffs.get(f) is not None:
            at_risk = at_risk | F.coalesce(F.col(f) <= F.lit(cutoffs[f]), F.lit(False))
    return means.withColumn("dropout_risk", at_risk.cast("int"))


def enrollment_importance_frame(features: DataFrame) -> DataFrame:
    return forest_importances(features, list(GROWTH_FEATURES), "enrollmentgrowth", "regression",
                              num_trees=100, max_depth=4, subset_strategy="all", seed=40)


def dropout_importance_frame(labels: DataFrame) -> DataFrame:
    complete = labels.dropna(how="any", subset=list(RISK_FEATURES))
    return forest_importances(complete, list(RISK_FEATURES), "dropout_risk", "classification",
                              num_trees=100, max_depth=5, subset_strategy="sqrt", seed=4)


# --------------------------------------------------------------------------- quality

def quality_profile_frame(raw: DataFrame) -> DataFrame:
    return profile_rows(raw, category_cols=["gender", "district"],
                        distinct_cols=["academic_year", "source_file"])


def rule_violations_frame(e: DataFrame) -> DataFrame:
    """One row of rule breaches; a NULL value breaks no range rule."""
    missing = None
    for c in e.columns:
        term = F.count_if(F.col(c).isNull())
        missing = term if missing is None else missing + term

    def outside(c: str, lo: float, hi: float) -> Column:
        return F.count_if((F.col(c) < lo) | (F.col(c) > hi)).cast("bigint")

    return e.agg(
        missing.cast("bigint").alias("missing_cells"),
        F.count_if(~F.coalesce(F.col("gender").isin("Male", "Female"), F.lit(False)))
        .cast("bigint").alias("invalid_gender"),
        F.count_if(~F.coalesce(F.col("academic_year").between(2020, 2024), F.lit(False)))
        .cast("bigint").alias("invalid_years"),
        outside("avg_exam_score", 0, 100).alias("invalid_scores"),
        outside("pass_percentage", 0, 100).alias("invalid_pass"),
        outside("attendance_rate", 0, 100).alias("invalid_attendance"),
        outside("learning_growth_index", 0, 1).alias("invalid_growth"))


def grade_medians_approx_frame(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per non-NULL grade: exact counts and sketch medians (rank error at most
    ``1/accuracy`` of n) of enrolment and learning growth, before filling."""
    graded = raw.where(F.col("grade").isNotNull())
    counts = graded.groupBy("grade").agg(
        F.count("enrolled_students").alias("n_enrolled"),
        F.count("learning_growth_index").alias("n_growth"))
    med_e = approx_quantile(graded, "enrolled_students", 0.5, ["grade"], "median_enrolled", accuracy)
    med_g = approx_quantile(graded, "learning_growth_index", 0.5, ["grade"], "median_growth",
                            accuracy)
    return (counts.join(med_e, "grade", "left").join(med_g, "grade", "left")
            .select("grade", "n_enrolled", "median_enrolled", "n_growth", "median_growth"))


# --------------------------------------------------------------------------- forecast

def pass_rate_forecast_frame(e: DataFrame, year: int = 2024) -> DataFrame:
    """Forecast the pass rate of each school in ``year`` from earlier years only.

    A school's forecast lies between the mean of all earlier school-years and its own
    earlier mean, nearer to its own the more years it has and the more schools differ
    from each other compared with how one school varies from year to year. Both
    variances are learned from the earlier years. Schools without an earlier rate get
    the overall mean (50 if no rate is known at all). One row per school that has a rate
    in ``year`` and rows before it; forecasts are rounded so that repeated runs agree."""
    rates = (e.where(F.col("school_id").isNotNull() & (F.col("academic_year") <= year))
             .groupBy("school_id", "academic_year").agg(F.avg("pass_percentage").alias("rate")))
    past = F.col("academic_year") < year
    schools = rates.groupBy("school_id").agg(
        F.max(F.when(~past, F.col("rate"))).alias("actual_pass_rate"),
        F.count_if(past).alias("past_rows"),
        F.count(F.when(past, F.col("rate"))).alias("n"),
        F.avg(F.when(past, F.col("rate"))).alias("own"),
        F.var_samp(F.when(past, F.col("rate"))).alias("spread"))
    known = F.col("n") > 0
    learned = schools.agg(
        (F.sum(F.col("own") * F.col("n")) / F.nullif(F.sum("n"), F.lit(0))).alias("overall"),
        (F.sum(F.col("spread") * (F.col("n") - 1)) / F.sum(F.when(F.col("spread").isNotNull(), F.col("n") - 1))).alias("within"),
        F.var_samp("own").alias("of_means"),
        F.avg(F.when(known, 1 / F.col("n"))).alias("share")).select(
        F.coalesce("overall", F.lit(50.0)).alias("overall"), F.coalesce("within", F.lit(0.0)).alias("within"),
        F.greatest(F.coalesce(F.col("of_means") - F.coalesce("within", F.lit(0.0)) * F.col("share"), F.lit(0.0)), F.lit(0.0))
        .alias("between"))
    model = learned.select(F.struct("*").alias("m")).scalar()
    trust = F.when(known & (F.col("m.between") > 0),
                   F.col("m.between") / (F.col("m.between") + F.col("m.within") / F.col("n"))).otherwise(0.0)
    forecast = F.col("m.overall") + trust * (F.coalesce("own", "m.overall") - F.col("m.overall"))
    return (schools.where(F.col("actual_pass_rate").isNotNull() & (F.col("past_rows") > 0)).withColumn("m", model)
            .select("school_id", clip(F.round(forecast, 6), 0.0, 100.0).alias("predicted_pass_rate"), "actual_pass_rate"))


# --------------------------------------------------------------------------- query wrappers

def _on_e(build: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return build(_e(spark, data_dir))
    run.__doc__ = build.__doc__
    return run


cohort_progression = _on_e(cohort_progression_frame)
pass_rate_forecast = _on_e(pass_rate_forecast_frame)
yearly_enrollment = writes_table("gold.yearly_enrollment", "academic_year")(_on_e(yearly_enrollment_frame))
gender_enrollment = writes_table("gold.gender_enrollment")(_on_e(gender_enrollment_frame))
grade_enrollment = writes_table("gold.grade_enrollment", "grade")(_on_e(grade_enrollment_frame))
district_enrollment = writes_table("gold.district_enrollment", "-total_enrollment", "district")(
    _on_e(district_enrollment_frame))
score_by_year = writes_table("gold.score_by_year", "academic_year")(_on_e(score_by_year_frame))
pass_rate_by_district = writes_table("gold.pass_rate_by_district", "-avg_pass_rate", "district")(
    _on_e(pass_rate_by_district_frame))
attendance_vs_performance = writes_table("gold.attendance_vs_performance")(_on_e(attendance_vs_performance_frame))
growth_by_year = writes_table("gold.growth_by_year", "academic_year")(_on_e(growth_by_year_frame))
skill_by_district = writes_table("gold.skill_by_district", "-avg_skill_index", "district")(
    _on_e(skill_by_district_frame))
school_performance = writes_table("gold.school_performance")(_on_e(school_performance_frame))
school_metrics = writes_table("gold.school_metrics")(_on_e(school_metrics_frame))
school_stability = writes_table("gold.school_stability")(_on_e(school_stability_frame))
school_improvement = writes_table("gold.school_improvement")(_on_e(school_improvement_frame))
remedial_impact = writes_table("gold.remedial_impact")(_on_e(remedial_impact_frame))
district_performance_gap = writes_table("gold.district_performance_gap")(_on_e(district_performance_gap_frame))
district_profile = writes_table("gold.district_profile")(_on_e(district_profile_frame))
resource_efficiency = writes_table("gold.resource_efficiency")(_on_e(resource_efficiency_frame))
district_growth_momentum = writes_table("gold.district_growth_momentum", "district", "academic_year")(
    _on_e(district_growth_momentum_frame))
enrollment_vs_performance = writes_table("gold.enrollment_vs_performance")(_on_e(enrollment_vs_performance_frame))
early_warning = writes_table("gold.early_warning")(_on_e(early_warning_frame))
growth_features = _on_e(growth_features_frame)
risk_labels = _on_e(risk_labels_frame)
rule_violations = _on_e(rule_violations_frame)
high_performing_schools = writes_table("gold.high_performing_schools")(
    _on_e(lambda e: high_performing_frame(school_performance_frame(e))))
dropout_risk = writes_table("gold.dropout_risk")(_on_e(lambda e: dropout_risk_frame(school_metrics_frame(e))))
school_score = _on_e(lambda e: school_score_frame(school_metrics_frame(e)))
school_ranking = writes_table("gold.school_ranking")(
    _on_e(lambda e: school_ranking_frame(school_score_frame(school_metrics_frame(e)))))
learning_trajectory = writes_table("gold.learning_trajectory")(
    _on_e(lambda e: learning_trajectory_frame(school_improvement_frame(e))))
enrollment_vs_target = _on_e(lambda e: enrollment_vs_target_frame(yearly_enrollment_frame(e)))
enrollment_importance = writes_table("gold.enrollment_importance")(
    _on_e(lambda e: enrollment_importance_frame(growth_features_frame(e))))
dropout_importance = writes_table("gold.dropout_importance")(
    _on_e(lambda e: dropout_importance_frame(risk_labels_frame(e))))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_profile_frame(_raw(spark, data_dir))


def grade_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return grade_medians_approx_frame(_raw(spark, data_dir))


# --------------------------------------------------------------------------- weekly run

# Gold tables of the weekly run, in build order, with the function that builds each
# from the cleaned enrolment rows.
GOLD_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "yearly_enrollment": yearly_enrollment_frame,
    "gender_enrollment": gender_enrollment_frame,
    "grade_enrollment": grade_enrollment_frame,
    "district_enrollment": district_enrollment_frame,
    "average_score_by_year": score_by_year_frame,
    "pass_rate_by_district": pass_rate_by_district_frame,
    "attendance_vs_performance": attendance_vs_performance_frame,
    "learning_growth_by_year": growth_by_year_frame,
    "skill_index_by_district": skill_by_district_frame,
    "school_performance": school_performance_frame,
    "high_performing_schools": lambda e: high_performing_frame(school_performance_frame(e)),
    "dropout_risk": lambda e: dropout_risk_frame(school_metrics_frame(e)),
    "school_stability": school_stability_frame,
    "school_improvement_vs_decline": school_improvement_frame,
    "remedial_impact": remedial_impact_frame,
    "district_performance_gap": district_performance_gap_frame,
    "urban_rural_comparison": district_profile_frame,
    "resource_efficiency": resource_efficiency_frame,
    "district_growth_momentum": district_growth_momentum_frame,
    "enrollment_vs_performance": enrollment_vs_performance_frame,
    "learning_trajectory": lambda e: learning_trajectory_frame(school_improvement_frame(e)),
    "early_warning_indicators": early_warning_frame,
    "school_ranking": lambda e: school_ranking_frame(school_score_frame(school_metrics_frame(e))),
    "enrollment_feature_importance": lambda e: enrollment_importance_frame(growth_features_frame(e)),
    "dropout_features": lambda e: dropout_importance_frame(risk_labels_frame(e)),
}


def run_stage(name: str, step: Callable[[], object], retries: int = 2):
    """Run one stage, retrying a failure up to ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
    raise RuntimeError(name)


def refresh_analytics(spark: SparkSession, csv_dir: str, root: str, retries: int = 2) -> DataFrame:
    """Weekly run: ingest the CSV folder, clean into silver, then overwrite every
    gold table from silver; each stage starts after the previous one succeeded.
    Returns ``(table_name, row_count)`` per gold table, counted from the
    written tables."""
    raw_path = f"{root}/raw_enrollment"
    run_stage("ingest", lambda: ingest_enrollment(spark, csv_dir, raw_path), retries)
    silver_path = f"{root}/silver_enrollment"
    run_stage("clean", lambda: write_compacted(
        clean_frame(spark.read.parquet(raw_path).select(*COLUMNS)), silver_path), retries)

    def build_marts() -> None:
        silver = spark.read.parquet(silver_path).select(*COLUMNS)
        for name, build in GOLD_TABLES.items():
            build(silver).write.mode("overwrite").parquet(f"{root}/gold/{name}")

    run_stage("marts", build_marts, retries)
    counts = [spark.read.parquet(f"{root}/gold/{name}")
              .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in GOLD_TABLES]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
