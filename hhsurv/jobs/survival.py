"""Kaplan-Meier jobs: staying in school against completed years of schooling.

Subjects are the analysis rows (one per study child and parent match) with
time = years_school and event = dropout. All fits are unweighted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import labelled, top_coded
from ..operators.kaplan_meier import CURVE_COLUMNS, km_at_times, km_curve, step_plot_table, survival_pairs
from ..operators.log_rank import log_rank_tests
from ..plans.household import LANGUAGE_LABELS
from ..plans.study import Study

# Years of schooling at which the overall curve is read.
REPORT_TIMES = list(range(1, 14))
# Birth orders at or above this are pooled into one stratum.
BIRTH_ORDER_CAP = 6


def _subjects(study: Study, with_order: bool = False) -> DataFrame:
    return survival_pairs(study.caretaker_rows(with_order), "years_school", "dropout")


def survival_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """(time, event) per analysis row; fails on an event code other than 0, 1 or null."""
    return _subjects(Study.from_dir(spark, data_dir)).select("child_id", "time", "event", "complete")


def km_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall curve with Greenwood errors and 95% limits."""
    subjects = _subjects(Study.from_dir(spark, data_dir)).filter("complete")
    return km_curve(subjects)


def km_overall_at_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall curve read at 1..13 years of schooling."""
    return km_at_times(km_overall(spark, data_dir), REPORT_TIMES)


def _stratified(subjects: DataFrame, stratum) -> DataFrame:
    s = subjects.filter("complete").withColumn("stratum", stratum)
    return km_curve(s, ["stratum"]).select("stratum", *CURVE_COLUMNS)


def km_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """One curve per home language."""
    return _stratified(_subjects(Study.from_dir(spark, data_dir)), labelled("language", LANGUAGE_LABELS))


def km_by_caretaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """One curve per caretaker class."""
    return _stratified(_subjects(Study.from_dir(spark, data_dir)), F.col("caretaker"))


def km_by_birth_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """One curve per birth order."""
    subjects = _subjects(Study.from_dir(spark, data_dir), with_order=True)
    return _stratified(subjects, F.col("birth_order").cast("string"))


def km_by_birth_order_top_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One curve per birth-order group, orders of 6 or more pooled."""
    subjects = _subjects(Study.from_dir(spark, data_dir), with_order=True)
    return _stratified(subjects, top_coded("birth_order", BIRTH_ORDER_CAP))


def _fit_strata(subjects: DataFrame, include_overall: bool, order_cap: int | None = None) -> DataFrame:
    """Subjects repeated once per fit, with that fit's stratum label; birth orders from a cap on are pooled."""
    order = top_coded("birth_order", order_cap) if order_cap else F.col("birth_order").cast("string")
    fits = [
        F.struct(F.lit("language").alias("fit"), labelled("language", LANGUAGE_LABELS).alias("stratum")),
        F.struct(F.lit("caretaker").alias("fit"), F.col("caretaker").alias("stratum")),
        F.struct(F.lit("birth_order").alias("fit"), order.alias("stratum")),
    ]
    if include_overall:
        fits.insert(0, F.struct(F.lit("overall").alias("fit"), F.lit("all").alias("stratum")))
    return subjects.filter("complete").select("time", "event", F.explode(F.array(*fits)).alias("f")).select(
        "time", "event", "f.fit", "f.stratum"
    )


def km_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language, caretaker and birth-order fits in one long table, from one scan and one shuffle."""
    subjects = _subjects(Study.from_dir(spark, data_dir), with_order=True)
    return km_curve(_fit_strata(subjects, False), ["fit", "stratum"])


def survival_curve_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank tests: do languages, caretaker classes or birth orders differ in how long children stay?"""
    subjects = _subjects(Study.from_dir(spark, data_dir), with_order=True)
    return log_rank_tests(_fit_strata(subjects, False, BIRTH_ORDER_CAP))


def study_curves(analysis: DataFrame) -> DataFrame:
    """The overall curve and the three stratified fits of an analysis table, in one long table."""
    subjects = survival_pairs(analysis, "years_school", "dropout")
    return km_curve(_fit_strata(subjects, True), ["fit", "stratum"])


def km_at_times_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language, caretaker and birth-order curves each read at 1..13 years of schooling."""
    subjects = _subjects(Study.from_dir(spark, data_dir), with_order=True)
    curves = km_curve(_fit_strata(subjects, False), ["fit", "stratum"])
    return km_at_times(curves, REPORT_TIMES, ["fit", "stratum"])


def km_plot_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-plot table behind the overall and the three stratified curves."""
    subjects = _subjects(Study.from_dir(spark, data_dir), with_order=True)
    curves = km_curve(_fit_strata(subjects, True), ["fit", "stratum"])
    return step_plot_table(curves, ["fit", "stratum"])
