"""Jobs for the preparation stages and their descriptive summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.aggregates import share
from ..functions.columns import labelled, top_coded
from ..operators.estimates import weighted_rates
from ..operators.profile import drop_null_columns
from ..plans import household as hh
from ..plans.study import Study
from ..session import stored
from ..sources.tables import read_dwellings


def housing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adequate-dwelling flag per household (one row per distinct household and flag)."""
    return hh.housing_quality(read_dwellings(spark, data_dir)).select("hhid", "adv_housing")


def person_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recoded roster with ids, 0/1 flags and the housing flag."""
    return Study.from_dir(spark, data_dir).features


def child_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study children."""
    study = Study.from_dir(spark, data_dir)
    return hh.child_sample(study.features).select(*hh.CHILD_SAMPLE_COLUMNS)


def schooling_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Never-started, delayed and dropout flags per study child."""
    return Study.from_dir(spark, data_dir).children.select(
        "child_id", "years_school", "enrolled_school", "age",
        "never_started_school", "delayed_school", "dropout",
    )


def birth_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each study child among the household's study children, oldest first."""
    children = Study.from_dir(spark, data_dir).children
    return hh.with_birth_order(children).select("child_id", "hhid", "age", "survey_line", "birth_order")


def birth_order_top_coded(spark: SparkSession, data_dir: str, cap: int = 6) -> DataFrame:
    """Birth order with orders at or above `cap` pooled into one 'cap+' group."""
    children = Study.from_dir(spark, data_dir).children
    return hh.with_birth_order(children).select(
        "child_id", "birth_order", top_coded("birth_order", cap).alias("birth_order_group")
    )


def twin_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study children sharing household and full birth date with another study child."""
    children = Study.from_dir(spark, data_dir).children
    return hh.with_twin_flag(children).select("child_id", "hhid", *hh.BIRTH_DATE, "twins")


def _parent_output(table: DataFrame, role: str) -> DataFrame:
    return table.select(
        f"{role}_id", f"{role}_present", *[f"{role}_{a}" for a in hh.PARENT_ATTRIBUTES]
    )


def mother_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per referenced mother with her nine attributes."""
    return _parent_output(Study.from_dir(spark, data_dir).mothers, "mother")


def father_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per referenced father with his nine attributes."""
    return _parent_output(Study.from_dir(spark, data_dir).fathers, "father")


def caretaker_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study child with both parents attached and the caretaker class."""
    rows = Study.from_dir(spark, data_dir).caretaker_rows()
    return rows.select(
        "child_id", "hhid", "mother_id", "father_id", "mother_present", "father_present", "caretaker"
    )


def caretaker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per caretaker class."""
    rows = Study.from_dir(spark, data_dir).caretaker_rows()
    return rows.groupBy("caretaker").agg(F.count(F.lit(1)).alias("n_rows"))


def _proxy_output(table: DataFrame, prefix: str) -> DataFrame:
    return table.select("hhid", *[f"{prefix}_{c}" for c in hh.PROXY_COLUMNS])


def female_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in mother per household, from its females aged 14 or more."""
    return _proxy_output(Study.from_dir(spark, data_dir).female_proxy, "femcare")


def male_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in father per household, from its males aged 14 or more."""
    return _proxy_output(Study.from_dir(spark, data_dir).male_proxy, "mencare")


PARENT_FILLED = [f"{r}_{a}" for r in ("mother", "father") for a in hh.PARENT_ATTRIBUTES]


def parent_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows with parent attributes filled from the household stand-ins."""
    rows = Study.from_dir(spark, data_dir).imputed_rows()
    return rows.select(
        "child_id", "hhid", "caretaker", *PARENT_FILLED,
        "no_females", "no_males", "femcare_present", "mencare_present",
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each filled parent column, rows whose value came from the parent, a stand-in, or nowhere.

    One pass computes all counters as conditional counts; the single result
    row is then unpivoted, so the data itself is never multiplied.
    """
    rows = Study.from_dir(spark, data_dir).imputed_rows()
    sources = ["own", "same_sex_proxy", "opposite_sex_proxy", "none"]
    counters, labels = [], []
    for role, same, other in (("mother", "femcare", "mencare"), ("father", "mencare", "femcare")):
        for a in hh.PARENT_ATTRIBUTES:
            own, s, o = F.col(f"own_{role}_{a}"), F.col(f"{same}_{a}"), F.col(f"{other}_{a}")
            conds = [
                own.isNotNull(),
                own.isNull() & s.isNotNull(),
                own.isNull() & s.isNull() & o.isNotNull(),
                own.isNull() & s.isNull() & o.isNull(),
            ]
            for src, cond in zip(sources, conds):
                alias = f"c{len(counters)}"
                counters.append(F.count_if(cond).alias(alias))
                labels.append((f"{role}_{a}", src, alias))
    wide = rows.agg(*counters)
    stack = "stack({n}, {body}) as (column_name, source, n_rows)".format(
        n=len(labels),
        body=", ".join(f"'{c}', '{s}', {alias}" for c, s, alias in labels),
    )
    return wide.selectExpr(stack).filter(F.col("n_rows") > 0).select(
        "column_name", "source", F.col("n_rows").cast("bigint")
    )


def _flag_counts(df: DataFrame, outcomes: list[str], rows_label: str) -> DataFrame:
    aggs = []
    for o in outcomes:
        aggs += [
            F.count_if(F.col(o) == 1).alias(f"{o}__one"),
            F.count_if(F.col(o) == 0).alias(f"{o}__zero"),
            F.count_if(F.col(o).isNull()).alias(f"{o}__null"),
        ]
    body = ", ".join(f"'{o}', '{rows_label}', `{o}__one`, `{o}__zero`, `{o}__null`" for o in outcomes)
    return df.agg(*aggs).selectExpr(
        f"stack({len(outcomes)}, {body}) as (outcome, rows, n_one, n_zero, n_null)"
    )


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of 1, 0 and missing per child outcome and household flag."""
    study = Study.from_dir(spark, data_dir)
    children = hh.with_twin_flag(study.children)
    child_part = _flag_counts(
        children, ["never_started_school", "delayed_school", "dropout", "twins", "adv_housing"], "child"
    )
    analysis_part = _flag_counts(study.imputed_rows(), ["no_females", "no_males"], "analysis")
    return child_part.unionByName(analysis_part).select(
        "outcome", "rows", *[F.col(c).cast("bigint") for c in ("n_one", "n_zero", "n_null")]
    )


def _dropout_shares(df: DataFrame, by: str) -> DataFrame:
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("dropout").alias("n_known"),
        F.count_if(F.col("dropout") == 1).alias("n_dropout"),
    ).withColumn("dropout_share", share(F.col("n_dropout"), F.col("n_known")))


def dropout_rates_by_caretaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of study children who left school, per caretaker class (unweighted)."""
    rows = Study.from_dir(spark, data_dir).caretaker_rows()
    return _dropout_shares(rows, "caretaker")


def dropout_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of study children who left school, per department of birth (unweighted)."""
    return _dropout_shares(Study.from_dir(spark, data_dir).children, "dpto_born")


# Column order of the analysis table before pruning.
ANALYSIS_COLUMNS = (
    ["child_id", "never_started_school", "years_school", "enrolled_school", "delayed_school", "age",
     "dropout", "upm", "nvivi", "nhoga", "dpto", "area", "sex", "language", "hh_relation",
     "line_mother", "line_father", "level_grade_father", "level_grade_mother", "birth_day",
     "birth_month", "birth_year", "literacy", "reason_not_enrolled", "dpto_born", "area_born",
     "survey_line", "fex", "hhid", "mother_id", "father_id", "female", "guarani", "spanish",
     "bilingual", "illiterate", "adv_housing", "child_present", "birth_order", "twins",
     "mother_present"]
    + [f"mother_{a}" for a in hh.PARENT_ATTRIBUTES]
    + ["father_present"]
    + [f"father_{a}" for a in hh.PARENT_ATTRIBUTES]
    + ["caretaker"]
    + [f"femcare_{a}" for a in hh.PARENT_ATTRIBUTES] + ["femcare_present"]
    + [f"mencare_{a}" for a in hh.PARENT_ATTRIBUTES] + ["mencare_present"]
    + ["no_females", "no_males"]
)
# Columns kept even when they hold missing values; they move to the end.
ANALYSIS_KEEP = ["hh_relation", "line_mother", "line_father", "level_grade_father",
                 "level_grade_mother", "survey_line", "mother_id", "father_id"]


def analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation as one table: columns with any missing value pruned, language labelled."""
    return pruned_analysis(Study.from_dir(spark, data_dir).analysis)


def pruned_analysis(analysis: DataFrame) -> DataFrame:
    """The analysis rows without columns that hold a missing value, language labelled.

    One aggregate finds those columns (a single row reaches the driver); the
    keep-list columns stay and move to the end. The rows are stored, so that the
    joins behind them run once for both.
    """
    rows = analysis.select(*ANALYSIS_COLUMNS)
    rows = stored(rows.withColumn("language", labelled("language", hh.LANGUAGE_LABELS)))
    return drop_null_columns(rows, ANALYSIS_KEEP)


def population_school_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted totals and rates of the three schooling outcomes, by area and department, with errors.

    Sampling errors treat each primary sampling unit as one draw. Children are
    summed per unit first, so everything later handles a few rows per unit.
    """
    children = hh.with_schooling_outcomes(hh.child_sample(Study.from_dir(spark, data_dir).recoded))
    return weighted_rates(
        children, ["dropout", "never_started_school", "delayed_school"], ["area", "dpto"], unit="upm", weight="fex"
    )
