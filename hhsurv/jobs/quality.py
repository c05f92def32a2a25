"""Data-quality jobs over the raw roster and dwelling tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.profile import null_profile, text_code_report, value_frequencies
from ..operators.relational import repeated_keys
from ..operators.singling_out import singled_out
from ..sources.tables import HOUSEHOLD_KEY, PERSON_KEY, read_dwellings, read_persons

# Coded person columns whose value sets are profiled.
CODED_COLUMNS = ["p03", "p06", "p10a", "p10z", "ed01", "ed02", "ed08", "ed10"]
# Person columns delivered as text that hold numeric codes.
TEXT_CODED_COLUMNS = ["ed01", "ed02", "ed08", "ed10", "anoest", "npad", "nmad"]

# What neighbours or colleagues commonly know of a person: residence, age, relation to the head, sex, birthplace, language.
KNOWN_TRAITS = ["dpto", "area", "p02", "p03", "p06", "p10a", "p10z", "ed01"]


def roster_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per roster column ('NA' or ' ' text are values, not missing)."""
    return null_profile(read_persons(spark, data_dir))


def code_frequency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per observed value of each coded roster column, missing values left out."""
    return value_frequencies(read_persons(spark, data_dir), CODED_COLUMNS)


def text_code_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text-coded column: unreadable, fractional and unknown-code (99) values."""
    return text_code_report(read_persons(spark, data_dir), TEXT_CODED_COLUMNS)


def duplicate_person_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person keys on two or more roster rows, with their count of distinct rows."""
    persons = read_persons(spark, data_dir)
    return repeated_keys(persons, PERSON_KEY, persons.columns)


def duplicate_dwelling_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household keys on two or more dwelling records, with their count of distinct records."""
    dwellings = read_dwellings(spark, data_dir)
    return repeated_keys(dwellings, HOUSEHOLD_KEY, dwellings.columns)


def dangling_parent_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose mother or father pointer names a roster line missing from their household."""
    persons = read_persons(spark, data_dir)
    pointers = persons.select(
        *PERSON_KEY,
        F.explode(
            F.array(
                F.struct(F.lit("mother").alias("role"), F.col("p05m").alias("pointer")),
                F.struct(F.lit("father").alias("role"), F.col("p05p").alias("pointer")),
            )
        ).alias("p"),
    ).select(*PERSON_KEY, "p.role", "p.pointer")
    pointers = pointers.filter(F.col("pointer").isNotNull() & (F.col("pointer") != 0)).distinct()
    lines = persons.select(*HOUSEHOLD_KEY, F.col("l02").alias("pointer")).distinct()
    return pointers.join(lines, HOUSEHOLD_KEY + ["pointer"], "left_anti").select(
        *PERSON_KEY, "role", "pointer"
    )


def household_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households with persons but no dwelling, dwellings with no persons, and conflicting dwellings."""
    persons = read_persons(spark, data_dir)
    dwellings = read_dwellings(spark, data_dir)
    person_counts = persons.groupBy(*HOUSEHOLD_KEY).agg(F.count(F.lit(1)).alias("n_person_rows"))
    per_record = dwellings.groupBy(*dwellings.columns).agg(F.count(F.lit(1)).alias("__copies"))
    dwelling_counts = per_record.groupBy(*HOUSEHOLD_KEY).agg(
        F.sum("__copies").alias("n_dwelling_rows"), F.count(F.lit(1)).alias("__distinct")
    )
    both = person_counts.join(dwelling_counts, HOUSEHOLD_KEY, "full_outer").fillna(
        {"n_person_rows": 0, "n_dwelling_rows": 0, "__distinct": 0}
    )
    issues = F.filter(
        F.array(
            F.when(F.col("n_dwelling_rows") == 0, F.lit("no_dwelling")),
            F.when(F.col("n_person_rows") == 0, F.lit("no_persons")),
            F.when(F.col("__distinct") >= 2, F.lit("conflicting_dwelling")),
        ),
        lambda x: x.isNotNull(),
    )
    return both.select(
        *HOUSEHOLD_KEY,
        F.explode(issues).alias("issue"),
        F.col("n_person_rows").cast("bigint"),
        F.col("n_dwelling_rows").cast("bigint"),
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whom up to three commonly known traits single out, with the smallest sets that do so.

    For the decision which columns to coarsen or leave out before the roster is shared.
    """
    return singled_out(read_persons(spark, data_dir), PERSON_KEY, KNOWN_TRAITS)
