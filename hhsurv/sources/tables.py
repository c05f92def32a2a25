"""Typed survey tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Person roster columns in their stored order and types.
PERSON_SCHEMA = [
    ("upm", "bigint"), ("nvivi", "bigint"), ("nhoga", "bigint"), ("l02", "bigint"),
    ("dpto", "int"), ("area", "int"), ("p02", "int"), ("p03", "int"), ("p06", "int"),
    ("p05m", "bigint"), ("p05p", "bigint"), ("p08d", "int"), ("p08m", "int"), ("p08a", "int"),
    ("p10a", "int"), ("p10z", "int"), ("ed01", "string"), ("ed02", "string"),
    ("ed08", "string"), ("ed10", "string"), ("anoest", "string"), ("npad", "string"),
    ("nmad", "string"), ("fex", "double"),
]

# Dwelling file columns in their stored order and types.
DWELLING_SCHEMA = [
    ("upm", "bigint"), ("nvivi", "bigint"), ("nhoga", "bigint"),
    ("v03", "int"), ("v04", "int"), ("v05", "int"),
]

HOUSEHOLD_KEY = ["upm", "nvivi", "nhoga"]
PERSON_KEY = HOUSEHOLD_KEY + ["l02"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def read_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dwellings")


def read_survey_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_lines")
