"""The whole study from raw survey files to curves and model, in one run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.cox import CoxModel
from ..plans.study import Study
from ..session import output_root
from ..sources.delimited import DWELLING, ROSTER, FileLayout, parse_files, read_lines, write_parsed
from .household import pruned_analysis
from .model import coefficient_table, model_design
from .survival import study_curves


def schooling_study_from_files(
    spark: SparkSession, roster_path: str, dwelling_path: str, out_dir: str | None = None
) -> DataFrame:
    """Survival curves of the children in raw person and dwelling files (paths may hold wildcards).

    Also writes, under out_dir (default: a new folder under the output root):
    `roster`, `dwelling` and their `_quarantine` with a reason per line,
    `analysis_rows` with every column, `analysis` pruned of columns with missing
    values, `cox_coefficients` and `curves`. Later steps read what earlier ones wrote.
    """
    out = out_dir or f"{output_root(spark)}/study-{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    def parsed(path: str, layout: FileLayout) -> DataFrame:
        table, _ = write_parsed(parse_files(read_lines(spark, path, layout), layout), layout, out)
        return spark.read.parquet(table).select(*layout.names)

    study = Study(parsed(roster_path, ROSTER), parsed(dwelling_path, DWELLING))
    analysis = written(study.analysis, "analysis_rows")
    written(pruned_analysis(analysis), "analysis")
    design, names = model_design(analysis)
    written(coefficient_table(spark, CoxModel().fit(design, names)), "cox_coefficients")
    return written(study_curves(analysis), "curves")
