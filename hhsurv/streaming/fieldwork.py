"""Current figures of every sampling unit while its interviewers' files arrive.

Each accepted roster record becomes entries for the roster lines it speaks of: its
own, and those that its parent pointers name. A dwelling record is an entry of
its household. All figures follow from the distinct entries of a unit.

Each micro-batch writes its new entries, then counts afresh the units that they belong
to. Figures can thus fall as well as rise: a dwelling record or a missing parent
that arrives later settles what was open. Entries are stored by part of
the units, so that a batch reads only the parts it touches. As in the line ingest,
a batch's output stands in a folder named by its number, which a repeated batch replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..plans.household import PERSON_RENAMES, is_study_child, schooling_years
from ..sources.delimited import DWELLING, ROSTER
from ..sources.tables import HOUSEHOLD_KEY, PERSON_KEY
from .roster_stream import LineIngest, start_on_lines

#: Code of the household's head among the relations to the head.
HEAD = 1
#: Parts that the units' entries are stored in.
UNIT_PARTS = 64

ENTRY_COLUMNS = "upm long, nvivi long, nhoga long, line long, record string, head boolean, child boolean, years_known boolean, dwelling boolean"
FIGURE_COLUMNS = (
    "upm long, n_households long, n_persons long, n_no_head long, n_no_dwelling long, "
    "n_conflicts long, n_open_pointers long, n_children long, n_unknown_years long"
)


def _entries(rows: DataFrame, **values) -> DataFrame:
    """Rows with the entry columns; those without a value are null (record, line) or false."""
    missing = {"line": F.lit(None), "record": F.lit(None)}
    schema = StructType.fromDDL(ENTRY_COLUMNS)
    return rows.select(*HOUSEHOLD_KEY, *[
        values.get(f.name, missing.get(f.name, F.lit(False))).cast(f.dataType).alias(f.name) for f in schema[len(HOUSEHOLD_KEY):]
    ])


def record_entries(roster: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Distinct entries of typed roster and dwelling records; those with a missing key part have none.

    A record is told from others by a digest of all its values.
    """
    # -0.0 equals 0.0, but is written differently
    values = [(F.col(c) + F.lit(0.0)).alias(c) if t == "double" else F.col(c) for c, t in ROSTER.columns]
    digest = F.md5(F.to_json(F.struct(*values)))
    keyed = roster.dropna(subset=PERSON_KEY).select(*ROSTER.names, digest.alias("record"), schooling_years().alias("years"))
    keyed = keyed.withColumnsRenamed({k: v for k, v in PERSON_RENAMES.items() if k in keyed.columns})
    child = is_study_child()
    own = F.struct(
        F.col("survey_line").alias("line"), "record", F.coalesce(F.col("hh_relation") == HEAD, F.lit(False)).alias("head"),
        child.alias("child"), (child & F.col("years").isNotNull()).alias("years_known"),
    )
    pointed = [
        F.struct(F.col(c).alias("line"), F.lit(None).cast("string").alias("record"), *[F.lit(False).alias(n) for n in ("head", "child", "years_known")])
        for c in ("line_mother", "line_father")
    ]
    lines = keyed.select(*HOUSEHOLD_KEY, F.inline(F.array(own, *pointed))).where("record is not null or line != 0")
    persons = _entries(lines, **{c: F.col(c) for c in ("line", "record", "head", "child", "years_known")})
    return persons.union(_entries(dwellings.dropna(subset=HOUSEHOLD_KEY), dwelling=F.lit(True))).distinct()


def unit_figures(entries: DataFrame) -> DataFrame:
    """One row per sampling unit with a person: households, persons and children, and what is missing or contradictory.

    Entries are summed up per roster line, then per household, then per unit,
    each time with partial sums before the shuffle.
    """
    lines = entries.distinct().groupBy(*HOUSEHOLD_KEY, "line").agg(
        F.count("record").alias("records"),
        *[F.bool_or(c).alias(c) for c in ("head", "child", "years_known", "dwelling")],
    )
    households = lines.groupBy(*HOUSEHOLD_KEY).agg(
        F.count_if(F.col("records") > 0).alias("persons"),
        F.bool_or("head").alias("head"),
        F.bool_or("dwelling").alias("dwelling"),
        F.count_if(F.col("records") > 1).alias("conflicts"),
        F.count_if(F.col("line").isNotNull() & (F.col("records") == 0)).alias("open_pointers"),
        F.count_if("child").alias("children"),
        F.count_if(F.col("child") & ~F.col("years_known")).alias("unknown_years"),
    )
    return households.where("persons > 0").groupBy("upm").agg(
        F.count("*").alias("n_households"),
        F.sum("persons").alias("n_persons"),
        F.count_if(~F.col("head")).alias("n_no_head"),
        F.count_if(~F.col("dwelling")).alias("n_no_dwelling"),
        *[F.sum(c).alias(f"n_{c}") for c in ("conflicts", "open_pointers", "children", "unknown_years")],
    )


class FieldworkMonitor:
    """foreachBatch handler that keeps the units' entries and figures under `out_dir`."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")
        self.roster = LineIngest(f"{self.out_dir}/roster", ROSTER)
        self.dwellings = LineIngest(f"{self.out_dir}/dwellings", DWELLING)

    def _accepted(self, spark: SparkSession, ingest: LineIngest, batch_id: int) -> DataFrame:
        schema = ", ".join(f"{name} {kind}" for name, kind in ingest.layout.columns)
        return spark.read.schema(schema).parquet(ingest.path("roster", batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        for ingest in (self.roster, self.dwellings):
            ingest(batch, batch_id)
        batch.unpersist()
        new = record_entries(self._accepted(spark, self.roster, batch_id), self._accepted(spark, self.dwellings, batch_id))
        part = F.pmod(F.xxhash64("upm"), F.lit(UNIT_PARTS)).cast("int")
        written = f"{self.out_dir}/entries/batch_id={batch_id}"
        new.withColumn("part", part).repartition("part", "nvivi").write.mode("overwrite").partitionBy("part").parquet(written)

        new = spark.read.schema(f"{ENTRY_COLUMNS}, part int").parquet(written)
        parts = [r.part for r in new.select("part").distinct().collect()]  # at most UNIT_PARTS
        so_far = spark.read.schema(f"{ENTRY_COLUMNS}, batch_id long, part int").parquet(f"{self.out_dir}/entries")
        so_far = so_far.where((F.col("batch_id") <= batch_id) & F.col("part").isin(parts)).drop("batch_id", "part")
        touched = so_far.join(new.select("upm").distinct(), "upm", "left_semi")
        unit_figures(touched).write.mode("overwrite").parquet(f"{self.out_dir}/figures/batch_id={batch_id}")

    def figures(self, spark: SparkSession) -> DataFrame:
        """The latest figures of every unit."""
        every = spark.read.schema(f"{FIGURE_COLUMNS}, batch_id long").parquet(f"{self.out_dir}/figures")
        values = [c for c in every.columns if c not in ("upm", "batch_id")]
        latest = every.groupBy("upm").agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
        return latest.select("upm", "latest.*")


def start_fieldwork_monitor(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_location: str, files_per_batch: int = 1, available_now: bool = True
) -> tuple[StreamingQuery, FieldworkMonitor]:
    """Start the monitor over Parquet files of (file_name, line_no, line) rows landing in source_dir."""
    handler = FieldworkMonitor(out_dir)
    return start_on_lines(spark, source_dir, handler, checkpoint_location, files_per_batch, available_now), handler
