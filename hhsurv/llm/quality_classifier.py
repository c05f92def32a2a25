"""Quality scores by regularised quadratic discriminant analysis."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hhsurv.llm.near_duplicates import shingle_sets
from hhsurv.llm.spans import SpanHash, Texts, texts
from hhsurv.session import checkpoint_root
from hhsurv.sources.tables import read_table

#: Byte groups whose share of a text is a statistic.
BYTE_GROUPS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>=_{}[]\\^~@/",
    "exclamations": b"!?",
    "sentence_ends": b".",
    "commas": b",;:",
    "line_ends": b"\n",
}
STATISTICS = ["words", "word_length", *BYTE_GROUPS, "distinct_words", "repeated_neighbours", "distinct_triples"]


def text_statistics(run: Texts) -> np.ndarray:
    """One row of STATISTICS for each text: logarithms of sizes, square roots of shares."""
    starts, ends, bounds = run.words()
    number, size = np.diff(bounds), np.diff(run.bounds)
    total = lambda mask, edges: np.diff(np.append(0, np.cumsum(mask))[edges])
    columns = [np.log1p(number), np.log1p(total(ends - starts, bounds) / np.maximum(number, 1))]
    for members in BYTE_GROUPS.values():
        group = np.zeros(256, bool)
        group[list(members)] = True
        columns.append(np.sqrt(total(group[run.data], run.bounds) / np.maximum(size, 1)))
    words = SpanHash.of_bytes(run.data).spans(starts, ends)
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    triples = np.array([len(s) for s in shingle_sets(run, 3)])
    columns += [np.sqrt(x / np.maximum(n, 1)) for x, n in ((distinct, number), (total(same, bounds), number), (triples, np.maximum(number - 2, 1)))]
    return np.column_stack(columns).astype(float)


def with_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and the text's statistics (array of double), one row for each row of docs; null counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in texts(batch.column(1)):
                values = text_statistics(run)
                offsets = np.arange(len(run) + 1, dtype=np.int32) * values.shape[1]
                yield pa.record_batch(
                    [batch.column(0).slice(run.first_row, len(run)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))],
                    [id_column, "statistics"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(measure, f"`{id_column}` {kind}, statistics array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussian classes over scaled statistics, each with its mean and the Cholesky factor of its covariance."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def fit(cls, moments: list[tuple[int, np.ndarray, np.ndarray]], pooling: float, ridge: float) -> Discriminant:
        """From each class's row count, sums and sums of products.

        A class covariance is drawn towards the pooled one by `pooling`, then
        towards a multiple of the identity by `ridge`, so that it can be factored even if
        a statistic never varies within the class.
        """
        counts = np.array([n for n, _, _ in moments], float)
        means = np.array([s / n for n, s, _ in moments])
        spreads = np.array([p / n - np.outer(m, m) for (n, _, p), m in zip(moments, means, strict=True)])
        centre = np.average(means, axis=0, weights=counts)
        pooled = np.average(spreads, axis=0, weights=counts)
        scale = np.sqrt(np.maximum(np.diag(pooled), 1e-6))
        spreads, pooled = spreads / np.outer(scale, scale), pooled / np.outer(scale, scale)
        drawn = (1 - pooling) * spreads + pooling * pooled
        size = np.trace(drawn, axis1=1, axis2=2)[:, None, None] / len(centre)
        drawn = (1 - ridge) * drawn + ridge * np.maximum(size, 1e-6) * np.eye(len(centre))
        return cls(centre, scale, (means - centre) / scale, np.linalg.cholesky(drawn), np.log(counts / counts.sum()))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of the second class: from Mahalanobis distances and log determinants."""
        scaled, density = (statistics - self.centre) / self.scale, []
        for mean, factor, prior in zip(self.means, self.factors, self.log_priors, strict=True):
            distance = np.square(np.linalg.solve(factor, (scaled - mean).T)).sum(axis=0)
            density.append(prior - distance / 2 - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(labelled: DataFrame, pooling: float = 0.2, ridge: float = 0.02) -> Discriminant | None:
    """Fit on all rows of statistics and label (0 or 1); none if a class has no rows.

    Spark sums the moments; two rows of fixed size reach the driver.
    """
    size = len(STATISTICS)
    at = lambda i: F.col("statistics")[i]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = F.array(*(F.sum(at(i)) for i in range(size)))
    products = F.array(*(F.sum(at(i) * at(j)) for i, j in pairs))
    rows = labelled.where("label in (0, 1)").groupBy("label").agg(F.count("*").alias("n"), sums.alias("sums"), products.alias("products")).collect()
    if len(rows) < 2:
        return None
    moments = []
    for row in sorted(rows):
        product = np.zeros((size, size))
        for (i, j), value in zip(pairs, row.products, strict=True):
            product[i, j] = product[j, i] = value
        moments.append((row.n, np.array(row.sums), product))
    return Discriminant.fit(moments, pooling, ridge)


def score_with(model: Discriminant | None, statistics: Column) -> Column:
    """Score from 0 to 1; 0.5 for every row without a model."""

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.vstack(values))) if len(values) else pd.Series([], dtype=float)

    return score(statistics) if model else F.lit(0.5)


def held_out(id_column: str) -> Column:
    """A fixed fifth of all ids, kept from training to measure the scores on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document by how likely its label is 1, learning from its text's statistics alone.

    labels has the id column and label (0, 1 or null); rows of the held-out fifth
    are not learned from. Returns the id column, held_out and score, one row for each row of docs. A null text
    counts as empty. A row without an id is scored, but never learned from. Repeated ids are learned from once for each
    pair of equal ids.
    """
    checkpoint_root(docs.sparkSession)
    measured = with_statistics(docs, id_column, text_column).checkpoint()
    model = fit_discriminant(measured.join(labels.select(id_column, "label"), id_column).where(~held_out(id_column)))
    return measured.select(id_column, held_out(id_column).alias("held_out"), score_with(model, F.col("statistics")).alias("score"))


def quality_score_report(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document, and whether it is high enough to keep it."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.withColumn("predicted", (F.col("score") >= least).cast("int"))
