"""Document quality from a regularised quadratic discriminant.

Each text is reduced to a dozen statistics (length, repetition, capitals,
symbols), transformed so that they are roughly normal.  Per class the mean and
the covariance of these vectors are estimated; each covariance is shrunk toward
the pooled one and then toward its diagonal, which keeps it invertible with few
labels or constant statistics.  A text's score is the probability of the good
class: the difference of the two log densities, whose Mahalanobis terms use
Cholesky factors computed once per model.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .tables import read_table

SYMBOLS = "!#$%&*+/<=>@[]^_{|}~"
STATISTICS = ("words", "word_length", "distinct_words", "repeated_neighbours", "capital_words", "symbols",
              "digits", "punctuation", "line_words", "worst_repetition", "worst_capitals", "worst_symbols")
BLOCK_WORDS = 40
KEEP_FROM = 0.7


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text, in the order of ``STATISTICS``.

    Shares go through a square root and counts through a logarithm.  The last
    three are the highest share over blocks of 40 words, because a text may be
    poor only in part; the last block covers the final 40 words.  A null text counts as empty; an empty text gives zeros.
    """
    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    size = len(text)
    same = list(map(eq, words, islice(words, 1, None)))
    capitals = [w.isupper() and len(w) > 1 for w in words]
    symbols = sum(map(text.count, SYMBOLS))
    worst = [0.0, 0.0, 0.0]
    if n > BLOCK_WORDS:
        edges = [*range(0, n - BLOCK_WORDS, BLOCK_WORDS), n - BLOCK_WORDS]
        worst[0] = max(sum(same[i:i + BLOCK_WORDS]) for i in edges) / BLOCK_WORDS
        worst[1] = max(sum(capitals[i:i + BLOCK_WORDS]) for i in edges) / BLOCK_WORDS
        if symbols:
            blocks = (" ".join(words[i:i + BLOCK_WORDS]) for i in edges)
            worst[2] = max(sum(map(b.count, SYMBOLS)) / len(b) for b in blocks)
    else:
        worst = [sum(same) / n, sum(capitals) / n, symbols / size]
    return [
        np.log1p(n), np.log(size / n), np.log1p(len(set(words))) / np.log1p(n), np.sqrt(sum(same) / n),
        np.sqrt(sum(capitals) / n), np.sqrt(symbols / size), np.sqrt(sum(map(text.count, "0123456789")) / size),
        np.sqrt(sum(map(text.count, ".,;:?")) / size), np.log1p(n / (text.count("\n") + 1)), *np.sqrt(worst),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): log prior, mean, inverse Cholesky factor and log determinant."""

    log_prior: tuple[float, float]
    means: np.ndarray
    inverse_factors: np.ndarray
    log_dets: tuple[float, float]
    softness: float

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        density = []
        for k in (0, 1):
            z = (vectors - self.means[k]) @ self.inverse_factors[k].T
            density.append(self.log_prior[k] - 0.5 * (np.einsum("ij,ij->i", z, z) + self.log_dets[k]))
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / self.softness, -500, 500)))


def model_from_moments(counts, sums, products, to_pooled: float = 0.5, to_diagonal: float = 0.2,
                       ridge: float = 1e-4, softness: float = 4.0) -> QualityModel:
    """The model of two classes from their row counts, sums and sums of products.

    The log density difference is divided by ``softness``, since the statistics
    are not independent and the plain difference is overconfident.  With fewer
    than two labelled rows of a class there is nothing to tell apart, and every
    score is the share of the good class (one half without labels).
    """
    counts, d = np.asarray(counts, float), len(STATISTICS)
    share = np.log((counts + 1) / (counts.sum() + 2))
    if counts.min() < 2:
        return QualityModel(tuple(share), np.zeros((2, d)), np.zeros((2, d, d)), (0.0, 0.0), 1.0)
    means = sums / counts[:, None]
    covs = products / counts[:, None, None] - np.einsum("ki,kj->kij", means, means)
    pooled = np.einsum("k,kij->ij", counts / counts.sum(), covs)
    factors, dets = [], []
    for cov in covs:
        cov = (1 - to_pooled) * cov + to_pooled * pooled
        cov = (1 - to_diagonal) * cov + to_diagonal * np.diag(np.diag(cov)) + ridge * np.eye(d)
        low = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(low))
        dets.append(2 * float(np.log(np.diag(low)).sum()))
    return QualityModel(tuple(share), means, np.array(factors), tuple(dets), softness)


def fit_quality_model(labelled: DataFrame) -> QualityModel:
    """Fit on all rows of ``labelled`` (statistics, quality); rows whose quality is not 0 or 1 are left out.

    Spark adds up the moments; only two small matrices reach the driver.
    """
    d = len(STATISTICS)

    def moments(batches):
        total = np.zeros((2, d + 1, d + 1))
        for b in batches:
            x = np.column_stack([np.ones(len(b)), np.vstack(b["statistics"])]) if len(b) else np.zeros((0, d + 1))
            for k in (0, 1):
                own = x[b["quality"].to_numpy() == k]
                total[k] += own.T @ own
        at = np.arange(total.size)
        yield pd.DataFrame({"cell": at, "value": total.ravel()})

    cells = (labelled.where("quality in (0, 1)").select(F.col("quality").cast("int"), "statistics")
             .mapInPandas(moments, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect())
    total = np.zeros(2 * (d + 1) ** 2)
    for r in cells:
        total[r["cell"]] = r["value"]
    total = total.reshape(2, d + 1, d + 1)
    return model_from_moments(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """Probability (0 to 1) that a text is of the good class; null and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(texts.map(text_statistics).tolist()).reshape(-1, len(STATISTICS))))

    return score(text)


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def model_for(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents that are not held out.

    Texts are reduced to their statistics before the join, so no text is moved.
    """
    known = labels.select("doc_id", "quality").where(~is_held_out())
    return fit_quality_model(documents.select("doc_id", statistics_of("text").alias("statistics")).join(known, "doc_id"))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.7."""
    documents = read_table(spark, base_dir, "documents")
    model = model_for(documents, read_table(spark, base_dir, "labels"))
    scored = documents.select("doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
