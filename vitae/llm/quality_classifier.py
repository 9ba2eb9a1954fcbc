"""A quality score from simple document statistics.

Each text is reduced to a dozen numbers.  Random Fourier features turn them into
coordinates in which a linear model acts like one with a Gaussian kernel.  The model is a
ridge regression: tasks sum their share of the normal equations, and one small system is
solved.  Isotonic regression on other labelled texts then maps its output to the share of
good texts at that output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitae.llm.hashing import STEP, count_between, distinct, small_batches, split_words
from vitae.llm.labels import is_held_out, labelled_sample
from vitae.session import work_dir

#: Groups of ASCII characters whose share in a text is a statistic.
CHARACTERS = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "stops": ".,;:",
    "marks": "!?",
    "bars": "|",
    "symbols": "#*$%&<>@~^=+_{}[]\\/",
    "lines": "\n",
}
DIMENSIONS = 256
SUMS = 16  #: partial sums of the normal equations


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text; null texts are like empty ones."""
    words = split_words(texts, fold=False)
    data, n_bytes, n_words = words.data[:-8], np.diff(words.offsets), np.diff(words.at)
    columns = [np.log1p(n_words), np.log1p(n_bytes) - np.log1p(n_words)]
    for characters in CHARACTERS.values():
        member = np.zeros(256, bool)
        member[list(characters.encode())] = True
        columns.append(np.sqrt(count_between(member[data], words.offsets) / np.maximum(n_bytes, 1)))

    owners, hashes = words.owners().astype(np.uint64), words.hashes()
    n = max(len(hashes) - 1, 0)
    pairs = (hashes[:n] * STEP + hashes[1:])[owners[:n] == owners[1:]] if n else hashes
    pair_owners = owners[:n][owners[:n] == owners[1:]] if n else owners
    for values, of in ((hashes, owners), (pairs, pair_owners)):
        # The text's position in the upper bits keeps the values of each text together.
        kinds = distinct((of << np.uint64(40)) | (values >> np.uint64(24))) >> np.uint64(40)
        total = np.bincount(of.astype(np.int64), minlength=len(texts))
        columns.append(np.bincount(kinds.astype(np.int64), minlength=len(texts)) / np.maximum(total, 1))
    return np.stack(columns, axis=1).astype(float)


class FourierFeatures:
    """Coordinates in which a linear model acts like one with a Gaussian kernel."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, width: float = 3.0, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.maximum(spread, 1e-6)
        self.directions = draw.normal(scale=1 / width, size=(len(mean), DIMENSIONS))
        self.phases = draw.uniform(0, 2 * np.pi, DIMENSIONS)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / DIMENSIONS) * np.cos(scaled @ self.directions + self.phases)
        return np.column_stack((waves, np.ones(len(rows))))


def ridge_weights(measured: DataFrame, expand: FourierFeatures, penalty: float = 1e-3) -> np.ndarray:
    """Solves the normal equations that the tasks have summed over ``measured`` (stats, label)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((DIMENSIONS + 1, DIMENSIONS + 2))
        for batch in batches:
            z = expand(np.array(batch["stats"].to_pylist(), float).reshape(batch.num_rows, -1))
            total += z.T @ np.column_stack((z, batch["label"].to_numpy()))
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], "binary")})

    parts = measured.select("stats", "label").repartition(SUMS).mapInArrow(run, "total binary").collect()
    total = sum(np.frombuffer(p.total).reshape(DIMENSIONS + 1, DIMENSIONS + 2) for p in parts)
    rows = max(total[-1, -2], 1)
    return np.linalg.solve(total[:, :-1] + penalty * rows * np.eye(DIMENSIONS + 1) / DIMENSIONS, total[:, -1])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The never-falling sequence nearest to ``values``, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1], last[2] = last[1] + w, last[2] + n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def train(sample: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to quality scores between 0 and 1.

    ``sample`` (doc_id, text, label) is a bounded set of labelled texts.  Four fifths fit
    the ridge regression, the rest the calibration.  Without labelled texts every score
    is 0.5.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            stats = pa.array(list(statistics(batch["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "label": batch["label"], "stats": stats})

    spark = sample.sparkSession
    folder = work_dir(spark, "quality-sample")
    columns = sample.select("doc_id", "label", "text")
    columns.mapInArrow(measure, "doc_id long, label int, stats array<double>").write.parquet(folder)
    measured = spark.read.parquet(folder).withColumn("fits", F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(5)) > 0)
    fits = measured.filter("fits")

    size = statistics(pa.array(["a"])).shape[1]
    moments = [f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]
    row = fits.agg(*moments).first()
    if row[0] is None:
        return lambda texts: np.full(len(texts), 0.5)
    expand = FourierFeatures(np.array(row[:size], float), np.array(row[size:], float))
    weights = ridge_weights(fits, expand)

    def outputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = expand(np.array(batch["stats"].to_pylist(), float).reshape(batch.num_rows, -1))
            yield pa.RecordBatch.from_pydict({"step": np.round(z @ weights, 3), "label": batch["label"]})

    rest = measured.filter("not fits").select("stats", "label").mapInArrow(outputs, "step double, label int")
    steps = rest.groupBy("step").agg(F.avg("label").alias("share"), F.count("*").alias("n")).orderBy("step").collect()
    if not steps:
        return lambda texts: np.clip(expand(statistics(texts)) @ weights, 0, 1)
    at = np.array([s.step for s in steps])
    level = isotonic(np.array([s.share for s in steps]), np.array([s.n for s in steps]))

    def score(texts: pa.Array) -> np.ndarray:
        output = expand(statistics(texts)) @ weights
        # A little of the raw output keeps the order of texts within a level.
        return 0.98 * np.interp(output, at, level) + 0.02 * np.clip(output, 0, 1)

    return score


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text; other columns are ignored).

    ``labels`` (doc_id, quality) marks good texts with 1; held-out rows are not learned
    from.  Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on).  Null texts score like empty ones; repeated rows are scored one by
    one; no documents give no rows.
    """
    score = train(labelled_sample(docs, labels, "quality"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": score(batch["text"])})

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", predicted.alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every row of the documents table."""
    read = spark.read.parquet
    return score_quality(read(f"{folder}/documents.parquet"), read(f"{folder}/labels.parquet"))
