"""A toxicity score learned from confirmed toxic texts and unlabelled ones.

Nobody has confirmed any text as harmless: the unlabelled texts hold toxic ones too.  The
classifier therefore minimises the non-negative risk of positive-unlabelled learning: the
loss of calling unlabelled text toxic, less the part of it that the known share of toxic
texts explains, and never below zero.  Unlabelled text is a random sample of all documents,
whatever their label.  Its share of toxic texts is estimated from the texts themselves, as
the labels don't tell how many toxic texts nobody has confirmed.

Features are the words of a text and the first bytes of each word, which stand for word
stems in any language.  The model is a few thousand weights, so every text is scored
where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitae.llm.hashing import HEAD, STEP, mix, small_batches, split_words
from vitae.llm.labels import SAMPLE_ROWS, document_sample, is_held_out, labelled_sample
from vitae.session import work_dir

STEMS = (4, 5, 6, 7)  #: bytes
STEM_MARKS = np.arange(8, dtype=np.uint64) * STEP
CANDIDATES = 50_000
FEATURES = 2_000
LEAST_TEXTS = 3
PENALTY = 1e-4


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature hashes and the position of their text, one pair of arrays for each kind of feature."""
    words = split_words(texts, letters_only=True)
    owners = words.owners()
    yield owners, words.hashes()
    loads = words.loads()[words.starts]
    for n in STEMS:
        long = words.lengths > n
        yield owners[long], mix((loads[long] & HEAD[n]) ^ STEM_MARKS[n])


class Lookup:
    """Finds the known features of texts."""

    def __init__(self, known: np.ndarray):
        self.known = np.sort(known.astype(np.uint64))
        self.near = np.zeros(1 << 16, bool)
        self.near[self.known >> np.uint64(48)] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Positions of texts and of the known features that they hold, each pair once."""
        pairs = []
        for owners, found in features(texts):
            near = self.near[found >> np.uint64(48)]
            owners, found = owners[near], found[near]
            at = np.minimum(np.searchsorted(self.known, found), max(len(self.known) - 1, 0))
            hit = self.known[at] == found if len(self.known) else np.zeros(0, bool)
            pairs.append(np.unique(owners[hit] * len(self.known) + at[hit]))
        both = np.concatenate(pairs)
        return both // max(len(self.known), 1), both % max(len(self.known), 1)


def frequent_features(positives: DataFrame) -> np.ndarray:
    """The features that most of the confirmed texts share, up to ``CANDIDATES``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = []
            for owners, hashes in features(batch["text"]):
                _, once = np.unique(hashes + owners.astype(np.uint64) * STEP, return_index=True)
                found.append(hashes[once])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"feature": values.view(np.int64), "n": counts})

    counts = positives.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    top = counts.filter(F.col("n") >= LEAST_TEXTS).orderBy(F.desc("n"), "feature").limit(CANDIDATES)
    return top.select("feature").toArrow()["feature"].to_numpy().astype(np.int64).view(np.uint64)


def feature_rows(sample: DataFrame, lookup: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the texts of a bounded sample: which are confirmed, which half they are in, and the pairs of text and known feature.

    Texts with the same features are in the same half.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows, columns = lookup(batch["text"])
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(1, batch.num_rows))
            held = [part.astype(np.int32).tobytes() for part in np.split(columns[order], cuts)]
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "held": pa.array(held, "binary")})

    table = sample.select("label", "text").mapInArrow(run, "label int, held binary").toArrow()
    held = [np.frombuffer(x, np.int32) for x in table["held"].to_pylist()]
    rows = np.repeat(np.arange(len(held)), [len(x) for x in held])
    half = np.array([crc32(x) % 2 == 1 for x in held], bool)
    return table["label"].to_numpy() == 1, half, rows, np.concatenate([*held, np.empty(0, np.int32)])


def fit(toxic: np.ndarray, harmless: np.ndarray, rows: np.ndarray, columns: np.ndarray, n: int, steps: int = 600):
    """Weights of ``n`` features and a bias that minimise the non-negative risk plus a penalty on large weights.

    ``toxic`` and ``harmless`` say how much each text counts as an example of either kind.
    A text can count less than nothing as a harmless one, but all together can't.
    """
    weights, bias, rate = np.zeros(n), np.zeros(1), 0.05
    moments = [np.zeros(n + 1), np.zeros(n + 1)]
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[columns], len(toxic)) + bias
        score = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        slope = harmless * score
        if harmless @ -np.log(1 - score + 1e-12) < 0:  # more is explained than there is: undo that instead of fitting on
            slope = -slope
        else:
            slope = slope - toxic * (1 - score)
        gradient = np.append(np.bincount(columns, slope[rows], n) + PENALTY * weights, slope.sum())
        moments = [0.9 * moments[0] + 0.1 * gradient, 0.999 * moments[1] + 0.001 * gradient**2]
        change = moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - rate * change[:-1], bias - rate * change[-1]
    return weights, float(bias[0])


def telling_features(positive: np.ndarray, unlabelled: np.ndarray, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """The few features that are far more common in confirmed texts than chance allows."""
    among = np.bincount(columns, positive[rows], n) / max(positive.sum(), 1)
    overall = (np.bincount(columns, unlabelled[rows], n) + 1) / (unlabelled.sum() + 2)
    surplus = (among - overall) / np.sqrt(overall * (1 - overall) / max(positive.sum(), 1))
    best = np.sort(np.argsort(-surplus, kind="stable")[:FEATURES])
    return best[surplus[best] > 3]


def learn(positive: np.ndarray, unlabelled: np.ndarray, rows: np.ndarray, columns: np.ndarray, n: int, prior: float | None):
    """Weights of all ``n`` features, most of them 0, and a bias.

    Without a ``prior`` they tell confirmed texts from unlabelled ones, not from harmless ones.
    """
    best = telling_features(positive, unlabelled, rows, columns, n)
    place = np.full(n, -1)
    place[best] = np.arange(len(best))
    kept = (place[columns] >= 0) & (positive | unlabelled)[rows]
    p, u = positive / max(positive.sum(), 1), unlabelled / max(unlabelled.sum(), 1)
    toxic, harmless = (p, u) if prior is None else (prior * p, u - prior * p)
    weights = np.zeros(n)
    weights[best], bias = fit(toxic, harmless, rows[kept], place[columns[kept]], len(best))
    return weights, bias


def toxic_share(positive: np.ndarray, half: np.ndarray, rows: np.ndarray, columns: np.ndarray, n: int) -> float:
    """An estimate of the share of toxic texts in unlabelled text.

    If a group holds a part x of all toxic texts and a part y of unlabelled text, at most
    y / x of unlabelled text is toxic.  The groups tried are the texts that look most like
    confirmed ones to a model of the other half of the texts; the lowest limit counts.
    """
    margin = np.zeros(len(positive))
    for side in (False, True):
        others = half != side
        weights, bias = learn(positive & others, ~positive & others, rows, columns, n, None)
        margin[~others] = (np.bincount(rows, weights[columns], len(positive)) + bias)[~others]
    cuts = np.unique(margin[positive])
    held, among = (of.sum() - np.searchsorted(np.sort(margin[of]), cuts) for of in (positive, ~positive))
    x, y = held / positive.sum(), (among + 1) / ((~positive).sum() + 1)
    # Small groups give low limits by chance, so each limit is raised by its standard error.
    error = np.sqrt((1 - x) / held + 1 / (among + 1))
    return float(min(np.min(y / x * (1 + error)), 1))


def train(sample: DataFrame, prior: float | None = None) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to toxicity scores between 0 and 1.

    ``sample`` (text, label) holds at most a few ten thousand rows; label 1 marks confirmed
    toxic texts, label 0 unlabelled ones.  ``prior`` is the share of toxic texts in
    unlabelled text, by default an estimate.  Without any confirmed text, every score is 0.
    """
    lookup = Lookup(frequent_features(sample.filter("label = 1")))
    positive, half, rows, columns = feature_rows(sample, lookup)
    if not positive.any():
        return lambda texts: np.zeros(len(texts))
    n = len(lookup.known)
    prior = toxic_share(positive, half, rows, columns, n) if prior is None else prior
    weights, bias = learn(positive, ~positive, rows, columns, n, prior)
    chosen, weights = Lookup(lookup.known[weights != 0]), weights[weights != 0]

    def score(texts: pa.Array) -> np.ndarray:
        rows, columns = chosen(texts)
        margin = np.bincount(rows, weights[columns], len(texts)) + bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    return score


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Confirmed toxic texts and unlabelled ones, written once: training reads them twice.

    A confirmed text that is also drawn as unlabelled text is in the sample twice.
    """
    folder = work_dir(docs.sparkSession, "toxicity-sample")
    confirmed = labelled_sample(docs, labels.filter(F.col("toxic").cast("int") == 1), "toxic", SAMPLE_ROWS // 2)
    unlabelled = document_sample(docs, SAMPLE_ROWS // 2).withColumn("label", F.lit(0))
    confirmed.unionByName(unlabelled).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text; other columns are ignored).

    ``labels`` (doc_id, toxic) names confirmed toxic texts, with or without rows for
    others; held-out rows are not learned from.  Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on).  Null and empty texts get the score of a text without any telling
    word; repeated rows are scored one by one; no documents give no rows.
    """
    score = train(training_sample(docs, labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": score(batch["text"])})

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", predicted.alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every row of the documents table."""
    read = spark.read.parquet
    return score_toxicity(read(f"{folder}/documents.parquet"), read(f"{folder}/labels.parquet"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, all columns unchanged."""
    score = train(training_sample(docs, labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield batch.filter(pa.array(score(batch["text"]) < threshold))

    return docs.mapInArrow(run, docs.schema)
