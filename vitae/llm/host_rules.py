"""Quality rules that judge a document by its own text and by the host it comes from.

Each document is measured once.  Failures of the text rules are then counted for each
host, and a host's failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to the hosts themselves, so that a host with few documents is judged by little
more than the prior.  Documents of hosts whose shrunk rate is too high go, even those
that pass the rules on their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitae.llm.hashing import STEP, count_between, mix, small_batches, split_words
from vitae.session import work_dir

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
#: An upper bound to the number of documents that the prior weighs as much as.
STRONGEST = 1000
BLANK = " \t\n\x0b\x0c\r"

#: A text that meets one of these conditions fails.
TEXT_RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(BLANK)]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """``MEASURES`` of each text; a null text measures like an empty one.

    ``word_chars`` counts the characters within words, ``n_symbols`` those of
    ``SYMBOLS`` and ``n_repeat_words`` the words that lie in a three-word window found
    twice or more in the text.
    """
    words = split_words(texts, fold=False)
    hashes, owners, data = words.hashes(), words.owners(), words.data[:-8]

    n = max(len(hashes) - 2, 0)
    windows = hashes[:n] * STEP + mix(hashes[1 : n + 1]) * STEP + mix(mix(hashes[2 : n + 2]))
    windows = mix(windows) + owners[:n].astype(np.uint64) * STEP
    whole = np.flatnonzero(owners[:n] == owners[2 : n + 2])
    order = whole[np.argsort(windows[whole])]
    same = windows[order[1:]] == windows[order[:-1]]
    found = np.concatenate((order[1:][same], order[:-1][same]))
    repeated = np.zeros(len(hashes), bool)
    for i in range(3):
        repeated[found + i] = True

    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True
    return {
        "n_words": np.diff(words.at),
        "word_chars": count_between(words.inside & ((data & 0xC0) != 0x80), words.offsets),
        "n_symbols": count_between(symbol[data], words.offsets),
        "n_dup_lines": np.array([repeated_lines(text) for text in texts.to_pylist()], np.int64),
        "n_repeat_words": count_between(repeated, words.at),
    }


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``MEASURES`` of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            columns = {"doc_id": batch["doc_id"], "source": batch["source"]} | measure(batch["text"])
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, source string, " + ", ".join(f"{m} long" for m in MEASURES)
    return docs.select("doc_id", "source", "text").mapInArrow(run, schema)


def beta_prior(rates: DataFrame) -> tuple[float, float]:
    """The beta distribution with the mean and spread of the hosts' failure rates.

    ``rates`` has ``n_docs`` and ``n_failed`` of each host.  The sampling error of small
    hosts is taken out of the spread.  Hosts that all behave alike give a prior that
    weighs as much as ``STRONGEST`` documents.
    """
    rate, n = F.col("n_failed") / F.col("n_docs"), F.col("n_docs")
    row = rates.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_samp(rate).alias("spread"),
        F.avg(1 / n).alias("noise"),
    ).first()
    mean = min(max(row["mean"] or 0.0, 1e-6), 1 - 1e-6)
    binomial = mean * (1 - mean)
    spread = max((row["spread"] or 0.0) - binomial * (row["noise"] or 0.0), binomial / (STRONGEST + 1))
    weight = max(binomial / spread - 1, 1.0)
    return mean * weight, (1 - mean) * weight


def judge_hosts(documents: DataFrame, max_rate: float) -> DataFrame:
    """For each host its documents, failures, shrunk failure rate and verdict ``host_ok``."""
    rates = documents.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed")
    )
    a, b = beta_prior(rates)
    shrunk = (F.col("n_failed") + a) / (F.col("n_docs") + a + b)
    return rates.withColumn("host_failure_rate", shrunk).withColumn("host_ok", F.col("host_failure_rate") <= max_rate)


def apply_host_rules(docs: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Judges every document of ``docs`` (doc_id, source, text; other columns are ignored).

    Returns ``doc_id``, ``MEASURES``, ``base_failed`` (fails a text rule), ``kept`` and
    the host's ``host_failure_rate``.  A document is kept if it passes the text rules and
    its host's shrunk failure rate is at most ``max_rate``.  Documents without a source
    count as one host.  Null and empty texts fail; repeated rows are judged one by one;
    no documents give no rows.
    """
    folder = work_dir(docs.sparkSession, "host-rules")
    failed = F.expr(" or ".join(f"({rule})" for rule in TEXT_RULES.values()))
    measured(docs).withColumn("base_failed", failed).write.parquet(folder)
    documents = docs.sparkSession.read.parquet(folder)
    hosts = judge_hosts(documents, max_rate).withColumnRenamed("source", "host")
    joined = documents.join(hosts, documents.source.eqNullSafe(hosts.host), "left")
    kept = ~F.col("base_failed") & F.col("host_ok")
    return joined.select("doc_id", *MEASURES, "base_failed", kept.alias("kept"), "host_failure_rate")


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the text and host rules on every row of the documents table."""
    return apply_host_rules(spark.read.parquet(f"{folder}/documents.parquet"))
