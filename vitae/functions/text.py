"""English text analysis for search: tokens, stop words and Porter2 stems.

Tokenising, lower-casing and stop-word removal are built-in expressions; stemming
and counting run in Python, as one Arrow-batched pandas UDF over the tokens of each row.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitae.functions import porter2
from vitae.functions.json import parse_document

# A token: letters and digits, optionally joined by '.', '@' or '/', so that
# node.js and medical/surgical stay whole and hyphenated words split.
TOKEN_PATTERN = "[\\p{L}\\p{N}]+(?:[.@/][\\p{L}\\p{N}]+)*"

# The classic English stop-word list, its first 127 words ("i" through "now").
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves "
    "he him his himself she her hers herself it its itself they them their "
    "theirs themselves what which who whom this that these those am is are "
    "was were be been being have has had having do does did doing a an the "
    "and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in "
    "out on off over under again further then once here there when where why "
    "how all any both each few more most other some such no nor not only own "
    "same so than too very s t can will just don should now"
).split()

# A JSON escape in rendered document text; every escape Spark writes stands
# for a character that is not part of any token.
_JSON_ESCAPE = "\\\\(?:u[0-9A-Fa-f]{4}|.)"

# A string, which is kept as it is, or the empty fraction of a number: 1.0E10 is 1E10.
_STRING_OR_FRACTION = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|\.0(?![0-9])'


ANALYSIS = T.StructType(
    [
        T.StructField("lexemes", T.ArrayType(T.StringType())),
        T.StructField("counts", T.ArrayType(T.IntegerType())),
    ]
)


@F.pandas_udf(ANALYSIS)
def _count_lexemes(tokens: pd.Series) -> pd.DataFrame:
    """Sorted distinct lexemes of each row's tokens, and how often each occurs."""
    lexemes: dict[str, str] = {}
    rows = []
    for words in tokens:
        counts: Counter[str] = Counter()
        for word, n in Counter(words).items():
            if word not in lexemes:
                lexemes[word] = porter2.stem(word) if word.isalpha() else word
            counts[lexemes[word]] += n
        found = sorted(counts)
        rows.append((found, [counts[x] for x in found]))
    return pd.DataFrame(rows, columns=["lexemes", "counts"])


def with_lexemes(df: DataFrame, text: Column, out: str, counts: str | None = None) -> DataFrame:
    """Adds ``out``: sorted distinct lexemes of ``text``; empty for NULL or no token.

    ``counts`` names a column for the number of times each of them occurs.
    Built in stages so that tokenising (and, for documents, parsing) runs once
    per row: the optimizer does not merge a stage into the next when that
    would repeat an expensive expression.
    """
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    staged = df.withColumn("_tokens", F.filter(tokens, lambda t: ~t.isin(STOP_WORDS)))
    analysed = staged.withColumn("_analysis", _count_lexemes(F.col("_tokens")))
    analysed = analysed.withColumn(out, F.col("_analysis.lexemes"))
    if counts:
        analysed = analysed.withColumn(counts, F.col("_analysis.counts"))
    return analysed.drop("_tokens", "_analysis")


def document_text(text: Column) -> Column:
    """The searchable text of a JSON document: its keys, strings and literals.

    The parsed document is rendered compactly, with numbers in their shortest form, and
    its escapes are blanked, so every key and string value is read with escapes decoded.
    Text that does not parse is read as it is.
    """
    rendered = F.regexp_replace(F.to_json(parse_document(text)), _STRING_OR_FRACTION, "$1")
    return F.regexp_replace(F.coalesce(rendered, text, F.lit("")), _JSON_ESCAPE, " ")


def with_document_lexemes(df: DataFrame, text: str, out: str, counts: str | None = None) -> DataFrame:
    """Adds ``out``: search lexemes of the JSON document in column ``text``."""
    return with_lexemes(df, document_text(F.col(text)), out, counts)
