import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import ODD_TEXTS
from vitae.llm import collocations, portions


def expected(rows, longest=3, least=10, reported=2000):
    """The report from a plain count of all phrases."""
    counts, totals, result = {}, Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], a)
        for p, a in candidates.items():
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            if 100 * covered[p] < 50 * a:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:reported], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def corpus():
    pick = random.Random(11)
    words = ["new", "york", "city", "the", "The", "of", "é", "Ωmega", "ice", "cream", "a\u0085b", "\U0001f600"]
    joins = [" ", " ", " ", " ", "\t", "  ", ", ", ". ", "\n", " - "]
    rows = [(pick.choice(["en", "de", None, "und"]), t) for t in ODD_TEXTS]
    for i in range(300):
        text = "".join(pick.choice([*words, *words, f"w{pick.randrange(60)}", "ice cream", "New York City"]) + pick.choice(joins) for _ in range(40))
        rows.append((pick.choice(["en", "en", "de", None]), text))
    return rows


@pytest.mark.parametrize("size, reported, mask", [(portions.SIZE, 2000, None), (4_000, 25, 1 << 12)])
def test_equals_a_plain_count(spark, monkeypatch, size, reported, mask):
    """The second run has many portions, a short report and fingerprints that collide."""
    monkeypatch.setattr(collocations, "REPORTED", reported)
    monkeypatch.setattr(collocations, "write_portions", lambda docs, folder: portions.write_portions(docs, folder, size))
    if mask:
        exact = collocations.Phrases.prints

        def weak(self, n, base):
            starts, prints = exact(self, n, base)
            return starts, prints % np.uint64(mask) if base == collocations.BASES[0] else prints

        monkeypatch.setattr(collocations.Phrases, "prints", weak)
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, size int").repartition(5)
    got = sorted(map(tuple, collocations.collocations(docs).collect()))
    assert got == expected(rows, reported=reported)
    assert len(got) > 50


def test_no_rows_and_no_words(spark):
    docs = spark.createDataFrame([("en", None), ("en", ""), (None, " .")], "lang string, text string")
    assert collocations.collocations(docs).count() == collocations.collocations(docs.limit(0)).count() == 0


def test_counts_beyond_64_bits_in_a_score(spark):
    """One phrase with counts that are made up, as no test can hold so many words."""
    known = spark.createDataFrame(
        [("en", "a b", 2, 3_000_000_000), ("en", "a", 1, 4_000_000_000), ("en", "b", 1, 5_000_000_000), ("en", "", 0, 10**12)],
        "lang string, phrase string, size long, n long",
    )
    row = collocations.rank_phrases(known).first()
    assert row.score == 1_000_000 * 9 // 20
