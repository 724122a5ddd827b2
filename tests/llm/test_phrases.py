"""Collocations against a count of all n-grams in plain Python."""

import re
from collections import Counter

import pytest

from flowguard.llm.phrases import collocations


def by_hand(rows, least, top, scale=2_000_000, inside=80):
    """The same rule on dictionaries, for small tables."""
    counts, total = {}, Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        long = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in long.items():
            score, k = min((scale * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            held = any(len(q) > len(p) and 100 * b >= inside * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in long.items())
            if not held:
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


TEXTS = [  # made up for the test
    "New York is new. New  York\tCity, new york city! The state of New York", "of the of the of the of the", None, "", " \t ", "...,;\n\r",
    "ÄB ab äB ab Ärger\x0bärger im Amt im Amt im Amt", "a b c a b c a b c", "x " * 300, "one word repeated twice; one word repeated twice"]


@pytest.mark.parametrize("bits", [64, 9])
def test_collocations_equal_a_plain_count(spark, bits):
    rows = [(i, t, [None, "en", "und", "de"][i % 4]) for i, t in enumerate(TEXTS * 4)]
    rows += [(None, "New York City", "en"), (3, TEXTS[0], "en"), (3, TEXTS[0], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as phrase", "2 as copies", "'x' as address")
    for least, top in ((2, 2000), (4, 5)):
        found = sorted(tuple(r) for r in collocations(docs.repartition(3), least=least, top=top, bits=bits).collect())
        assert found == by_hand(rows, least, top)


def test_no_documents_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
