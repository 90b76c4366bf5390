"""The divergence of sources, against a plain statement over whole vocabularies. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lumbung.llm import divergence
from lumbung.llm.divergence import source_divergence


def expected(rows):
    """Every output row of (lang, source, text) rows, with exact integers."""
    counts, documents, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = []
    for (lang, source), own in counts.items():
        kept = [term for term, n in documents[lang].items() if n >= 10]
        size = len(kept)

        def shares(of, kept=kept, size=size):
            total = sum(of[t] for t in kept) + 2 * size
            return {t: 1 + 10**9 * (of[t] + 2) // total for t in kept}

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        p = shares(own)
        pairs = []
        for (other_lang, other), theirs in counts.items():
            if other_lang == lang and other != source:
                q = shares(theirs)
                pairs.append((other, sum(differ(p[t], q[t]) for t in kept)))
        q = shares(langs[lang])
        terms = [(t, differ(p[t], q[t])) for t in kept if own[t] and p[t] > q[t]]
        for part, items, limit in (("pair", pairs, None), ("term", terms, 10)):
            items.sort(key=lambda item: (-item[1], item[0].encode()))
            found += [(lang, source, part, item, value, at) for at, (item, value) in enumerate(items[:limit], 1)]
    return sorted(found)


def made_rows(seed: int, size: int):
    chosen = random.Random(seed)
    words = [w + str(n).translate(str.maketrans("0123456789", "abcdefghij")) for w in ("ka", "Lo", "mié", "ЖУ", "ZÉ", "中") for n in range(20)]
    rows = []
    for _ in range(size):
        source = chosen.choice("aaaaabcdé")
        favoured = words[ord(source) % 7 :: 7]
        text = chosen.choice([" ", "9", "-", "\x7f"]).join(chosen.choice(words if chosen.random() < 0.6 else favoured) for _ in range(chosen.randrange(60)))
        rows.append((chosen.choice(["en", "en", "fr", None]), source, text))
    return rows


@pytest.mark.parametrize("block_terms", [1 << 16, 16])
def test_matches_a_plain_statement(spark, monkeypatch, block_terms):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    rows = made_rows(1, 400)
    rows += [("en", "silent", None), ("en", None, ""), ("en", "", "ka"), ("xx", "few", "one two"), ("xx", "fewer", "one"), ("yy", "alone", "")]
    rows += [("en", "a", "long " * 300_000 + "words"), rows[0], rows[0]]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, source string, text string, item string, rank int")
    found = sorted(tuple(row) for row in source_divergence(frame.repartition(5)).collect())
    assert found == expected(rows)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
