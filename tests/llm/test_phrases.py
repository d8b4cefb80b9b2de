import random
import re
from collections import Counter, defaultdict

import pytest

from keyfall.llm import phrases

SCHEMA = "key string, lang string, text string, words int, n int"


def plain_collocations(rows, most, min_count):
    """Count every word sequence and judge each phrase on its own."""
    found, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                found.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    frequent = {p: n for p, n in found.items() if len(p[1]) > 1 and n >= min_count}
    inside = {(lang, p[i:j]) for (lang, p), n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and frequent[lang, p[i:j]] == n}
    by_lang = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            counts = [(found[lang, p[:k]], found[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(counts))
            by_lang[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, total[lang], -score) for lang, best in by_lang.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(best)[:most], 1))


def made_up_rows():
    rng = random.Random(4)
    words = ["The", "cat", "sat", "É", "日本", "a\x00b", "on", "x" * 50]
    rows = [(None, None), ("en", ""), ("", "a a a a a a"), ("en", " \t"), ("en", "the " * 40_000), ("de", "cat.sat,cat")]
    for _ in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", "\n", "\r\n", "  ", "!"])
                       for _ in range(rng.randint(0, 60)))
        rows += [(rng.choice(["en", "EN", "de", None]), text)] * rng.choice([1, 1, 3])
    return rows


def collected(df):
    assert df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("most, min_count, group", [(2000, 4, 1 << 20), (7, 2, 40)])
def test_equals_plain_counts(spark, monkeypatch, most, min_count, group):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    rows = made_up_rows()
    df = spark.createDataFrame([("k", lang, text, 1, 2) for lang, text in rows], SCHEMA)
    assert collected(phrases.collocations(df, most, min_count)) == plain_collocations(rows, most, min_count)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    big = [(10 ** 11 + 7, 10 ** 13 + 9, 10 ** 11 + 9, 10 ** 12 + 3), (3, 10 ** 15, 3, 10 ** 6), (100, 300, 100, 300)]
    df = spark.createDataFrame(big, "a bigint, n bigint, l bigint, r bigint")
    scores = df.select(phrases._exact_score(*(df[c] for c in "anlr"))).collect()
    assert [s[0] for s in scores] == [1000 * a * n // (left * right) for a, n, left, right in big]
