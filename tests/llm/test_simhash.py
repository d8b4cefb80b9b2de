import random

import numpy as np
import xxhash
from pyspark.sql import Row

from keyfall.llm import simhash
from keyfall.llm.components import connected_components


def reference_fingerprint(text, n):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in "\t\n\r\x0b\x0c" else c for c in lower).split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reference_components(values, radius):
    group = list(range(len(values)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius:
                group[find(i)] = find(j)
    return [find(i) for i in range(len(values))]


def made_up_texts():
    rng = random.Random(5)
    words = ["the", "Cat", "sat", "É", "on", "a", "mat x", "ran", "far"]
    texts = [None, "", " \n", "one", "one two three", "ONE  two\tthree", "a b c d", "x " * 3000]
    for _ in range(25):
        base = [rng.choice(words) + str(rng.randint(0, 99)) for _ in range(rng.randint(3, 300))]
        texts += [" ".join(base), "\n".join(base), " ".join(base[:-1] + ["end"])]
    return texts


def test_fingerprints_across_block_borders(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 11)
    for text in made_up_texts():
        assert simhash.fingerprint(text or "", 4) == reference_fingerprint(text or "", 4)


def test_tiles_find_the_same_groups_as_all_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 7)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 20, np.uint64)
    values = np.unique([c ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 6))))
                        for c in centres for _ in range(12)])
    roots = simhash.tile_roots(values, 4)
    want = reference_components([int(v) for v in values], 4)
    assert len(set(roots)) == len(set(want)) == len(set(zip(roots, want)))


def test_every_link_shares_a_mask():
    rng = random.Random(1)
    for count in (10, 10**8, 10**11):
        masks = simhash.shared_part_masks(count, 4)
        for _ in range(200):
            difference = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(not difference & m for m in masks)


def test_groups_equal_brute_force_with_large_groups_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 8)
    texts = made_up_texts()
    rows = [Row(doc_id=i * 3, text=t, simhash="clash") for i, t in enumerate(texts)] + [
        Row(doc_id=0, text="a b c d", simhash="clash"), Row(doc_id=None, text="alone here now ok", simhash="clash")]
    got = simhash.near_duplicates(spark.createDataFrame(rows), 4, 20).collect()
    prints = [reference_fingerprint(r.text or "", 4) for r in rows]
    group = reference_components(prints, 20)
    smallest = {}
    for r, g in zip(rows, group):
        if r.doc_id is not None:
            smallest[g] = min(r.doc_id, smallest.get(g, r.doc_id))
    want = sorted(((r.doc_id, p, smallest.get(g)) for r, p, g in zip(rows, prints, group)), key=str)
    assert sorted(((r.doc_id, r.simhash % 2**64, r.component_id) for r in got), key=str) == want


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 230)] + [(5, 5), (229, 3)]
    got = dict(connected_components(spark.createDataFrame(chain + star, "a bigint, b bigint")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 3 for i in [3, 7, *range(200, 230)]}}
