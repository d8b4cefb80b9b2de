import random

import numpy as np
import pytest
import tiktoken

from keyfall.llm import byte_bpe

PARTS = [" ", "  ", "\n", "\t", "'", "s", "re", "a", "the", " thing", "É", "ß", "日本", "1", "23", ".", "!!", "\x1c", "\u3000"]


@pytest.fixture(scope="module")
def encoder():
    with open(byte_bpe.vocabulary_file(), "rb") as file:
        return byte_bpe.Encoder(byte_bpe.Vocabulary(file.read()))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.vocabulary.ranks,
                             special_tokens={})


def random_texts(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(count)]


def test_ids_equal_the_library(encoder, library, monkeypatch):
    texts = random_texts(3000, 1) + ["x" * 5000, " " * 3000 + "a", "<|endoftext|>"]
    want = [np.array(library.encode_ordinary(t), "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == want
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", 20)
    monkeypatch.setattr(byte_bpe, "CACHE_ENTRIES", 10)
    assert encoder.encode(texts) == want


def test_stable_pairs_equal_merging_by_definition(encoder):
    vocabulary, rng = encoder.vocabulary, random.Random(3)
    for _ in range(5000):
        a, b = rng.randrange(3000), rng.randrange(3000)
        both = [vocabulary.tokens[a], vocabulary.tokens[b]]
        assert vocabulary.stable(a, b) == (vocabulary.merge(b"".join(both))[0] == both)


def test_edits_equal_encoding_anew(encoder):
    rng = random.Random(2)
    for text, new in zip(random_texts(400, 5), random_texts(400, 6)):
        start = rng.randint(0, len(text))
        end = rng.randint(start, len(text))
        edited = byte_bpe.EncodedText(encoder, text)
        edited.replace(start, end, new[:5])
        edited.append(new[5:9])
        whole = text[:start] + new[:5] + text[end:] + new[5:9]
        assert (edited.text, edited.packed()) == (whole, encoder.encode([whole])[0])
        piece = byte_bpe.Piece(encoder.vocabulary, text.encode() * 4)
        piece.replace(start, end, new.encode())
        assert piece.last == byte_bpe.Piece(encoder.vocabulary, piece.data).last


def test_round_trip(spark, library):
    texts = random_texts(50, 9) + [None, "", "same", "same"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, token_ids string")
    file = byte_bpe.vocabulary_file()
    encoded = byte_bpe.encode(docs, file)
    for r in encoded.collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(r.token_ids) // 4
    assert {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(encoded, file).collect()} == {
        i: t or "" for i, t in enumerate(texts)}
    assert byte_bpe.encode(docs.limit(0), file).count() == 0


def test_counts_equal_encoding(spark):
    texts = [*random_texts(200, 9), None, "", "ab" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    counted, encoded = (op(docs, byte_bpe.vocabulary_file()) for op in (byte_bpe.count_tokens, byte_bpe.encode))
    assert sorted(map(tuple, counted.collect())) == sorted((r.doc_id, r.n_tokens) for r in encoded.collect())
