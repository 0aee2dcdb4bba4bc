"""Merges in arrays against a plain merge of strings, and against the tokenizer library."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece

from carelake.llm import merge_dropout
from carelake.llm.merge_dropout import SPACE, PieceEncoder

WORDS = ["a", "the", "internationalization", "aaaaaaaaa", "x1y2--z", "naïve", "日本語のとても長い文", "tab\there\n", "😀é", "", "pneumonoultramicroscopicsilicovolcanoconiosis" * 2, "a" * 40]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _plain(library, word, skipped):
    """Best pair first, leftmost of equals; a skipped pair waits until one of its two symbols changes."""
    symbols, passed, turn = [SPACE, *word], set(), 0
    while True:
        pairs = [(-library.get_score(i), at) for at, (a, b) in enumerate(zip(symbols, symbols[1:]))
                 if at not in passed and not library.is_unknown(i := library.piece_to_id(a + b))]
        if not pairs:
            return symbols
        at = min(pairs)[1]
        if skipped(turn):
            passed.add(at)
        else:
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            passed = {p if p < at else p - 1 for p in passed if p not in (at - 1, at, at + 1)}
        turn += 1


@pytest.mark.parametrize("dropout", [0.0, 0.3, 1.0])
def test_merges_match_a_plain_version(model, library, dropout, monkeypatch):
    # What is skipped depends on the turn alone here, so that both versions skip alike.
    skips = np.random.default_rng(5).random(1000) < dropout
    monkeypatch.setattr(PieceEncoder, "_skipped", lambda self, words, turn: np.broadcast_to(skips[turn], words.shape if np.ndim(turn) == 0 else np.shape(turn)))
    found = PieceEncoder(model, dropout).encode(WORDS[:9] + WORDS[10:], ["k"] * 11)
    for word, ids in zip(WORDS[:9] + WORDS[10:], found):
        expected = []
        for piece in _plain(library, word, lambda turn: skips[turn]):
            known = library.piece_to_id(piece)
            expected += [library.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()] if library.is_unknown(known) else [known]
        assert ids.tolist() == expected, word


def test_without_dropout_the_library_agrees(model, library):
    texts = [" ".join(np.random.default_rng(i).permutation([w for w in WORDS if w])) for i in range(20)] + WORDS
    for text, ids in zip(texts, PieceEncoder(model, 0.0).encode(texts, ["k"] * len(texts))):
        assert ids.tolist() == library.encode(text)


def test_share_of_skipped_merges(model):
    encoder = PieceEncoder(model, 0.1)
    assert abs(encoder._skipped(np.arange(200_000, dtype=np.uint64), 3).mean() - 0.1) < 0.005


def test_odd_tables(spark, model):
    """Null and empty texts, a literal space sign, no rows, and another column called ids."""
    rows = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, f"a {SPACE}  b ", 5), (3, f"a {SPACE}  b ", 5)], "doc_id long, text string, ids int")
    encoded = merge_dropout.encode_texts(rows, model, 0.5)
    assert [(r.doc_id, r.text) for r in merge_dropout.decode_texts(encoded, model).orderBy("doc_id").collect()] == [(1, ""), (2, ""), *[(3, f"a {SPACE}  b ")] * 2]
    assert merge_dropout.encode_texts(rows.limit(0), model).collect() == []
