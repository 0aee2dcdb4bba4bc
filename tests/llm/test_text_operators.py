"""Text operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from carelake.llm import context_tree, divergence, merge_dropout, packing, repeated_phrases, simhash, toxicity
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, part int, learn string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def _prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeéo"), rng.integers(1, 7))) for _ in range(words))


def _texts() -> dict[int, str | None]:
    shared = _prose(1, 70)
    return {
        1: f"{_prose(2, 30)}\n{shared} {_prose(3, 20)}", 2: f"{_prose(4, 12)}\t{shared}", 3: shared, 4: shared, 5: None, 6: "", 7: " \n\t ",
        8: "One", 9: "a b c d e a b c d e a b c d e", 10: f"{shared} {shared}", 11: "x" * 5000, 12: "line # one\nline # one\n\nline two |", 13: _prose(5, 3000),
        14: " ".join(shared.split()[5:60]), 15: "nbsp\u00a0stays one word",
    }


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Columns ``part`` and ``learn`` carry names that the operators use inside."""
    return spark.createDataFrame([(i, t, "en", 1, "x") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _vocabulary(name: str) -> bytes:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def test_quality_counts_match_a_plain_count(documents, texts):
    rows = {r.doc_id: r for r in divergence.quality_verdicts(documents).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_quality_rejects_texts_unlike_their_language(spark):
    rows = [(i, _prose(i, 120), "en", 1, "x") for i in range(40)] + [(99, " ".join(w + "###" for w in _prose(99, 120).split()), "en", 1, "x")]
    kept = {r.doc_id: r.kept for r in divergence.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_simhash_groups_broadcast_no_table(documents):
    """Every table of the groups grows with the documents, so none may pass through the driver."""
    assert "Broadcast" not in simhash.simhash_groups(documents)._jdf.queryExecution().executedPlan().toString()


def test_simhash_groups_match_all_pairs(documents, texts):
    rows = {r.doc_id: r for r in simhash.simhash_groups(documents).collect()}
    prints = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[i].fingerprint == f"{prints[i]:016x}"
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: r.component_id for i, r in rows.items()} == root


def test_anchors_bring_every_close_pair_together():
    rng = np.random.default_rng(7)
    a = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64)
    homes, near = simhash.anchors(a, True), simhash.anchors(b, False)
    met = set(zip(homes[0].tolist(), homes[1].tolist())) & set(zip(near[0].tolist(), near[1].tolist()))
    assert {row for _, row in met} == set(range(400))


def test_repeated_windows_are_removed(documents, texts):
    size, seen, expected = 50, {}, {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(size)}
        expected[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
        for w in windows:
            seen.setdefault(w, i)
    rows = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text)) for r in repeated_phrases.remove_repeats(documents).collect()}
    assert rows == expected


def test_phrases_are_found_without_a_branch_for_each_word():
    rng = np.random.default_rng(6)
    hashes = rng.integers(0, 2**63, 40_000).astype(np.uint64)
    at = np.arange(0, 39_000, 13)
    phrases = [row.tobytes() for row in repeated_phrases._phrases(hashes, at)]
    automaton = repeated_phrases._automaton(phrases)
    assert set(at) <= set(repeated_phrases._occurrences(automaton, hashes).tolist())
    first = {key[:1] for key in automaton.keys()}
    assert len(first) <= 256 < len({phrase[:4] for phrase in phrases})


def test_packed_pieces_hold_every_id_once(documents, texts):
    from tokenizers import Tokenizer

    vocabulary = _vocabulary("word_bpe_49k.json")
    tokenizer, limits = Tokenizer.from_buffer(vocabulary), packing.Limits(tokens=256, segments=4, loss_tokens=200)
    pieces = packing.pack_documents(documents, vocabulary, limits=limits).collect()
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == np.array(ids, "<u4").tobytes()
        assert all(p.doc_tokens == len(ids) for p in own)
    for number in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= 256 and len(own) <= 4 and sum(p.loss_tokens for p in own) <= 200


def test_word_tokenizer_gives_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    vocabulary = _vocabulary("word_bpe_49k.json")
    words = packing.WordTokenizer(vocabulary)
    special = words.special[0]
    text = f"Plain WORDS, it's 12x Élan naïve a{special}b {special} 東京 plain"
    ids = np.frombuffer(words.encode(text.encode()), "<u4")
    assert ids.tolist() == Tokenizer.from_buffer(vocabulary).encode(text, add_special_tokens=False).ids


def test_dropout_pieces_decode_to_the_text(documents, texts):
    model = _vocabulary("piece_bpe_32k.model")
    one, again, other = (merge_dropout.encode_texts(documents, model, 0.3, seed) for seed in (1, 1, 2))
    ids = [{r.doc_id: bytes(r.ids) for r in x.collect()} for x in (one, again, other)]
    assert ids[0] == ids[1] and ids[0][13] != ids[2][13]
    assert {r.doc_id: r.text for r in merge_dropout.decode_texts(one, model).collect()} == {i: t or "" for i, t in texts.items()}


def test_every_occurrence_of_a_word_is_split_on_its_own(spark):
    copies = spark.createDataFrame([(i, "internationalization") for i in range(60)] + [(60, "internationalization " * 60)], "doc_id long, text string")
    ids = {r.doc_id: bytes(r.ids) for r in merge_dropout.encode_texts(copies, _vocabulary("piece_bpe_32k.model"), 0.3).collect()}
    assert len({ids[i] for i in range(60)}) > 4
    assert ids[60][: len(ids[60]) // 120 * 4] * 2 != ids[60][: len(ids[60]) // 120 * 8]


def test_base_score_counts_words(documents, texts):
    rows = {r.doc_id: r for r in context_tree.score_texts(documents, F.col("doc_id") % 3 != 0).collect()}
    tokens = {i: [w.lower() if w.isascii() else w for w in WORD.findall(t or "")] + [None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws))
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert rows[i].score < 0


def test_context_tree_shares_sum_to_one(spark):
    # Random bytes after six contexts, and after one that was never seen.
    counts = np.zeros((7, 256), int)
    counts[:6, 97:103] = np.random.default_rng(3).integers(0, 90, (6, 6))
    rows = [((97 + i) << 40 | k, int(n)) for i, row in enumerate(counts) for k, n in enumerate(row)]
    tree = context_tree.learn_tree(spark.createDataFrame(rows, "run long, n long")).shares().toPandas()
    assert np.allclose((10.0**tree["log10"]).groupby(tree["run"] // 256).sum(), 1, atol=1e-4)


def _tree_score(train: list[bytes], asked: bytes) -> float:
    """Log10 probability of a text by the definition of context-tree weighting over every context of the training texts."""
    seen = Counter()
    for text in train:
        for i, byte in enumerate(text):
            before = (b"\n" * 5 + text)[i : i + 5]
            for depth in range(6):
                for bit in range(8):
                    seen[before[5 - depth :], bit, byte >> 8 - bit, byte >> 7 - bit & 1] += 1
    deeper = {}
    for context, bit, prefix, _ in seen:
        if context:
            deeper.setdefault((context[1:], bit, prefix), set()).add(context)
    known = {}

    def own(node):
        a, b = seen[(*node, 0)], seen[(*node, 1)]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weight(node):
        if node not in known:
            below = sum(weight((c, *node[1:])) for c in deeper.get(node, ()))
            known[node] = own(node) if len(node[0]) == 5 else np.logaddexp(own(node), below) - math.log(2)
        return known[node]

    total = 0.0
    for i, byte in enumerate(asked):
        before = (b"\n" * 5 + asked)[i : i + 5]
        for bit in range(8):
            chance, left = 0.0, 1.0
            for depth in range(6):
                node = (before[5 - depth :], bit, byte >> 8 - bit)
                a, b = seen[(*node, 0)], seen[(*node, 1)]
                if a + b == 0:
                    break
                last = (b + 0.5) / (a + b + 1)
                stop = 1.0 if depth == 5 else math.exp(own(node) - math.log(2) - weight(node))
                chance, left = chance + left * stop * last, left * (1 - stop)
            chance += left * (last if seen[b"", bit, byte >> 8 - bit, 0] + seen[b"", bit, byte >> 8 - bit, 1] else 0.5)
            total += math.log10(chance if byte >> 7 - bit & 1 else 1 - chance)
    return total


def test_rare_contexts_count_in_the_score(spark):
    # Made-up words: "quixo" stands once in 10,000 bytes.
    train = [_prose(i, 250).replace("é", "f") for i in range(10)] + ["quixo"]
    rows = [(i, t) for i, t in enumerate(train)] + [(100, "quix")]
    scored = {r.doc_id: r for r in context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    read = [" ".join(t.split()).encode() + b" \n" for t in train]
    counts = Counter(w for t in train for w in [*t.split(), None])
    n, once, twice = sum(counts.values()), *(sum(c == k for c in counts.values()) for k in (1, 2))
    discount = min(0.95, max(0.05, once / (once + 2 * twice)))
    share = discount * len(counts) / n
    word = share * 10 ** _tree_score(read, b"quix ")
    end = (counts[None] - discount) / n + share * 10 ** (_tree_score(read, b"quix \n") - _tree_score(read, b"quix "))
    assert scored[100].score == pytest.approx(math.log10(word) + math.log10(end), abs=1e-4)


def test_longer_contexts_predict_better(spark):
    texts = spark.createDataFrame([("abcd xbce " * 50,)] * 3, "text string").selectExpr("cast(text as binary) as text")
    shallow, deep = (context_tree.learn_tree(context_tree.byte_runs(texts, d), d) for d in (1, 3))
    data = np.frombuffer(b"abcd xbce ", np.uint8)
    assert deep.score(data)[2:].sum() > shallow.score(data)[2:].sum() + 0.5


def test_tree_score_of_a_text_ignores_the_text_before_it(spark):
    texts = spark.createDataFrame([("abcd xbce " * 50,)] * 3, "text string").selectExpr("cast(text as binary) as text")
    tree = context_tree.learn_tree(context_tree.byte_runs(texts))
    alone, after = (tree.score(np.frombuffer(t, np.uint8)) for t in (b"abcd \n", b"xbce \nabcd \n"))
    assert np.array_equal(alone, after[-len(alone):])


def test_toxicity_learns_from_labels(spark):
    rng = np.random.default_rng(11)
    rows, labels = [], []
    for i in range(600):
        toxic = int(rng.random() < 0.3)
        # "grobian" stands in for an insult.
        rows.append((i, _prose(i, 40) + (" you grobian" + "xyz"[i % 3] + " go" if toxic else " you may go"), "en", 1, "x"))
        labels.append((i, toxic))
    rows += [(1000, None, "en", 1, "x"), (1001, "", "en", 1, "x")]
    documents, labelled = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(documents, labelled.where("doc_id % 5 <> 0"))
    scores = {r.doc_id: r for r in toxicity.toxic_scores(documents, model).collect()}
    held_out = [(t, scores[i].predicted) for i, t in labels if i % 5 == 0]
    assert sum(t == p for t, p in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 for r in scores.values()) and len(scores) == 602
    one_class = toxicity.fit(documents, labelled.where("toxic = 0"))
    assert {r.score for r in toxicity.toxic_scores(documents, one_class).collect()} == {0.0}


def test_empty_tables_give_empty_results(spark, empty):
    assert divergence.quality_verdicts(empty).count() == 0
    assert simhash.simhash_groups(empty).count() == 0
    assert repeated_phrases.remove_repeats(empty).count() == 0
    assert context_tree.score_texts(empty, F.lit(True)).count() == 0
    assert packing.pack_documents(empty, _vocabulary("word_bpe_49k.json")).count() == 0
    model = toxicity.fit(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.toxic_scores(empty, model).count() == 0
