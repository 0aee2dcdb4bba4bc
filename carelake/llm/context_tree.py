"""Language-model scores by context-tree weighting, beside a plain word-count score.

A text is read as its words, each followed by a space, and one end sign.  The
tree predicts each byte bit by bit after up to ``DEPTH`` bytes of context; at
every node the Krichevsky-Trofimov estimate of that depth is weighted against
the deeper ones by how well each explained the training texts.  Every context
of the training texts is a node, however rare.  The tree is a table of byte
runs: branches are weighed side by side, and each group of documents gets the
runs that its texts hold.  Above the tree stand the counts of whole words: a
share is taken off each count, and the tree deals that share out over all
words.  The tables grow with the corpus and never leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import Scratch
from carelake.llm.words import Words, slices, split_words

END = b"\n"
# Bytes of context.  Contexts that share their newest ``BRANCH`` bytes are weighed by one task.
DEPTH = 5
BRANCH = 2
# Distinct byte runs that a task counts before it passes them on, and that a group of branches holds on average.
HELD_RUNS = 1 << 20
GROUP_RUNS = 1 << 18
# Text handled by one group; bounds the memory of a task.
GROUP_BYTES = 12 << 20
# The end sign in the table of word counts; a word has this hash with a chance of 2**-64.
END_KEY = np.uint64(0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small values up by eight."""
    shift = np.log(np.prod([x + k for k in range(8)], axis=0, dtype=np.float64)) if x.size else x
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _contexts(data: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """The byte before each byte, then the one before that, and so on; before a text stand end signs only."""
    padded = np.concatenate([np.full(depth, END[0], np.uint8), data])
    newer = None
    for k in range(1, depth + 1):
        byte = padded[depth - k : len(padded) - k]
        newer = byte if newer is None else np.where(newer == END[0], newer, byte)
        yield newer


def _run_keys(data: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Every byte with the ``depth`` bytes before it as one number: the newest is the highest, the byte itself the lowest."""
    keys = data.astype(np.int64)
    for k, older in enumerate(_contexts(data, depth)):
        keys |= older.astype(np.int64) << 8 * (DEPTH - k)
    return keys


def _leaves(run: np.ndarray, n: np.ndarray, depth: int) -> Iterator[tuple]:
    """For each bit of the next byte, its value in every run and the deepest nodes: the node of each run, names, zeros and ones.

    A name is a 1, the bits before this one, and the context.
    """
    byte, context = run & 255, run >> 8 * (DEPTH - depth + 1)
    for bit in range(8):
        names, node = np.unique((1 << bit | byte >> 8 - bit) << 8 * depth | context, return_inverse=True)
        one = byte >> 7 - bit & 1
        ones = np.bincount(node, n * one, len(names))
        yield one, node, names, np.bincount(node, n, len(names)) - ones, ones


def _climb(names: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weight: np.ndarray, steps: int) -> list[tuple]:
    """From nodes with their ``weight`` to contexts shorter by up to ``steps`` bytes.

    Each level has names, zeros, ones, weight, the share of a node's own
    estimate, and the place of each node of the level before.
    """
    levels = []
    for _ in range(steps):
        new = np.diff(names >> 8, prepend=-1) != 0
        first = np.flatnonzero(new)
        names, zeros, ones, below = names[first] >> 8, *(np.add.reduceat(x, first) for x in (zeros, ones, weight))
        own = _evidence(zeros, ones)
        weight = np.logaddexp(own, below) - math.log(2)
        levels.append((names, zeros, ones, weight, np.exp(own - math.log(2) - weight), np.cumsum(new) - 1))
    return levels


def _descend(state: np.ndarray, zeros: np.ndarray, ones: np.ndarray, stop: np.ndarray | float) -> np.ndarray:
    """Add a level to the chance of a one, the share left for deeper nodes, and the last estimate (the rows of ``state``).

    Where a context was never seen, the estimate above it takes all that is left.
    """
    chance, left, last = state
    seen = zeros + ones > 0
    last = np.where(seen, (ones + 0.5) / (zeros + ones + 1), last)
    stop = np.where(seen, stop, 1.0)
    return np.array([chance + left * stop * last, left * (1 - stop), last])


@dataclass
class ContextTree:
    """All contexts of up to ``depth`` bytes in ``runs`` (run, n), a table of distinct byte runs and their counts."""

    runs: DataFrame
    depth: int = DEPTH

    def shares(self) -> DataFrame:
        """``log10`` of the probability of the last byte of every run after those before it; ``n`` may be 0."""
        depth, top = self.depth, min(BRANCH, self.depth)
        groups = max(1, math.ceil(self.runs.count() / GROUP_RUNS))

        def group(branch: Column) -> Column:
            return F.pmod(F.xxhash64(branch), F.lit(groups)).alias("group")

        def weigh(table: pa.Table) -> pa.Table:
            parts = []
            for _, _, names, zeros, ones in _leaves(*(c.to_numpy() for c in table.select(["run", "n"]).columns), depth):
                leaves = (names, zeros, ones, _evidence(zeros, ones))
                parts.append(([leaves] + _climb(*leaves, depth - top))[-1][:4])
            return pa.table([np.concatenate(c) for c in zip(*parts)], names=["name", "zeros", "ones", "weight"])

        def start(table: pa.Table) -> pa.Table:
            names, zeros, ones, weight = (c.to_numpy() for c in table.sort_by("name").select(["name", "zeros", "ones", "weight"]).columns)
            levels = _climb(names, zeros, ones, weight, top)
            state = np.array([[0.0], [1.0], [0.5]])
            for _, zeros, ones, _, stop, above in reversed(levels):
                state = _descend(state, zeros, ones, stop)[:, above]
            return pa.table([names, *state], names=["name", "chance", "left", "last"])

        def finish(runs: pa.Table, starts: pa.Table) -> pa.Table:
            run, n = (c.to_numpy() for c in runs.select(["run", "n"]).columns)
            known, *begun = (c.to_numpy() for c in starts.sort_by("name").select(["name", "chance", "left", "last"]).columns)
            log10 = np.zeros(len(run))
            for one, node, names, zeros, ones in _leaves(run, n, depth):
                levels = _climb(names, zeros, ones, _evidence(zeros, ones), depth - top)
                state = np.array(begun)[:, np.searchsorted(known, levels[-1][0] if levels else names)]
                for _, z, o, _, stop, above in reversed(levels):
                    state = _descend(state, z, o, stop)[:, above]
                chance = _descend(state, zeros, ones, 1.0)[0][node]
                log10 += np.log10(np.where(one, chance, 1 - chance))
            return pa.table({"run": run, "log10": log10.astype(np.float32)})

        branch = F.shiftright("run", 8 * (DEPTH - top + 1))
        runs = self.runs.groupBy(group(branch))
        weights = runs.applyInArrow(weigh, "name long, zeros double, ones double, weight double")
        starts = weights.groupBy(F.shiftright("name", 8 * top)).applyInArrow(start, "name long, chance double, left double, last double")
        return runs.cogroup(starts.groupBy(group(F.col("name").bitwiseAND((1 << 8 * top) - 1)))).applyInArrow(finish, "run long, log10 float")

    def score(self, data: np.ndarray) -> np.ndarray:
        """Log10 probability of every byte of one short text after those before it."""
        keys = _run_keys(data, self.depth)
        asked = self.runs.sparkSession.createDataFrame([(int(k), 0) for k in np.unique(keys)], "run long, n long")
        runs = self.runs.union(asked).groupBy("run").agg(F.sum("n").alias("n"))
        found = ContextTree(runs, self.depth).shares().join(asked, "run", "left_semi").toPandas().set_index("run")["log10"]
        return found.loc[keys].to_numpy()


def _stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts as the tree reads them, and where each token starts (words and ends in order)."""
    length = np.concatenate([words.end - words.start + 1, np.ones(len(words.offsets) - 1, np.int64)])
    order = np.argsort(np.concatenate([words.text * 2, np.arange(len(words.offsets) - 1) * 2 + 1]), kind="stable")
    length = length[order]
    start = np.cumsum(length) - length
    data = np.full(int(length.sum()), 32, np.uint8)
    is_word = order < len(words.start)
    size = length[is_word] - 1
    source = np.repeat(words.start - np.cumsum(size) + size, size) + np.arange(size.sum())
    target = np.repeat(start[is_word] - np.cumsum(size) + size, size) + np.arange(size.sum())
    data[target] = words.data[source]
    data[start[~is_word]] = END[0]
    return data, start


def _token_keys(words: Words) -> np.ndarray:
    """Hash of every token in the order of ``_stream``."""
    text = np.concatenate([words.text * 2, np.arange(len(words.offsets) - 1) * 2 + 1])
    return np.concatenate([words.hashes(), np.full(len(words.offsets) - 1, END_KEY)])[np.argsort(text, kind="stable")]


def _merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def byte_runs(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Counts ``n`` of every byte of ``text`` with the ``depth`` bytes before it, which together are its ``run``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in slices(batches, "text"):
            data, _ = _stream(split_words(batch.column("text"), lower=True))
            held = _merge_counts([held, np.unique(_run_keys(data, depth), return_counts=True)])
            if len(held[0]) > HELD_RUNS:
                yield pa.record_batch(list(map(pa.array, held)), names=["run", "n"])
                held = (held[0][:0], held[1][:0])
        yield pa.record_batch(list(map(pa.array, held)), names=["run", "n"])

    return texts.select("text").mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def learn_tree(runs: DataFrame, depth: int = DEPTH) -> ContextTree:
    """The tree of all contexts in ``runs``."""
    return ContextTree(runs, depth)


def _group_runs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte runs of a group of documents, with how often its training texts hold them."""
    parts = []
    for batch in slices(iter(table.select(["learn", "text"]).to_batches()), "text"):
        data, _ = _stream(split_words(batch.column("text"), lower=True))
        end = data == END[0]
        learn = batch.column("learn").to_numpy(zero_copy_only=False)[np.cumsum(end) - end]
        keys, n = np.unique(_run_keys(data) << 1 | learn, return_counts=True)
        parts.append((keys >> 1, n * (keys & 1)))
    return _merge_counts(parts)


def _group_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens of a group of documents, with how often its training texts hold them."""
    parts = []
    for batch in slices(iter(table.select(["learn", "text"]).to_batches()), "text"):
        words = split_words(batch.column("text"), lower=True)
        learn = batch.column("learn").to_numpy(zero_copy_only=False)
        tokens = np.concatenate([words.hashes(), np.full(len(learn), END_KEY)])
        keys, at = np.unique(tokens, return_inverse=True)
        parts.append((keys, np.bincount(at, np.concatenate([learn[words.text], learn]), len(keys))))
    return _merge_counts(parts)


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of every whole text under models of the texts where ``learn`` is true.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    A-Z count as a-z; a null or wordless text is its end sign alone.  Returns
    ``doc_id``, ``learned``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (add-one word counts), ``score`` (the weighted model) and
    ``bits_per_byte``.  Without training texts, all bytes are equally likely.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "context-tree")
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    grouped = texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))
    # Byte runs travel in packets, as many as there are groups; an odd number spreads them evenly.
    packets = groups | 1

    def count(key: tuple, table: pa.Table) -> pa.Table:
        """A row for each word, and one for each packet of byte runs."""
        words, n = _group_counts(table)
        runs, times = _group_runs(table)
        order = np.argsort(runs % packets, kind="stable")
        cuts = np.searchsorted((runs % packets)[order], np.arange(1, packets))
        packed = [(k, r.tobytes(), t.tobytes()) for k, (r, t) in enumerate(zip(np.split(runs[order], cuts), np.split(times[order], cuts))) if len(r)]
        packet, runs, times = zip(*packed)
        size, part = len(words), key[0].as_py()
        return pa.table(
            {
                "part": pa.array(np.full(size + len(packed), part), pa.int32()), "word": pa.array([*words.view(np.int64), *[None] * len(packed)], pa.int64()),
                "n": pa.array(np.concatenate([n, np.zeros(len(packed), np.int64)])), "packet": pa.array([None] * size + list(packet), pa.int32()),
                "runs": pa.array([None] * size + list(runs), pa.binary()), "times": pa.array([None] * size + list(times), pa.binary()),
            }
        )

    def merge(table: pa.Table) -> pa.Table:
        runs, n = _merge_counts([(np.frombuffer(r.as_py(), np.int64), np.frombuffer(t.as_py(), np.int64)) for r, t in zip(table["runs"], table["times"])])
        return pa.table({"run": runs, "n": n})

    def answer(packed: pa.Table, shares: pa.Table) -> pa.Table:
        shares = shares.sort_by("run")
        run, log10 = shares["run"].to_numpy(), shares["log10"].to_numpy()
        found = [log10[np.searchsorted(run, np.frombuffer(r.as_py(), np.int64))].tobytes() for r in packed["runs"]]
        return pa.table({"part": packed["part"], "runs": packed["runs"], "log10": pa.array(found, pa.binary())})

    counted = scratch.store(grouped.groupBy("part").applyInArrow(count, "part int, word long, n long, packet int, runs binary, times binary"))
    packed = counted.where("packet is not null")
    runs = scratch.store(packed.select("packet", "runs", "times").groupBy("packet").applyInArrow(merge, "run long, n long"))
    shares = learn_tree(runs).shares().groupBy(F.pmod("run", F.lit(packets)).cast("int"))
    reached = packed.select("packet", "part", "runs").groupBy("packet").cogroup(shares).applyInArrow(answer, "part int, runs binary, log10 binary")
    vocabulary = scratch.store(counted.where("packet is null").groupBy("word").agg(F.sum("n").alias("n"), F.collect_list("part").alias("parts")))
    totals = vocabulary.agg(F.sum("n"), *(F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))).first()
    n_train, n_distinct, once, twice = (x or 0 for x in totals)
    # What is taken off each count, by how many words were seen once and twice.
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    new_share = discount * n_distinct / n_train if n_train else 1.0
    # A word of one group only needs no answer: the group has its count.
    answers = vocabulary.where(F.size("parts") > 1).select(F.explode("parts").alias("part"), "word", "n")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        told = left.filter(pc.is_valid(left["runs"]))
        left = left.filter(pc.is_null(left["runs"]))
        runs = pa.array(np.concatenate([np.frombuffer(r.as_py(), np.int64) for r in told["runs"]]))
        log10 = np.concatenate([np.frombuffer(x.as_py(), np.float32) for x in told["log10"]])
        keys, counts = _group_counts(left)
        found = right.column("word").to_numpy().view(np.uint64)
        counts[np.searchsorted(keys, found)] = right.column("n").to_numpy()
        done = []
        for batch in slices(iter(left.to_batches()), "text"):
            words = split_words(batch.column("text"), lower=True)
            data, start = _stream(words)
            c = counts[np.searchsorted(keys, _token_keys(words))].astype(float)
            by_tree = np.add.reduceat(log10[pc.index_in(pa.array(_run_keys(data)), value_set=runs).to_numpy()].astype(float), start)
            by_word = np.where(c > 0, (c - discount) / max(n_train, 1), 0.0)
            with np.errstate(divide="ignore"):
                mixed = np.logaddexp(np.log(by_word), by_tree * math.log(10) + math.log(new_share)) / math.log(10)
            tokens = words.counts + 1
            first = np.cumsum(tokens) - tokens
            total = np.add.reduceat(mixed, first)
            length = np.diff(np.append(start[first], len(data)))
            done.append(
                pa.record_batch(
                    [
                        batch.column("doc_id"), batch.column("learn"), pa.array(tokens, pa.int64()), pa.array(np.add.reduceat((c > 0).astype(np.int64), first)),
                        pa.array(np.full(len(tokens), n_train), pa.int64()), pa.array(np.add.reduceat(np.log10((c + 1) / (n_train + n_distinct + 1)), first)),
                        pa.array(total), pa.array(-total / length / math.log10(2)),
                    ],
                    schema=shape,
                )
            )
        return pa.Table.from_batches(done, shape)

    schema = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
    shape = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])
    grouped = grouped.unionByName(reached, allowMissingColumns=True)
    return grouped.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, schema)
