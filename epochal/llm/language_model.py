"""Scoring documents with a gated recurrent language model, beside a plain word-frequency score.

Word counts cover all training documents. The most frequent words are dealt to classes; the model
gives the probability of a word's class and of the word within its class, both from the state of a
gated recurrent unit that runs through the whole document. All other words form one class, in which a
word's share is its share of the training text. As many words as occur once stand for unseen ones,
which share that by their spelling: a model of which byte follows which, taught by all distinct words.

The network is fitted by truncated backpropagation: each partition teaches its own copy on its
training documents, starting from the word frequencies, and the copies are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochal.llm.shared import split_words, utf8
from epochal.session import Scratch

# Stands for a document's end; no word holds white space.
END = b"\n"
CLASSES, CLASS_SIZE = 64, 64
WORDS = CLASSES * CLASS_SIZE
# Words whose counts every task holds. All others are counted by a join, where none can be frequent.
FREQUENT = 1 << 16
HIDDEN, INPUT = 16, 16
SCORING_LANES, TEACHING_LANES = 1024, 512
# Steps in a window are at least so many. Where few long documents are left, windows grow to `LONGEST`
# steps, so that each still holds about as many words.
TEACHING_WINDOW, SCORING_WINDOW, LONGEST = 16, 64, 512
RATE = 0.01
# Words counted or scored at once by a task, which bounds its memory.
COUNTED, SCORED = 1_000_000, 4_000_000


class Network:
    """The weights by name; `words` and `word_bias` have a row for each word that has a class."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.w = weights

    @staticmethod
    def from_counts(counts: np.ndarray, rest: float) -> Network:
        """A network that knows the frequencies of the words and of all `rest`, but no context yet."""
        rng = np.random.default_rng(7)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        inside = np.maximum(counts, 1e-3).reshape(CLASSES, CLASS_SIZE)
        words = np.log(inside / inside.sum(axis=1, keepdims=True)).astype(np.float32).ravel()
        groups = np.append(inside.sum(axis=1), max(rest, 1))
        return Network(
            {
                "input": draw(WORDS + 1, INPUT),
                "to_gates": draw(INPUT, 3 * HIDDEN),
                "gate_bias": np.zeros(3 * HIDDEN, np.float32),
                "state": draw(HIDDEN, 3 * HIDDEN),
                "classes": np.zeros((HIDDEN, CLASSES + 1), np.float32),
                "class_bias": np.log(groups / groups.sum()).astype(np.float32),
                "words": np.zeros((WORDS, HIDDEN), np.float32),
                "word_bias": words,
            }
        )

    def packed(self) -> bytes:
        return b"".join(self.w[k].tobytes() for k in self.w)

    def unpacked(self, data: bytes) -> Network:
        flat, at, out = np.frombuffer(data, np.float32), 0, {}
        for k, v in self.w.items():
            out[k] = flat[at : at + v.size].reshape(v.shape).copy()
            at += v.size
        return Network(out)

    def step(self, gates: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state, from the input's part of the gates, and what a gradient needs of it."""
        own = state @ self.w["state"]
        both = 1 / (1 + np.exp(-(gates[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])))
        keep, reset = both[:, :HIDDEN], both[:, HIDDEN:]
        new = np.tanh(gates[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        return new + keep * (state - new), (state, own, keep, reset, new)

    def outputs(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probabilities of the targets (class, and word if it has one); with `grads` also their gradients."""
        group = targets // CLASS_SIZE
        rows = np.arange(len(targets))
        logits = states @ self.w["classes"] + self.w["class_bias"]
        total, off = _log_sum(logits)
        found = logits[rows, group] - total
        back = None
        if grads is not None:
            off[rows, group] -= 1
            grads["classes"] += states.T @ off
            grads["class_bias"] += off.sum(axis=0)
            back = off @ self.w["classes"].T
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for c in range(CLASSES):
            at = order[ends[c] : ends[c + 1]]
            if len(at):
                own = slice(c * CLASS_SIZE, (c + 1) * CLASS_SIZE)
                inside = states[at] @ self.w["words"][own].T + self.w["word_bias"][own]
                total, off = _log_sum(inside)
                word = targets[at] - c * CLASS_SIZE
                found[at] += inside[np.arange(len(at)), word] - total
                if grads is not None:
                    off[np.arange(len(at)), word] -= 1
                    grads["words"][own] += off.T @ states[at]
                    grads["word_bias"][own] += off.sum(axis=0)
                    back[at] += off @ self.w["words"][own]
        return found, back


def _log_sum(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each row, and each row's shares; biases are logarithms of shares, so the exponentials stay within range."""
    shares = np.exp(logits)
    total = shares.sum(axis=1)
    shares /= total[:, None]
    return np.log(total), shares


def _lanes(lengths: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents laid end to end in lanes of like lengths: the order of documents, and the lanes' starts and
    lengths in that order's words, the longest lane first."""
    by_length = np.argsort(-lengths, kind="stable")
    turn = np.arange(len(lengths))
    lane = np.where(turn // lanes % 2, lanes - 1 - turn % lanes, turn % lanes)
    total = np.bincount(lane, lengths[by_length], minlength=lanes).astype(np.int64)
    place = np.argsort(np.argsort(-total, kind="stable"))
    order = np.argsort(place[lane], kind="stable")
    total = np.sort(total)[::-1]
    return by_length[order], np.cumsum(total) - total, total


def _run(network: Network, docs: list[np.ndarray], lanes: int, teach: _Teacher | None = None) -> np.ndarray:
    """The documents' log probabilities. Each lane's state is carried from window to window and is
    cleared where a document begins."""
    lengths = np.array([len(d) for d in docs])
    order, starts, total = _lanes(lengths, lanes)
    targets = np.concatenate([docs[i] for i in order])
    firsts = np.cumsum(lengths[order]) - lengths[order]
    begins = np.zeros(len(targets), bool)
    begins[firsts] = True
    inputs = np.concatenate((targets[:1], targets[:-1]))
    found = np.zeros(len(targets), np.float32)
    state = np.zeros((lanes, HIDDEN), np.float32)
    table = None
    least, begin, longest = TEACHING_WINDOW if teach else SCORING_WINDOW, 0, int(total[0])
    while begin < longest:
        steps, states, places = [], [], []
        if teach or table is None:  # weights change between windows only
            table = network.w["input"] @ network.w["to_gates"] + network.w["gate_bias"]
        active = np.searchsorted(-total, -begin)
        end = min(begin + min(max(least * lanes // (4 * active), least), LONGEST), longest)
        for t in range(begin, end):
            active = np.searchsorted(-total, -t)
            at = starts[:active] + t
            state = np.where(begins[at][:, None], np.float32(0), state[:active])
            read = inputs[at]
            # the state before a word predicts it, after the words before it are read
            gates = np.where(begins[at][:, None], np.float32(0), table[read])
            state, kept = network.step(gates, state)
            states.append(state)
            places.append(at)
            if teach:
                steps.append((read, begins[at], kept))
        at = np.concatenate(places)
        grads = teach.zeros() if teach else None
        found[at], back = network.outputs(np.concatenate(states), targets[at], grads)
        if teach:
            teach.back(grads, steps, back, len(at))
        begin = end
    out = np.empty(len(docs))
    out[order] = np.add.reduceat(found.astype(np.float64), firsts)
    return out


class _Teacher:
    """Backpropagation through the steps of one window, and updates by running mean squares."""

    def __init__(self, network: Network) -> None:
        self.network = network
        self.squares = {k: np.zeros_like(v) for k, v in network.w.items()}

    def zeros(self) -> dict[str, np.ndarray]:
        return {k: np.zeros_like(v) for k, v in self.network.w.items()}

    def back(self, grads: dict[str, np.ndarray], steps: list, outputs: np.ndarray, n: int) -> None:
        w, end, later = self.network.w, len(outputs), None
        kept = []
        for read, begins, (state, own, keep, reset, new) in reversed(steps):
            grad = outputs[end - len(read) : end].copy()
            end -= len(read)
            if later is not None:
                grad[: len(later)] += later
            fresh = grad * (1 - keep) * (1 - new * new)
            gate = np.concatenate((grad * (state - new) * keep * (1 - keep), fresh * own[:, 2 * HIDDEN :] * reset * (1 - reset), fresh), axis=1)
            through = gate.copy()
            through[:, 2 * HIDDEN :] *= reset
            later = grad * keep + through @ w["state"].T
            later[begins] = 0
            gate[begins] = 0
            kept.append((read, gate, state, through))
        read, gate, state, through = map(np.concatenate, zip(*kept))
        grads["state"] += state.T @ through
        grads["to_gates"] += w["input"][read].T @ gate
        grads["gate_bias"] += gate.sum(axis=0)
        order = np.argsort(read, kind="stable")
        words, firsts = np.unique(read[order], return_index=True)
        grads["input"][words] = np.add.reduceat((gate @ w["to_gates"].T)[order], firsts)
        for k, g in grads.items():
            g /= n
            self.squares[k] += 0.05 * (g * g - self.squares[k])
            w[k] -= RATE * g / (np.sqrt(self.squares[k]) + 1e-4)


@dataclass
class Corpus:
    """What was counted: tokens, distinct ones, those seen once, and the most frequent with their counts."""

    tokens: int
    distinct: int
    once: int
    frequent: dict[bytes, int]
    frequencies: np.ndarray

    @property
    def rest(self) -> float:
        """Tokens outside the classes, with those that stand for unseen words."""
        return self.tokens - float(self.frequencies[:WORDS].sum()) + max(self.once, 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column("text"):
            seen.update(split_words(text.as_py()))
            seen[END] += 1
            if len(seen) >= COUNTED:
                yield pa.record_batch({"word": pa.array(seen, pa.binary()), "n": pa.array(seen.values(), pa.int64())})
                seen.clear()
    yield pa.record_batch({"word": pa.array(seen, pa.binary()), "n": pa.array(seen.values(), pa.int64())})


def most_frequent(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The words with the greatest counts, the greatest first. Words of nearly equal counts are taken
    together or not at all, so there are at most `most`, and no table is sorted to find them."""
    level = F.floor(F.log2("n") * 16)
    taken, least = 0, None
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):
        taken += r.words
        if taken > most:
            break
        least = r.level
    found = [] if least is None else counts.where(level >= least).select("word", "n").collect()
    return sorted(((bytes(r.word), r.n) for r in found), key=lambda pair: (-pair[1], pair[0]))


def _joined(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words, each with an end sign, and what stands before each byte. `END` is the sign alone."""
    codes = np.frombuffer(b"".join(w if w == END else w + END for w in words.to_pylist()), np.uint8).astype(np.int64)
    return np.concatenate(([END[0]], codes[:-1]))[: len(codes)], codes


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(1 << 16, np.int64)
    for batch in batches:
        before, codes = _joined(batch.column("word"))
        found += np.bincount(before * 256 + codes, minlength=1 << 16)
    pairs = np.flatnonzero(found)
    yield pa.record_batch({"pair": pairs, "n": found[pairs]})


def spelling_model(counts: DataFrame) -> np.ndarray:
    """Base 10 logarithms of the chance that a byte (column) follows another (row) in the distinct words."""
    seen = np.zeros(1 << 16)
    for r in counts.select("word").mapInArrow(_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        seen[r.pair] = r.n
    # no word holds white space or A-Z
    possible = np.array([b == END[0] or bytes([b]).lower().split() == [bytes([b])] for b in range(256)])
    seen = seen.reshape(256, 256) + possible
    return np.log10(np.maximum(seen, np.finfo(float).tiny) / seen.sum(axis=1, keepdims=True))


def spelled(words: pa.Array, model: np.ndarray) -> np.ndarray:
    """Base 10 logarithms of the words' probabilities by their spelling, which sum to one over all words."""
    before, codes = _joined(words)
    ends = np.flatnonzero(codes == END[0])
    return np.add.reduceat(model[before, codes], np.concatenate(([0], ends[:-1] + 1))) if len(ends) else np.empty(0)


def _groups(batches: Iterator[pa.RecordBatch], corpus: Corpus) -> Iterator[list[tuple]]:
    """Documents as ((row, id), numbers of their frequent words or -1, their other words), many at a time."""
    number, held, size = corpus.frequent.get, [], 0
    for batch in batches:
        for row, doc, text in zip(batch.column("row").to_pylist(), batch.column("id").to_pylist(), batch.column("text")):
            words = split_words(text.as_py())
            words.append(END)
            found = np.array([number(w, -1) for w in words], np.int32)
            held.append(((row, doc), found, [words[i] for i in np.flatnonzero(found < 0)]))
            size += len(words)
            if size >= SCORED:
                yield held
                held, size = [], 0
    if held:
        yield held


def _classed(found: np.ndarray) -> np.ndarray:
    return np.where((found < 0) | (found >= WORDS), WORDS, found)


def _taught(docs: DataFrame, corpus: Corpus, scratch: Scratch) -> Network:
    start = Network.from_counts(np.pad(corpus.frequencies[:WORDS].astype(float), (0, max(WORDS - len(corpus.frequencies), 0))), corpus.rest)
    shared = docs.sparkSession.sparkContext.broadcast((corpus, start.packed()))

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, data = shared.value
        network, n = start.unpacked(data), 0
        teacher = _Teacher(network)
        for group in _groups(batches, corpus):
            _run(network, [_classed(found) for _, found, _ in group], TEACHING_LANES, teacher)
            n += sum(len(found) for _, found, _ in group)
        if n:
            yield pa.record_batch({"n": [n], "weights": [network.packed()]})

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0, 0
        for batch in batches:
            for m, data in zip(batch.column("n").to_pylist(), batch.column("weights")):
                total, n = total + np.frombuffer(data.as_py(), np.float32).astype(float) * m, n + m
        if n:
            yield pa.record_batch({"n": [n], "weights": [(total / n).astype(np.float32).tobytes()]})

    copies = scratch.save(docs.select("row", "id", "text").mapInArrow(teach, "n long, weights binary"))
    left = copies.count()
    while left > 1:
        left = -(-left // 16)
        copies = scratch.save(copies.repartition(left).mapInArrow(averaged, "n long, weights binary"))
        left = min(left, copies.count())
    last = copies.first()
    return start.unpacked(last.weights) if last else start


def score_documents(docs: DataFrame, training: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, `n_tokens`, `n_known` (tokens that occur in training documents),
    `train_tokens`, `base_score` and `score`, base 10 logarithms of the text's probability by word
    frequencies with one added to each count, and by the recurrent model.

    `training` tells which rows of `docs` teach. Tokens are words with A-Z lower-cased, and the end
    of the text. A missing or empty text is only an end. With no training documents every token is
    unseen. Repeated rows count and are scored each time. Other columns are not read."""
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).cast("long").alias("id"), utf8(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = read.where("training").select("text").mapInArrow(_counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = scratch.save(counts)
    tokens, distinct, once = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first()
    top = most_frequent(counts, FREQUENT)
    corpus = Corpus(tokens or 0, distinct, once, {word: i for i, (word, _) in enumerate(top)}, np.array([n for _, n in top], np.int64))
    network = _taught(read.where("training"), corpus, scratch)
    shared = spark.sparkContext.broadcast((corpus, network.packed()))
    base = float(np.log10(corpus.tokens + corpus.distinct + 1))
    rest = float(np.log10(corpus.rest))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, data = shared.value
        own = network.unpacked(data)
        plus_one, share = np.log10(corpus.frequencies + 1), np.log10(np.maximum(corpus.frequencies, 1)) - rest
        share[:WORDS] = 0
        for group in _groups(batches, corpus):
            logs = _run(own, [_classed(found) for _, found, _ in group], SCORING_LANES) / np.log(10)
            frequent = [found[found >= 0] for _, found, _ in group]
            for at in range(0, len(group), 1000):
                part, few = group[at : at + 1000], frequent[at : at + 1000]
                yield pa.record_batch(
                    {
                        "row": pa.array([row for (row, _), _, _ in part], pa.int64()),
                        "id": pa.array([doc for (_, doc), _, _ in part], pa.int64()),
                        "n_tokens": pa.array([len(f) for _, f, _ in part], pa.int64()),
                        "known": pa.array([len(f) for f in few], pa.int64()),
                        "base": pa.array([float(plus_one[f].sum()) for f in few], pa.float64()),
                        "logs": pa.array([float(s + share[f].sum()) for s, f in zip(logs[at:], few)], pa.float64()),
                        "others": pa.array([o for _, _, o in part], pa.list_(pa.binary())),
                    }
                )

    read_again = read.select("row", "id", "text").mapInArrow(scored, "row long, id long, n_tokens long, known long, base double, logs double, others array<binary>")
    found = scratch.save(read_again)
    model = spelling_model(counts)

    def share_of_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"share": [float((10 ** spelled(batch.column("word"), model)).sum())]})

    @F.arrow_udf("double")
    def spelling(words: pa.Array) -> pa.Array:
        out = np.zeros(len(words))
        out[words.is_valid().to_numpy(zero_copy_only=False)] = spelled(words.drop_null(), model)
        return pa.array(out, pa.float64())

    # the spelling model also gives seen words a share, which is dealt to the unseen ones
    seen = counts.select("word").mapInArrow(share_of_seen, "share double").agg(F.sum("share")).first()[0] or 0.0
    unseen = float(np.log10(max(corpus.once, 1)) - np.log10(max(1 - seen, 1e-9)))
    others = found.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
    others = others.select("row", "n", spelling(F.when(F.col("n").isNull(), F.col("word"))).alias("spelling"))
    others = others.groupBy("row").agg(
        F.count("n").alias("more"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"),
        F.sum(F.coalesce(F.log10("n"), F.col("spelling") + unseen) - rest).alias("more_logs"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    return (
        found.drop("others")
        .join(others, "row", "left")
        .select(
            F.col("id").alias(id),
            "n_tokens",
            (F.col("known") + zero("more")).alias("n_known"),
            F.lit(corpus.tokens).cast("long").alias("train_tokens"),
            (F.col("base") + zero("more_base") - F.col("n_tokens") * base).alias("base_score"),
            (F.col("logs") + zero("more_logs")).alias("score"),
        )
    )
