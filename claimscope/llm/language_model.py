"""A gated recurrent language model that scores whole documents.

Word counts cover the whole training corpus. The most frequent words are the
model's vocabulary; its other words share one symbol, and their counts tell them
apart (unseen words together get the share that words seen once have). A gated
recurrent network is trained by backpropagation through windows of 32 words, with
a softmax over classes of words and one inside each class. Documents are dealt by
hash into groups of about a million words. The network starts from one group; then
a copy of it is trained on each group, and the copies are averaged after each
quarter of the corpus. In scoring, the state is carried from window to window to
the document's end, for many documents side by side.
"""

from __future__ import annotations

import copy
import heapq
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.words import hash_words
from claimscope.session import settled, work_dir

VOCABULARY = 2048
CLASS_SIZE = 46
HIDDEN = 40
WINDOW = 32
LANES = 256
ROUNDS = 4
TRAINING_LANES, RATE = 128, 0.004
# The start: few lanes and a higher rate, for at least this many windows.
START_LANES, START_RATE, START_WINDOWS = 64, 0.01, 128
# Words that a copy of the network is trained on in a round, and the most of a document in one lane then.
WORDS_AT_ONCE = 1 << 20
PART = 1 << 13
# A word with at least this share of all tokens is known to every task: at most 500,000 words.
FREQUENT_SHARE = 2e-6
RARE, END = 0, 1
END_WORD = -1


class Network:
    """The recurrent network; symbols are ids below VOCABULARY, classes runs of ids.
    States stand as (hidden, lanes), so that each gate is one stretch of memory."""

    def __init__(self, frequency: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        n = len(frequency)
        share = (frequency + 0.5) / (frequency + 0.5).sum()
        in_class = np.add.reduceat(share, np.arange(0, n, CLASS_SIZE))
        values = {
            "input": rng.normal(0, 0.1, (n + 1, 3 * HIDDEN)),
            "state": rng.normal(0, HIDDEN ** -0.5, (3 * HIDDEN, HIDDEN)),
            "class": np.zeros((len(in_class), HIDDEN)), "class_bias": np.log(in_class),
            "word": np.zeros((n, HIDDEN)), "word_bias": np.log(share),
        }
        self.start = n
        ends = np.cumsum([v.size for v in values.values()]).tolist()
        self.places = {k: (slice(end - v.size, end), v.shape) for (k, v), end in zip(values.items(), ends)}
        self.flat = np.concatenate([v.ravel() for v in values.values()]).astype(np.float32)

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """The parameters, or their slopes, by name; they share the memory of ``flat``."""
        return {k: flat[place].reshape(shape) for k, (place, shape) in self.places.items()}

    def run(self, state: np.ndarray, before: np.ndarray, fresh: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (steps, hidden, lanes) from which each next symbol is predicted.
        ``before`` holds the symbols just read; ``fresh`` marks first steps of documents."""
        p, h = self.views(self.flat), HIDDEN
        out, kept = np.empty((len(before), h, before.shape[1]), np.float32), (~fresh).astype(np.float32)
        for t in range(len(before)):
            state = state * kept[t]
            a, u = np.ascontiguousarray(p["input"].take(before[t], axis=0).T), p["state"] @ state
            gates = a[:2 * h]
            gates += u[:2 * h]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:h], gates[h:]
            new = np.tanh(a[2 * h:] + reset * u[2 * h:])
            if trace is not None:
                trace.append((state, update, reset, new, u[2 * h:]))
            state = state + update * (new - state)
            out[t] = state
        return out

    def log_likelihood(self, states: np.ndarray, symbols: np.ndarray, used: np.ndarray,
                       grads: dict | None = None) -> np.ndarray:
        """Natural log-probability of each symbol, 0 where ``used`` is false. ``grads``
        is filled with the slopes of their negated sum, "states" among them.

        Predictions are sorted by class, so each class multiplies one run of them by its
        words; all other steps take all classes at once. Biases are weights of a last 1."""
        p = self.views(self.flat)
        at = np.flatnonzero(used.ravel())
        at = at[np.argsort((symbols.ravel()[at] // CLASS_SIZE).astype(np.uint16), kind="stable")]
        target = symbols.ravel()[at]
        own = target // CLASS_SIZE
        x = np.ones((len(at), HIDDEN + 1), np.float32)
        x[:, :HIDDEN] = states.transpose(0, 2, 1).reshape(-1, HIDDEN).take(at, axis=0)
        classes = np.column_stack([p["class"], p["class_bias"]])
        # Places behind the last word get no share.
        words = np.zeros((len(classes) * CLASS_SIZE, HIDDEN + 1), np.float32)
        words[:, HIDDEN] = -1e30
        words[:self.start, :HIDDEN], words[:self.start, HIDDEN] = p["word"], p["word_bias"]
        words = words.reshape(len(classes), CLASS_SIZE, HIDDEN + 1)
        runs = class_runs(own, len(classes))
        lane = np.arange(len(at))

        def softmax(logits: np.ndarray, target: np.ndarray) -> np.ndarray:
            """Log-probability of each target; ``logits`` become the slopes."""
            logits -= logits.max(axis=0)
            found = logits[target, lane]
            total = np.exp(logits, out=logits).sum(axis=0)
            if grads is not None:
                logits /= total
                logits[target, lane] -= 1
            return found - np.log(total)

        slope = classes @ x.T
        found = softmax(slope, own)
        inside = np.empty((CLASS_SIZE, len(at)), np.float32)
        for k, rows in runs:
            np.matmul(words[k], x[rows].T, out=inside[:, rows])
        found += softmax(inside, target - own * CLASS_SIZE)
        if grads is not None:
            each = slope @ x
            grads["class"][:], grads["class_bias"][:] = each[:, :HIDDEN], each[:, HIDDEN]
            down = np.zeros((len(x) + 1, HIDDEN), np.float32)
            np.matmul(slope.T, p["class"], out=down[:-1])
            each = np.zeros_like(words)
            for k, rows in runs:
                np.matmul(inside[:, rows], x[rows], out=each[k])
                down[rows] += inside[:, rows].T @ words[k, :, :HIDDEN]
            each = each.reshape(-1, HIDDEN + 1)[:self.start]
            grads["word"][:], grads["word_bias"][:] = each[:, :HIDDEN], each[:, HIDDEN]
            place = np.full(used.size, len(x))
            place[at] = np.arange(len(x))
            grads["states"] = down.take(place, axis=0).reshape(*used.shape, HIDDEN).transpose(0, 2, 1)
        result = np.zeros(used.size, np.float32)
        result[at] = found
        return result.reshape(used.shape)

    def slopes(self, state: np.ndarray, before: np.ndarray, fresh: np.ndarray, symbols: np.ndarray,
               used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the mean negated log-likelihood over one window, by
        backpropagation to its start, and the state at its end."""
        h, weights = HIDDEN, self.views(self.flat)["state"]
        trace: list = []
        states = self.run(state, before, fresh, trace)
        flat = np.zeros_like(self.flat)
        grads = self.views(flat)
        self.log_likelihood(states, symbols, used, grads)
        back, kept = np.zeros_like(state), (~fresh).astype(np.float32)
        inputs = np.empty((*before.shape, 3 * h), np.float32)
        for t in range(len(before) - 1, -1, -1):
            old, update, reset, new, u = trace[t]
            d = grads["states"][t] + back
            d_update = d * update
            d_new = d_update * (1 - new * new)
            inner = np.empty((3 * h, before.shape[1]), np.float32)
            np.multiply(d_update * (new - old), 1 - update, out=inner[:h])
            d_reset = np.multiply(d_new, reset, out=inner[2 * h:])
            np.multiply(d_reset * u, 1 - reset, out=inner[h:2 * h])
            inputs[t, :, :2 * h], inputs[t, :, 2 * h:] = inner[:2 * h].T, d_new.T
            grads["state"] += inner @ old.T
            d -= d_update
            d += weights.T @ inner
            back = np.multiply(d, kept[t], out=d)
        # The sum over all steps that read a symbol, a product with a 0/1 matrix for each run of symbols.
        order = np.argsort(before.ravel().astype(np.uint16), kind="stable")
        read, rows = before.ravel()[order], inputs.reshape(-1, 3 * h).take(order, axis=0)
        chosen = np.zeros((CLASS_SIZE, len(read)), np.float32)
        chosen[read % CLASS_SIZE, np.arange(len(read))] = 1
        for k, run in class_runs(read // CLASS_SIZE, self.start // CLASS_SIZE + 1):
            part = grads["input"][k * CLASS_SIZE:(k + 1) * CLASS_SIZE]
            np.matmul(chosen[:len(part), run], rows[run], out=part)
        flat /= max(np.count_nonzero(used), 1)
        return flat, states[-1]

    def train(self, documents: list[np.ndarray], rate: float, width: int = TRAINING_LANES, least: int = 1) -> None:
        """Adam over all windows of the documents, the state carried between them: one
        pass, or as many as it takes to see ``least`` windows."""
        first, second = np.zeros_like(self.flat), np.zeros_like(self.flat)
        windows = -(-int(dealt(documents, width)[0].max(initial=0)) // WINDOW)
        passes, step = -(-least // max(windows, 1)), 0
        total = passes * windows
        for _ in range(passes):
            state = np.zeros((HIDDEN, width), np.float32)
            for before, fresh, symbols, _, used in lanes(documents, self.start, width):
                slopes, state = self.slopes(state[:, :before.shape[1]], before, fresh, symbols, used)
                step += 1
                now = rate * (1 - step / (total + 1)) * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step)
                # Stretches that fit the processor's cache.
                for k in range(0, len(slopes), 1 << 14):
                    part = slice(k, k + (1 << 14))
                    g, m, v = np.clip(slopes[part], -0.1, 0.1), first[part], second[part]
                    # Ten times the mean slope, a hundred times the mean square: the factors cancel.
                    m *= 0.9
                    m += g
                    v *= 0.99
                    g *= g
                    v += g
                    np.sqrt(v, out=g)
                    g += 1e-5
                    np.divide(m, g, out=g)
                    g *= now
                    self.flat[part] -= g


def class_runs(own: np.ndarray, classes: int) -> list[tuple[int, slice]]:
    """Each class that occurs in ``own``, which is sorted, and where it stands."""
    cuts = np.searchsorted(own, np.arange(classes + 1)).tolist()
    return [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]


def dealt(documents: list[np.ndarray], width: int) -> tuple[np.ndarray, list[int]]:
    """(words of each lane, from the longest, and the documents of all lanes in order):
    the longest documents are dealt out first, to the emptiest lane."""
    heap, own = [(0, k) for k in range(min(width, len(documents)))], [[] for _ in range(min(width, len(documents)))]
    for k in sorted(range(len(documents)), key=lambda k: -len(documents[k])):
        size, lane = heapq.heappop(heap)
        own[lane].append(k)
        heapq.heappush(heap, (size + len(documents[k]), lane))
    heap.sort(key=lambda x: (-x[0], x[1]))
    return np.array([size for size, _ in heap], np.int64), [k for _, lane in heap for k in own[lane]]


def lanes(documents: list[np.ndarray], start: int, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows of documents side by side: (symbols before, first steps, symbols,
    document of each, whether there is one). Each lane holds whole documents, one
    after the other. Lanes that have ended are left out, the last ones first, so a
    very long document takes no more memory than its symbols."""
    if not documents:
        return
    sizes, order = dealt(documents, width)
    lengths = np.array([len(documents[k]) for k in order])
    symbols = np.concatenate([documents[k] for k in order]).astype(np.int32)
    owner = np.repeat(np.array(order, np.int32), lengths)
    before = np.append(np.int32(start), symbols[:-1])
    before[np.cumsum(lengths)[:-1]] = start
    begins = np.cumsum(sizes) - sizes
    for t in range(0, int(sizes[0]), WINDOW):
        left = sizes[sizes > t] - t
        steps = np.arange(WINDOW)[:, None]
        used = steps < left
        at = np.where(used, begins[:len(left)] + t + steps, 0)
        read = np.where(used, before[at], start)
        yield read, read == start, np.where(used, symbols[at], 0), np.where(used, owner[at], -1), used


@dataclass
class LanguageModel:
    """network; words: sorted hashes of the frequent words, their counts and
    symbols; tokens and types: of the training corpus; rare_tokens and unseen:
    tokens behind the shared symbol and the share of it for unseen words."""

    network: Network
    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    tokens: int
    types: int
    rare_tokens: int
    unseen: float

    def __post_init__(self):
        # A last entry behind all words, and where the words of each first bits begin: eight
        # such places a word, so that nearly every word stands at the first one looked at.
        self.shift = np.uint64(61 - len(self.words).bit_length())
        begins = np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift
        self.begins = np.searchsorted(self.words, begins).astype(np.int32)
        self.table = (np.append(self.words, np.uint64(2**64 - 1)), np.append(self.counts, 0), np.append(self.symbols, RARE))

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, symbol) of each word; the count is 0 unless it is frequent."""
        known, counts, symbols = self.table
        slot = self.begins.take((words >> self.shift).view(np.int64)).astype(np.int64)
        found = known.take(slot)
        later = np.flatnonzero(found < words)
        while len(later):
            slot[later] += 1
            found[later] = known[slot[later]]
            later = later[found[later] < words[later]]
        slot[found != words] = len(known) - 1
        return counts.take(slot), symbols.take(slot)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): the hash of every distinct word, and END_WORD once a document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = np.unique(hash_words(batch.column(1))[0].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(word, END_WORD)), pa.array(np.append(n, batch.num_rows))],
                                             names=["word", "n"])

    return _texts(docs).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).filter("n > 0")


def fit_language_model(docs: DataFrame, counts: DataFrame, words_at_once: int = WORDS_AT_ONCE,
                       start_windows: int = START_WINDOWS) -> LanguageModel:
    """``counts`` are those of all of ``docs``. All documents are dealt by hash into
    groups of about ``words_at_once`` words, so what is learnt doesn't depend on how
    ``docs`` is partitioned. The network starts with whole passes over one
    group, at least ``start_windows`` windows, and is then trained on all of them."""
    tokens, types = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("n")).first())
    frequent = counts.filter((F.col("n") >= tokens * FREQUENT_SHARE) & (F.col("word") != END_WORD)).toPandas()
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True]).head(int(1 / FREQUENT_SHARE))
    top = frequent["n"].to_numpy(np.int64)[:VOCABULARY - 2]
    symbols = np.where(np.arange(len(frequent)) < len(top), np.arange(len(frequent)) + 2, RARE)
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    ends, once = (int(x or 0) for x in counts.agg(
        F.sum(F.when(F.col("word") == END_WORD, F.col("n"))), F.sum(F.when(F.col("n") == 1, 1))).first())
    rare = max(tokens - ends - int(top.sum()), 0)
    network = Network(np.concatenate([[rare, ends], top]).astype(float))
    model = LanguageModel(network, words[order], frequent["n"].to_numpy(np.int64)[order], symbols[order],
                          tokens, types, rare, min((once + 0.5) / (rare + 1), 0.5))
    groups = max(1, -(-tokens // words_at_once))
    rounds = min(ROUNDS, groups)
    parts = training_parts(docs, model, groups, rounds)
    if start_windows:
        network.flat = averaged_training(parts.filter("round = 0 and group = 0"), network, START_RATE, START_LANES, start_windows)
    for number in range(rounds):
        network.flat = averaged_training(parts.filter(F.col("round") == number), network, RATE * (1 - number / rounds))
    return model


def training_parts(docs: DataFrame, model: LanguageModel, groups: int, rounds: int) -> DataFrame:
    """(key, symbols, group, round): the symbols of all documents, two bytes each, written
    once to the shared folder. Documents of more than 8192 words are cut into parts of
    that length; each part is dealt to a group by the hash of its document and symbols."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, symbols in zip(batch.column(0).to_pylist(), _encoded(shared.value, batch.column(1))[0]):
                for k in range(0, len(symbols), PART):
                    ids.append(doc_id)
                    found.append(symbols[k:k + PART].astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], names=["doc_id", "symbols"])

    parts = _texts(docs).mapInArrow(encode, "doc_id bigint, symbols binary")
    parts = parts.select(F.xxhash64("doc_id", "symbols").alias("key"), "symbols")
    parts = parts.withColumn("group", F.pmod("key", F.lit(groups))).withColumn("round", F.col("group") % rounds)
    path = f"{work_dir(docs.sparkSession)}/language-model/{uuid.uuid4().hex}"
    parts.write.partitionBy("round").parquet(path)
    return docs.sparkSession.read.schema("key bigint, symbols binary, group bigint, round bigint").parquet(path)


def averaged_training(parts: DataFrame, network: Network, rate: float, width: int = TRAINING_LANES, least: int = 1) -> np.ndarray:
    """The network's parameters after a copy was trained on each group of ``parts``:
    the mean of the copies, weighted by their words."""
    shared = parts.sparkSession.sparkContext.broadcast(network)

    def learn(group: pa.Table) -> pa.Table:
        own = copy.deepcopy(shared.value)
        group = group.sort_by([("key", "ascending"), ("symbols", "ascending")])
        symbols = [np.frombuffer(x, np.uint16) for x in group["symbols"].to_pylist()]
        own.train(symbols, rate, width, least)
        return pa.table({"words": pa.array([sum(map(len, symbols))]), "parameters": pa.array([own.flat.tobytes()], pa.binary())})

    def add(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1]

    copies = parts.groupBy("group").applyInArrow(learn, "words bigint, parameters binary").rdd
    words, flat = copies.map(lambda x: (x[0], np.frombuffer(x[1], np.float32) * float(x[0]))).treeAggregate((0, 0.0), add, add, depth=3)
    return (flat / words).astype(np.float32) if words else network.flat


def _encoded(model: LanguageModel, column: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of each document with its end; all words, their counts, first word of each row."""
    words, rows = hash_words(column)
    counts, symbols = model.look_up(words)
    return [np.append(symbols[a:b], END) for a, b in zip(rows[:-1], rows[1:])], words, counts, rows


def score_documents(docs: DataFrame, counts: DataFrame, model: LanguageModel) -> DataFrame:
    """For each document (doc_id unique): n_tokens (its words and its end), n_known
    (those in the training corpus), base_score (log10 probability under smoothed
    word frequencies) and score (under the model). Null and empty texts have the
    end only; rows without a doc_id are left out. Frequent words are looked up in
    the task, all others joined with ``counts``, which no word dominates."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    floor = float(np.log10(model.tokens + 0.1 * (model.types + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            documents, words, counts, rows = _encoded(own, batch.column(1))
            total = np.zeros(len(documents))
            state = np.zeros((HIDDEN, LANES), np.float32)
            for before, fresh, symbols, owner, used in lanes(documents, own.network.start, LANES):
                states = own.network.run(state[:, :before.shape[1]], before, fresh)
                state, found = states[-1], own.network.log_likelihood(states, symbols, used)
                total += np.bincount(owner[used], found[used], minlength=len(documents))
            total /= np.log(10)
            frequent = counts > 0
            log = np.log10(np.maximum(counts, 1) / max(own.rare_tokens, 1) * (1 - own.unseen))
            shared_symbol = np.concatenate([d[:-1] for d in documents]) == RARE
            row = np.repeat(np.arange(len(documents)), np.diff(rows))
            total += np.bincount(row, log * (frequent & shared_symbol), minlength=len(documents))
            base = np.bincount(row, np.log10(counts + 0.1) * frequent, minlength=len(documents)).astype(float)
            open_words = [np.unique(words[a:b][~frequent[a:b]].view(np.int64), return_counts=True) for a, b in zip(rows[:-1], rows[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(rows) + 1), pa.array(np.bincount(row, frequent, minlength=len(documents)).astype(np.int64)),
                 pa.array(base), pa.array(total), pa.array([w for w, _ in open_words], pa.list_(pa.int64())),
                 pa.array([n for _, n in open_words], pa.list_(pa.int64()))],
                names=["doc_id", "n_tokens", "n_known", "base", "score", "words", "times"])

    scored = _texts(docs).filter("doc_id is not null").mapInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, words array<bigint>, times array<bigint>")
    # One row for each other word of a document; what is known of the document stands on
    # the first, which holds its end.
    ends = F.struct(F.lit(END_WORD).cast("bigint").alias("words"), F.lit(1).cast("bigint").alias("times"))
    each = scored.select("doc_id", "n_tokens", "n_known", "base", "score",
                         F.posexplode(F.concat(F.array(ends), F.arrays_zip("words", "times"))).alias("at", "x"))
    first = F.col("at") == 0
    each = each.select("doc_id", F.when(first, F.xxhash64("doc_id")).otherwise(F.col("x.words")).alias("word"),
                       first.alias("is_end"), F.col("x.times").alias("times"),
                       *(F.when(first, F.col(c)).otherwise(0).alias(c) for c in ("n_tokens", "n_known", "base", "score")))
    n_ends = counts.filter(F.col("word") == END_WORD).agg(F.sum("n")).first()[0] or 0
    joined = each.join(counts.filter(F.col("word") != END_WORD), "word", "left")
    n = F.when(F.col("is_end"), F.lit(int(n_ends))).otherwise(F.coalesce("n", F.lit(0)))
    rare = F.when(n > 0, F.log10(n / max(model.rare_tokens, 1) * (1 - model.unseen))).otherwise(float(np.log10(model.unseen)))
    parts = joined.select("doc_id", "n_tokens", (F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
                          (F.col("base") + F.col("times") * F.log10(n + 0.1)).alias("base"),
                          (F.col("score") + F.when(F.col("is_end"), 0.0).otherwise(F.col("times") * rare)).alias("score"))
    sums = parts.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")))
    return sums.select("doc_id", "n_tokens", "n_known", (F.col("base") - F.col("n_tokens") * floor).alias("base_score"), "score")


def language_model_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Learn from ``training`` and score ``docs`` (both doc_id, text); adds
    train_tokens, the number of training tokens."""
    counts = settled(count_words(training))
    model = fit_language_model(training, counts)
    return score_documents(docs, counts, model).withColumn("train_tokens", F.lit(model.tokens).cast("bigint"))
