"""Scoring whole texts with a small recurrent language model trained on the corpus itself.

A gated recurrent network reads a text word by word and predicts the next word in two
steps: its class, then the word within the class.  The MODEL_WORDS most frequent words
have classes by frequency and are told apart by the network.  All other words
fall into classes by their first two bytes, within which their corpus counts decide;
every such class keeps room for unseen words, so each text gets a positive probability.

Word counts cover all training texts.  They are kept as a table; only words above a
frequency that at most COUNTED_WORDS words reach are sent to the workers, and rarer
ones are looked up by a join.  The network is trained in numpy by truncated
backpropagation: first briefly on a bounded sample, for a common start, then by every
partition on all of its training texts, after which the weights are averaged in steps
of bounded size.  Scoring carries the state from window to window through a whole text.

Words are lower-cased in A-Z and parted by ASCII white space; one end token closes each
text.  Null and empty texts consist of the end token.  Repeated rows are scored each on
their own, though their ids should be unique: rows of one id share their rare words.
Without training texts every word is unseen.  Other columns are not looked at.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.session import materialize

MODEL_WORDS, COUNTED_WORDS = 2000, 60_000
HEAD_CLASSES, TAIL_CLASSES = 16, 48
INPUT, STATE = 12, 16
LANES, STEPS = 256, 32
#: Texts of the sample that gives all partitions a common start, and characters of each.
START_TEXTS, START_CHARS = 1500, 3000
SMOOTHING = 0.1
#: The end token's place among the words; no word is empty.
END = b""


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").lower().split() + [END]


class Vocabulary:
    """Classes, places and counts of the words that workers know."""

    def __init__(self, counted: list[tuple[bytes, int]], tail: dict[int, tuple[int, int]]):
        """``counted``: words with counts, most frequent first; ``tail``: words and tokens of each class by prefix, over the whole corpus."""
        self.place = {word: i for i, (word, _) in enumerate(counted)}
        self.place.setdefault(END, len(counted))
        n = np.array([c for _, c in counted] + [0] * (len(self.place) - len(counted)), np.float64)
        self.log_count = np.log10(n + SMOOTHING).astype(np.float32)
        known = self.modelled = min(MODEL_WORDS, len(n))
        mass = np.cumsum(np.sqrt(n[:known]))  # by square roots, frequent words share a class with few others
        head = np.minimum(mass / max(mass[-1], 1) * HEAD_CLASSES, HEAD_CLASSES - 1).astype(np.int64)
        self.word_class = np.concatenate([head, [HEAD_CLASSES + self.prefix(w) for w in list(self.place)[known:]]]).astype(np.int64)
        self.bounds = np.searchsorted(head, np.arange(HEAD_CLASSES + 1))
        size = np.full(TAIL_CLASSES, SMOOTHING)
        for k, (distinct, tokens) in tail.items():
            size[k] += tokens + SMOOTHING * distinct
        for word, c in counted[:known]:
            size[self.prefix(word)] -= c + SMOOTHING
        size = np.maximum(size, SMOOTHING)
        self.tail_log_size = np.log10(size).astype(np.float32)
        self.class_size = np.concatenate([np.bincount(head, n[:known] + SMOOTHING, HEAD_CLASSES), size])
        self.counts = n
        self.symbol_class = np.concatenate([head, np.zeros(MODEL_WORDS - known, np.int64), np.arange(HEAD_CLASSES + TAIL_CLASSES)]).astype(np.int16)

    @staticmethod
    def prefix(word: bytes) -> int:
        return crc32(word[:2]) % TAIL_CLASSES

    def places(self, words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """Each word's place, or minus one less its class for words too rare to be known here, and those words."""
        at = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        rare = np.flatnonzero(at < 0)
        unknown = [words[i] for i in rare.tolist()]
        at[rare] = -1 - HEAD_CLASSES - np.array([crc32(w[:2]) for w in unknown], np.int64) % TAIL_CLASSES
        return at, unknown

    def symbols(self, places: np.ndarray) -> np.ndarray:
        """What the network sees: a modelled word's place, or MODEL_WORDS plus the class of any other."""
        of = np.where(places < 0, -1 - places, self.word_class[np.maximum(places, 0)])
        return np.where((places >= 0) & (places < self.modelled), places, MODEL_WORDS + of)


class Network:
    """Weights of the recurrent network; all arrays are views of one flat vector."""

    SHAPES = {"input": (MODEL_WORDS + HEAD_CLASSES + TAIL_CLASSES, INPUT), "project": (INPUT, 3 * STATE), "bias": (3 * STATE,),
              "recur": (STATE, 3 * STATE), "classes": (STATE, HEAD_CLASSES + TAIL_CLASSES), "class_bias": (HEAD_CLASSES + TAIL_CLASSES,),
              "words": (STATE, MODEL_WORDS), "word_bias": (MODEL_WORDS,)}

    def __init__(self, vocabulary: Vocabulary, flat: np.ndarray | None = None):
        self.vocabulary = vocabulary
        self.flat = np.zeros(sum(int(np.prod(s)) for s in self.SHAPES.values()), np.float32) if flat is None else flat.copy()
        self.w = self.views(self.flat)
        if flat is None:
            random = np.random.default_rng(0)
            for name, scale in (("input", 0.5), ("project", 0.3), ("recur", 0.25)):
                self.w[name][:] = random.standard_normal(self.SHAPES[name]) * scale
            self.w["class_bias"][:] = np.log((vocabulary.class_size + SMOOTHING) / (vocabulary.class_size + SMOOTHING).sum())
            top = vocabulary.counts[:vocabulary.modelled] + SMOOTHING
            self.w["word_bias"][:vocabulary.modelled] = np.log(top / top.max(initial=1))

    @classmethod
    def views(cls, flat: np.ndarray) -> dict[str, np.ndarray]:
        out, at = {}, 0
        for name, shape in cls.SHAPES.items():
            size = int(np.prod(shape))
            out[name] = flat[at:at + size].reshape(shape)
            at += size
        return out

    def forward(self, seen: np.ndarray, keep: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """States after each step of a window, and what the way back needs."""
        w, (steps, lanes) = self.w, seen.shape
        vectors = w["input"][seen]
        x = vectors.reshape(-1, INPUT) @ w["project"] + w["bias"]
        x = x.reshape(steps, lanes, 3 * STATE)
        before, out = np.empty((steps, lanes, STATE), np.float32), np.empty((steps, lanes, STATE), np.float32)
        gates, fresh, new = (np.empty((steps, lanes, k * STATE), np.float32) for k in (2, 1, 1))
        for t in range(steps):
            h = np.multiply(state, keep[t][:, None], out=before[t])
            g = h @ w["recur"]
            gate = np.add(x[t, :, :2 * STATE], g[:, :2 * STATE], out=gates[t])
            np.multiply(gate, 0.5, out=gate)
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
            fresh[t] = g[:, 2 * STATE:]
            n = np.tanh(x[t, :, 2 * STATE:] + gate[:, STATE:] * fresh[t], out=new[t])
            state = np.add(n, gate[:, :STATE] * (h - n), out=out[t])
        return out, (seen, keep, vectors, before, gates, fresh, new)

    def backward(self, d_out: np.ndarray, saved: tuple, grad: dict[str, np.ndarray]) -> None:
        """Add the gradient of one window, cut off at its start."""
        seen, keep, vectors, before, gates, fresh, new = saved
        steps, lanes = seen.shape
        z, r = gates[:, :, :STATE], gates[:, :, STATE:]
        to_new, to_z, to_r = (1 - z) * (1 - new * new), (before - new) * z * (1 - z), fresh * r * (1 - r)
        d_g, d_new = np.empty((steps, lanes, 3 * STATE), np.float32), np.empty((steps, lanes, STATE), np.float32)
        d_h, back = np.zeros((lanes, STATE), np.float32), np.ascontiguousarray(self.w["recur"].T)
        for t in range(steps - 1, -1, -1):
            d_h += d_out[t]
            d_n, g = np.multiply(d_h, to_new[t], out=d_new[t]), d_g[t]
            np.multiply(d_h, to_z[t], out=g[:, :STATE])
            np.multiply(d_n, to_r[t], out=g[:, STATE:2 * STATE])
            np.multiply(d_n, r[t], out=g[:, 2 * STATE:])
            d_h *= z[t]
            d_h += g @ back
            d_h *= keep[t][:, None]
        d_x = d_g.copy()
        d_x[:, :, 2 * STATE:] = d_new
        d_x, d_g = d_x.reshape(-1, 3 * STATE), d_g.reshape(-1, 3 * STATE)
        grad["recur"] += before.reshape(-1, STATE).T @ d_g
        grad["bias"] += d_x.sum(axis=0)
        grad["project"] += vectors.reshape(-1, INPUT).T @ d_x
        d_v, at = d_x @ self.w["project"].T, seen.reshape(-1)
        for k in range(INPUT):
            grad["input"][:, k] += np.bincount(at, d_v[:, k], len(grad["input"]))

    def predict(self, states: np.ndarray, symbols: np.ndarray, grad: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each symbol, and the gradient with respect to the states if ``grad`` is given."""
        w, vocabulary = self.w, self.vocabulary
        of = vocabulary.symbol_class[symbols]
        rows = np.arange(len(of))

        def softmax(h: np.ndarray, weights: np.ndarray, bias: np.ndarray, true: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            scores = h @ weights
            scores += bias
            np.minimum(scores, 60, out=scores)  # far above any trained weight; keeps the sum finite
            picked = scores[rows[:len(h)], true]
            np.exp(scores, out=scores)
            total = scores @ np.ones(scores.shape[1], np.float32)
            if grad is not None:
                scores /= total[:, None]
                scores[rows[:len(h)], true] -= 1
            return picked - np.log(total), scores

        log_p, error = softmax(states, w["classes"], w["class_bias"], of)
        d_states = None
        if grad is not None:
            grad["classes"] += states.T @ error
            grad["class_bias"] += error.sum(axis=0)
            d_states = error @ w["classes"].T
        order = np.argsort(of, kind="stable")
        cuts = np.searchsorted(of[order], np.arange(HEAD_CLASSES + 1))
        for k in range(HEAD_CLASSES):
            a, b = vocabulary.bounds[k], vocabulary.bounds[k + 1]
            mine = order[cuts[k]:cuts[k + 1]]
            if b - a < 2 or not len(mine):
                continue
            p, error = softmax(h := states[mine], w["words"][:, a:b], w["word_bias"][a:b], symbols[mine] - a)
            log_p[mine] += p
            if grad is not None:
                grad["words"][:, a:b] += h.T @ error
                grad["word_bias"][a:b] += error.sum(axis=0)
                d_states[mine] += error @ w["words"][:, a:b].T
        return log_p, d_states


def lanes_of(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(symbol, text) by step and lane: whole texts one after the other, on lanes of about equal length; -1 where a lane has ended."""
    lengths = [len(t) for t in texts]
    lanes = int(np.clip(sum(lengths) // max(lengths), 1, LANES))
    loads, order = [(0, k) for k in range(lanes)], np.argsort(lengths)[::-1]
    starts = []
    for i in order.tolist():
        load, k = loads[0]
        starts.append((i, k, load))
        heapq.heapreplace(loads, (load + lengths[i], k))
    symbol = np.full((lanes, max(loads)[0]), -1, np.int32)
    owner = symbol.copy()
    for i, k, at in starts:
        symbol[k, at:at + lengths[i]] = texts[i]
        owner[k, at:at + lengths[i]] = i
    return np.ascontiguousarray(symbol.T), np.ascontiguousarray(owner.T)


def run(network: Network, texts: list[np.ndarray], rate: float = 0.0, squares: np.ndarray | None = None) -> np.ndarray:
    """Log10-probability of each text; with a ``rate``, the network learns from each window after predicting it."""
    scores = np.zeros(len(texts))
    if not texts:
        return scores
    symbol, owner = lanes_of(texts)
    end = int(network.vocabulary.symbols(np.array([network.vocabulary.place[END]]))[0])
    new = np.concatenate([np.ones((1, symbol.shape[1]), bool), owner[1:] != owner[:-1]])
    before = np.where(new, end, np.concatenate([symbol[:1], symbol[:-1]]))
    keep, state = (~new).astype(np.float32), np.zeros((symbol.shape[1], STATE), np.float32)
    for t in range(0, len(symbol), STEPS):
        true, there = symbol[t:t + STEPS], owner[t:t + STEPS] >= 0
        states, saved = network.forward(np.maximum(before[t:t + STEPS], 0), keep[t:t + STEPS], state)
        state = states[-1].copy()
        grad_flat = np.zeros_like(network.flat) if rate else None
        grad = Network.views(grad_flat) if rate else None
        if full := there.all():
            log_p, d_out = network.predict(states.reshape(-1, STATE), true.reshape(-1), grad)
            scores += np.bincount(owner[t:t + STEPS].reshape(-1), log_p, len(texts))
        else:
            log_p, d_out = network.predict(states[there], true[there], grad)
            scores += np.bincount(owner[t:t + STEPS][there], log_p, len(texts))
        if rate:
            if not full:
                d_states, d_out = d_out, np.zeros_like(states)
                d_out[there] = d_states
            network.backward(d_out.reshape(states.shape), saved, grad)
            grad_flat /= len(log_p)
            squares *= 0.99
            squares += 0.01 * grad_flat * grad_flat
            network.flat -= rate * grad_flat / (np.sqrt(squares) + 1e-4)
    return scores / np.log(10)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows; the end token counts as the empty word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
                if len(seen) > 500_000:
                    yield done()
                    seen.clear()
        yield done()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary_of(counts: DataFrame) -> Vocabulary:
    """The frequent words, and totals of all words by prefix class."""
    is_end = F.octet_length("word") == 0
    frequent = counts.filter(~is_end).orderBy(F.desc("n"), "word").limit(COUNTED_WORDS)
    counted = [(bytes(r["word"]), r["n"]) for r in frequent.collect() + counts.filter(is_end).collect()]
    prefix = (F.crc32(F.substring("word", 1, 2)) % TAIL_CLASSES).alias("k")
    tail = {r["k"]: (r["words"], r["tokens"]) for r in counts.groupBy(prefix).agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).collect()}
    return Vocabulary(sorted(counted, key=lambda w: (-w[1], w[0])), tail)


def train(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights after every partition has learned from all of its texts."""
    share = max(1, int(vocabulary.counts[vocabulary.place[END]]) // START_TEXTS)
    drawn = texts.filter(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select(F.substring("text", 1, START_CHARS).alias("text"))
    sample = [r["text"] for r in drawn.limit(2 * START_TEXTS).collect()]
    first = Network(vocabulary)
    squares = np.full_like(first.flat, 1e-4)
    coded = [vocabulary.symbols(vocabulary.places(words_of(t))[0]) for t in sample]
    for rate in (0.01, 0.01, 0.005):
        run(first, coded, rate, squares)
    start = first.flat

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, own, tokens = Network(vocabulary, start), squares.copy(), 0
        for batch in batches:
            coded = [vocabulary.symbols(vocabulary.places(words_of(t.as_py()))[0]) for t in batch.column(0)]
            run(network, coded, 0.003, own)
            tokens += sum(map(len, coded))
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([tokens], pa.int64()),
                                          pa.array([(network.flat * np.float64(tokens)).tobytes()], pa.binary())], ["part", "tokens", "weights"])

    def add(models: pa.Table) -> pa.Table:
        total = np.zeros(len(start), np.float64)
        for weights in models.column("weights"):
            total += np.frombuffer(weights.as_buffer(), np.float64)
        return pa.table({"part": models.column("part")[:1], "tokens": [sum(models.column("tokens").to_pylist())], "weights": pa.array([total.tobytes()], pa.binary())})

    schema = "part long, tokens long, weights binary"
    models = materialize(texts.select("text").mapInArrow(learn, schema), "models")
    parts, group = models.count(), 16
    while parts > 16:  # at most 16 models meet in a task or in the driver
        models = models.groupBy(F.floor(F.col("part") / group)).applyInArrow(add, schema)
        parts, group = -(-parts // 16), group * 16
    found = models.collect()
    tokens = sum(r["tokens"] for r in found)
    return (sum(np.frombuffer(r["weights"], np.float64) for r in found) / tokens).astype(np.float32) if tokens else start


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every row.

    The rows where ``learns`` holds are learned from.  ``base_score`` is the log10
    probability of the text by smoothed word counts alone, ``score`` by the network.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    training = texts.filter("learns").select("id", "text")
    counts = materialize(count_words(training), "word-counts")
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    n_all, unit = total["n"] or 0, float(np.log10((total["n"] or 0) + SMOOTHING * (total["v"] + 1)))
    vocabulary = vocabulary_of(counts)
    weights = train(training, vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(vocabulary, weights)
        for batch in batches:
            symbols, sums, rare = [], [], []
            for text in batch.column(1):
                places, unknown = vocabulary.places(words_of(text.as_py()))
                coded = vocabulary.symbols(places)
                known = places[places >= 0]
                outside = coded[coded >= MODEL_WORDS] - MODEL_WORDS - HEAD_CLASSES
                by_count = known[known >= vocabulary.modelled]
                sums.append((len(places), int((vocabulary.counts[known] > 0).sum()), float(vocabulary.log_count[known].sum(dtype=np.float64)),
                             float(vocabulary.log_count[by_count].sum(dtype=np.float64) - vocabulary.tail_log_size[outside].sum(dtype=np.float64))))
                symbols.append(coded.astype(np.int32))
                rare.append(unknown)
            n, known, base, tail = (np.array(c) for c in zip(*sums)) if sums else (np.zeros(0),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base - n * unit),
                 pa.array(run(network, symbols) + tail), pa.array(rare, pa.list_(pa.binary()))],
                ["id", "n_tokens", "n_known", "base_score", "score", "rare"])

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<binary>"
    scored = materialize(texts.select("id", "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    words = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")  # by row, since ids may repeat or be null
    rest = words.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("part"))
    part = F.coalesce("part", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base_score") + part).alias("base_score"), (F.col("score") + part).alias("score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a fixed tenth is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    found = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
