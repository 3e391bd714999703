"""Pseudo-likelihood of documents under a small bidirectional network.

Every word is hidden in turn and predicted from the words on both sides of it; the log-probabilities
of the true words add up to the document's score.  The network is trained in numpy where the data is:
each task takes steps on its own texts, and the weights of all tasks are averaged.

The network predicts a token, which less frequent words share.  How likely a word is within its token
comes from a table with the counts of all words of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.text_arrays import Texts, mix, slices
from cohortspark.session import materialize

#: Frequent words have a token of their own; all others share the remaining tokens by their hash.
TOKENS = 256
OWN_TOKENS = 192
SHARED_TOKENS = TOKENS - 1 - OWN_TOKENS

SIDE = 2
HIDDEN = 16
ROUNDS = 2

BATCH = 512
RATE = 0.5

#: Examples in one matrix product.  Larger products are spread over several threads, which get in each other's way
#: when every core has a task already.
PIECE = 32

#: Up to this score, exp needs no scaling in single precision.
LARGEST_SCORE = 60
ONES = np.ones(TOKENS, np.float32)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, n = np.unique(Texts(batch.column("text")).word_hashes(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(n)], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of every distinct word in the corpus, by its hash; written once."""
    counts = docs.select("text").mapInArrow(_word_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return materialize(counts, "word_counts")


def vocabulary(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent words, and how many words of the corpus each shared token stands for."""
    top = counts.orderBy(F.col("n").desc(), "word").limit(OWN_TOKENS).toPandas()
    shared = counts.groupBy(F.pmod("word", F.lit(SHARED_TOKENS)).alias("at")).agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(SHARED_TOKENS, np.int64)
    totals[shared["at"].to_numpy(np.int64)] = shared["n"]
    words = top["word"].to_numpy(np.int64)
    np.subtract.at(totals, words % SHARED_TOKENS, top["n"].to_numpy(np.int64))
    return np.sort(words.view(np.uint64)), totals


def _tokens(column: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word's hash and token, the tokens around it, and each text's offsets; token 0 lies beyond a text's ends."""
    texts = Texts(column)
    words = texts.word_hashes()
    own = np.searchsorted(frequent, words)
    known = frequent[np.minimum(own, len(frequent) - 1)] == words if len(frequent) else np.zeros(len(words), bool)
    tokens = np.where(known, own + 1, OWN_TOKENS + 1 + words.view(np.int64) % SHARED_TOKENS)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.first))
    around = np.zeros((2 * SIDE, len(tokens)), np.int64)
    for i, step in enumerate([*range(-SIDE, 0), *range(1, SIDE + 1)]):
        at = np.arange(len(tokens)) + step
        fits = (at >= 0) & (at < len(tokens))
        fits[fits] = owner[at[fits]] == owner[fits]
        around[i, fits] = tokens[at[fits]]
    return words, tokens, around, texts.first


class Network:
    """One hidden layer over the embedded neighbours, then a softmax over all tokens."""

    #: The last row of the second table is added to every score.
    shapes = ((2 * SIDE, TOKENS, HIDDEN), (HIDDEN + 1, TOKENS))

    def __init__(self, weights: np.ndarray):
        self.weights = weights.astype(np.float32)
        self.embed, self.out = (w.reshape(s) for w, s in zip(np.split(self.weights, [int(np.prod(self.shapes[0]))]), self.shapes))

    @classmethod
    def fresh(cls) -> "Network":
        size = sum(int(np.prod(s)) for s in cls.shapes)
        weights = np.random.default_rng(0).normal(0, 0.1, size)
        weights[-TOKENS:] = 0
        return cls(weights)

    def predict(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values, with a 1 behind them, and scores of all tokens, in pieces of ``PIECE`` examples; the last is filled up with zeros."""
        n = around.shape[1]
        hidden = np.zeros((-(-n // PIECE) * PIECE, HIDDEN + 1), np.float32)
        np.tanh(sum(table.take(side, 0) for table, side in zip(self.embed, around)), out=hidden[:n, :-1])
        hidden[:n, -1] = 1
        hidden = hidden.reshape(-1, PIECE, HIDDEN + 1)
        scores = hidden @ self.out
        # Hidden values lie between -1 and 1, so small weights can't give a score too large for exp.
        if np.abs(self.out).sum(0).max() > LARGEST_SCORE:
            scores -= scores.max(2, keepdims=True)
        return hidden, scores

    def log_probability(self, tokens: np.ndarray, around: np.ndarray) -> np.ndarray:
        result = np.empty(len(tokens))
        for i in range(0, len(tokens), BATCH):
            true = tokens[i : i + BATCH]
            _, scores = self.predict(around[:, i : i + BATCH])
            result[i : i + BATCH] = scores.reshape(-1, TOKENS)[np.arange(len(true)), true]
            result[i : i + BATCH] -= np.log(np.exp(scores, out=scores) @ ONES).ravel()[: len(true)]
        return result

    def step(self, tokens: np.ndarray, around: np.ndarray) -> None:
        n = len(tokens)
        hidden, scores = self.predict(around)
        # The error of an example is its row here times its rate.
        error = np.exp(scores, out=scores)
        sums = error @ ONES
        error.reshape(-1, TOKENS)[np.arange(n), tokens] -= sums.ravel()[:n]
        rate = (RATE / n / sums)[:, :, None]
        rate.reshape(-1)[n:] = 0
        back = ((error @ self.out[:-1].T) * rate * (1 - hidden[:, :, :-1] ** 2)).reshape(-1, HIDDEN)
        self.out -= ((hidden * rate).transpose(0, 2, 1) @ error).sum(0)
        # Neighbours of one token are summed first, for all sides at once.
        at = (around + TOKENS * np.arange(len(around))[:, None]).astype(np.uint16).ravel()
        order = np.argsort(at, kind="stable")
        at = at[order]
        heads = np.flatnonzero(np.diff(at, prepend=at[0] + 1))
        self.embed.reshape(-1, HIDDEN)[at[heads]] -= np.add.reduceat(back.take(order % n, 0), heads)


def _fit(frequent, weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network(weights.value.copy()), 0
        for batch in slices(batches, "text"):
            _, tokens, around, _ = _tokens(batch.column("text"), frequent.value)
            use = np.random.default_rng(len(tokens)).permutation(len(tokens))
            seen += len(use)
            for i in range(0, len(use), BATCH):
                network.step(tokens[use[i : i + BATCH]], around[:, use[i : i + BATCH]])
        if seen:
            parts = np.concatenate([network.embed.ravel(), network.out.ravel()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array(parts * seen), pa.array(np.full(len(parts), seen))], ["at", "weight", "seen"])

    return run


def train(docs: DataFrame, frequent, rounds: int = ROUNDS) -> np.ndarray:
    """Weights after ``rounds`` passes, each averaging what all tasks learned by the examples they saw."""
    context = docs.sparkSession.sparkContext
    weights = Network.fresh().weights
    for _ in range(rounds):
        learned = docs.select("text").mapInArrow(_fit(frequent, context.broadcast(weights)), "at bigint, weight double, seen bigint")
        mean = learned.groupBy("at").agg((F.sum("weight") / F.sum("seen")).alias("weight")).toPandas()
        if len(mean):
            weights = mean.sort_values("at")["weight"].to_numpy(np.float32)
    return weights


def _scores(frequent, weights, totals: np.ndarray):
    """For each text a row with the score of its tokens, then one for each distinct word that shares a token."""
    within = np.zeros(TOKENS)
    within[OWN_TOKENS + 1 :] = np.log(np.maximum(totals, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(weights.value)
        for batch in slices(batches, "text"):
            words, tokens, around, first = _tokens(batch.column("text"), frequent.value)
            sums = np.concatenate([[0], np.cumsum(network.log_probability(tokens, around) - within[tokens])])
            row = batch.column("row").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(mix(row.astype(np.uint64)).view(np.int64)),
                 pa.array(np.zeros(len(row), np.int64)), pa.array(np.diff(first)), pa.array(sums[first[1:]] - sums[first[:-1]])], NAMES)

            shared = np.flatnonzero(tokens > OWN_TOKENS)
            owner, words = np.repeat(np.arange(len(row)), np.diff(first))[shared], words[shared]
            order = np.lexsort((words, owner))
            owner, words = owner[order], words[order]
            new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (words[1:] != words[:-1])])[: len(words)])
            none = pa.nulls(len(new), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[owner[new]]), none, pa.array(words[new].view(np.int64)), pa.array(np.diff(new, append=len(words))),
                 none, pa.nulls(len(new), pa.float64())], NAMES)

    return run


NAMES = ["row", "doc_id", "word", "n", "n_tokens", "score"]


def pseudo_likelihood(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, n_tokens, log_likelihood, per_token`` of every document, under a network trained on all of them.

    Null, empty and blank texts have no tokens, a log-likelihood of 0 and a null mean.  Repeated rows
    get equal scores.  An empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    counts = word_counts(docs)
    words, totals = vocabulary(counts)
    frequent = context.broadcast(words)
    weights = context.broadcast(train(docs, frequent, rounds))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    scored = rows.mapInArrow(_scores(frequent, weights, totals), "row bigint, doc_id bigint, word bigint, n bigint, n_tokens bigint, score double")
    # A word seen once adds log(1) = 0, so it needs no partner; a text's own row has n = 0.
    repeated = counts.filter("n > 1").select("word", F.log("n").alias("log_n"))
    return (
        scored.join(repeated, "word", "left")
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
             (F.sum("score") + F.sum(F.col("n") * F.coalesce("log_n", F.lit(0.0)))).alias("log_likelihood"))
        .select("doc_id", "n_tokens", "log_likelihood", F.expr("log_likelihood / nullif(n_tokens, 0)").alias("per_token"))
    )
