"""Text scores from a log-bilinear language model trained in NumPy by noise-contrastive estimation."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.texts import Tables, map_batches, words

#: The end of a text as a token: no word holds a space.
END = b" "
#: Words that the network predicts one by one, and classes that stand for all others, told by their first letters.
OWN, CLASSES, LETTERS = 768, 256, 3
SYMBOLS = OWN + CLASSES
#: Every task holds the counts of words that make up at least one in so many tokens, which can't be more words than that.
#: The counts of rarer ones are joined.
FREQUENT = 1_000_000
#: Size of the word vectors, training steps, noise samples for each token, and the weights of the two context places.
SIZE, STEPS, NOISE, PLACES = 24, 200, 8, (0.6, 0.4)
#: Distinct words that a task counts before it hands them on, and tokens whose transitions it counts at once.
HELD, AT_ONCE = 300_000, 500_000


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: Counter = Counter()
    for batch in batches:
        for text in batch["body"]:
            held.update(words(text))
            held[END] += 1
            if len(held) > HELD:
                yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                held.clear()
    yield pd.DataFrame({"word": list(held), "n": list(held.values())})


class Vocabulary(dict):
    """Places of the frequent words in ``counts``; other words get -1 minus their class."""

    def __init__(self, frequent: list[bytes], counts: np.ndarray):
        super().__init__((w, i) for i, w in enumerate(frequent))
        self.counts = counts
        #: The symbol of each frequent word and, from the end backwards, of each class.
        self.symbols = np.array([i if i < OWN else OWN + word_class(w) for i, w in enumerate(frequent)] + [OWN + c for c in reversed(range(CLASSES))])

    def __missing__(self, word: bytes) -> int:
        return -1 - word_class(word)

    def __reduce__(self):
        return Vocabulary, (list(self), self.counts)

    def places(self, text: bytes | None) -> tuple[list[bytes], np.ndarray]:
        tokens = [*words(text), END]
        return tokens, np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def word_class(word: bytes) -> int:
    return zlib.crc32(word[:LETTERS]) % CLASSES


def _contexts(symbols: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two tokens back; before a text lies the end of another."""
    padded = np.concatenate([[end, end], symbols])
    return padded[1:-1], padded[:-2]


def train(transitions: np.ndarray) -> np.ndarray:
    """Log-probabilities of each symbol (column) after each context symbol (row).

    The score of a symbol is the product of its vector with the context's projected vector, plus a bias.  Noise-contrastive
    estimation tells the counted transitions from noise drawn by symbol frequency.  As all counts are at hand,
    the noise enters by its expectation, not by samples.  One product of matrices then scores all symbols
    after all contexts, and each row is normalised.
    """
    n = transitions.astype(np.float32)
    total = max(float(n.sum()), 1.0)
    unigram = (n.sum(axis=0) + 0.5) / (total + 0.5 * SYMBOLS)
    noise = NOISE * unigram
    data = n / total
    expected = data.sum(axis=1, keepdims=True) * noise
    rng = np.random.default_rng(23)
    p = {"context": rng.normal(0, 0.1, (SYMBOLS, SIZE)).astype(np.float32), "word": rng.normal(0, 0.1, (SYMBOLS, SIZE)).astype(np.float32),
         "bias": np.log(unigram).astype(np.float32)}
    first, second = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}
    for step in range(1, STEPS + 1):
        real = 1 / (1 + np.exp(np.log(noise) - (p["context"] @ p["word"].T + p["bias"])))
        error = expected * real - data * (1 - real)
        grads = {"context": error @ p["word"], "word": error.T @ p["context"], "bias": error.sum(axis=0)}
        for k, g in grads.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            p[k] -= 0.05 * (1 - step / (STEPS + 1)) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-9)
    score = p["context"] @ p["word"].T + p["bias"]
    score -= score.max(axis=1, keepdims=True)
    return score - np.log(np.exp(score).sum(axis=1, keepdims=True))


@dataclass
class LanguageModel:
    """``counts`` has each training word's count; ``after`` the symbols' probabilities by context place."""

    counts: DataFrame
    vocabulary: Vocabulary
    after: list[np.ndarray]
    #: log10 of the tokens and distinct words of each class, plus one for all unseen words of the class.
    class_sizes: np.ndarray
    tokens: int
    distinct: int


def fit_language_model(tables: Tables, texts: DataFrame) -> LanguageModel:
    """Learns from all of ``texts`` (column ``body``, bytes).

    Word counts stay a table.  Only what has a fixed size reaches the driver: the most frequent words,
    sums by class, and the counts of transitions between symbols.
    """
    counts = tables.keep(texts.mapInPandas(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("n") * FREQUENT >= tokens).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    vocabulary = Vocabulary([bytes(w) for w in top["word"]], top["n"].to_numpy())
    own = counts.sparkSession.createDataFrame([(w,) for w in list(vocabulary)[:OWN]], "word binary")
    kind = F.crc32(F.substring("word", 1, LETTERS)) % CLASSES
    rest = counts.join(F.broadcast(own), "word", "left_anti").groupBy(kind.cast("int").alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow().to_pandas()
    sizes = np.ones(CLASSES)
    sizes[rest["kind"]] += rest["n"] + rest["v"]
    end = int(vocabulary.symbols[vocabulary[END]])

    def transitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(PLACES), SYMBOLS * SYMBOLS), np.int64)

        def add(held: list[np.ndarray]) -> None:
            for place in range(len(PLACES)):
                codes = np.concatenate([_contexts(s, end)[place] * SYMBOLS + s for s in held])
                found[place] += np.bincount(codes, minlength=SYMBOLS * SYMBOLS)

        held, size = [], 0
        for batch in batches:
            for text in batch["body"]:
                held.append(vocabulary.symbols[vocabulary.places(text)[1]])
                size += len(held[-1])
                if size > AT_ONCE:
                    add(held)
                    held, size = [], 0
        if held:
            add(held)
        for place, row in enumerate(found):
            codes = np.flatnonzero(row)
            yield pd.DataFrame({"place": place, "code": codes, "n": row[codes]})

    seen = texts.mapInPandas(transitions, "place int, code int, n long").groupBy("place", "code").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    matrix = np.zeros((len(PLACES), SYMBOLS * SYMBOLS))
    matrix[seen["place"], seen["code"]] = seen["n"]
    after = [np.exp(train(m.reshape(SYMBOLS, SYMBOLS))).astype(np.float32) for m in matrix]
    return LanguageModel(counts, vocabulary, after, np.log10(sizes), tokens, distinct)


def score_texts(tables: Tables, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Scores ``body`` (bytes; null counts as empty) of each row of ``docs`` and keeps its ``doc_id``.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability by smoothed word counts) and ``score``
    (by the model).  A word without a symbol of its own has its class's probability times its smoothed share
    of the class.  Counts of rare words are joined, so no task needs the whole vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.after, model.class_sizes))
    total = float(np.log10(model.tokens + model.distinct + 1))

    def scored(batch: pa.RecordBatch) -> tuple[None, list]:
        vocabulary, after, class_sizes = shared.value
        logs, end = np.log10(vocabulary.counts + 1.0), int(vocabulary.symbols[vocabulary[END]])
        out = []
        for text in batch.column("body").to_pylist():
            tokens, places = vocabulary.places(text)
            symbols, known = vocabulary.symbols[places], places >= 0
            one, two = _contexts(symbols, end)
            p = PLACES[0] * after[0][one, symbols] + PLACES[1] * after[1][two, symbols]
            classed = symbols >= OWN
            score = np.log10(p).sum(dtype=float) - class_sizes[symbols[classed] - OWN].sum() + logs[places[known & classed]].sum()
            rare = Counter(tokens[i] for i in np.flatnonzero(~known))
            out.append((len(tokens), int(known.sum()), logs[places[known]].sum() - total * len(tokens), score, list(rare), list(rare.values())))
        return None, list(zip(*out, strict=True)) if out else [[]] * 6

    schema = "n_tokens long, n_known long, base_score double, score double, rare array<binary>, times array<long>"
    numbered = docs.select("doc_id", "body", F.monotonically_increasing_id().alias("row"))
    rows = tables.keep(map_batches(numbered, ["body"], schema, scored))
    rare = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
    found = rare.join(model.counts, "word").groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    zero: Column = F.lit(0)
    return rows.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", zero)).alias("n_known"),
        (F.col("base_score") + F.coalesce("logs", zero)).alias("base_score"), (F.col("score") + F.coalesce("logs", zero)).alias("score"),
    )
