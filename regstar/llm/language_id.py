"""Language of every word, and so of every text, by a linear-chain conditional random field.

A word's score for each language sums learned weights of its prefixes, suffixes, character
n-grams and of the word itself (the lexicon). Learned transitions tie neighbouring words
together, and forward-backward gives each word's probability of each language, so texts
that switch between languages are labelled word by word.

The model is fitted with numpy on a bounded sample of labelled rows; labelling runs in
Spark tasks over whole texts. Documents are cut into blocks whose transition products are
combined, so a very long text takes as few numpy steps as many short ones; the result is
that of one pass over the whole text.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstar.llm.word_tables import WordNumbers, kept, slices

UNDETERMINED = "und"
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
FEATURES = 1 << 18
BLOCK = 64
#: Distinct words that a worker remembers before it starts afresh; bounds its memory.
MOST_WORDS = 250_000


def words_of(text: str) -> list[str]:
    """Runs of letters with their marks, in lower case."""
    return WORD.findall(text.lower())


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words in one array, and the word that each belongs to."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 2)
    starts = ends - size - 2
    chars = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    at_word = np.repeat(np.arange(len(words)), size + 2)
    found, owner = [], []

    def add(kind: int, code: np.ndarray, word: np.ndarray) -> None:
        mixed = (code + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        found.append((mixed >> np.uint64(46)).astype(np.int64))
        owner.append(word)

    code = chars.copy()
    for n in range(2, 5):  # n-grams; those that touch ^ or $ are the affixes
        code = code[:-1] * np.uint64(1_000_003) + chars[n - 1:]
        inside = at_word[:len(code)] == at_word[n - 1:]
        add(n, code[inside], at_word[:len(code)][inside])
    powers = np.cumprod(np.full(int(size.max(initial=0)) + 2, 31, np.uint64))
    place = np.arange(len(chars)) - np.repeat(starts, size + 2)
    if len(words):
        add(9, np.add.reduceat(chars * powers[place] ^ (chars << np.uint64(7)), starts), np.arange(len(words)))
    return np.concatenate(found or [np.zeros(0, np.int64)]), np.concatenate(owner or [np.zeros(0, np.int64)])


def forward_backward(scores: np.ndarray, ends: np.ndarray, moves: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for each word, over sequences that end at ``ends``.

    ``scores`` are positive factors (words x labels), ``moves`` those of the transitions.
    Also returns the forward vectors, which know the words up to each one only.
    """
    labels = scores.shape[1]
    length = np.diff(np.append(0, ends))
    blocks = -(-length // BLOCK)
    of_block = np.cumsum(blocks) - blocks
    total = int(blocks.sum())
    place = np.arange(len(scores)) - np.repeat(ends - length, length)
    row, column = np.repeat(of_block, length) + place // BLOCK, place % BLOCK
    table = np.ones((BLOCK, total, labels))
    used = np.zeros((BLOCK, total, 1), bool)
    table[column, row] = scores
    used[column, row] = True
    product = np.broadcast_to(np.eye(labels), (total, labels, labels)).copy()
    for t in range(BLOCK):  # what a block does to any vector that enters it
        step = (product @ moves) * table[t][:, None, :]
        step /= step.max(axis=(1, 2), keepdims=True)
        product = np.where(used[t][:, :, None], step, product)
    enter, leave = np.ones((total, labels)), np.ones((total, labels))
    many = np.flatnonzero(blocks)
    for k in range(1, int(blocks.max(initial=0))):
        many = many[blocks[many] > k]
        at = of_block[many] + k
        ahead = np.einsum("bi,bij->bj", enter[at - 1], product[at - 1])
        enter[at] = ahead / ahead.sum(axis=1, keepdims=True)
        back = of_block[many] + blocks[many] - k
        behind = np.einsum("bij,bj->bi", product[back], leave[back])
        leave[back - 1] = behind / behind.sum(axis=1, keepdims=True)
    forward, both = np.empty_like(table), np.empty_like(table)
    vector = enter
    for t in range(BLOCK):
        step = (vector @ moves) * table[t]
        vector = forward[t] = np.where(used[t], step / step.sum(axis=1, keepdims=True), vector)
    vector = leave
    for t in range(BLOCK - 1, -1, -1):
        both[t] = forward[t] * vector
        step = (table[t] * vector) @ moves.T
        vector = np.where(used[t], step / step.sum(axis=1, keepdims=True), vector)
    found = both[column, row]
    return found / found.sum(axis=1, keepdims=True), forward[column, row]


@dataclass
class LanguageModel:
    """Labels, weights of the hashed features (features x labels) and transition scores."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        feature, word = word_features(words)
        return np.stack([np.bincount(word, self.weights[feature, k], len(words))
                         for k in range(len(self.labels))], axis=1)

    def factors(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def fit(texts: list[str], labels: list[str], seed: int = 7, passes: int = 6,
        run_words: tuple[int, int] = (3, 40), chain: int = 120, rate: float = 0.3) -> LanguageModel:
    """Fit the field by gradient ascent (Adagrad) on its log-likelihood.

    The training chains join runs of words from texts of different languages, so that
    the transitions are learned on text that switches.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    runs: list[tuple[list[str], int]] = []
    for text, label in zip(texts, labels):
        words, at = words_of(text), 0
        while at < len(words):
            n = int(rng.integers(*run_words))
            runs.append((words[at:at + n], names.index(label)))
            at += n
    runs = [runs[k] for k in rng.permutation(len(runs))]
    words = [w for r, _ in runs for w in r]
    gold = np.repeat([k for _, k in runs], [len(r) for r, _ in runs]).astype(np.int64)
    numbers = WordNumbers()
    number = numbers.of(words)
    feature, word = word_features(numbers.fresh)
    order = np.searchsorted(word[np.argsort(word, kind="stable")], np.arange(len(numbers) + 1))
    feature = feature[np.argsort(word, kind="stable")]
    model = LanguageModel(names, np.zeros((FEATURES, len(names))), np.zeros((len(names),) * 2))
    seen, seen_moves = np.full_like(model.weights, 1e-3), np.full_like(model.moves, 1e-3)
    step = chain * 100
    for _ in range(passes):
        for at in range(0, len(number), step):
            met, where = np.unique(number[at:at + step], return_inverse=True)
            count = order[met + 1] - order[met]
            own = feature[np.arange(count.sum()) + np.repeat(order[met] - np.cumsum(count) + count, count)]
            of = np.repeat(np.arange(len(met)), count)
            scores = np.stack([np.bincount(of, model.weights[own, k], len(met)) for k in range(len(names))], 1)[where]
            truth, n = gold[at:at + step], len(where)
            ends = np.unique(np.append(np.arange(chain, n, chain), n))
            factor, moves = model.factors(scores), np.exp(model.moves)
            chance, ahead = forward_backward(factor, ends, moves)
            off = np.eye(len(names))[truth] - chance
            by_word = np.stack([np.bincount(where, off[:, k], len(met)) for k in range(len(names))], 1)
            slope = np.stack([np.bincount(own, by_word[of, k], FEATURES) for k in range(len(names))], 1)
            seen += slope ** 2
            model.weights += rate * slope / np.sqrt(seen)
            inner = np.setdiff1d(np.arange(1, n), ends)
            slope = -moves * (ahead[inner - 1].T @ (chance[inner] / (ahead[inner - 1] @ moves)))
            np.add.at(slope, (truth[inner - 1], truth[inner]), 1)
            seen_moves += slope ** 2
            model.moves += rate * slope / np.sqrt(seen_moves)
    model.weights = model.weights.astype(np.float32)
    return model


def fit_languages(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  per_language: int = 400, most_chars: int = 20_000,
                  most_languages: int = 1000) -> LanguageModel:
    """Fit a model on at most ``per_language`` distinct labelled texts of each language.

    The sample is drawn by a hash of the key. Of a text longer than ``most_chars``, a part
    of that length is learned from, which bounds what reaches the driver; more than
    ``most_languages`` languages raise an error for the same reason. Without labelled rows
    the model has no labels and finds every text undetermined.
    """
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.filter("lang is not null and text is not null")
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_000_007)) / 1_000_000_007
    if rows.select("lang").distinct().limit(most_languages + 1).count() > most_languages:
        raise ValueError(f"more than {most_languages} languages")
    begin = 1 + F.pmod(F.xxhash64(F.lit("part"), "key"), F.greatest(F.length("text") - most_chars, F.lit(0)) + 1)
    rows = rows.withColumn("text", F.substring("text", begin.cast("int"), F.lit(most_chars)))
    share = rows.groupBy("lang").agg((4 * per_language / F.count("*")).alias("share"))
    drawn = (rows.join(F.broadcast(share), "lang").withColumn("draw", draw)
                 .filter(F.col("draw") < F.col("share"))
                 .groupBy("lang", "text").agg(F.min("draw").alias("draw")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = drawn.withColumn("rank", rank).filter(F.col("rank") <= per_language).select("text", "lang").collect()
    if not any(words_of(r["text"]) for r in sample):
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    sample.sort(key=lambda r: (r["lang"], r["text"]))
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


class Labeller:
    """A model with the scores of the words that this worker has met."""

    def __init__(self, model: LanguageModel):
        self.model, self.moves = model, np.exp(model.moves)
        self.forget()

    def forget(self) -> None:
        self.words = WordNumbers()
        self.scores = np.zeros((0, len(self.model.labels)))

    def word_chances(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (words x labels) of all words of the texts, and where each text ends."""
        if len(self.words) > MOST_WORDS:
            self.forget()
        words: list[str] = []
        ends = []
        for text in texts:
            words += words_of(text)
            ends.append(len(words))
        number = self.words.of(words)
        fresh, self.words.fresh = self.words.fresh, []
        if fresh:
            self.scores = np.concatenate([self.scores, self.model.factors(self.model.word_scores(fresh))])
        if not words:
            return np.zeros((0, len(self.model.labels))), np.array(ends)
        return forward_backward(self.scores[number], np.array(ends), self.moves)[0], np.array(ends)

    def languages(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language that most words of each text are expected to have, and their share."""
        if not self.model.labels:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        chance, ends = self.word_chances(texts)
        total = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0)])
        length = np.diff(np.append(0, ends))
        share = (total[ends] - total[ends - length]) / np.maximum(length, 1)[:, None]
        best = share.argmax(axis=1)
        score = np.clip(share[np.arange(len(best)), best], 0, 1)
        return ([self.model.labels[b] if n else UNDETERMINED for b, n in zip(best, length)],
                np.where(length > 0, score, 0.0).tolist())


def with_language(df: DataFrame, model: LanguageModel, text: str = "text",
                  lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of each whole text and the expected share of its words in it.

    A text that is null or has no letter is ``und`` with score 0. Equal shares go to the
    label that sorts first.
    """
    sent, name = df.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.arrow_udf("lang string, score double")
    def of(texts: pa.Array) -> pa.Array:
        labeller = kept(name, lambda: Labeller(sent.value))
        found: tuple[list[str], list[float]] = ([], [])
        for part in slices(t.as_py() for t in texts):
            for all_, some in zip(found, labeller.languages(part)):
                all_ += some
        return pa.StructArray.from_arrays([pa.array(found[0], pa.string()), pa.array(found[1], pa.float64())],
                                          ["lang", "score"])

    # Else Spark labels the texts once more for a filter on the language.
    made = df.withColumn("__language", of.asNondeterministic()(F.col(text)))
    return (made.withColumn(lang, F.col("__language.lang")).withColumn(score, F.col("__language.score"))
                .drop("__language"))


def with_word_languages(df: DataFrame, model: LanguageModel, text: str = "text",
                        out: str = "word_languages") -> DataFrame:
    """Add the most probable language of every word of the text, in order."""
    sent, name = df.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.arrow_udf("array<string>")
    def of(texts: pa.Array) -> pa.Array:
        labeller = kept(name, lambda: Labeller(sent.value))
        found: list[list[str]] = []
        for part in slices(t.as_py() for t in texts):
            chance, ends = labeller.word_chances(part)
            best = [labeller.model.labels[k] for k in chance.argmax(axis=1)] if len(chance) else []
            found += [best[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        return pa.array(found, pa.list_(pa.string()))

    return df.withColumn(out, of(F.col(text)))
