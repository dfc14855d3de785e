"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

All words of a batch are held in one flat numpy array of symbols. A round looks up the
rank of every adjacent pair, takes the smallest rank of each word (a segmented minimum),
merges its occurrences from the left at once and compacts the array, until no word has
a pair left. Words are independent because no piece of a supported model spans a word
start or a line end, so each distinct word is encoded once per worker and then looked up.

The ids equal those of the ``sentencepiece`` library; that library only reads the model
file here.
"""

from __future__ import annotations

import codecs
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstar.llm.word_tables import WordNumbers, gather, kept, slices

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")
_UNRANKED = np.iinfo(np.int64).max
#: Distinct words that a worker remembers before it starts afresh; bounds its memory.
MOST_WORDS = 400_000


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


class PieceModel:
    """Vocabulary, merge ranks and word memory of one BPE model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        if sp.normalize(" ①ﬁ  a ") != f"{SPACE * 2}①ﬁ{SPACE * 2}a{SPACE}":
            raise ValueError("only models that leave texts as they are (identity) are supported")
        self.size = sp.get_piece_size()
        self.end_id = sp.eos_id()
        pieces = [sp.id_to_piece(i) for i in range(self.size)]
        self.output, normal = [], {}
        self.byte_ids = np.full(256, sp.unk_id(), np.int64)
        for i, piece in enumerate(pieces):
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.output.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i):
                self.output.append(b"")
            elif sp.is_unknown(i):
                self.output.append(" ⁇ ".encode())
            else:
                normal[piece] = i
                self.output.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in normal):
            raise ValueError("pieces that span a word start or a line end are not supported")
        self.opens_word = {i for p, i in normal.items() if p[0] == SPACE}
        self.control = {i for i in range(self.size) if sp.is_control(i)}
        self._rank_pieces(normal, {p: sp.get_score(i) for p, i in normal.items()})
        self.forget()

    def _rank_pieces(self, normal: dict[str, int], score: dict[str, float]) -> None:
        levels = {s: k for k, s in enumerate(sorted(set(score.values()), reverse=True))}
        self.rank = np.full(self.size + 1, _UNRANKED)  # the last entry: no such pair
        self.one_by_one = np.zeros(self.size + 1, bool)
        self.symbol_of = np.full(0x110000, -1, np.int64)
        pairs: dict[int, int] = {}
        tied = Counter(score.values())
        for piece, i in normal.items():
            self.rank[i] = levels[score[piece]]
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = normal.get(piece[:cut]), normal.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = i
                # A merge that can grow into an equal or better ranked piece may change
                # what stands right of it, so its occurrences are merged one by one.
                for part in (piece[:cut], piece[cut:]):
                    if part in normal and score[part] <= score[piece]:
                        self.one_by_one[normal[part]] = True
            self.one_by_one[i] |= tied[score[piece]] > 1
        keys = np.array(sorted(pairs), np.int64)
        self.pair_keys = np.append(keys, np.iinfo(np.int64).max)
        self.pair_merged = np.array([pairs[k] for k in keys.tolist()] + [self.size], np.int64)

    def forget(self) -> None:
        self.words = WordNumbers()
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair merges to; ``size`` where it can't merge."""
        keys = left * self.size + right
        at = np.searchsorted(self.pair_keys, keys)
        known = (self.pair_keys[at] == keys) & (left < self.size) & (right < self.size)
        return np.where(known, self.pair_merged[at], self.size)

    def merge_rounds(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols and their word numbers; ``word`` never falls along the array."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        same = np.append(word[1:] == word[:-1], False)
        pair = np.full(len(symbols), self.size)
        inner = np.flatnonzero(same)
        pair[inner] = self._merged(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            rank = self.rank[pair]
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = best < _UNRANKED
            if not live.all():
                done.append((symbols[~live], word[~live]))
                symbols, word, pair, rank, best = (x[live] for x in (symbols, word, pair, rank, best))
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == best)
            # Of overlapping occurrences the leftmost counts: every other one of a run.
            new_run = np.append(True, np.diff(hit) != 1)
            run_start = np.flatnonzero(new_run)
            place = np.arange(len(hit)) - np.repeat(run_start, np.diff(np.append(run_start, len(hit))))
            first = np.append(True, word[hit[1:]] != word[hit[:-1]])
            hit = hit[first | ((place % 2 == 0) & ~self.one_by_one[pair[hit]])]
            symbols[hit] = pair[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, word, pair = symbols[keep], word[keep], pair[keep]
            at = hit - np.arange(len(hit))
            changed = np.concatenate([at, at[at > 0] - 1])
            pair[changed] = self.size
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[word[changed] == word[changed + 1]]
            pair[changed] = self._merged(symbols[changed], symbols[changed + 1])
        symbols, word = (np.concatenate([d[k] for d in done] or [np.zeros(0, np.int64)]) for k in (0, 1))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _encode_fresh(self) -> None:
        """Encode the words seen for the first time and remember their ids."""
        fresh, self.words.fresh = self.words.fresh, []
        if not fresh:
            return
        spelled = [w if w[:1] == "\n" else SPACE + w for w in fresh]
        text = np.frombuffer("".join(spelled).encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(len(fresh)), np.fromiter(map(len, spelled), np.int64, len(fresh)))
        symbols = self.symbol_of[text]
        symbols = np.where(symbols < 0, self.size + text.astype(np.int64), symbols)  # never merges
        symbols, word = self.merge_rounds(symbols, word)
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):  # a character without a piece becomes its UTF-8 bytes
            as_bytes = [np.frombuffer(chr(c).encode(errors="replace"), np.uint8)
                        for c in (symbols[unknown] - self.size).tolist()]
            times = np.ones(len(symbols), np.int64)
            times[unknown] = [len(b) for b in as_bytes]
            wide = np.repeat(symbols >= self.size, times)
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            symbols[wide] = self.byte_ids[np.concatenate(as_bytes)]
        count = np.bincount(word, minlength=len(fresh))
        self.first = np.append(self.first, len(self.flat) + np.cumsum(count) - count)
        self.count = np.append(self.count, count)
        self.flat = np.append(self.flat, symbols.astype(np.int32))

    def encode(self, texts: list[str], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts in one flat array, and where each text's ids end."""
        if len(self.words) > MOST_WORDS:
            self.forget()
        words: list[str] = []
        upto = [0]
        for text in texts:
            if text:
                text = text.replace(SPACE, " ")
                parts = text.replace("\n", " \n").split(" ")
                if "" in parts:  # runs of spaces belong to the word that follows
                    parts = [w.removeprefix(SPACE) for w in _WORDS.findall(SPACE + text.replace(" ", SPACE))]
                words += parts
            upto.append(len(words))
        number = self.words.of(words)
        self._encode_fresh()
        count = self.count[number]
        ends = np.append(0, np.cumsum(count))[upto]
        ids = gather(self.flat, self.first[number], count)
        if end_id is not None:
            ids = np.insert(ids, ends[1:], end_id)
            ends = ends + np.arange(len(ends))
        return ids, ends[1:]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: control ids vanish, bytes that are no UTF-8 become U+FFFD each."""
        text, opening = [], True
        if ids and ids[-1] in self.control:
            ids = ids[:-1]
        runs = ([(False, ids)] if self.control.isdisjoint(ids)
                else groupby(ids, self.control.__contains__))
        for control, run in runs:
            if not control and (run := list(run)):
                spelled = b"".join(map(self.output.__getitem__, run))
                if opening and run[0] in self.opens_word:
                    spelled = spelled[1:]
                text.append(spelled.decode("utf-8", "replace-each-byte"))
                opening = False
        return "".join(text)


def load_model(model: bytes) -> PieceModel:
    """This worker's copy of the model."""
    codecs.register_error("replace-each-byte", _replace_each_byte)
    return kept(model, lambda: PieceModel(model))


def read_model(path: str) -> bytes:
    """The model file's bytes (about half a megabyte); they travel with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, model_path: str, text: str = "text", out: str = "ids",
           end_id: bool = True) -> DataFrame:
    """Add ``out``: the ids of the whole text as ``array<int>``, closed by the end id.

    A null text counts as empty. Other columns pass through; a column named ``out`` is
    replaced.
    """
    model = read_model(model_path)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        pieces = load_model(model)
        made = []
        for part in slices(t.as_py() for t in texts):
            ids, ends = pieces.encode(part, pieces.end_id if end_id else None)
            made.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                                 pa.array(ids, pa.int32())))
        return pa.concat_arrays(made) if made else pa.array([], pa.list_(pa.int32()))

    return df.withColumn(out, ids_of(F.col(text)))


def decoded(ids: Column, model_path: str) -> Column:
    """The text that the ids spell; null ids give an empty text."""
    model = read_model(model_path)

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        pieces = load_model(model)
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array([pieces.decode(flat[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())

    return text_of(ids)
