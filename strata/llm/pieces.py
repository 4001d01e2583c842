"""SentencePiece encoding by a streaming search for the merged pieces, and lossless decoding."""

from __future__ import annotations

import functools
import itertools
import math
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHED_WORDS = 250_000
CACHED_PAIRS = 250_000
ROWS_AT_ONCE = 256


class PieceModel:
    """The pieces of a SentencePiece BPE model with byte pieces.

    A text is encoded as the model's merges leave it: of all neighbours that form a piece, the best-scored
    and then leftmost pair is joined first, again and again.  A leading space is added and spaces are
    written as U+2581.  A character that is no piece, and U+2581 itself, becomes its UTF-8 bytes, so
    decoding gives back exactly the text.
    """

    def __init__(self, model_file: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        self.model_file = model_file
        self.pieces: dict[str, tuple[float, int]] = {}
        self.byte_ids = [0] * 256
        self.spelled = [b""] * model.vocab_size()
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.spelled[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.pieces[piece] = (model.get_score(i), i)
                self.spelled[i] = piece.replace(SPACE, " ").encode()
        self.longest = max(map(len, self.pieces))
        self.matcher = ahocorasick.Automaton()  # finds the longer pieces that end at each character
        for piece in self.pieces:
            if len(piece) > 1 and self.merged(piece) == [piece]:
                self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        self.stay_apart = functools.lru_cache(CACHED_PAIRS)(self._stay_apart)
        # Without a piece that has a space after another character, no merge joins a word to the one before.
        self.words_apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def __reduce__(self):
        return piece_model_of, (self.model_file,)

    def merged(self, chars: str) -> list[str]:
        """The symbols that the merges leave of a few characters; the work grows with their square."""
        none = (-math.inf, -1)
        symbols = list(chars)
        scores = [self.pieces.get(a + b, none)[0] for a, b in itertools.pairwise(symbols)]
        while scores and (best := max(scores)) > -math.inf:
            k = scores.index(best)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = self.pieces.get(symbols[k - 1] + symbols[k], none)[0]
            if k < len(scores):
                scores[k] = self.pieces.get(symbols[k] + symbols[k + 1], none)[0]
        return symbols

    def _stay_apart(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def search(self, chars: str) -> Iterator[int]:
        """Ids of the merged text, given out as soon as all paths still open share a boundary.

        Merges leave a sequence of pieces exactly if they leave every two neighbours in it, so one piece
        can end at each boundary: the one that stays apart from the last piece before it.
        """
        check_every = 4 * self.longest
        base, ends = 0, [""]  # the piece that ends at each boundary, from boundary ``base`` on

        def path(end: int) -> Iterator[int]:
            found = []
            while end > base:
                found.append(ends[end - base])
                end -= len(found[-1])
            for piece in reversed(found):
                if piece in self.pieces:
                    yield self.pieces[piece][1]
                else:
                    yield from (self.byte_ids[b] for b in piece.encode())

        def shared(end: int) -> int:
            open_ends = set(range(max(end - self.longest + 1, base), end + 1))
            while len(open_ends) > 1:
                last = max(open_ends)
                open_ends.remove(last)
                open_ends.add(last - len(ends[last - base]))
            return open_ends.pop()

        at = 0  # the last boundary that has a piece
        for last, piece in itertools.chain(self.matcher.iter(chars), [(len(chars) - 1, "")]):
            while at <= last:
                if at - base >= check_every and at % check_every == 0 and (common := shared(at)) > base:
                    yield from path(common)
                    ends, base = ends[common - base :], common
                ends.append(chars[at])
                at += 1
            if piece:
                before = ends[at - len(piece) - base]
                if not before or self.stay_apart(before, piece):
                    ends[-1] = piece
        yield from path(len(chars))

    def _word(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = self.known_before.get(word) or np.array(list(self.search(word)), np.int32).tobytes()
            if len(self.known) >= CACHED_WORDS:  # frequent words move on to the next dictionary
                self.known, self.known_before = {}, self.known
            if len(word) < 64:
                self.known[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for a null or empty one."""
        if not text:
            return np.zeros(0, np.int32)
        marker = np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
        return np.frombuffer(marker.join(map(self._encode_part, (" " + text).split(SPACE))), np.int32)

    def _encode_part(self, part: str) -> bytes:
        if not self.words_apart:
            return self._word(part.replace(" ", SPACE))
        first, *words = part.split(" ")
        out = [self._word(first)] if first else []
        spaces = SPACE
        for word in words:
            if word:
                out.append(self._word(spaces + word))
                spaces = SPACE
            else:
                spaces += SPACE
        if len(spaces) > 1:
            out.append(self._word(spaces[1:]))
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids from ``encode``."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def piece_model_of(model_file: bytes) -> PieceModel:
    """One model for all tasks of a Python worker, with the words it has met."""
    return PieceModel(model_file)


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a model file with byte pieces; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return piece_model_of(file.read())


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """The ids of every text of ``docs`` (doc_id, text): doc_id, ids and round_trip.

    ``round_trip`` tells whether decoding gives back the text.  Null and empty texts have no ids and
    count as empty.  Rows leave a task in small groups, so its memory does not grow with the batch.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows = part.column(1).to_pylist()
                ids = [model.encode(text) for text in rows]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                    pa.array([model.decode(i) == (text or "") for i, text in zip(ids, rows)])],
                    ["doc_id", "ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, round_trip boolean")


def decode_column(model: PieceModel, ids: str | Column) -> Column:
    """The text of an id column; a null or empty array gives an empty text."""

    @F.pandas_udf("string")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in parts:
            yield pd.Series(["" if r is None else model.decode(np.asarray(r)) for r in rows], dtype=object)

    return decode(ids)
