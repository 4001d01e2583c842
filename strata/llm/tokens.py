"""Token ids as compressed binary blocks: byte-level BPE, then Re-Pair grammars.

A table of blocks is written in ascending doc_id order.  Each block is a grammar: rules that stand
for pairs of symbols, how many ids every rule expands to, and the shortened sequence.  The lengths
tell which symbols cover a range of ids, so a document is decoded without the rest of its block.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_IDS = 1_000_000
PAIRS_A_ROUND = 6000
LEAST_COUNT = 4  # a rule takes the space of three symbols
HASH_BITS = 20
CACHED_PIECES = 400_000
BATCH_CHARACTERS = 8_000_000  # texts that are encoded together
END_ID = 0
SEPARATOR = "\0"
UNSEEN = r"[\pZ\x00-\x20\x7f-\x{a0}]"  # white space and control characters
SEEN = UNSEEN.replace("[", "[^")
HIDDEN = [*range(33), *range(127, 161), 173]
SPELLING = "".join(chr(256 + HIDDEN.index(b) if b in HIDDEN else b) for b in range(256))  # how byte-level vocabularies write bytes
STORED = (
    "shard int, block int, n_ids long, doc_ids binary, doc_lengths binary, "
    "first_rule long, rules binary, rule_lengths binary, sequence binary, wide boolean"
)


class TokenEncoder:
    """Ids of whole texts from a tokenizer file, remembering the ids of the pieces it has met.

    The usual byte-level split begins a new piece before every space or newline that a visible character
    follows, after such a newline, and where letters end.  A BPE never merges over these places, so pieces
    are encoded one by one with the same result as the whole text.  Where a tokenizer splits in another
    way, and for texts that hold the separator, whole texts are encoded.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}
        described = json.loads(tokenizer_json)
        split = described.get("pre_tokenizer") or {}
        self.in_pieces = described.get("normalizer") is None and (
            split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) == ("ByteLevel", False, True)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if not texts:
            return []
        table = pc.fill_null(pa.array(texts, pa.string()), "")
        whole = np.flatnonzero(pc.match_substring(table, SEPARATOR)) if self.in_pieces else np.arange(len(table))
        found = self._encode_in_pieces(table) if len(whole) < len(table) else [None] * len(table)
        for k, ids in zip(whole.tolist(), self._encode_whole(table.take(pa.array(whole)).to_pylist())):
            found[k] = ids
        return found

    def _encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_in_pieces(self, texts: pa.StringArray) -> list[np.ndarray]:
        marked = pc.replace_substring(texts, " ", SEPARATOR + " ")
        spaced = pc.match_substring_regex(texts, f" (?:{UNSEEN}|\\z)")
        if pc.any(spaced).as_py():
            careful = pc.replace_substring_regex(texts.filter(spaced), f" ({SEEN})", SEPARATOR + r" \1")
            marked = pc.replace_with_mask(marked, spaced, careful)
        units = pc.split_pattern(marked, SEPARATOR)
        unit = units.flatten().dictionary_encode()
        cut = pc.replace_substring_regex(unit.dictionary, f"\n({SEEN})", f"{SEPARATOR}\n{SEPARATOR}\\1")
        cut = pc.replace_substring_regex(cut, r"(\pL)([^\pL\x00])", rf"\1{SEPARATOR}\2")
        pieces = pc.split_pattern(cut, SEPARATOR)
        piece = pieces.flatten().dictionary_encode()

        ids, ends = self._encode_pieces(piece.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, ends = join_runs(ids, ends, piece.indices.to_numpy())
        ids, ends = join_runs(ids, np.append(0, ends)[pieces.offsets.to_numpy()[1:]], unit.indices.to_numpy())
        return np.split(ids, np.append(0, ends)[units.offsets.to_numpy()[1:-1]])

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after the other, and where each piece's end."""
        known, before = self.known, self.known_before
        missing = list(filterfalse(known.__contains__, pieces))
        known.update((piece, before[piece]) for piece in missing if piece in before)
        missing = [piece for piece in missing if piece not in before]
        # The tokenizer would not split words, so they go straight to the model.
        words = [piece for piece in missing if piece.removeprefix(" ").isalpha()]
        tokenize = self.model.tokenize
        for word, spelled in zip(words, "\n".join(words).encode().decode("latin-1").translate(SPELLING).split(SPELLING[10])):
            known[word] = array("I", [token.id for token in tokenize(spelled)]).tobytes()
        others = [piece for piece in missing if piece not in known]
        known.update(zip(others, [ids.tobytes() for ids in self._encode_whole(others)]))
        runs = list(map(known.__getitem__, pieces))
        if len(known) >= CACHED_PIECES:
            self.known, self.known_before = {}, known
        return np.frombuffer(b"".join(runs), np.uint32), np.cumsum(np.fromiter(map(len, runs), np.int64, len(runs)) // 4)


def join_runs(values: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked runs of ``values`` one after the other, and where each one ends; ``ends`` tells the runs apart."""
    sizes = np.diff(ends, prepend=0)
    picked = sizes[picks]
    ends_after = np.cumsum(picked)
    shift = (ends - sizes)[picks] - (ends_after - picked)
    kind = np.int32 if max(len(values), picked.sum()) < 1 << 31 else np.int64
    return values[np.repeat(shift.astype(kind), picked) + np.arange(picked.sum(), dtype=kind)], ends_after


@functools.lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> TokenEncoder:
    """One encoder for all tasks of a Python worker, with the pieces it has met."""
    return TokenEncoder(tokenizer_json)


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: replace frequent pairs of neighbours by new symbols until a round saves under one per cent.

    Returns the rules (pairs of symbols; rule k is the symbol first_rule + k), the number of ids each
    expands to, and the remaining sequence.  A round takes many pairs at once, none of which begins with
    a symbol that another ends with, so that their occurrences never overlap; of a run of one symbol, every
    second neighbour counts.
    """
    # Symbols are numbered without gaps meanwhile, so that a pair mostly fits into 32 bits.
    used = np.flatnonzero(np.bincount(ids, minlength=first_rule)).astype(np.uint32)
    number = np.zeros(first_rule, np.uint32)
    number[used] = np.arange(len(used))
    sequence = number[ids]
    rules, lengths = [np.zeros((0, 2), np.uint32)], np.zeros(0, np.uint32)
    while len(sequence) > 1:
        new = len(used) + len(lengths)
        kind, half = (np.uint32, np.uint32(16)) if new < 1 << 16 else (np.uint64, np.uint64(32))
        codes = sequence[:-1].astype(kind) << half | sequence[1:]
        overlapping = _every_second(sequence[:-1] == sequence[1:])
        codes[overlapping] = np.iinfo(kind).max  # no pair has this code, and it sorts last
        ordered = np.sort(codes)[: len(codes) - len(overlapping)]
        begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        counts = np.diff(begins, append=len(ordered))
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")][: 2 * PAIRS_A_ROUND]
        begin, end, chosen = bytearray(new), bytearray(new), []
        lefts, rights = _halves(ordered[begins[frequent]], half).T.tolist()
        for k, left, right in zip(frequent.tolist(), lefts, rights):
            if not end[left] and not begin[right]:
                begin[left] = end[right] = 1
                chosen.append(k)
        if not chosen or counts[chosen].sum() < len(sequence) / 100:
            break
        chosen = ordered[begins[np.sort(chosen)]]
        # A table of short hashes finds nearly all; only pairs that share a hash are searched for.
        table = np.zeros(1 << HASH_BITS, np.int16)
        table[_short_hash(chosen)] = np.arange(1, len(chosen) + 1)
        found = table[_short_hash(codes)]
        at = np.flatnonzero(found)
        slot, code = found[at].astype(np.int64) - 1, codes[at]
        unsure = np.flatnonzero(chosen[slot] != code)
        slot[unsure] = np.minimum(np.searchsorted(chosen, code[unsure]), len(chosen) - 1)
        hit = chosen[slot] == code
        sequence[at[hit]] = new + slot[hit]
        keep = np.ones(len(sequence), bool)
        keep[at[hit] + 1] = False
        sequence = sequence[keep]
        pair = _halves(chosen, half)
        lengths = np.concatenate([lengths, symbol_lengths(pair, len(used), lengths).sum(axis=1, dtype=np.uint32)])
        rules.append(pair)
    symbols = np.concatenate([used, np.arange(first_rule, first_rule + len(lengths), dtype=np.uint32)])
    return symbols[np.concatenate(rules)], lengths, symbols[sequence]


def _halves(codes: np.ndarray, half: np.unsignedinteger) -> np.ndarray:
    """The two symbols of each pair."""
    return np.stack([codes >> half, codes & ((type(half)(1) << half) - type(half)(1))], axis=1).astype(np.uint32)


def _short_hash(codes: np.ndarray) -> np.ndarray:
    mixed = codes if codes.dtype == np.uint32 else (codes ^ codes >> np.uint64(15)).astype(np.uint32)
    return mixed * np.uint32(2654435769) >> np.uint32(32 - HASH_BITS)


def _every_second(equal: np.ndarray) -> np.ndarray:
    """Of each run of true places the second, fourth and so on."""
    places = np.flatnonzero(equal)
    begins = np.concatenate([[True], np.diff(places) > 1])[: len(places)]
    run = places[begins][np.cumsum(begins) - 1]
    return places[(places - run) % 2 == 1]


def symbol_lengths(symbols: np.ndarray, first_rule: int, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    return np.concatenate([[1], lengths]).astype(np.int64)[np.maximum(symbols.astype(np.int64) - first_rule + 1, 0)]


def expand(symbols: np.ndarray, first_rule: int, rules: np.ndarray) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    while len(at := np.flatnonzero(symbols >= first_rule)):
        pairs = rules[symbols[at] - first_rule]
        size = np.ones(len(symbols), np.int64)
        size[at] = 2
        symbols = np.repeat(symbols, size)
        first = at + np.arange(len(at))
        symbols[first], symbols[first + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def decode_range(symbols: np.ndarray, first_rule: int, rules: np.ndarray, lengths: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids start to stop of a block, expanding only the symbols that cover them."""
    ends = np.cumsum(symbol_lengths(symbols, first_rule, lengths))
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[low - 1]) if low else 0
    return expand(symbols[low:high], first_rule, rules)[start - before : stop - before]


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str | None = None) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the blocks as Parquet files under ``path``.

    Each document's ids are followed by the id 0; a null text is an empty one.  Documents are sorted by
    doc_id over all files and kept whole; a block ends with the document that fills it.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(tokenizer_json)
        first_rule = encoder.tokenizer.get_vocab_size()
        shard, number, doc_ids, waiting, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pd.DataFrame:
            ids = np.concatenate(waiting)
            rules, lengths, sequence = compress(ids, first_rule)
            wide = first_rule + len(rules) > 1 << 16
            return pd.DataFrame({
                "shard": [shard], "block": [number], "n_ids": [len(ids)],
                "doc_ids": [np.array(doc_ids, np.int64).tobytes()],
                "doc_lengths": [np.array([len(w) for w in waiting], np.int64).tobytes()], "first_rule": [first_rule],
                "rules": [rules.tobytes()], "rule_lengths": [lengths.tobytes()],
                "sequence": [sequence.astype(np.uint32 if wide else np.uint16).tobytes()], "wide": [wide]})

        for part in parts:
            characters = np.cumsum([len(text or "") for text in part["text"]])
            for _, some in part.groupby(characters // BATCH_CHARACTERS):
                for doc_id, ids in zip(some["doc_id"], encoder.encode(some["text"].tolist())):
                    doc_ids.append(doc_id)
                    waiting.append(np.append(ids, np.uint32(END_ID)))
                    size += len(waiting[-1])
                    if size >= BLOCK_IDS:
                        yield block()
                        number, doc_ids, waiting, size = number + 1, [], [], 0
        if waiting:
            yield block()

    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, STORED).write.parquet(path)


def read_token_blocks(stored: DataFrame) -> DataFrame:
    """One row per document of a table of blocks: doc_id, start (ids before it), n_tokens and ids_crc32."""
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = F.coalesce(F.sum("shard_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.select("shard", "block", "n_ids")
        .join(shards.select("shard", before.alias("shard_start")), "shard")
        .select("shard", "block", (F.col("shard_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start"))
    )

    def documents(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                rules = np.frombuffer(row.rules, np.uint32).reshape(-1, 2)
                symbols = np.frombuffer(row.sequence, np.uint32 if row.wide else np.uint16).astype(np.uint32)
                # Every rule is expanded once, however often it stands in the sequence.
                runs = np.concatenate([np.arange(row.first_rule), expand(row.first_rule + np.arange(len(rules)), row.first_rule, rules)])
                sizes = np.concatenate([np.ones(row.first_rule, np.int64), np.frombuffer(row.rule_lengths, np.uint32)])
                ids = join_runs(runs.astype("<u4"), np.cumsum(sizes), symbols)[0]
                lengths = np.frombuffer(row.doc_lengths, np.int64)
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "shard": row.shard, "block": row.block,
                    "doc_id": np.frombuffer(row.doc_ids, np.int64), "before": ends - lengths, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]})

    found = stored.mapInPandas(documents, "shard int, block int, doc_id long, before long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
