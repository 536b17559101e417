"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

A text is cut into short words, and each word is merged on its own: the ids of
its parts and the ranks of neighbouring parts lie in two contiguous arrays. The
lowest rank is found by a scan, the boundary there is deleted, and the two ranks
beside it are looked up anew. Words of one length go through these steps
together, as rows of two matrices. Long unbroken runs, where repeated scans would
take quadratic time, use a heap over the same ranks instead. Words recur, so each
task keeps a bounded table of words already encoded.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from surveyframe.llm.common import map_batches, map_texts, read_documents, tokenizer_path

SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 30  # rank of two parts that no merge joins
LONG_WORD = 256  # parts from which the heap is faster than scans
CACHED_WORDS = 500_000
WORDS_AT_ONCE = 20_000


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, back to the byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs(dict):
    """Encoder and decoder of one vocabulary; as a dict, the ids of words seen so far."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte = printable_bytes()
        vocab = spec["model"]["vocab"]
        self.pieces = {i: bytes(to_byte[c] for c in piece) for piece, i in vocab.items()}
        self.single = np.zeros(256, np.int64)
        for i, piece in self.pieces.items():
            if len(piece) == 1:
                self.single[piece[0]] = i
        merges = [(vocab[a] << 32 | vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        self.merged = np.array([i for _, i in merges])
        self.ranks = {pair: rank for rank, (pair, _) in enumerate(merges)}
        self.pairs = np.array(sorted(self.ranks))
        self.pair_ranks = np.array([self.ranks[pair] for pair in self.pairs.tolist()])
        both = self.single[:, None] << 32 | self.single
        self.byte_ranks = self.rank(both.ravel()).reshape(256, 256)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces |= {i: text.encode() for text, i in self.special.items()}
        self.words = regex.compile(SPLIT).findall
        self.clear()
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.parts = regex.compile(f"({'|'.join(names)})").split if names else lambda text: [text]

    def rank(self, pairs: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of parts (left id in the upper 32 bits)."""
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NEVER)

    def learn(self, words: set[str]) -> None:
        """Encode ``words`` and add them to the table."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode()
            if len(raw) > LONG_WORD:
                self[word] = self.merge_long(raw)
            else:
                by_length.setdefault(len(raw), []).append((word, raw))
        for own in by_length.values():
            for at in range(0, len(own), WORDS_AT_ONCE):
                part = own[at : at + WORDS_AT_ONCE]
                self.merge_rows([word for word, _ in part], b"".join(raw for _, raw in part))

    def merge_rows(self, words: list[str], joined: bytes) -> None:
        """Merge words of equal length: a row for each word, a column for each part or boundary."""
        raw = np.frombuffer(joined, np.uint8).reshape(len(words), -1)
        names, ids, ranks = np.array(words, object), self.single[raw], self.byte_ranks[raw[:, :-1], raw[:, 1:]]
        while len(names):
            rows = np.arange(len(names))
            if ranks.shape[1]:
                at = ranks.argmin(1)
                low = ranks[rows, at]
                live = low < NEVER
            else:
                live = np.zeros(len(names), bool)
            if not live.all():
                for word, own in zip(names[~live], ids[~live].astype("<u4")):
                    self[word] = own.tobytes()
                if not live.any():
                    return
                names, ids, ranks, at, low = names[live], ids[live], ranks[live], at[live], low[live]
                rows = rows[: len(names)]
            ids[rows, at] = self.merged[low]
            kept = np.ones(ids.shape, bool)
            kept[rows, at + 1] = False
            ids = ids[kept].reshape(len(rows), -1)
            ranks = ranks[kept[:, 1:]].reshape(len(rows), -1)
            right = at < ranks.shape[1]
            r, a = rows[right], at[right]
            ranks[r, a] = self.rank(ids[r, a] << 32 | ids[r, a + 1])
            left = at > 0
            r, a = rows[left], at[left]
            ranks[r, a - 1] = self.rank(ids[r, a - 1] << 32 | ids[r, a])

    def merge_long(self, raw: bytes) -> bytes:
        """Ids of one long word: the same merges, taken from a heap over linked parts."""
        ids, rank_of, n = self.single[list(raw)].tolist(), self.ranks.get, len(raw)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i in range(n - 1) if (r := rank_of(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i] if ids[i] is not None else n
            if j >= n or rank_of(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j] = int(self.merged[rank]), None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (r := rank_of(ids[left] << 32 | ids[after[left]])) is not None:
                    heapq.heappush(heap, (r, left))
        return np.array([i for i in ids if i is not None], "<u4").tobytes()

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Token ids of texts, as little-endian unsigned 32-bit integers.

        The name of a special token in a text becomes that token.
        """
        if len(self) > CACHED_WORDS:
            self.clear()
        cut = []
        for text in texts:
            parts = self.parts(text or "")
            cut.append([w for part in parts for w in ([part] if part in self.special else self.words(part))])
        self.learn({w for words in cut for w in words if w not in self})
        return [b"".join(map(self.__getitem__, words)) for words in cut]

    def clear(self) -> None:
        super().clear()
        self.update({text: np.array([i], "<u4").tobytes() for text, i in self.special.items()})

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian 32-bit) of every row of ``docs``.

    A null or empty text has no tokens. Repeated rows give repeated results and
    further columns are not read. No shuffle.
    """

    def encode(doc_ids: list, texts: list) -> list[tuple]:
        return [(i, len(ids) // 4, ids) for i, ids in zip(doc_ids, byte_pairs(path).encode(texts))]

    return map_batches(docs.select("doc_id", "text"), lambda: encode, "doc_id long, n_tokens long, token_ids binary")


def decode_tokens(tokens: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``tokens`` (``doc_id``, ``token_ids``); null ids give an empty text."""

    def decode(doc_id: int, ids: bytes | None) -> tuple:
        return doc_id, byte_pairs(path).decode(ids or b"")

    return map_texts(tokens.select("doc_id", "token_ids"), lambda: decode, "doc_id long, text string")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, one row per row of ``docs``.

    Encoding and decoding happen in one pass, so ids are never moved or stored.
    """

    def check(doc_ids: list, texts: list) -> list[tuple]:
        pairs = byte_pairs(path)
        return [
            (i, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(pairs.decode(ids).encode()).hexdigest())
            for i, ids in zip(doc_ids, pairs.encode(texts))
        ]

    return map_batches(
        docs.select("doc_id", "text"),
        lambda: check,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it again."""
    return round_trip(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
