"""Byte-level byte-pair encoding of texts, and its inverse.

A text is split into pieces.  Within a piece, the adjacent pair whose joined
bytes have the lowest rank merges first, the leftmost one on a tie, until no
pair is in the vocabulary.  A segment tree over the byte positions holds the
lowest (rank, position); a merge changes the ranks next to it, which takes a
logarithmic number of updates however long the piece is.

Pieces of similar length are merged side by side: their trees are rows of one
array, and each step of numpy merges one pair in every row.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.texts import map_texts

# How texts are split before merging; belongs to the vocabulary files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int64(2**62)
CACHED_PIECES = 100_000
TREE_CELLS = 2**18  # array cells worked on at once


@dataclass
class Vocabulary:
    """Token bytes by id, and the id of each pair of tokens that makes a token."""

    tokens: list[bytes]
    whole: dict[bytes, int]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ids: np.ndarray
    cache: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        tokens = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.array(sorted(pairs), np.int64)
        return cls(tokens, ranks, np.array([ranks[bytes([b])] for b in range(256)], np.int64),
                   keys, np.array([pairs[k] for k in keys.tolist()], np.int64))

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file of lines ``base64(token) rank``."""
        with open(path, "rb") as lines:
            return cls.from_ranks({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair; ``NO_PAIR`` where it is no token or a side is missing (-1)."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ids[at], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each non-empty piece, as little-endian 32-bit integers."""
        out = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.whole:
                out[i] = self.whole[piece].to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            rows = max(1, TREE_CELLS // width)
            for start in range(0, len(members), rows):
                some = members[start:start + rows]
                for i, ids in zip(some, self._merge_rows([pieces[i] for i in some], width)):
                    out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """``merge`` for pieces of up to ``width`` bytes, a power of two.

        Row arrays have one extra column for the end.  ``ids`` is -1 where no
        token starts; ``after`` and ``before`` link the places where one does.
        """
        n, stride = len(pieces), width + 1
        padded = np.frombuffer(b"".join(p.ljust(stride, b"\0") for p in pieces), np.uint8).reshape(n, stride)
        lengths = np.array([len(p) for p in pieces])
        ids = np.where(np.arange(stride) < lengths[:, None], self.byte_ids[padded], -1)
        after = np.tile(np.minimum(np.arange(1, stride + 1), width), (n, 1)).ravel()
        before = np.tile(np.arange(-1, width), (n, 1)).ravel()
        places = np.arange(width)
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        tree = np.full((n, 2 * width), NO_PAIR)
        tree[:, width:] = np.where(ranks < NO_PAIR, ranks * width + places, NO_PAIR)
        for level in (1 << k for k in range(width.bit_length() - 2, -1, -1)):
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        tree, ids = tree.ravel(), ids.ravel()

        rows = np.arange(n)
        while True:
            lowest = tree[rows * 2 * width + 1]
            rows, lowest = rows[lowest < NO_PAIR], lowest[lowest < NO_PAIR]
            if not len(rows):
                break
            base, root = rows * stride, rows * 2 * width
            place, merged = lowest % width, lowest // width
            gone = after[base + place]
            then = after[base + gone]
            prior = before[base + place]
            ids[base + place] = merged
            ids[base + gone] = -1
            after[base + place] = then
            before[base + then] = place
            has_prior = prior >= 0
            left = np.maximum(prior, 0)
            new = self.pair_ranks(merged, ids[base + then])
            old = self.pair_ranks(np.where(has_prior, ids[base + left], -1), merged)
            tree[root + width + gone] = NO_PAIR
            tree[root + width + place] = np.where(new < NO_PAIR, new * width + place, NO_PAIR)
            prior_leaf = root + width + left
            tree[prior_leaf[has_prior]] = np.where(old < NO_PAIR, old * width + left, NO_PAIR)[has_prior]
            node = np.concatenate([gone, place, left]) + width
            roots = np.tile(root, 3)
            while node[0] > 1:
                node = node >> 1
                tree[roots + node] = np.minimum(tree[roots + 2 * node], tree[roots + 2 * node + 1])
        live = ids.reshape(n, stride) >= 0
        ends = (np.cumsum(live.sum(axis=1)) * 4).tolist()
        joined = ids[live.ravel()].astype("<u4").tobytes()
        return [joined[s:e] for s, e in zip([0, *ends], ends)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; null counts as empty."""
        split = [regex.findall(SPLIT, t or "") for t in texts]
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        known = self.cache
        new = [p for p in {p for pieces in split for p in pieces} if p not in known]
        known.update(zip(new, self.merge([p.encode("utf-8", "surrogatepass") for p in new])))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def decode(self, encoded: list[bytes | None]) -> list[bytes]:
        """The bytes that the ids stand for."""
        token = self.tokens.__getitem__
        return [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in encoded]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns and ``token_ids`` (little-endian 32-bit integers) of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return map_texts(docs, keep, text_col, "token_ids binary", lambda texts: [shared.value.encode(texts)])


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary, keep: list[str],
                  ids_col: str = "token_ids") -> DataFrame:
    """``keep`` columns and ``decoded``: the UTF-8 bytes behind the ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return map_texts(encoded, keep, ids_col, "decoded binary", lambda ids: [shared.value.decode(ids)])


def encode_checked(docs: DataFrame, vocabulary: Vocabulary, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns, ``token_ids``, and whether they decode to the exact text (``decodes``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(texts: list[str | None]) -> list[list]:
        ids = shared.value.encode(texts)
        return [ids, [decoded == (text or "").encode("utf-8", "surrogatepass")
                      for decoded, text in zip(shared.value.decode(ids), texts)]]

    return map_texts(docs, keep, text_col, "token_ids binary, decodes boolean", compute)


def tokenizer_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id") -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256`` of every row: encoded, then decoded again."""
    encoded = encode_texts(docs, vocabulary, [id_col])
    decoded = decode_tokens(encoded, vocabulary, [id_col, "token_ids"])
    return decoded.select(id_col, (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents through the multilingual vocabulary and back."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), Vocabulary.read(tokenizer_file()))
