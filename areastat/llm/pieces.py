"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of the
piece they would form, leftmost first among equals, and merges from the top
until no pair forms a piece.  Characters outside the vocabulary fall back to
their UTF-8 bytes.

A merge never crosses two characters that stand side by side in no piece, so
texts are cut there, and the encoding of each short part is remembered.  That
gives the ids of the whole text at the cost of its distinct parts.

Null and empty texts have no ids and decode to the empty text.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from areastat.llm.frames import map_texts
from areastat.session import table_path

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
SHORT = 40            # characters up to which a part is remembered and its agenda is a list
NEVER = 1 << 62       # rank of a pair that forms no piece
REMEMBERED = 200_000  # parts of each of two generations that a worker keeps in memory


def model_bytes(path: str | None = None) -> bytes:
    """The model file, read once on the driver; by default that of the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


class Encoder:
    def __init__(self, model: bytes):
        self.library = sp = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for i in range(sp.get_piece_size()):
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)):
                self.ids[sp.id_to_piece(i)] = i
        scores = sorted({sp.get_score(i) for i in self.ids.values()}, reverse=True)
        place = {score: k for k, score in enumerate(scores)}
        self.rank = {p: place[sp.get_score(i)] for p, i in self.ids.items()}
        self.joined = {p[k:k + 2] for p in self.rank for k in range(len(p) - 1)}
        if any(p.lstrip(SPACE).count(SPACE) for p in self.rank):
            raise ValueError("the vocabulary has pieces that run over a space")
        # Ids by the part without its leading space; packed, which takes half the memory of tuples.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _merge(self, part: str) -> bytes:
        """Ids of one part, by merging symbols in the order of the agenda."""
        ids: list[int] = []
        for s in self._merge_short(part) if len(part) <= SHORT else self._merge_long(part):
            ids += (self.ids[s],) if s in self.ids else [self.bytes[b] for b in s.encode()]
        return array("I", ids).tobytes()

    def _merge_short(self, part: str) -> list[str]:
        """Symbols of a short part; the agenda is a plain list with one entry for each neighbouring pair."""
        rank, symbols = self.rank, list(part)
        agenda = [rank.get(part[i:i + 2], NEVER) for i in range(len(part) - 1)]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            piece = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank.get(piece + symbols[i + 1], NEVER)
            if i:
                agenda[i - 1] = rank.get(symbols[i - 1] + piece, NEVER)
        return symbols

    def _merge_long(self, part: str) -> list[str]:
        """Symbols of a part of any length; the agenda is a heap."""
        rank, symbols, n = self.rank, list(part), len(part)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        # An entry is a piece's place in the order of scores, then the place of its left symbol.
        agenda = [found << 32 | i for i in range(n - 1) if (found := rank.get(part[i:i + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            entry = heapq.heappop(agenda)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if right >= n or not symbols[left]:
                continue
            piece = symbols[left] + symbols[right]
            if rank.get(piece) != entry >> 32:
                continue  # one of the two has grown meanwhile
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if (found := rank.get(piece + symbols[following])) is not None:
                    heapq.heappush(agenda, found << 32 | left)
            previous = before[left]
            if previous >= 0 and (found := rank.get(symbols[previous] + piece)) is not None:
                heapq.heappush(agenda, found << 32 | previous)
        return [s for s in symbols if s]

    def _part(self, rest: str) -> bytes:
        """Ids of a space and the ``rest`` of a part, which isn't among the recent ones."""
        ids = self.older.get(rest)
        if ids is None:
            word = rest[:-1]
            if word.isalpha() and not rest.isalpha() and rest[-2:] not in self.joined:
                # A word and one mark: the word alone is remembered, not once more with each mark that may follow it.
                return (self.recent.get(word) or self._part(word)) + self._merge(rest[-1])
            part = SPACE + rest
            cuts = [] if rest.isalpha() else [k for k in range(1, len(part)) if part[k - 1:k + 1] not in self.joined]
            ids = b""
            for begin, end in zip([0, *cuts], [*cuts, len(part)]):
                word = part[begin + 1:end] if part[begin] == SPACE and end - begin < len(part) else None
                found = None if word is None else self.recent.get(word) or self.older.get(word)
                if found is None:
                    found = self._merge(part[begin:end])
                    if word is not None and len(word) <= SHORT:
                        self.recent[word] = found
                ids += found
        if len(rest) > SHORT:
            return ids
        if len(self.recent) >= REMEMBERED:
            self.older, self.recent = self.recent, {}
        self.recent[rest] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        plain = self.library.normalize(text or "")
        if not plain:
            return []
        if SPACE * 2 in plain:  # a run of spaces belongs to the word behind it
            first, *rest = re.split(f"(?<!{SPACE}){SPACE}", plain)
        else:
            first, *rest = plain.split(SPACE)
        known = self.recent.get
        ids = [self._merge(first)] if first else []
        for part in rest:
            found = known(part)
            if found is None:
                found = self._part(part)
                known = self.recent.get
            ids.append(found)
        return array("I", b"".join(ids)).tolist()

    def decode(self, ids: Sequence[int]) -> str:
        return self.library.decode(ids) if len(ids) else ""


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """One encoder for each worker, so that its memory of parts outlives a batch."""
    return Encoder(model)


def encode(df: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``df`` with ``ids``, the token ids of each text."""
    return map_texts(df, lambda texts: {"ids": [encoder(model).encode(t) for t in texts]}, "ids array<int>", text)


def mismatches(df: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """The rows whose ids differ from those of the sentencepiece library, compared in Arrow batches."""
    def compare(texts):
        own = [encoder(model).encode(t) for t in texts]
        return {"same": [a == b for a, b in zip(own, encoder(model).library.encode([t or "" for t in texts],
                                                                                 num_threads=1))]}
    return map_texts(df, compare, "same boolean", text).filter("not same").drop("same")


def round_trip(df: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``df`` with the number of ids, the digest of the ids and the digest of the text decoded from them."""
    def digests(texts):
        out = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for t in texts:
            ids = encoder(model).encode(t)
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(sha256(str(ids)[1:-1].replace(" ", "").encode()).hexdigest())
            out["decoded_sha256"].append(sha256(encoder(model).decode(ids).encode()).hexdigest())
        return out
    return map_texts(df, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", text)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document after encoding and decoding."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return round_trip(docs.select("doc_id", "text"), model_bytes()).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``ids``, the token ids ready for training; columns of these names are replaced."""
    encoded = encode(docs, model_bytes())
    return encoded.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("n_tokens", "ids")),
                          F.size("ids").cast("long").alias("n_tokens"), "ids")
