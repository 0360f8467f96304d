"""Encoding texts with a SentencePiece BPE vocabulary, in one pass over each word.

A sequence of tokens is the encoding of its text exactly if merging any two neighbours'
text alone gives these two tokens again. So every prefix of a word has one last token:
of the tokens that end there, found by an automaton over the vocabulary, the only one
that is compatible with the last token of the prefix before it. A table of these last
tokens is filled from left to right, and the ids are read from it backwards.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
# No token holds a space mark after another character, or a line feed with others, so
# texts are encoded in these parts.
PART = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
# Parts and token pairs that a worker has used lately and remembers. It keeps as many older
# ones, so what comes again and again stays known while rare words take little memory.
PARTS = 120_000
PAIRS = 200_000


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def remember(recent: dict, older: dict, size: int, key, value) -> None:
    """Put a result into ``recent``; once that has ``size`` entries, they replace the older ones."""
    if len(recent) >= size:
        older.clear()
        older.update(recent)
        recent.clear()
    recent[key] = value


class Encoder(dict):
    """Maps each part of a text to its ids, written as decimal numbers with spaces."""

    def __init__(self, path: str):
        super().__init__()
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.end = str(library.eos_id())
        self.ids, self.scores, self.bytes = {}, {}, {}
        # Text of each id; the bytes of characters outside the vocabulary are escaped.
        self.texts: dict[str, str] = {self.end: ""}
        for i in range(library.vocab_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                byte = int(piece[3:5], 16)
                self.bytes[byte] = i
                self.texts[str(i)] = bytes([byte]).decode("utf-8", "surrogateescape")
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.texts[str(i)] = piece.replace(SPACE, " ")
        self.halves: dict[str, tuple[str, str]] = {}
        self.tokens = ahocorasick.Automaton()
        for piece in self.ids:
            if self.reached(piece):
                self.tokens.add_word(piece, (-len(piece), piece))
        self.tokens.make_automaton()
        self.heads = {piece: self.edge(piece, 0) for piece in self.ids}
        self.tails = {piece: self.edge(piece, 1) for piece in self.ids}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.older: dict[str, str] = {}
        self.older_pairs: dict[tuple[str, str], bool] = {}

    def reached(self, piece: str) -> bool:
        """Whether merging the best-scored neighbours, the leftmost first, makes the
        piece out of its characters. Remembers its halves."""
        parts = list(piece)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -float("inf")), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -float("inf"):
                return False
            if len(parts) == 2:
                self.halves[piece] = (parts[0], parts[1])
            parts[-at : 2 - at] = ["".join(parts[-at : 2 - at])]
        return True

    def edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one edge of a piece while it is merged, the whole
        first, each with the score of the merge that ends it."""
        found, ends = [], -float("inf")
        while piece:
            found.append((piece, ends))
            ends = self.scores[piece]
            piece = self.halves[piece][side] if piece in self.halves else ""
        return found

    def compatible(self, left: str, right: str) -> bool:
        """Whether the text of both tokens is encoded as just these two: no merge across
        their border comes before the merges that use up the parts beside it."""
        known = self.pairs.get((left, right))
        if known is None:
            known = self.older_pairs.get((left, right))
            if known is None:
                scores = self.scores
                known = not any(
                    (score := scores.get(a + b)) is not None and score > a_ends and score >= b_ends
                    for a, a_ends in self.tails[left]
                    for b, b_ends in self.heads[right]
                )
            remember(self.pairs, self.older_pairs, PAIRS, (left, right), known)
        return known

    def split(self, part: str) -> list[str]:
        """Tokens of one part; characters outside the vocabulary stand alone."""
        last: list[str | None] = [None] * (len(part) + 1)
        known, compatible = self.pairs.get, self.compatible
        for end, (start, token) in self.tokens.iter(part):
            if last[end] is None:
                # Only the start and characters outside the vocabulary have no last token.
                before = last[end + start] if end + start >= 0 else None
                if before is None or known((before, token)) or compatible(before, token):
                    last[end] = token
        tokens, end = [], len(part) - 1
        while end >= 0:
            token = last[end] or part[end]
            tokens.append(token)
            end -= len(token)
        return tokens[::-1]

    def __missing__(self, part: str) -> str:
        text = self.older.get(part) or self.numbers(part)
        if len(part) <= 40:
            remember(self, self.older, PARTS, part, text)
        return text

    def numbers(self, part: str) -> str:
        """Ids of one part, worked out anew."""
        ids: list[int] = []
        for token in self.split(part):
            if token in self.ids:
                ids.append(self.ids[token])
            else:
                ids.extend(self.bytes[b] for b in token.encode())
        return " ".join(map(str, ids))

    def forget(self) -> None:
        """Free the memory of all that is remembered: a worker outlives its task, and the
        next one may have no texts to encode."""
        for known in (self, self.older, self.pairs, self.older_pairs):
            known.clear()

    def encode(self, text: str) -> str:
        """Ids of a whole text with the end id, as decimal numbers with one space."""
        marked = (SPACE + text).replace(" ", SPACE) if text else ""
        return " ".join([*map(self.__getitem__, PART.findall(marked)), self.end])

    def decode(self, ids: str) -> str:
        """Text of ids as ``encode`` writes them, without the space put before it."""
        text = "".join(map(self.texts.__getitem__, ids.split(" ")))[1:]
        return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(path)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of each whole text, the end id last.

    A null text is encoded like an empty one.
    """
    path = model or default_model()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                ids = [list(map(int, words.encode(t.as_py() or "").split(" "))) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])
        words.forget()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def token_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the text decoded from the ids), to compare encodings without
    storing them. A null text is encoded like an empty one."""
    path = model or default_model()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = words.encode(text.as_py() or "")
                decoded = words.decode(ids)
                rows.append((ids.count(" ") + 1, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            counts, hashes, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hashes, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        words.forget()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
