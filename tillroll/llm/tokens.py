"""Encoding whole texts with a tokenizer library, one distinct piece of text at a time.

Most words of a corpus repeat. Texts are cut at boundaries that no token can cross (before a
run of white space), each distinct piece is encoded once per worker by the library, in
batches, and the results are looked up. The outcome equals encoding the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from tillroll.llm.text import scramble, spaced_words, text_bytes, words

SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
MAX_PIECES, MAX_LETTERS = 500_000, 20_000_000
MAX_WORDS, LONG_WORD = 3_000_000, 256


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder for a tokenizer file: ``.json`` (tokenizers) or ``.model`` (sentencepiece)."""
    if path.endswith(".model"):
        return SentencePieces(path)
    return JsonPieces(path)


class Codes(dict):
    """Numbers pieces in the order in which they are first looked up; ``new`` lists them."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        self.new.append(piece)
        return code


class PieceEncoder:
    """Token ids of texts, with the ids of common pieces kept for later texts."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.codes, self.letters = Codes(), 0
        self.ids = np.empty(1 << 16, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def pieces(self, text: str) -> list[str]:
        raise NotImplementedError

    def _codes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all pieces of the texts, and where each text's pieces end."""
        if len(self.codes) > MAX_PIECES or self.letters > MAX_LETTERS:
            self.forget()
        codes, found, ends = self.codes.__getitem__, [], []
        for text in texts:
            found += map(codes, self.pieces(text))
            ends.append(len(found))
        new, self.codes.new = self.codes.new, []
        first = len(self.codes) - len(new)
        for at in range(0, len(new), 1 << 13):
            part = new[at:at + (1 << 13)]
            self._learn(first + at, self.encode_pieces(part))
        self.letters += sum(map(len, new))
        return np.array(found, np.int64), np.array(ends, np.int64)

    def _learn(self, first: int, encoded: list[list[int]]) -> None:
        lengths = np.cumsum([len(e) for e in encoded])
        flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths[-1]))
        start = self.ends[first]
        self.ids = _room(self.ids, start + len(flat))
        self.ends = _room(self.ends, first + len(encoded) + 1)
        self.ids[start:start + len(flat)] = flat
        self.ends[first + 1:first + len(encoded) + 1] = start + lengths

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        codes, ends = self._codes(texts)
        lengths = np.concatenate(([0], np.cumsum(self.ends[codes + 1] - self.ends[codes])))
        return np.diff(lengths[ends], prepend=0)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in one array, and where each text's ids end."""
        codes, ends = self._codes(texts)
        start = self.ends[codes]
        total = np.concatenate(([0], np.cumsum(self.ends[codes + 1] - start)))
        at = np.repeat(start - total[:-1], np.diff(total)) + np.arange(total[-1])
        return self.ids[at], total[ends]

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode`` for an Arrow column of texts; null counts as empty."""
        return self.encode(column.fill_null("").to_pylist())


def _room(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.resize(array, max(size, 2 * len(array)))


class JsonPieces(PieceEncoder):
    """Byte-pair tokenizers whose split patterns never join a word to white space after it.

    Pieces of a column are looked up by 64-bit hashes, all at once, which leaves room for
    millions of them. Longer ones than LONG_WORD bytes are encoded anew each time, so that nobody
    can craft two of one hash.
    """

    cut = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
    word = re.compile(f"[^{SPACES}]+")

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.drops_spaces = not self.library.encode(" \n", add_special_tokens=False).ids
        self.pieces = (self.word if self.drops_spaces else self.cut).findall
        self.hashes, self.start = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.size, self.used, self.fresh = np.empty(0, np.int64), 0, 0
        self.kept = np.empty(1 << 16, np.int32)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        encoded = self.library.encode_batch_fast(pieces, add_special_tokens=False)
        return [e.ids for e in encoded]

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = (words if self.drops_spaces else spaced_words)(*text_bytes(column))
        hashes = found.hashes()
        long = np.flatnonzero(found.end - found.start > LONG_WORD)
        hashes[long] = scramble(np.arange(self.fresh, self.fresh + len(long), dtype=np.uint64))
        self.fresh += len(long)
        distinct, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > MAX_WORDS:
            self.hashes, self.start, self.size, self.used = self.hashes[:0], self.start[:0], self.size[:0], 0
        place = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, ~distinct[-1:])[place] != distinct
        if new.any():
            at = first[new]
            encoded = self.encode_pieces([found.data[a:b].tobytes().decode() for a, b in zip(
                found.start[at].tolist(), found.end[at].tolist())])
            size = np.array([len(e) for e in encoded])
            ids = np.fromiter(chain.from_iterable(encoded), np.int32, int(size.sum()))
            self.kept = _room(self.kept, self.used + len(ids))
            self.kept[self.used:self.used + len(ids)] = ids
            for name, values in (("hashes", distinct[new]), ("size", size),
                                 ("start", self.used + np.cumsum(size) - size)):
                setattr(self, name, np.insert(getattr(self, name), place[new], values))
            self.used += len(ids)
            place = np.searchsorted(self.hashes, distinct)
        place = place[same]
        total = np.concatenate(([0], np.cumsum(self.size[place])))
        at = np.repeat(self.start[place] - total[:-1], np.diff(total)) + np.arange(total[-1])
        return self.kept[at], total[found.first[1:]]


class SentencePieces(PieceEncoder):
    """Sentencepiece models whose pieces have their space marks in front only.

    The library puts one space mark before a text, so a piece is encoded without the space
    it begins with.
    """

    cut = re.compile("[ \u2581]*[^ \u2581]+|[ \u2581]+")

    def __init__(self, path: str) -> None:
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)

    def pieces(self, text: str) -> list[str]:
        return self.cut.findall(" " + text) if text else []

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        mark = [self.library.piece_to_id("\u2581")]
        encoded = self.library.encode([p[1:] for p in pieces], num_threads=1)
        return [ids if len(p) > 1 else mark for p, ids in zip(pieces, encoded)]
