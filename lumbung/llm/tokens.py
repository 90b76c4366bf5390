"""Token ids of whole texts, by a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

MAX_CACHED = 700_000  # pieces of text whose ids an encoder remembers, about 120 MB
TEXTS = 1000  # that are encoded at once


class PieceEncoder:
    """Encodes texts piece by piece, and each piece only once.

    The tokenizers used here never join what stands on both sides of a single
    space or line break between other characters, so a text can be cut there,
    and its ids are those of its pieces in a row. Where several white-space
    characters meet, the text is not cut. As in the library itself, the string
    of a special token in a text gives that token's id. Texts with one that
    holds or takes in white space are not cut at all.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already share the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.uncut = [t.content for t in added if t.lstrip or t.rstrip or t.single_word or set(t.content) & {" ", "\n"}]
        self.known: dict[str, bytes] = {}
        self.mark, self.mark_id = self._find_mark()

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        encoded: list[bytes] = []
        for begin in range(0, len(texts), TEXTS):
            cut = [self._pieces(text) if text else [] for text in texts[begin : begin + TEXTS]]
            for at, text in enumerate(texts[begin : begin + TEXTS]) if self.uncut else ():
                if text and any(string in text for string in self.uncut):
                    cut[at] = [" " + text]
            wanted = set().union(*cut)
            loose = {piece for piece in wanted.difference(self.known) if self._is_loose(piece)}
            if loose:
                cut = [pieces if loose.isdisjoint(pieces) else self._joined(pieces) for pieces in cut]
                wanted = set().union(*cut)
            new = wanted.difference(self.known)
            if len(self.known) + len(new) > MAX_CACHED:
                self.known = {piece: self.known[piece] for piece in wanted.difference(new)}
            self._learn(list(new))
            encoded += [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        return encoded

    def _learn(self, pieces: list[str]) -> None:
        """Encode many pieces as one text, set apart by a mark that has an id of its own."""
        originals = [self._original(piece) for piece in pieces]
        plain = [i for i, text in enumerate(originals) if self.mark not in text and not text[-1:].isspace()]
        rest = sorted(set(range(len(pieces))).difference(plain))
        groups = [plain[begin : begin + 1024] for begin in range(0, len(plain), 1024)]
        texts = self._encoded([self.mark.join([originals[i] for i in some]) for some in groups])
        for some, ids in zip(groups, texts, strict=True):
            ends = np.flatnonzero(ids == self.mark_id)
            if len(ends) != len(some) - 1:
                rest += some
                continue
            flat, edges = ids.tobytes(), [-4, *(4 * ends).tolist(), 4 * len(ids)]
            for at, i in enumerate(some):
                self.known[pieces[i]] = flat[edges[at] + 4 : edges[at + 1]]
        for i, ids in zip(rest, self._encoded([originals[i] for i in rest]), strict=True):
            self.known[pieces[i]] = ids.tobytes()

    def _encoded(self, texts: list[str]) -> Iterator[np.ndarray]:
        for begin in range(0, len(texts), 256):
            for found in self.tokenizer.encode_batch_fast(texts[begin : begin + 256], add_special_tokens=False):
                yield np.array(found.ids, dtype="<u4")

    def _ids(self, text: str) -> list[int]:
        return next(self._encoded([text])).tolist()

    def _find_mark(self) -> tuple[str, int]:
        """A text between two words that adds exactly one id, and that id."""
        for mark in ("\n", "\n\u2603\n", "\n\u2605\n", "\n\u2764\n", "\n\u00bf\n"):
            first, last, ids = self._ids(" a,"), self._ids(" b"), self._ids(f" a,{mark} b")
            if len(ids) == len(first) + len(last) + 1 and ids[: len(first)] == first and ids[-len(last) :] == last:
                return mark, ids[len(first)]
        raise ValueError("no mark between pieces has an id of its own in this vocabulary")

    @staticmethod
    def _original(piece: str) -> str:
        """Pieces are kept without the space before them; a space marks the one at a text's start."""
        return piece[1:] if piece[0] == " " else piece if piece[0] == "\n" else " " + piece

    @staticmethod
    def _pieces(text: str) -> list[str]:
        pieces = text.replace("\n", " \n").split(" ")
        pieces[0] = " " + pieces[0]
        return pieces

    @staticmethod
    def _is_loose(piece: str) -> bool:
        """Whether white space stands at an end of the piece, besides the space or line break it was cut at."""
        own = piece[1:] if piece[:1] in (" ", "\n") else piece
        return not own or own[0].isspace() or own[-1].isspace()

    def _joined(self, pieces: list[str]) -> list[str]:
        """The pieces, with loose ones put back together with their neighbours."""
        joined: list[str] = []
        open_end = False
        for piece in pieces:
            loose = self._is_loose(piece)
            if joined and (loose or open_end):
                joined[-1] += piece if piece[:1] == "\n" else " " + piece
            else:
                joined.append(piece)
            open_end = loose
        return joined


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> PieceEncoder:
    """The encoder of a vocabulary file, with the pieces that earlier tasks of the same Python worker met."""
    return PieceEncoder(path)
