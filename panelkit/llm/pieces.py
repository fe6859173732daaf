"""Cut texts where a byte-level BPE never joins symbols, so that each distinct piece is encoded once.

The split pattern of byte-level BPE vocabularies attaches a single space to the
word after it. A text can therefore be cut in front of every space that is
followed by a visible character, and each piece encoded on its own: joining the
ids of the pieces gives the ids of the whole text. Natural text repeats its
words, so a task encodes each distinct piece once and looks the rest up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

#: A space with white space on both sides, or before it and the text's end after it: plain cuts at spaces would split a run.
INSIDE_RUN = re.compile(r" (?<=\s )(?:\s|\Z)")
SAFE_CUT = re.compile(r" (?=\S)")


class PieceCache:
    """Ids of whole texts as little-endian 32-bit integers, built from cached pieces.

    ``encode_pieces`` maps a list of strings to a list of such byte strings.
    ``whole`` names special tokens: a text that holds one is encoded as one
    piece, because their neighbours are split differently. At most ``limit``
    pieces stay in memory, or those of one call; beyond it only the pieces in
    use are kept, which costs time and never changes a result.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], whole: Iterable[str] = (), limit: int = 400_000):
        self.encode_pieces, self.whole, self.limit = encode_pieces, tuple(whole), limit
        self.after_space: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; an empty text has none."""
        heads, tails = [], []
        for text in texts:
            if any(token in text for token in self.whole):
                parts = [text]
            elif INSIDE_RUN.search(text):
                parts = SAFE_CUT.split(text)
            else:
                parts = text.split(" ")
            heads.append(parts[0])
            tails.append(parts[1:])
        self.learn(tails)
        ids = self.after_space.__getitem__
        return [head + b"".join(map(ids, tail)) for head, tail in zip(self.encode_pieces(heads), tails, strict=True)]

    def learn(self, tails: list[list[str]]) -> None:
        """Encode the pieces of ``tails`` that are not known yet."""
        pieces = set().union(*tails)
        order = list(pieces.difference(self.after_space))
        if len(self.after_space) + len(order) > self.limit:
            self.after_space = {piece: self.after_space[piece] for piece in pieces.intersection(self.after_space)}
        self.after_space.update(zip(order, self.encode_pieces([" " + piece for piece in order]), strict=True))


def grouped(texts: Iterable[str | None], most: int = 4_000_000) -> Iterator[list[str]]:
    """Lists of consecutive texts of about ``most`` characters, so that a task holds few at once; null becomes empty."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group
