"""Stretches of text that tokenizers encode independently of what surrounds them.

Byte-level merge vocabularies split a text into words, numbers, punctuation and
white space before they merge anything, and the pieces of SentencePiece merge
models do not reach across those borders either, but for a few that
:func:`crossing_signs` finds.  So the ids of a text are those of its chunks, and
a chunk that comes again need not be encoded again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

# Unicode white space.  Python's own class also has the separators U+001C to U+001F.
_WHITE = r"\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(rf" ?[^\W_]+|'[^\W_]+| ?(?:[^\w{_WHITE}]|_)+|\n(?=[^{_WHITE}])|[{_WHITE}]+[^{_WHITE}]*")

# How the byte-level vocabularies split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def crossing_signs(pieces: Iterable[str]) -> re.Pattern | None:
    """Matches the texts that may hold a piece which reaches from one chunk into the next.

    Looks for the rarest sign of each such piece.
    """
    pieces = list(pieces)
    common = Counter(sign for piece in pieces for sign in set(piece))
    rare = {min(piece, key=common.__getitem__) for piece in pieces if len(_CHUNK.findall(piece)) > 1}
    return re.compile("[" + "".join(map(re.escape, sorted(rare))) + "]") if rare else None


def chunks(text: str, crossing: re.Pattern | None = None) -> list[str]:
    """The chunks of a text in order; one that holds a ``crossing`` sign stays whole."""
    if crossing and crossing.search(text):
        return [text]
    return _CHUNK.findall(text)


def byte_vocabulary(path: str):
    """A byte-level vocabulary file (base64 token and rank on each line) as an encoder, and the bytes of its ids."""
    import base64

    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoder = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return encoder, tokens
