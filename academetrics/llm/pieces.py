"""Encode texts with the pieces of a SentencePiece model, and decode them exactly.

The best split of a text into pieces is found by a Viterbi search that runs
over the text once.  It keeps the boundaries that a piece can still start
from, a window as long as the longest piece, and the trail behind them.  As
soon as all surviving trails meet in one boundary, the ids up to it are final
and their trail is dropped, so memory does not grow with the text.

For models that store probabilities the best split is the likeliest.  Models
that store an order of merges allow one split only: that in which merging the
text of any two neighbours gives these two pieces again.  The search lets a
piece follow another under that condition, and so finds the ids that merging
the whole text would give.
"""

from __future__ import annotations

import math
import os
import re
import string
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from academetrics.llm.common import id_and_text, small_batches, text_bytes
from academetrics.llm.word_ids import WordIds
from academetrics.sources.tables import read_table

_SPACE = "▁"
_NO_PIECE = (-1, -math.inf)
_LETTER = r"[^\W\d_]"
# Words that a Python worker remembers; with their spaces and capitals they take more memory than plain ones.
_REMEMBERED = 600_000
# Pairs of neighbours whose merging is remembered.
_PAIRS = 1 << 19


class PieceModel:
    """The pieces of a model file with their scores, and its byte pieces.

    ``merges`` tells that the scores are an order of merges, not log-probabilities.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i).replace(_SPACE, " "): (i, model.get_score(i)) for i in plain}
        self.merges = all(score == int(score) for _, score in self.pieces.values())
        self.text = [b""] * model.get_piece_size()
        for piece, (i, _) in self.pieces.items():
            self.text[i] = piece.encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])

    def decode(self, ids: np.ndarray) -> bytes:
        """The exact text of encoded ids, without the space that encoding puts first."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:]

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text, always the best pair first, the left one of equals."""
        parts, find = list(text), self.pieces.get
        # of each part and the next; a merge changes those beside it only
        scores = [find(a + b, _NO_PIECE)[1] for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > -math.inf:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            for i in range(max(at - 1, 0), min(at + 1, len(scores))):
                scores[i] = find(parts[i] + parts[i + 1], _NO_PIECE)[1]
        return parts

    def search(self) -> StreamingViterbi:
        """The search that fits the model's kind of scores."""
        if not self.merges:
            return StreamingViterbi(self.pieces, self.bytes)
        texts = {i: piece for piece, (i, _) in self.pieces.items()}

        @lru_cache(maxsize=_PAIRS)
        def neighbours(left: int, right: int) -> bool:
            pair = [texts[i] for i in (left, right) if i >= 0]
            return self.merge("".join(pair)) == pair

        return StreamingViterbi({piece: (i, 0.0) for piece, (i, _) in self.pieces.items()}, self.bytes, neighbours)


class StreamingViterbi:
    """Finds the likeliest pieces of a text in one pass with a bounded window.

    ``neighbours`` tells whether a piece may follow another, both given by id;
    -1 stands for the start of a text and for characters without a piece.
    """

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], byte_ids: Mapping[int, int], neighbours: Callable[[int, int], bool] | None = None
    ) -> None:
        self.pieces, self.byte_ids, self.neighbours = pieces, byte_ids, neighbours
        self.longest = max(map(len, pieces), default=1)
        # a tree of the pieces' characters: each leads to what may follow it, and to the id and score of a piece that ends there
        self.tree: dict[str, list] = {}
        for piece, found in pieces.items():
            after, step = self.tree, []
            for char in piece:
                step = after.setdefault(char, [{}, None])
                after = step[0]
            step[1] = found
        self.byte_cost = min((score for _, score in pieces.values()), default=0.0) - 1.0
        self.widest = 0  # most boundaries held at once

    def encode(self, text: str) -> list[int]:
        """Ids of the text; a character without a piece becomes its UTF-8 bytes."""
        pieces, tree, longest, size = self.pieces, self.tree, self.longest, len(text)
        neighbours = self.neighbours
        done: list[int] = []
        base = 0
        score, back, used = [0.0], [0], [-1]  # of each boundary from ``base`` on
        room = 1  # boundaries held so far, up to the end of the text
        for at in range(size):
            here = at - base
            if room <= here + longest and base + room <= size:
                more = min(size - base + 1, here + 4 * longest) - room
                if more > 0:
                    score += [-math.inf] * more
                    back += [0] * more
                    used += [-1] * more
                    room += more
            start = score[here]
            if start == -math.inf:
                continue
            last, end, after = used[here], here, tree
            for char in text[at : at + longest]:
                step = after.get(char)
                if step is None:  # no piece begins like this
                    break
                end += 1
                after, found = step
                if found:
                    total = start + found[1]
                    if total > score[end] and (neighbours is None or neighbours(last, found[0])):
                        score[end], back[end], used[end] = total, here, found[0]
            if text[at] not in pieces:
                total = start + self.byte_cost * len(text[at].encode("utf-8", "surrogateescape"))
                if total > score[here + 1]:
                    score[here + 1], back[here + 1], used[here + 1] = total, here, -1
            if here >= 4 * longest:
                meeting = self._meeting(score, back, here + 1)
                if meeting:
                    done += self._trail(text, base, back, used, meeting)
                    base += meeting
                    room -= meeting
                    score, used = score[meeting:], used[meeting:]
                    back = [max(0, b - meeting) for b in back[meeting:]]
                self.widest = max(self.widest, len(score))
        return done + self._trail(text, base, back, used, len(text) - base)

    @staticmethod
    def _meeting(score: list[float], back: list[int], first: int) -> int:
        """The last boundary that the best ways to all open boundaries have in common."""
        alive = {i for i in range(first, len(score)) if score[i] > -math.inf}
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(back[last])
        return alive.pop()

    def _trail(self, text: str, base: int, back: list[int], used: list[int], end: int) -> list[int]:
        ids: list[int] = []
        while end:
            if used[end] >= 0:
                ids.append(used[end])
            else:
                ids += [self.byte_ids[value] for value in reversed(text[base + end - 1].encode("utf-8", "surrogateescape"))]
            end = back[end]
        ids.reverse()
        return ids


def meeting_points(pieces: Mapping[str, tuple[int, float]]) -> re.Pattern:
    """Splits a text where no piece can reach across, so that every trail meets there.

    That is before a space after something else, if no piece holds a space
    later than at its start, around line ends that no piece holds, and before
    punctuation marks after a letter, if no piece holds both.
    """
    if any(" " in piece.lstrip(" ") for piece in pieces):
        return re.compile(r"[\s\S]+")
    if any("\n" in piece and len(piece) > 1 for piece in pieces):
        return re.compile(r" *[^ ]+| +")
    inside = {mark for piece in pieces for letter, mark in pairwise(piece) if re.match(_LETTER, letter)}
    marks = "".join(mark for mark in string.punctuation if mark not in inside)
    if not marks:
        return re.compile(r" *[^ \n]+| +|\n")
    return re.compile(rf" *+(?:[^ \n]*?{_LETTER}(?=[{re.escape(marks)}])|[^ \n]+)| +|\n")


@lru_cache(maxsize=1)
def remembered_pieces(path: str) -> tuple[PieceModel, re.Pattern, WordIds]:
    """The model with the ids of words met so far; a Python worker keeps them from task to task."""
    model = PieceModel(path)
    viterbi = model.search()
    return model, meeting_points(model.pieces), WordIds(lambda words: [viterbi.encode(word) for word in words], remember=_REMEMBERED)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text and decode it again: ``doc_id, n_tokens, ids, exact``.

    A text gets one space in front, as the model's pieces expect; null and
    empty texts have no ids.  ``exact`` tells whether the decoded ids give the
    same bytes.  The ids are those of the SentencePiece library, but for a
    literal ``▁``, which is kept apart from a space as bytes.  Bytes that are no
    valid UTF-8 become byte pieces.  Repeated rows are encoded each.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, meeting, cache = remembered_pieces(model_path)
        for batch in small_batches(batches, 256):
            texts = text_bytes(batch.column(1))
            found = cache.encode([meeting.findall(" " + text.decode("utf-8", "surrogateescape")) if text else [] for text in texts])
            exact = [model.decode(ids) == text for ids, text in zip(found, texts)]
            lengths = np.fromiter(map(len, found), np.int32, len(found))
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), ids, pa.array(exact)], names=["doc_id", "n_tokens", "ids", "exact"]
            )

    return id_and_text(docs).mapInArrow(encode, "doc_id long, n_tokens int, ids array<int>, exact boolean")


def encode_document_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored documents as piece ids, with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return encode_documents(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
