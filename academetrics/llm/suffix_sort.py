"""Deep-shallow sorting of suffixes.

Suffixes are first sorted to a shallow depth by a multikey quicksort whose
characters are eight bytes wide.  Groups that still agree have long common
prefixes; comparing them byte by byte again and again would be slow, so each
is ordered by a blind trie, which looks at one byte per branch on the way down
and compares a suffix once, with the leaf it arrives at.
"""

from __future__ import annotations

import numpy as np

WIDTH = 8
SHALLOW = 64


def _words(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Eight bytes from each start as one number that sorts like them."""
    return text[starts[:, None] + np.arange(WIDTH)].view(">u8").ravel().astype(np.uint64)


class BlindTrie:
    """Orders strings of one length that share a long prefix; equal strings share a leaf."""

    def __init__(self) -> None:
        self.root: list | None = None  # a leaf [string, members] or a branch [depth, children, any leaf]

    def add(self, string: bytes, member: int) -> None:
        if self.root is None:
            self.root = [string, [member]]
            return
        node = self.root
        while isinstance(node[0], int):
            node = node[1].get(string[node[0]]) or node[2]
        if node[0] == string:
            node[1].append(member)
            return
        other = node[0]
        size = len(string)
        common = size - 1 - ((int.from_bytes(string) ^ int.from_bytes(other)).bit_length() - 1) // 8
        leaf = [string, [member]]
        above, node = None, self.root
        while isinstance(node[0], int) and node[0] < common:
            above, node = node, node[1][string[node[0]]]
        if isinstance(node[0], int) and node[0] == common:
            node[1][string[common]] = leaf
            return
        branch = [common, {other[common]: node, string[common]: leaf}, leaf]
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch

    def groups(self) -> list[list[int]]:
        """The members of each leaf, leaves in order."""
        found, waiting = [], [self.root] if self.root else []
        while waiting:
            node = waiting.pop()
            if isinstance(node[0], int):
                waiting += [node[1][key] for key in sorted(node[1], reverse=True)]
            else:
                found.append(node[1])
        return found


def sort_suffixes(text: bytes, starts: np.ndarray, length: int, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``length`` bytes from each of ``starts``.

    Returns the order, and for each place in it whether the string differs
    from the one before.  ``text`` must reach ``length`` bytes past each start.
    """
    data = np.frombuffer(text, np.uint8)
    order = np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    if not len(starts):
        return order, new
    new[0] = True
    depths = list(range(0, min(shallow, length) - WIDTH + 1, WIDTH))
    tied = np.arange(len(starts))  # places in the order that are not settled
    for depth in depths:
        group = np.cumsum(new)[tied]
        word = _words(data, starts[order[tied]] + depth)
        ranked = np.lexsort((word, group))
        order[tied] = order[tied[ranked]]
        word = word[ranked]
        new[tied[1:]] |= word[1:] != word[:-1]
        alone = new & np.append(new[1:], True)
        tied = tied[~alone[tied]]
        if not len(tied):
            return order, new
    reached = depths[-1] + WIDTH if depths else 0
    firsts = tied[new[tied]]
    sizes = np.diff(np.append(np.flatnonzero(new[tied]), len(tied)))
    # a group whose members all equal its first one is a single leaf
    same = np.ones(len(tied), bool)
    heads = np.repeat(starts[order[firsts]], sizes)
    rest = list(range(reached, length - WIDTH + 1, WIDTH)) + ([length - WIDTH] if length >= WIDTH else [])
    for depth in rest:
        same &= _words(data, heads + depth) == _words(data, starts[order[tied]] + depth)
    if length < WIDTH:
        same[:] = False
    mixed = ~np.logical_and.reduceat(same, np.cumsum(sizes) - sizes)
    for first, size in zip(firsts[mixed].tolist(), sizes[mixed].tolist()):
        trie = BlindTrie()
        for member in order[first : first + size].tolist():
            at = int(starts[member])
            trie.add(text[at + reached : at + length], member)
        at = first
        for members in trie.groups():
            order[at : at + len(members)] = members
            new[at] = True
            at += len(members)
    return order, new
