"""Pieces of a two-tokenizer alignment that can be joined in any grouping.

Two tokenizers cut the same bytes into tokens. Where both end a token, one
group of corresponding tokens closes and the next begins. A fragment is what a
stretch of a text contributes: an open head up to its first common end, closed
groups, and an open tail behind the last common end. Joining two fragments
closes the groups between them. The operation is associative, and an empty
fragment changes nothing, so the stretches of a long text can be aligned apart
and joined as a tree.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from dataclasses import dataclass, field

#: Tokens of one side as (end byte in the text, id).
Tokens = list[tuple[int, int]]


def cut(a: Tokens, b: Tokens) -> tuple[list[tuple[Tokens, Tokens]], Tokens, Tokens]:
    """Token groups between common ends, and what follows the last one on each side."""
    common = {end for end, _ in a} & {end for end, _ in b}
    groups, i, k = [], 0, 0
    for end in sorted(common):
        p, q = i, k
        while a[i][0] != end:
            i += 1
        while b[k][0] != end:
            k += 1
        i, k = i + 1, k + 1
        groups.append((a[p:i], b[q:k]))
    return groups, a[i:], b[k:]


@dataclass
class Closed:
    """Finished groups: how many tokens and groups, their text, and the linked id pairs.

    ``groups`` are texts like ``a1,a2|b1;a3|b2,b3``. ``links`` packs one 64-bit
    number ``a << 32 | b`` for every two tokens that share bytes.
    """

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: list[str] = field(default_factory=list)
    links: bytes = b""

    def __add__(self, other: Closed) -> Closed:
        return Closed(
            self.n_a + other.n_a,
            self.n_b + other.n_b,
            self.n_groups + other.n_groups,
            self.groups + other.groups,
            self.links + other.links,
        )


def match(ids_a: Sequence[int], ends_a: Sequence[int], ids_b: Sequence[int], ends_b: Sequence[int]) -> tuple[int, int, int, str, bytes]:
    """The fields of ``Closed``, with one text of groups, for two token runs that cover the same bytes from end to end."""
    groups, links = [], []
    i = k = first_a = first_b = 0
    while i < len(ids_a):
        links.append(ids_a[i] << 32 | ids_b[k])
        end_a, end_b = ends_a[i], ends_b[k]
        if end_a <= end_b:
            i += 1
        if end_b <= end_a:
            k += 1
        if end_a == end_b:
            groups.append(f"{','.join(map(str, ids_a[first_a:i]))}|{','.join(map(str, ids_b[first_b:k]))}")
            first_a, first_b = i, k
    return len(ids_a), len(ids_b), len(groups), ";".join(groups), array("q", links).tobytes()


def close(a: Tokens, b: Tokens) -> Closed:
    """The groups of two token runs that cover the same bytes from end to end."""
    if not a:
        return Closed()
    (ends_a, ids_a), (ends_b, ids_b) = zip(*a), zip(*b)
    n_a, n_b, n_groups, groups, links = match(ids_a, ends_a, ids_b, ends_b)
    return Closed(n_a, n_b, n_groups, [groups], links)


def _close_all(groups: list[tuple[Tokens, Tokens]]) -> Closed:
    return close([t for g in groups for t in g[0]], [t for g in groups for t in g[1]])


@dataclass
class Fragment:
    """What is known of one stretch.

    ``head`` holds the tokens up to the first common end, of which one side's
    may still lie in the stretch before. While no common end is known, it is
    None and all tokens wait in ``tail``.
    """

    head: tuple[Tokens, Tokens] | None = None
    closed: Closed = field(default_factory=Closed)
    tail: tuple[Tokens, Tokens] = field(default_factory=lambda: ([], []))

    def __add__(self, other: Fragment) -> Fragment:
        met = other.tail if other.head is None else other.head
        groups, *rest = cut(self.tail[0] + met[0], self.tail[1] + met[1])
        tail = (rest[0], rest[1])
        if other.head is not None:
            if any(rest) or not groups and self.head is None:
                groups.append(tail)
            tail = other.tail
        head = self.head
        if head is None and groups:
            head, groups = groups[0], groups[1:]
        return Fragment(head, self.closed + _close_all(groups) + other.closed, tail)

    def whole(self) -> Closed:
        """The groups of a complete text, whose start and end are common to both sides."""
        return _close_all([self.head] if self.head else []) + self.closed


def fragment(a: Tokens, b: Tokens) -> Fragment:
    """The fragment of the tokens that begin in one stretch of a text."""
    return Fragment() + Fragment(tail=(a, b))
