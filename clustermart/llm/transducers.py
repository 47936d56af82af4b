"""Finite-state machines that split texts into words and words into tokens of a byte-pair vocabulary.

Two deterministic transducers annotate their transitions with counts, so that
whole blocks of text are read side by side:

- The word machine reads characters and marks where the tokenizer starts a new
  word. It has few states, so what a stretch of text does to all of them is one
  of a small number of maps. Texts are cut into chunks, the maps of all chunks
  are computed side by side and composed by a parallel prefix scan.
- The token machine reads the bytes of a word. A transition says by how much
  the number of tokens changes; this is negative when a byte joins earlier
  tokens. States are made when a text first needs them and forgotten when they
  are too many, which never changes a result.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np

# Symbols of the word machine: character classes, told apart by what follows where that decides the word.
LETTER, NUMBER, OTHER, LAST_BLANK, LAST_SPACE, INNER_SPACE, SHORT_ENDING, LONG_ENDING, TEXT_END = range(9)
# Its states: nothing open, an open blank, word, number, signs or white space, and one or two characters of an ending to come.
NONE, BLANK, WORD, DIGITS, SIGNS, SPACES, ONE_MORE, TWO_MORE = range(8)
#: Characters per chunk.
CHUNK = 64

#: States of the token machine that a worker remembers, and bytes of a word up to which it makes new ones.
REMEMBERED = 180_000
LONG_WORD = 256
#: Codes of which words are made: bytes, and bytes that end a word.
CODES = 512


def _word_rules() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a word starts, by state and symbol."""
    opened = {LETTER: WORD, NUMBER: DIGITS, OTHER: SIGNS, LAST_BLANK: BLANK, LAST_SPACE: NONE, INNER_SPACE: SPACES,
              SHORT_ENDING: ONE_MORE, LONG_ENDING: TWO_MORE, TEXT_END: NONE}
    after = np.tile([opened[s] for s in range(9)], (8, 1))
    starts = np.ones((8, 9), bool)
    signs = OTHER, SHORT_ENDING, LONG_ENDING
    for state, symbols in ((WORD, (LETTER,)), (DIGITS, (NUMBER,)), (SIGNS, signs), (BLANK, (LETTER, NUMBER, *signs)), (SPACES, (INNER_SPACE,))):
        starts[state, list(symbols)] = False
    for state in (BLANK, SIGNS):
        after[state, list(signs)] = SIGNS
    for state, rest in ((TWO_MORE, ONE_MORE), (ONE_MORE, NONE)):
        after[state, :TEXT_END] = rest
        starts[state, :TEXT_END] = False
    return after, starts


AFTER, STARTS = _word_rules()


def _state_maps() -> tuple[np.ndarray, np.ndarray]:
    """All maps between states that texts can cause, those of single symbols first, and the product of each two."""
    maps = list(dict.fromkeys(map(tuple, AFTER.T.tolist())))
    for one in maps:  # grows while it is read
        for symbol in range(9):
            both = tuple(int(AFTER[s, symbol]) for s in one)
            if both not in maps:
                maps.append(both)
    number = {m: k for k, m in enumerate(maps)}
    products = [[number[tuple(b[s] for s in a)] for b in maps] for a in maps]
    return np.array(maps, np.uint8), np.array(products, np.uint16)


MAPS, PRODUCTS = _state_maps()
SYMBOL_MAPS = np.array([MAPS.tolist().index(AFTER[:, s].tolist()) for s in range(9)], np.uint16)


def word_starts(symbols: np.ndarray) -> np.ndarray:
    """Whether a word starts at each symbol."""
    padded = np.append(symbols, np.full(-len(symbols) % CHUNK, TEXT_END, symbols.dtype)).reshape(-1, CHUNK).T
    n = len(PRODUCTS)
    products = PRODUCTS.ravel()
    running = SYMBOL_MAPS[padded]
    for k in range(1, CHUNK):
        running[k] = products[running[k - 1] * n + running[k]]
    whole, step = running[-1].copy(), 1
    while step < len(whole):
        whole[step:] = products[whole[:-step] * n + whole[step:]]
        step *= 2
    states = np.full(padded.shape, NONE, np.uint8)
    states[0, 1:] = MAPS[whole[:-1], NONE]
    states[1:] = MAPS[running[:-1], states[0]]
    return STARTS[states, padded].T.ravel()[: len(symbols)]


def mark_endings(symbols: np.ndarray, codes: np.ndarray) -> None:
    """Mark the apostrophes of endings such as 's and 'll, which are words of their own where an apostrophe starts one."""
    quotes = np.flatnonzero(codes == ord("'"))
    one, two = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
    symbols[quotes[np.isin(one, [*map(ord, "stmd")])]] = SHORT_ENDING
    for ending in ("re", "ve", "ll"):
        symbols[quotes[(one == ord(ending[0])) & (two == ord(ending[1]))]] = LONG_ENDING


# A place where a token may begin, as one number: the vocabulary's node reached from there, the token before it plus 1
# (20 bits), and the count there relative to the present one plus NO_COUNT (12 bits).
COUNT, PLACE, NO_COUNT = (1 << 12) - 1, (1 << 32) - 1, 1 << 11


def last_token(state: tuple[int, ...]) -> int:
    """The token before the last place of a state; -1 at the start of a word."""
    return ((state[-1] & PLACE) >> 12) - 1


class TokenMachine:
    """The transducer from the bytes of a word to its number of tokens.

    The last token of every beginning of a word follows from the last tokens
    of shorter ones: it is the one that ends there and can stand after them. A
    state therefore holds, for each place where a later token might begin, the
    vocabulary's bytes read since, the token before it, and its count relative
    to the present one. Words are given as codes below ``CODES``: bytes, and
    256 more for the last byte of a word where the vocabulary tells it apart.
    Tokens are strings of the characters with these codes.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        self.made = {a + b: (k, a, b) for k, (a, b) in enumerate(merges)}
        self.rank = {pair: k for k, pair in enumerate(merges)}
        self.tokens = sorted({*self.made, *map(chr, range(CODES))})
        self.sizes = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        # The vocabulary as a tree: children by node and code, the token that ends at a node, and whether it has children.
        self.children: dict[int, int] = {}
        self.ending, self.inner = array("i", [-1]), bytearray(1)
        for number, token in enumerate(self.tokens):
            node = 0
            for code in map(ord, token):
                child = self.children.setdefault(node * CODES + code, len(self.ending))
                if child == len(self.ending):
                    self.inner[node] = 1
                    self.ending.append(-1)
                    self.inner.append(0)
                node = child
            self.ending[node] = number
        self.forget()

    def forget(self) -> None:
        """Start again with the first state alone."""
        self.fits: dict[int, bool] = {}
        start = (NO_COUNT,)
        self.states, self.numbers = [start], {start: 0}
        self.last = np.zeros(1 << 16, np.int32)
        self.keys, self.values = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, np.int32)
        self.used = 0

    def _edge(self, token: int, right: bool) -> list[tuple[str, float]]:
        """The parts that stand at one end of a token while it is merged, each with the rank of the merge that uses it up."""
        part, until, edge = self.tokens[token], float("inf"), []
        while part in self.made:
            edge.append((part, until))
            until, *halves = self.made[part]
            part = halves[right]
        return [*edge, (part, until)]

    def _follows(self, one: int, two: int) -> bool:
        """Whether two tokens stay apart when their bytes stand in a row."""
        pair = one << 20 | two
        if pair not in self.fits:
            right, left = self._edge(one, True), self._edge(two, False)
            self.fits[pair] = not any(
                (a, b) in self.rank and self.rank[a, b] < until_a and self.rank[a, b] <= until_b
                for a, until_a in right
                for b, until_b in left
            )
        return self.fits[pair]

    def _next(self, state: tuple[int, ...], code: int) -> tuple[tuple[int, ...], int]:
        """The state after one more byte, and by how much the number of tokens changes."""
        begun, last = [], None
        for place in state:
            child = self.children.get((place >> 32) * CODES + code)
            if child is None:
                continue
            token = self.ending[child]
            if last is None and token >= 0:
                before = last_token((place,))
                if before < 0 or self._follows(before, token):
                    last, change = token, (place & COUNT) - NO_COUNT + 1
            if self.inner[child]:
                begun.append(child << 32 | place & PLACE)
        return (*(place - change for place in begun), (last + 1) << 12 | NO_COUNT), change

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        shift = np.uint64(64 - (len(self.keys) - 1).bit_length())
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> shift).view(np.int64)

    def _put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store transitions in the hash table, each in the first free place from its own."""
        self.used += len(keys)
        if self.used * 2 > len(self.keys):
            there = self.keys >= 0
            keys, values = np.append(self.keys[there], keys), np.append(self.values[there], values)
            self.keys, self.values = np.full(2 * len(self.keys), -1, np.int64), np.zeros(2 * len(self.keys), np.int32)
        at = self._slots(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) % len(self.keys)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """The stored transitions, -1 where there is none yet."""
        at = self._slots(keys)
        there = self.keys[at]
        found = np.where(there == keys, self.values[at], -1)
        left = np.flatnonzero((there != keys) & (there >= 0))
        at = at[left]
        while len(left):
            at = (at + 1) % len(self.keys)
            there = self.keys[at]
            hit = there == keys[left]
            found[left[hit]] = self.values[at[hit]]
            on = ~hit & (there >= 0)
            left, at = left[on], at[on]
        return found

    def _follow(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Transitions as ``256 * next state + change + 128``."""
        keys = states * CODES + codes
        found = self._look_up(keys)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new = np.unique(keys[missing])
            values = []
            for key in new.tolist():
                state, change = self._next(self.states[key // CODES], key % CODES)
                number = self.numbers.setdefault(state, len(self.states))
                if number == len(self.states):
                    if number == len(self.last):
                        self.last = np.append(self.last, np.zeros_like(self.last))
                    self.last[number] = last_token(state)
                    self.states.append(state)
                values.append(number * 256 + change + 128)
            self._put(new, np.array(values, np.int32))
            found[missing] = self._look_up(keys[missing])
        return found

    def _read(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        """Read all words side by side: per step the words, the places read, the changes in count and the last tokens."""
        if len(self.states) > REMEMBERED:
            self.forget()
        order = np.argsort(-np.minimum(sizes, LONG_WORD), kind="stable")
        at, size = starts[order], sizes[order]
        states = np.zeros(len(at), np.int64)
        alive = len(at) - np.cumsum(np.bincount(np.minimum(size, LONG_WORD), minlength=LONG_WORD + 1))
        for k in range(LONG_WORD):
            n = alive[k]
            if not n:
                break
            places = at[:n] + k
            found = self._follow(states[:n], codes[places])
            states[:n] = found >> 8
            yield order[:n], places, (found & 255) - 128, self.last[states[:n]]
        for i in np.flatnonzero(size > LONG_WORD):
            state, changes, last = self.states[states[i]], [], []
            places = slice(at[i] + LONG_WORD, at[i] + size[i])
            for code in codes[places].tolist():
                state, change = self._next(state, code)
                changes.append(change)
                last.append(last_token(state))
            yield order[i], places, sum(changes), last

    def count(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of tokens of each word."""
        counts = np.zeros(len(starts), np.int64)
        for words, _, changes, _ in self._read(codes, starts, sizes):
            counts[words] += changes
        return counts

    def tokens_at(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places where the words' tokens end, ascending, and the tokens' numbers in ``tokens``.

        The last token of a word ends with it, the one before that where the last one begins, and so on.
        """
        last = np.zeros(len(codes), np.int32)
        for _, places, _, tokens in self._read(codes, starts, sizes):
            last[places] = tokens
        ends = np.zeros(len(codes), bool)
        at, first = starts + sizes - 1, starts
        while len(at):
            ends[at] = True
            at = at - self.sizes[last[at]]
            left = at >= first
            at, first = at[left], first[left]
        places = np.flatnonzero(ends)
        return places, last[places]


def byte_of() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
