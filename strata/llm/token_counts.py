"""Token counts by finite-state transducers compiled from a byte-level BPE tokenizer.

Two transducers do the tokenizer's two steps. The first reads the characters'
kinds and tells at which characters a word begins. All it can do to its few
states is a small set of state maps, so the maps of a text's characters compose
through a table, chunk by chunk in parallel, and a prefix scan over the chunks
gives the state everywhere. The second reads a word's bytes; each transition
carries the number of tokens that it adds to those of the bytes so far. Its
transitions are compiled when a text first needs them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.packing import merge_ranks

# Kinds of characters. The last of several white-space characters before a word is told apart, since a word takes a
# space before it; so are apostrophes that begin endings of one ('s 't 'm 'd) or two letters ('re 've 'll).
LETTER, DIGIT, OTHER, ONE, TWO, LAST_SPACE, LAST_WHITE, WHITE, END = range(9)
# States: what the open word consists of; FRESH if the next character begins a word whatever it is.
FRESH, LETTERS, DIGITS, OTHERS, SPACE, WHITES, ENDING1, ENDING2 = range(8)
UNKNOWN = 255
#: What may follow an apostrophe as a word of its own.
ENDINGS = {*map(ord, "stmd"), *((ord(a), ord(b)) for a, b in ("re", "ve", "ll"))}
#: Characters handled at once, words and transitions remembered; they bound memory and change no count.
WINDOW, WORDS, STATES = 1 << 20, 1 << 20, 1 << 18


def word_table() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a word begins) by state and kind of character."""
    begun = {LETTER: LETTERS, DIGIT: DIGITS, OTHER: OTHERS, ONE: ENDING1, TWO: ENDING2, LAST_SPACE: SPACE,
             LAST_WHITE: FRESH, WHITE: WHITES, END: FRESH}
    step = np.array([[begun[kind] for kind in range(9)]] * 8, np.uint8)
    begins = np.ones((8, 9), bool)
    stays = [(LETTERS, LETTER, LETTERS), (DIGITS, DIGIT, DIGITS), (WHITES, WHITE, WHITES), (SPACE, LETTER, LETTERS),
             (SPACE, DIGIT, DIGITS)]
    stays += [(state, kind, OTHERS) for state in (OTHERS, SPACE) for kind in (OTHER, ONE, TWO)]
    stays += [(ENDING1, LETTER, FRESH), (ENDING2, LETTER, ENDING1)]
    for state, kind, after in stays:
        step[state, kind], begins[state, kind] = after, False
    return step, begins


class Words:
    """Finds where the words of a text begin."""

    def __init__(self, splitter):
        self.splitter = splitter
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.step, self.begins = word_table()
        # Every state map that some text can have, numbered; the first is that of an empty text.
        maps = {tuple(range(8)): 0}
        queue = list(maps)
        for one in queue:
            for kind in range(9):
                both = tuple(int(self.step[s, kind]) for s in one)
                if both not in maps:
                    maps[both] = len(maps)
                    queue.append(both)
        self.maps = np.array(queue, np.uint8)
        self.of_kind = np.array([maps[tuple(map(int, self.step[:, kind]))] for kind in range(9)], np.uint16)
        self.joined = np.array([[maps[tuple(int(b[s]) for s in a)] for b in self.maps] for a in self.maps], np.uint16)

    def learn(self, codes: np.ndarray) -> None:
        """Ask the tokenizer's own splitter for the kinds of characters not met before."""
        new = np.unique(codes[self.kinds[codes] == UNKNOWN]).tolist()
        for kind, mark in ((WHITE, ""), (LETTER, "a"), (DIGIT, "1"), (OTHER, "!")):
            probe = "".join(f"{mark}{chr(c)}{mark}\n\n" for c in new) if mark else ""
            whole = {a for _, (a, b) in self.splitter.pre_tokenize_str(probe) if b - a == 3}
            for i, c in enumerate(new):
                if not mark or 5 * i in whole:
                    self.kinds[c] = kind

    def scan(self, maps: np.ndarray, width: int = 64) -> np.ndarray:
        """The map from the start of the text to the end of each character, by a parallel prefix scan."""
        lanes = -(-len(maps) // width)
        chunks = np.zeros(lanes * width, np.uint16)
        chunks[: len(maps)] = maps
        chunks = np.ascontiguousarray(chunks.reshape(lanes, width).T)
        for i in range(1, width):
            chunks[i] = self.joined[chunks[i - 1], chunks[i]]
        if lanes > 1:
            chunks[:, 1:] = self.joined[self.scan(chunks[-1])[:-1], chunks[:, 1:]]
        return chunks.T.reshape(-1)[: len(maps)]

    def begin(self, codes: np.ndarray, ends: np.ndarray, size: int, state: int) -> tuple[np.ndarray, int]:
        """Which of the first `size` characters begin a word, and the state after them; `ends` closes texts."""
        self.learn(codes)
        kinds = self.kinds[codes]
        kinds[ends] = END
        text = np.append(kinds, [END, END])
        code = np.append(codes, [0, 0])
        after = lambda x, n: x[n: n + len(kinds)]
        last = (kinds == WHITE) & (after(text, 1) < WHITE)
        quote = (codes == ord("'")) & (kinds == OTHER)
        one, two = after(code, 1), after(code, 2)
        kinds[last] = np.where(codes[last] == ord(" "), LAST_SPACE, LAST_WHITE)
        for i in np.flatnonzero(quote).tolist():
            if one[i] in ENDINGS:
                kinds[i] = ONE
            elif (one[i], two[i]) in ENDINGS:
                kinds[i] = TWO
        kinds = kinds[:size]
        states = self.maps[self.scan(self.of_kind[kinds]), state]
        return self.begins[np.append(np.uint8(state), states[:-1]), kinds], int(states[-1])


class WordTokens(dict):
    """The number of tokens of each word, by a transducer over its bytes.

    Every start of bytes has one last token. The state holds what the next
    bytes can depend on: for each place from which a token may still reach
    beyond the end, the bytes since then (a node of the vocabulary's tree), the
    last token before it and how many tokens fewer there were.
    """

    def __init__(self, spec: dict):
        super().__init__()
        ids = merge_ranks(spec)
        names = spec["model"]["vocab"]
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.rank = {(names[a], names[b]): i for i, (a, b) in enumerate(pairs)}
        self.parts = {names[a + b]: (names[a], names[b], i) for i, (a, b) in enumerate(pairs)}
        self.after: list[dict[int, int]] = [{}]
        self.token = [-1]
        for word, token in ids.items():
            if token in self.parts and not self.own_merge(token):
                continue  # merging its bytes never ends in this token
            node = 0
            for byte in word:
                if byte not in self.after[node]:
                    self.after[node][byte] = len(self.after)
                    self.after.append({})
                    self.token.append(-1)
                node = self.after[node][byte]
            self.token[node] = token
        self.fits: dict[tuple[int, int], bool] = {}
        self.restart()

    def restart(self) -> None:
        first = ((0, -1, 0),)
        self.states, self.configs, self.steps = {first: 0}, [first], [{}]

    def edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The tokens that stand at one edge of a token while it is merged, each with the merge that ends it."""
        ends = float("inf")
        while token in self.parts:
            yield token, ends
            ends = self.parts[token][2]
            token = self.parts[token][side]
        yield token, ends

    def first_merge(self, left: int, right: int) -> float:
        """The first merge across the border of two tokens' bytes; of equal merges the left one comes first."""
        inside = list(self.edge(right, 0))
        return min((m for a, a_ends in self.edge(left, 1) for b, b_ends in inside
                    if (m := self.rank.get((a, b), float("inf"))) < a_ends and m <= b_ends), default=float("inf"))

    def own_merge(self, token: int) -> bool:
        left, right, rank = self.parts[token]
        return self.first_merge(left, right) == rank

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """Compile one transition: the next state, and the tokens it adds."""
        kept, last, added = [], None, 0
        for node, before, fewer in self.configs[state]:
            node = self.after[node].get(byte)
            if node is None:
                continue
            token = self.token[node]
            if token >= 0:
                pair = (before, token)
                if pair not in self.fits:
                    self.fits[pair] = before < 0 or self.first_merge(before, token) == float("inf")
                if self.fits[pair]:
                    last, added = token, fewer + 1
            if self.after[node]:
                kept.append((node, before, fewer))
        config = (*((node, before, fewer - added) for node, before, fewer in kept), (0, last, 0))
        if config not in self.states:
            self.states[config] = len(self.configs)
            self.configs.append(config)
            self.steps.append({})
        self.steps[state][byte] = found = self.states[config], added
        return found

    def __missing__(self, word: str) -> int:
        if len(self.configs) > STATES:
            self.restart()
            self.fits.clear()
        if len(self) > WORDS:
            self.clear()
        state = tokens = 0
        steps = self.steps
        for byte in word.encode("utf-8", "replace"):
            found = steps[state].get(byte) or self.step(state, byte)
            state = found[0]
            tokens += found[1]
        if len(word) <= 64:
            self[word] = tokens
        return tokens


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of a tokenizers file does; special tokens count as one each."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        split = spec["pre_tokenizer"] or {}
        model = spec["model"]
        known = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split["add_prefix_space"] and not spec["normalizer"] and not model.get("ignore_merges")
                 and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))
        if not known:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.words, self.tokens = Words(tokenizer.pre_tokenizer), WordTokens(spec)

    def count(self, texts: list[str | None]) -> np.ndarray:
        parts = [self.special.split(t or "") for t in texts]
        counts = np.array([len(p) - 1 for p in parts], np.int64)
        owner = np.repeat(np.arange(len(texts)), counts + 1)
        flat = [x for p in parts for x in p]
        joined = "\n".join([*flat, ""])
        ends = np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)) + 1) - 1
        state, open_at = FRESH, 0
        for at in range(0, len(joined), WINDOW):
            size = min(WINDOW, len(joined) - at)
            codes = np.frombuffer(joined[at: at + size + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
            closing = ends[np.searchsorted(ends, at): np.searchsorted(ends, at + len(codes))] - at
            begins, state = self.words.begin(codes, closing, size, state)
            bounds = np.append(open_at, at + np.flatnonzero(begins))
            cuts = bounds.tolist()
            tokens = np.fromiter((self.tokens[joined[a:b]] for a, b in zip(cuts, cuts[1:])), np.int64, len(cuts) - 1)
            part = np.searchsorted(ends, bounds[:-1])
            tokens[ends[part] == bounds[:-1]] = 0  # the mark between texts
            counts += np.bincount(owner[part], tokens, len(texts)).astype(np.int64)
            open_at = cuts[-1]
        return counts


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter per worker process, so that compiled transitions serve all its tasks."""
    return TokenCounter(path)


def in_parts(texts: pd.Series, most: int = 4 * WINDOW) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about `most` characters; a longer text stands alone."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """docs with a column `n_tokens`: the tokens of each whole text, without any that a tokenizer adds around it.

    `tokenizer` is the path of a byte-level BPE tokenizers file that every
    executor can read. Null and empty texts have no tokens. Every row comes back
    once; a column called `n_tokens` is replaced.
    """
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(tokenizer)
        for texts in batches:
            yield pd.Series([n for part in in_parts(texts) for n in counter.count(part).tolist()], dtype="int64")

    return docs.withColumn("n_tokens", F.pandas_udf(count, "long").asNondeterministic()(F.col(text)))
