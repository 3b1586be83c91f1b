"""Finding and cutting benchmark passages, with a generalised suffix automaton.

The test items' words build one automaton that accepts every sequence of
words inside any item.  Each text streams through it word by word; the
automaton always knows the longest sequence ending here that some item
contains.  When that reaches the window length (or a whole shorter item),
the words belong to a leaked passage.

Items are read in blocks of bounded size; each block is one automaton and
one pass over the texts, so memory does not grow with the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aurum.llm.texts import annotate
from aurum.session import checkpoint_dir

#: Words of an item that must occur in a row; shorter items must occur whole.
WINDOW = 10
#: Words of test items per automaton.
BLOCK_WORDS = 400_000
#: Leaked passages of fewer words stay; above this share of leaked words a whole text goes.
MIN_CUT_WORDS = 1
MAX_COVERAGE = 0.5

# Words are runs of a-z, digits and non-ASCII characters; A-Z count as lower case.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of many items.

    ``steps[s]`` maps a word to the next state, ``link[s]`` is the state of
    the longest suffix that occurs elsewhere too, ``length[s]`` the longest
    sequence of the state.  ``window_items[s]`` are the items containing the
    window that ends in state ``s``; ``short[s]`` the short items that do,
    as (length, item).
    """

    def __init__(self, items: Iterable[tuple[int | None, list[bytes]]], window: int = WINDOW) -> None:
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(i, w) for i, w in items if w]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._mark(items)

    def _state(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.steps) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of ``parent``'s longest sequence plus ``word``, split off if it has none."""
        old = self.steps[parent][word]
        if self.length[old] == self.length[parent] + 1:
            return old
        new = self._state(self.length[parent] + 1, dict(self.steps[old]), self.link[old])
        self.link[old] = new
        while parent != -1 and self.steps[parent].get(word) == old:
            self.steps[parent][word] = new
            parent = self.link[parent]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word)
        return new

    def _mark(self, items: list[tuple[int | None, list[bytes]]]) -> None:
        """Walk each item through the finished automaton and note where its windows end."""
        n = len(self.steps)
        own: list[set[int | None]] = [set() for _ in range(n)]
        short: list[list[tuple[int, int | None]]] = [[] for _ in range(n)]
        for item, words in items:
            state = 0
            need = min(self.window, len(words))
            for i, word in enumerate(words, 1):
                state = self.steps[state][word]
                while self.length[self.link[state]] >= need:
                    state = self.link[state]
                if i >= need:
                    if need == self.window:
                        own[state].add(item)
                    else:
                        short[state].append((need, item))
        self.window_items: list[frozenset] = [frozenset()] * n
        self.short: list[tuple] = [()] * n
        for s in sorted(range(1, n), key=self.length.__getitem__):
            up = self.link[s]
            longer = self.length[up] >= self.window
            self.window_items[s] = self.window_items[up] if longer else frozenset(own[s])
            self.short[s] = self.short[up] + tuple(set(short[s]))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Leaked passages as disjoint (first, end) word positions, and the items they come from."""
        steps, link, length, window = self.steps, self.link, self.length, self.window
        start, short = steps[0], self.short
        spans: list[tuple[int, int]] = []
        items: set[int | None] = set()
        state = matched = 0
        for i, word in enumerate(words):
            if state:
                after = steps[state].get(word)
                while after is None and state:
                    state = link[state]
                    matched = length[state]
                    after = steps[state].get(word)
            else:
                after = start.get(word)
            if after is None:
                continue
            state = after
            matched += 1
            reach = 0
            if matched >= window:
                reach = window
                items |= self.window_items[state]
            if short[state]:
                for size, item in short[state]:
                    if size <= matched:
                        reach = max(reach, size)
                        items.add(item)
            if reach:
                first = i + 1 - reach
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, i + 1))
        return spans, items


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _blocks(items: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[list[tuple]]:
    block, n = [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        words = words_of((row[1] or "").encode())
        if block and n + len(words) > size:
            yield block
            block, n = [], 0
        block.append((row[0], words))
        n += len(words)
    yield block


FIELDS = [("n_words", "bigint"), ("leaks", "array<bigint>"), ("leaked_items", "array<bigint>")]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    keep: list[str] | None = None,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The ``keep`` columns of every row, ``n_words``, ``leaks`` and ``leaked_items``.

    ``leaks`` lists disjoint passages as first, end, first, end... word
    positions (ends exclusive); ``leaked_items`` the ids of items with an
    occurring window.  NULL texts have no words; items without words are
    ignored; items sharing an id count once and an item with a NULL id
    counts as a leak without being listed.
    """
    keep = docs.columns if keep is None else keep
    out = None
    for block in _blocks(items, item_id, item_text, block_words):
        # Broadcasts pickle classes by name, so only the automaton's plain tables are sent.
        tables = docs.sparkSession.sparkContext.broadcast(vars(ItemAutomaton(block, window)))

        def scan(text: bytes, tables=tables) -> tuple:
            words = words_of(text)
            spans, found = ItemAutomaton.scan(SimpleNamespace(**tables.value), words)
            return len(words), [x for span in spans for x in span], sorted(i for i in found if i is not None)

        if out is None:
            out = annotate(docs, text_col, scan, FIELDS, list(dict.fromkeys([*keep, text_col])))
            continue
        # A further block: keep what the earlier ones found beside its own findings.
        checkpoint_dir(docs.sparkSession)
        earlier = out.withColumnsRenamed({"leaks": "_leaks", "leaked_items": "_items"}).checkpoint()
        out = (
            annotate(earlier, text_col, scan, FIELDS)
            .withColumn("leaks", _merge_leaks(F.col("_leaks"), F.col("leaks")))
            .withColumn("leaked_items", F.array_sort(F.array_union("_items", "leaked_items")))
            .drop("_leaks", "_items")
        )
    return out.select(*[F.col(f"`{c}`") for c in keep if c not in dict(FIELDS)], *dict(FIELDS))


@F.udf(T.ArrayType(T.LongType()), useArrow=True)
def _merge_leaks(a: list[int], b: list[int]) -> list[int]:
    a, b = list(a), list(b)
    spans = merged([*zip(a[::2], a[1::2]), *zip(b[::2], b[1::2])])
    return [x for span in spans for x in span]


def cut_passages(text: bytes, leaks: list[int], min_words: int = MIN_CUT_WORDS) -> bytes:
    """The text without leaked passages of at least ``min_words`` words."""
    at = [m.span() for m in _WORD.finditer(text)]
    out, done = [], 0
    for first, end in zip(leaks[::2], leaks[1::2]):
        if end - first >= min_words:
            out.append(text[done : at[first][0]])
            done = at[end - 1][1]
    return b"".join([*out, text[done:]])


@F.udf(T.StringType(), useArrow=True)
def _cut(text: str | None, leaks: list[int]) -> str | None:
    return None if text is None else cut_passages(text.encode(), list(leaks)).decode()


def n_leaked():
    """Words inside leaked passages."""
    return F.aggregate("leaks", F.lit(0).cast("bigint"), lambda a, x: x - a)


def decontaminate(
    docs: DataFrame, items: DataFrame, text_col: str = "text", max_coverage: float = MAX_COVERAGE
) -> DataFrame:
    """The rows of ``docs`` with leaked passages cut out of ``text_col``.

    Rows with more than ``max_coverage`` of their words leaked are dropped;
    rows without a leak stay as they are.
    """
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    body = f"c{docs.columns.index(text_col)}"
    found = find_leaks(plain, items, body)
    kept = found.where(n_leaked() <= F.col("n_words") * F.lit(max_coverage))
    leaky = F.when(F.size("leaks") > 0, F.col(body))
    clean = F.coalesce(_cut(leaky, F.col("leaks")), F.col(body))
    return kept.withColumn(body, clean).select(*plain.columns).toDF(*docs.columns)
