"""Count the word pieces of documents without building the pieces.

Words are cut greedily: the longest vocabulary entry that starts the word,
then the longest that continues it.  One pass over a word is enough.  A trie
of the vocabulary has, for each state, a failure link to the state reached
after the pieces that can no longer grow are cut off, and the number of those
pieces.  A word's count is the sum of these numbers along its path.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lakemill.llm import words as W
from lakemill.llm.vocabulary import read_ranks

# words whose counts a task remembers, and the longest of them
REMEMBERED_WORDS = 300_000
REMEMBERED_BYTES = 64


class PieceCounter:
    """Longest-match automaton over byte strings; every single byte must be a vocabulary entry."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.step: dict[int, int] = {}  # (state << 8 | byte) -> state
        entries = {0: False}
        for token in vocabulary:
            state = 0
            for byte in token:
                state = self.step.setdefault(state << 8 | byte, len(entries))
                entries.setdefault(state, False)
            entries[state] = True
        if missing := [b for b in range(256) if not entries.get(self.step.get(b), False)]:
            raise ValueError(f"{len(missing)} bytes have no entry of their own")
        self.fail, self.cut = [0] * len(entries), [0] * len(entries)
        children: dict[int, list[tuple[int, int]]] = {}
        for key, child in self.step.items():
            children.setdefault(key >> 8, []).append((key & 255, child))
        queue = deque([0])
        while queue:
            state = queue.popleft()
            for byte, child in children.get(state, ()):
                if entries[child]:
                    self.fail[child], self.cut[child] = 0, 1
                else:  # cut as little as needed until what is left can take this byte
                    left, pieces = self.fail[state], self.cut[state]
                    while left << 8 | byte not in self.step:
                        pieces += self.cut[left]
                        left = self.fail[left]
                    self.fail[child], self.cut[child] = self.step[left << 8 | byte], pieces
                queue.append(child)

    def count(self, word: bytes) -> int:
        """How many pieces the greedy cut of ``word`` has."""
        step, fail, cut = self.step, self.fail, self.cut
        state = pieces = 0
        for byte in word:
            while (after := step.get(state << 8 | byte)) is None:
                pieces += cut[state]
                state = fail[state]
            state = after
        while state:
            pieces += cut[state]
            state = fail[state]
        return pieces


class _Remembered(dict):
    """Counts of words with the space before them, worked out on first sight."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        pieces = self.counter.count(b" " + word)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = pieces
        return pieces


def count_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words`` and ``n_tokens``, the word pieces of all its words.

    Words are runs without ASCII white space; each is cut together with one
    space before it.  Null and empty texts have no words.  Repeated rows get a
    row each, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(read_ranks(ranks_path)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Remembered(PieceCounter(shared.value))
        for batch in W.blocks(batches):
            words = [(text or b"").split() for text in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": pa.array(map(len, words), pa.int64()),
                "n_tokens": pa.array([sum(map(known.__getitem__, w)) for w in words], pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
