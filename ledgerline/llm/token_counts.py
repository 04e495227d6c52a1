"""Token counts of a unigram tokenizer without building the tokens.

A unigram tokenizer splits a text into the vocabulary pieces with the highest
total score.  For a count, the best path itself isn't needed: an Aho-Corasick
automaton lists all pieces that end at each position, and dynamic programming
carries the best score and its number of pieces from left to right.  Ties go to
the piece that begins first, as in the tokenizer.  A character that no piece
covers costs the lowest score less 10 and counts as its UTF-8 bytes.

The counts are those of a tokenizer that splits at each space, so pieces never
cross one, and pieces made of several spaces never match: in a run of spaces,
each further space is a token.  A text's count is the sum over its
space-separated words, and each task remembers the counts of short words it has
seen, up to a fixed number.

Defined results: null and empty texts have 0 tokens; an empty table gives an
empty result; an input column named like the result column is replaced.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: words whose counts a task remembers, and the characters of the longest
REMEMBERED, REMEMBERED_LENGTH = 1_000_000, 40


def read_vocabulary(content: bytes) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file's content."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts the pieces of texts under one vocabulary."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._seen: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        ends: dict[int, list[tuple[int, float]]] = {}
        for end, match in self._automaton.iter(word):
            ends.setdefault(end, []).append(match)
        best, pieces = [0.0], [0]
        for i, char in enumerate(word):
            score, count, single = None, 0, False
            # longest first: it begins first, so it keeps its place when scores are equal
            for length, value in sorted(ends.get(i, ()), reverse=True):
                total = best[i + 1 - length] + value
                single |= length == 1
                if score is None or total > score:
                    score, count = total, pieces[i + 1 - length] + 1
            if not single and (score is None or best[i] + self._unknown > score):
                score, count = best[i] + self._unknown, pieces[i] + len(char.encode("utf-8", "surrogatepass"))
            best.append(score)
            pieces.append(count)
        return pieces[-1]

    def count(self, text: str | None) -> int:
        """Number of pieces of a text; it gets a space in front unless it has one."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        total, seen = 0, self._seen
        for word in words if words[0] else words[1:]:
            n = seen.get(word)
            if n is None:
                n = self._count_word(SPACE + word)
                if len(word) <= REMEMBERED_LENGTH:
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen[word] = n
            total += n
        return total


@lru_cache(maxsize=1)
def _counter(content: bytes) -> PieceCounter:
    return PieceCounter(read_vocabulary(content))


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id and ``n_tokens`` of every document, with the pieces and scores of a SentencePiece model file.

    ``vocabulary`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(content.value)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "n_tokens": [counter.count(t) for t in batch["text"]]})

    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInPandas(counted, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)
