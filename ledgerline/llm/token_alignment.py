"""Alignment of two tokenizers, scored by how usual each pair of tokens is.

Both tokenizers cut the same bytes.  Where both have a border, the tokens up to
there form a group, and every two tokens that share a byte are linked.  How many
documents of the corpus link a pair of token ids says how good a match it is.

These counts come from an inverted index with a compressed bitmap of documents
for each pair (:mod:`ledgerline.llm.pair_index`).  Counting bits over all its
chunks gives each pair's documents.  The counts then travel back along the same
bitmaps: each adds its pair's count to the documents it names.

Defined results: a null or empty text, and one that a tokenizer doesn't give
back byte by byte, has no tokens, all counts 0 and an empty description; repeated
rows count as documents of their own; a null id stays null; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.pair_index import PRESENT, index_pairs, sum_back, weight
from ledgerline.llm.staging import stage

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: how byte-level vocabularies split a text before they look for tokens
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ABOUT = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}


def _byte_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary, whose file writes each byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    special = {token["content"] for token in told["added_tokens"]}
    return {bytes(byte[c] for c in t): i for t, i in told["model"]["vocab"].items() if t not in special}


class _Tokenizers:
    """Both tokenizers, the bytes of every token, and how a token is written in a description."""

    def __init__(self, byte_path: str, piece_path: str):
        ranks = _byte_vocabulary(byte_path)
        self.first = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.a_bytes[number] = token
        piece, byte = self.second.id_to_piece, self.second.is_byte
        ids = range(self.second.get_piece_size())
        self.b_bytes = [bytes([int(piece(i)[1:-1], 16)]) if byte(i) else piece(i).replace("▁", " ").encode() for i in ids]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side], dtype=np.int64) for side in (self.a_bytes, self.b_bytes))
        # of each token: the text if more of its group and side follow, and if not
        self.written = [f"{i}{end}".encode() for side, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for i in range(len(side)) for end in ends]

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text after a space, by both; none if one doesn't give the bytes back."""
        told = [t or "" for t in texts]
        firsts, seconds = [], self.second.encode(told, num_threads=1) if told else []
        for n, text in enumerate(told):
            want = f" {text}".encode("utf-8", "surrogatepass")
            first = self.first.encode_ordinary(f" {text}") if text else []
            same = text and all(
                b"".join(map(side.__getitem__, ids)) == want for side, ids in ((self.a_bytes, first), (self.b_bytes, seconds[n]))
            )
            firsts.append(first if same else [])
            seconds[n] = seconds[n] if same else []
        return firsts, seconds


@lru_cache(maxsize=1)
def _tokenizers(byte_path: str, piece_path: str) -> _Tokenizers:
    return _Tokenizers(byte_path, piece_path)


def align(tokenizers: _Tokenizers, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray, np.ndarray, np.ndarray]:
    """What is known of each text, and all links: number of the text, first and second token id."""
    firsts, seconds = tokenizers.encode(texts)
    n_a, n_b = (np.array([len(ids) for ids in side], dtype=np.int64) for side in (firsts, seconds))
    a, b = (np.fromiter((i for ids in side for i in ids), dtype=np.int64, count=n.sum()) for side, n in ((firsts, n_a), (seconds, n_b)))
    a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
    size = int(a_ends[-1]) if len(a) else 0
    a_border, b_border = np.zeros(size + 1, dtype=bool), np.zeros(size + 1, dtype=bool)
    a_border[a_ends] = b_border[b_ends] = True
    # every stretch between two borders lies in one token of each side, and no other stretch in the same two
    stretches, both = np.flatnonzero(a_border | b_border), np.flatnonzero(a_border & b_border)
    at_a, at_b = np.searchsorted(a_ends, stretches), np.searchsorted(b_ends, stretches)
    text_of_a = np.repeat(np.arange(len(texts)), n_a)
    text = text_of_a[at_a]
    counted = lambda of: np.bincount(of, minlength=len(texts))

    # a description lists each group's first tokens, then its second ones
    group_a, group_b = np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)
    last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
    codes = np.empty(len(a) + len(b), dtype=np.int64)
    codes[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + last(group_a)
    codes[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * (len(tokenizers.a_bytes) + b) + last(group_b)
    bounds, digests = np.concatenate(([0], np.cumsum(n_a + n_b))).tolist(), []
    for start, end in zip(bounds, bounds[1:]):
        written = b"".join(map(tokenizers.written.__getitem__, codes[start:end].tolist()))[:-1]
        digests.append(hashlib.sha256(written).hexdigest() if written else "")
    about = {
        "n_a": n_a, "n_b": n_b, "n_groups": counted(text_of_a[np.searchsorted(a_ends, both)]), "n_links": counted(text), "groups_sha256": digests,
    }
    return about, text, a[at_a], b[at_b]


def align_tokenizers(
    docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256`` of every document.

    ``n_best`` counts the links whose pair stands in more documents than any
    other pair of its first token (or as many), ``count_sum`` adds up the
    documents of all links.  The digest is that of the groups as
    ``a1,a2|b1;a3|b2,b3``.  ``tokenizer_dir``, or the environment variable
    TOKENIZER_DIR, names the folder of the vocabularies on every worker.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    paths = os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_MODEL)
    n_second = sentencepiece.SentencePieceProcessor(model_file=paths[1]).get_piece_size()
    index = stage(index_pairs(narrow, lambda texts: align(_tokenizers(*paths), texts), _ABOUT, n_second), "pair-index")
    bitmaps = index.where("about is null")
    counts = bitmaps.where(F.col("plane") == PRESENT).groupBy("a", "b").agg(F.sum("n").alias("held"))
    counts = counts.withColumn("best", F.col("held") == F.max("held").over(Window.partitionBy("a")))
    scored = bitmaps.join(counts, ["a", "b"]).select(
        "chunk", "n", "dense", "docs", (F.col("best").cast("long") * weight()).alias("n_best"), (F.col("held") * weight()).alias("count_sum")
    )
    aligned = sum_back(index, scored, ["n_best", "count_sum"])
    return aligned.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", *[F.col(c).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
