"""Token alignment against a walk along both tokenizations, over made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import pair_index
from ledgerline.llm.token_alignment import align_tokenizers

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def _walked(texts):
    """Plain result of each text, byte-level tokens taken from the tokenizer's own library."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    size = {i: len(t) for t, i in first.get_vocab().items()}  # a character stands for each byte
    piece = lambda i: b"?" if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    told = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if not text or sum(size[i] for i in a) != sum(len(piece(i)) for i in b) or "▁" in text:
            told.append(([], [], [], []))
            continue
        holder_a = [n for n, i in enumerate(a) for _ in range(size[i])]
        holder_b = [n for n, i in enumerate(b) for _ in piece(i)]
        links = sorted(set(zip(holder_a, holder_b)))
        groups, at_a, at_b = [], 0, 0
        for x, y in links:
            if x >= at_a and y >= at_b:  # both tokens are new: a group starts
                groups.append(([], []))
            if x >= at_a:
                groups[-1][0].append(a[x])
            if y >= at_b:
                groups[-1][1].append(b[y])
            at_a, at_b = max(at_a, x + 1), max(at_b, y + 1)
        told.append((a, b, groups, [(a[x], b[y]) for x, y in links]))
    held = Counter(pair for *_, links in told for pair in set(links))
    top = {}
    for (a, _), n in held.items():
        top[a] = max(top.get(a, 0), n)
    for a, b, groups, links in told:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        yield len(a), len(b), len(groups), len(links), sum(held[p] == top[p[0]] for p in links), sum(held[p] for p in links), digest


TEXTS = [
    None, "", " ", "a", "one two three", "one two three", "unbelievable tokenization, isn't it?", "漢字 und Ünïcödé 😀😀 ‍\x00\x07",
    "a  b   c\n\n\td <|endoftext|> <s> </s> <0x41>", "has ▁ in it", "the " * 3000, "x" * 5000, "ﬁ ½ ＡＢ é", "12345 67,890.12",
]


def test_equals_a_walk_along_both_tokenizations(spark, monkeypatch):
    for links in (pair_index.CHUNK_PAIRS, 50):
        monkeypatch.setattr(pair_index, "CHUNK_PAIRS", links)
        monkeypatch.setattr(pair_index, "BATCH_CHARS", links)
        texts = TEXTS + [f"row {i} says the same words as row {i // 2}" for i in range(150)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
        docs = docs.withColumns({"n_a": F.lit("x"), "chunk": F.lit(None).cast("string")})
        got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, FOLDER).collect()}
        assert [got[i] for i in range(len(texts))] == list(_walked(texts))


def test_odd_and_no_rows(odd_documents, no_documents):
    got = align_tokenizers(odd_documents, FOLDER).collect()
    assert len(got) == odd_documents.count()
    assert all((r.n_a == 0) == (r.groups_sha256 == "") for r in got)
    assert align_tokenizers(no_documents, FOLDER).count() == 0
