"""Tokenizer alignment against a plain walk over both tokenizations."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from riparo.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def _expected(rows):
    """The result for rows (doc_id, text), one text at a time, by the vocabularies' own libraries."""
    a = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_FILE))
    letters = alignment._byte_letters()
    found, total = [], Counter()
    for i, text in rows:
        x = a.encode(" " + text, add_special_tokens=False).ids if text else []
        y = b.encode(text) if text else []
        xb = [bytes(letters[c] for c in a.id_to_token(t)) for t in x]
        yb = [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in y]
        if not text or not b"".join(xb) == b"".join(yb) == (" " + text).encode():
            found.append((i, 0, 0, "", []))
            continue
        cuts, links, m, n = [], [], 0, 0
        while m < len(x):
            first, second = [x[m]], [y[n]]
            left, right = len(xb[m]), len(yb[n])
            while left != right:
                if left < right:
                    m += 1
                    first.append(x[m])
                    left += len(xb[m])
                else:
                    n += 1
                    second.append(y[n])
                    right += len(yb[n])
            m, n = m + 1, n + 1
            cuts.append(",".join(map(str, first)) + "|" + ",".join(map(str, second)))
            links.append((first[-1], second[-1]))
        total.update(links)
        found.append((i, len(x), len(y), hashlib.sha256(";".join(cuts).encode()).hexdigest(), links))
    highest = {}
    for (_, t), n in total.items():
        highest[t] = max(n, highest.get(t, 0))
    return Counter(
        (i, x, y, len(links), len(links), sum(total[p] == highest[p[1]] for p in links), sum(total[p] for p in links), sha)
        for i, x, y, sha, links in found
    )


def _files():
    return [open(os.path.join(FOLDER, n), "rb").read() for n in (alignment.BYTE_FILE, alignment.PIECE_FILE)]


def test_documents_match_plain_walk(spark, root):
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    assert Counter(map(tuple, alignment.aligned_tokens(spark, root).collect())) == _expected(rows)


@pytest.mark.parametrize("common", [1_000_000, 20, 0])
def test_odd_texts_and_rare_pairs(spark, common):
    rows = [
        (1, None), (2, ""), (3, " "), (4, "a\tb\r\n  c\0d"), (5, "▁ was a space"), (6, "<|endoftext|> <s> it's"),
        (7, "naïve 東京 🙂 é"), (7, "the cat the cat"), (None, "the cat sat"), (8, "x" * 3000), (9, "the cat " * 5000),
        (9, "the cat " * 5000),
    ]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, row int, pairs int")
    assert Counter(map(tuple, alignment.align(docs, *_files(), common=common).collect())) == _expected(rows)


def test_no_documents(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *_files()).count() == 0
