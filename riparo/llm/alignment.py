"""Alignment of two tokenizers over a corpus: which tokens of one stand where those of the other do."""

from __future__ import annotations

import hashlib
import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo.llm.words import rows_of
from riparo.session import prepare, run_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies of this form split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Most frequent pairs of ids that every task holds; rarer ones are joined.
COMMON = 1_000_000
B_BITS = 24


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: its own if printable, else the next from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


@cache
def encoders(byte_file: bytes, piece_file: bytes):
    """Both tokenizers and the bytes of each of their tokens, by id.

    The ids of the byte-level vocabulary follow the order of its merges, so
    that they serve as ranks.
    """
    letters, model = _byte_letters(), json.loads(byte_file)
    special = {t["content"] for t in model["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special
    }
    a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
    pieces = [
        bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        for i in range(b.get_piece_size())
    ]
    names = {i: token for token, i in ranks.items()}
    return a, b, [names.get(i, b"") for i in range(max(names) + 1)], pieces


def _flat(lists: list[list[int]], tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts in a row, where each token ends in bytes, and how many each text has."""
    ids = np.concatenate([np.array(x, np.int64) for x in lists])
    return ids, np.cumsum([len(tokens[i]) for x in lists for i in x]), np.array([len(x) for x in lists])


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A and each B token; both sides cover the same bytes.

    Tokens of both sides are taken by their start; a group ends where the next
    start reaches the furthest end so far.
    """
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]])
    side = np.arange(len(ends)) >= len(a_ends)
    order = np.lexsort([side, starts])
    furthest = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= furthest[:-1]]))
    return group[: len(a_ends)], group[len(a_ends) :]


@cache
def _written(a_size: int, b_size: int) -> list[bytes]:
    """Every id as text with what follows it: inside its side of a group, and at the end of that."""
    return [f"{i}{end}".encode() for size, ends in ((a_size, ",|"), (b_size, ",;")) for i in range(size) for end in ends]


def _aligned(texts: list[str | None], byte_file: bytes, piece_file: bytes) -> list[dict]:
    """Counts, the digest of the groups, and linked pairs of ids with their number, for each text."""
    a, b, a_bytes, b_bytes = encoders(byte_file, piece_file)
    out = [{"n_a": 0, "n_b": 0, "n_groups": 0, "groups_sha256": "", "pairs": [], "times": []} for _ in texts]
    kept, a_lists, b_lists = [], [], []
    for i, text in enumerate(texts):
        if text:
            whole = " " + text
            x, y, raw = a.encode_ordinary(whole), b.encode(text, num_threads=1), whole.encode()
            if b"".join([a_bytes[t] for t in x]) == raw == b"".join([b_bytes[t] for t in y]):
                kept.append(i)
                a_lists.append(x)
                b_lists.append(y)
    if not kept:
        return out
    (a_ids, a_ends, a_count), (b_ids, b_ends, b_count) = _flat(a_lists, a_bytes), _flat(b_lists, b_bytes)
    a_group, b_group = groups(a_ends, b_ends)
    # The last tokens of a group are the ones that end together.
    a_last, b_last = (np.diff(g, append=g[-1] + 1) > 0 for g in (a_group, b_group))
    pairs = a_ids[a_last] << B_BITS | b_ids[b_last]
    a_at, b_at = np.cumsum(a_count), np.cumsum(b_count)
    upto = np.append(a_group[a_at[:-1]], a_group[-1] + 1)
    order = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")
    text = np.concatenate([a_ids * 2 + a_last, (b_ids * 2 + b_last) + 2 * len(a_bytes)])[order]
    written = _written(len(a_bytes), len(b_bytes))
    at = np.concatenate([[0], a_at + b_at])
    first = 0
    for n, i in enumerate(kept):
        line = b"".join([written[t] for t in text[at[n] : at[n + 1]].tolist()])[:-1]
        found, times = np.unique(pairs[first : upto[n]], return_counts=True)
        out[i] = {
            "n_a": int(a_count[n]),
            "n_b": int(b_count[n]),
            "n_groups": int(upto[n] - first),
            "groups_sha256": hashlib.sha256(line).hexdigest(),
            "pairs": found,
            "times": times,
        }
        first = upto[n]
    return out


def align(docs: DataFrame, byte_file: bytes, piece_file: bytes, common: int = COMMON) -> DataFrame:
    """Groups and links of both tokenizations for each row of ``docs`` (doc_id, text).

    Byte offsets at which tokens of both sides end cut a text into groups; the
    tokens that end there are linked.  ``count_sum`` adds, over a text's links,
    how often the corpus links that pair of ids, and ``n_best`` counts those
    whose B id has no pair linked more often.  Texts that are null, empty or
    changed by a tokenizer have no tokens.  Every row stands for itself, also
    with a null or repeated doc_id.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((byte_file, piece_file))

    def tokenize(batches):
        for rows in rows_of(batches):
            found = _aligned([r["text"] for r in rows], *files.value)
            yield pa.RecordBatch.from_pylist([{"doc_id": r["doc_id"]} | f for r, f in zip(rows, found)], tokenized)

    tokenized = pa.schema(
        [("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups")), ("groups_sha256", pa.string())]
        + [("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
    )
    counts = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
    folder = run_dir(spark, "alignment")
    rows = docs.select("doc_id", "text").mapInArrow(tokenize, f"{counts}, pairs array<long>, times array<int>")
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)

    links = rows.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    links = links.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    links = links.withColumn("b", F.col("pair").bitwiseAND((1 << B_BITS) - 1)).checkpoint()
    # One row for each id of a vocabulary, so small at any size of the corpus.
    highest = F.broadcast(links.groupBy("b").agg(F.max("n").alias("highest")))
    links = links.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))

    size = links.count()
    often = links
    if size > common:
        least = F.percentile_approx("n", 1 - common / size, 100_000)
        often = links.where(F.col("n") > links.agg(least).first()[0])
    table = often.toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches):
        pair, n, best = known.value
        for b in batches:
            pairs, times = b.column("pairs"), b.column("times").flatten().to_numpy()
            asked = pairs.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pair, asked), max(len(pair) - 1, 0))
            hit = pair[at] == asked if len(pair) else np.zeros(len(asked), bool)
            ends = np.concatenate([[0], np.cumsum(np.diff(pairs.offsets.to_numpy()))])
            sums = [np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64)]
            if len(pair):
                sums = [np.where(hit, times * n[at], 0), np.where(hit, times * best[at], 0)]
            sums = [np.diff(np.concatenate([[0], np.cumsum(s)])[ends]) for s in sums]
            rest = pa.array(np.concatenate([[0], np.cumsum(~hit)])[ends].astype(np.int32))
            missed = [pa.ListArray.from_arrays(rest, pa.array(v[~hit])) for v in (asked, times)]
            yield pa.RecordBatch.from_pydict(
                {c: b.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "row")}
                | dict(zip(("count_sum", "n_best", "pairs", "times"), [*map(pa.array, sums), *missed]))
            )

    found = rows.mapInArrow(
        look_up, f"{counts}, row long, count_sum long, n_best long, pairs array<long>, times array<int>"
    )
    if size > common:
        rare = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
        rare = rare.select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times")).join(links, "pair")
        rare = rare.groupBy("row").agg(
            F.sum(F.col("times") * F.col("n")).alias("more"), F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best")
        )
        found = (
            found.join(rare, "row", "left")
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0)))
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
        )
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer over all documents.

    ``tokenizers`` is the folder of their files, by default what TOKENIZER_DIR names.
    """
    prepare(spark)
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    return align(spark.read.parquet(f"{root}/documents.parquet"), *files)
