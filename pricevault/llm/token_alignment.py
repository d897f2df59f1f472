"""Links between the tokens of two tokenizers, counted over a corpus through an inverted index of bitmaps.

Both tokenizers cut the same bytes, so a token of one is linked with each token of the other that covers some
of the same bytes. Documents are read in blocks of a few MB. For every pair of linked ids a block stores which
of its documents hold the pair, as a compressed bitmap, and how often beyond once, as further bitmaps for the
binary digits of that number ("planes"). Set bits of the document bitmaps, added over all blocks, say how many
documents hold a pair. These counts then go back to the blocks, whose bitmaps hand them on to the documents.

Only words are aligned, each distinct word of a block once: neither tokenizer has a token that reaches over
the space before a word.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricevault.llm import arrays
from pricevault.llm.bpe import read_definition
from pricevault.llm.vocabulary import load_vocabulary, tokenizer_path
from pricevault.sources.tables import read_table, work_dir

BLOCK_BYTES = 4 << 20
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster library's pattern search fails on very long runs of white space, so such words go to the slower one.
LONG_WORD = 1 << 14
SPACE = 32
#: A pair of ids is one number: the first id above this many bits, the second within them.
PAIR_BITS = 20
#: First bytes of letters and signs that are no white space: a word may begin with them.
_BEGINS_WORD = np.zeros(256, bool)
_BEGINS_WORD[[*range(33, 127), *range(0xC3, 0xE0)]] = True

DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
BLOCK = f"""block long, pairs array<long>, holders array<long>, planes array<struct<sizes: binary, cells: binary, bits: binary>>,
            documents array<struct<{", ".join(f"{c}: long" for c in DOCUMENT[:-1])}, groups_sha256: string>>"""
RESULT = [*DOCUMENT[:-1], "n_best", "count_sum", "groups_sha256"]
#: Rows of a block: places in the bitmaps are 16-bit numbers of bytes.
MOST_ROWS = 1 << 19
PLANE = pa.struct([("sizes", pa.binary()), ("cells", pa.binary()), ("bits", pa.binary())])


class ByteTokens:
    """Bytes of all tokens in one array, by id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the given tokens, joined."""
        sizes = self.sizes[ids]
        return self.bytes[np.repeat(self.offsets[ids] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


class Aligner:
    """Both tokenizers, and the alignment of many words at once."""

    def __init__(self, definition: str, model: str):
        words = load_vocabulary(definition)
        plain = len(words.token_bytes) - len(words.specials)
        ranks = {words.token_bytes[i]: int(words.ids[i]) for i in range(plain)}
        self.a = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.definition = definition
        self.b = sentencepiece.SentencePieceProcessor(model_proto=base64.b64decode(model))
        spelled = [b""] * (int(words.ids.max()) + 1)
        for token, number in ranks.items():
            spelled[number] = token
        self.a_bytes = ByteTokens(spelled)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = ByteTokens([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])

    def _encode_a(self, word: str) -> list[int]:
        if len(word) < LONG_WORD:
            return self.a.encode_ordinary(word)
        return _slow_tokenizer(self.definition).encode(word, add_special_tokens=False).ids

    def tokens(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each word by both tokenizers; words begin with a space, which the second adds by itself."""
        return [self._encode_a(w) for w in words], self.b.encode([w[1:] for w in words], num_threads=1)


@cache
def _slow_tokenizer(definition: str) -> tokenizers.Tokenizer:
    slow = tokenizers.Tokenizer.from_str(definition)
    slow.encode_special_tokens = True
    return slow


@cache
def load_aligner(definition: str, model: str) -> Aligner:
    """One aligner for each pair of tokenizers and process."""
    return Aligner(definition, model)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in order, and how many each list has."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, counts.sum()), counts


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` with the given lengths."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _decimal(ids: np.ndarray, closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in decimal digits, each followed by its closing character; and the length of each."""
    powers = 10 ** np.arange(len(str(int(ids.max(initial=0)))) - 1, -1, -1)
    shown = np.ones((len(ids), len(powers) + 1), bool)
    shown[:, :-2] = ids[:, None] >= powers[None, :-1]
    letters = np.empty(shown.shape, np.uint8)
    letters[:, :-1] = ids[:, None] // powers % 10 + ord("0")
    letters[:, -1] = closing
    return letters[shown], shown.sum(axis=1)


class Words:
    """Distinct words with their tokens, groups and links; ``good`` marks those that both tokenizers give back."""

    def __init__(self, words: pa.Array, aligner: Aligner):
        raw, offsets = arrays.utf8(words)
        sizes = np.diff(offsets)
        (a, self.n_a), (b, self.n_b) = map(_flat, aligner.tokens(words.to_pylist()))
        self.good = (_sums(aligner.a_bytes.sizes[a], self.n_a) == sizes) & (_sums(aligner.b_bytes.sizes[b], self.n_b) == sizes)
        for _ in range(2):  # first those of the right length, then of those the ones with the right bytes
            a, b = a[np.repeat(self.good, self.n_a)], b[np.repeat(self.good, self.n_b)]
            self.n_a, self.n_b = self.n_a * self.good, self.n_b * self.good
            kept = raw[np.repeat(self.good, sizes)]
            wrong = np.zeros(len(words), bool)
            off = np.flatnonzero((aligner.a_bytes.spell(a) != kept) | (aligner.b_bytes.spell(b) != kept))
            wrong[np.searchsorted(np.cumsum(sizes * self.good), off, side="right")] = True
            if not wrong.any():
                break
            a, b = a[np.repeat(~wrong, self.n_a)], b[np.repeat(~wrong, self.n_b)]
            self.n_a, self.n_b, self.good = self.n_a * ~wrong, self.n_b * ~wrong, self.good & ~wrong
        word_ends = np.cumsum(sizes * self.good)
        a_ends, b_ends = np.cumsum(aligner.a_bytes.sizes[a]), np.cumsum(aligner.b_bytes.sizes[b])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        self.n_groups = self._count(common, word_ends)
        # every stretch between two neighbouring ends of either kind lies in exactly one token of each
        cuts = np.union1d(a_ends, b_ends)
        self.n_links = self._count(cuts, word_ends)
        self.pairs = (a[np.searchsorted(a_ends, cuts)] << PAIR_BITS) + b[np.searchsorted(b_ends, cuts)]
        self.groups = self._written_groups(a, b, np.searchsorted(common, a_ends), np.searchsorted(common, b_ends), len(common))

    @staticmethod
    def _count(ends: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """How many of the ends lie in each word."""
        return np.diff(np.searchsorted(ends, word_ends, side="right"), prepend=0)

    def _written_groups(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, n: int) -> list[bytes]:
        """Each word's groups as text, with a semicolon after each."""
        a_in, b_in = np.bincount(a_group, minlength=n), np.bincount(b_group, minlength=n)
        ids, closing = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        a_at = np.arange(len(a)) + (np.cumsum(b_in) - b_in)[a_group]
        b_at = np.arange(len(b)) + np.cumsum(a_in)[b_group]
        ids[a_at], ids[b_at] = a, b
        closing[a_at[np.cumsum(a_in) - 1]] = ord("|")
        closing[b_at[np.cumsum(b_in) - 1]] = ord(";")
        letters, sizes = _decimal(ids, closing)
        ends = np.cumsum(_sums(sizes, self.n_a + self.n_b)).tolist()
        whole = letters.tobytes()
        return [whole[x:y] for x, y in zip([0, *ends], ends)]


def _plane(pair: np.ndarray, doc: np.ndarray, n_pairs: int) -> dict[str, bytes]:
    """Bitmap rows of documents by pair, kept as their bytes that aren't zero; sorted by pair, then document."""
    cell = doc >> 3
    new = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(cell, prepend=-1) != 0))
    bits = np.bitwise_or.reduceat(np.left_shift(1, doc & 7).astype(np.uint8), new) if len(new) else np.empty(0, np.uint8)
    sizes = np.bincount(pair[new], minlength=n_pairs)
    return {"sizes": sizes.astype(np.uint32).tobytes(), "cells": cell[new].astype(np.uint16).tobytes(), "bits": bits.tobytes()}


def _weight(plane: int) -> int:
    """What a set bit counts for: the first plane says that a document holds a pair, the others how often more."""
    return 1 << max(0, plane - 1)


def index_block(part: pa.RecordBatch, aligner: Aligner) -> dict:
    """Align the texts of one block; returns its row of the index."""
    text, (empty, space) = pc.fill_null(part["text"].cast(pa.large_string()), ""), (pa.scalar(x, pa.large_string()) for x in ("", " "))
    filled = pc.greater(pc.binary_length(text), 0)
    raw, offsets = arrays.utf8(pc.if_else(filled, pc.binary_join_element_wise(empty, text, space), empty))
    n = len(text)
    begins = np.zeros(len(raw), bool)
    if len(raw) > 2:
        begins[1:-1] = (raw[1:-1] == SPACE) & (raw[:-2] != SPACE) & _BEGINS_WORD[raw[2:]]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.flatnonzero(begins)
    cells = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(np.append(at, len(raw)).astype(np.int64)), pa.py_buffer(raw)])
    coded = cells.dictionary_encode()
    words, word = Words(coded.dictionary, aligner), coded.indices.to_numpy().astype(np.int64)

    per_doc = np.diff(np.searchsorted(at, offsets))
    good = _sums(~words.good[word], per_doc) == 0
    word, per_doc = word[np.repeat(good, per_doc)], per_doc * good
    figures = [_sums(x[word], per_doc) for x in (words.n_a, words.n_b, words.n_groups, words.n_links)]
    written, ends = list(map(words.groups.__getitem__, word.tolist())), np.cumsum(per_doc).tolist()
    digests = [hashlib.sha256(b"".join(written[x:y])[:-1]).hexdigest() if y > x else "" for x, y in zip([0, *ends], ends)]

    held, times = np.unique(word * n + np.repeat(np.arange(n), per_doc), return_counts=True)
    held_word, links = held // n if n else held, words.n_links
    firsts, each = np.cumsum(links) - links, links[held_word]
    where = np.repeat(firsts[held_word] - (np.cumsum(each) - each), each) + np.arange(each.sum())
    pairs, pair_of = np.unique(words.pairs, return_inverse=True)
    key = pair_of[where] * n + np.repeat(held % n if n else held, each)
    order = np.argsort(key, kind="stable")
    key, times = key[order], np.repeat(times, each)[order]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    more = np.add.reduceat(times, new) - 1 if len(new) else np.empty(0, np.int64)
    pair, doc = key[new] // n if n else key[new], key[new] % n if n else key[new]
    holders = np.bincount(pair, minlength=len(pairs))
    planes = [_plane(pair, doc, len(pairs))]
    for k in range(int(more.max(initial=0)).bit_length()):
        some = (more >> k & 1).astype(bool)
        planes.append(_plane(pair[some], doc[some], len(pairs)))
    documents = pa.StructArray.from_arrays([part["doc_id"], *map(pa.array, figures), pa.array(digests, pa.string())], DOCUMENT)
    return {"pairs": pairs, "holders": holders, "planes": planes, "documents": documents}


def score_block(block: dict, places: np.ndarray, holders: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hand corpus-wide counts of a block's pairs on to its documents: links that are best, and the sum over all links.

    ``places`` are the pairs' places in the block; ``best`` marks those with the highest count of their first id.
    """
    count, top = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
    count[places], top[places] = holders, best
    n = len(block["documents"])
    n_best, total = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for k, plane in enumerate(block["planes"]):
        sizes, cells, bits = (np.frombuffer(plane[c], t) for c, t in (("sizes", np.uint32), ("cells", np.uint16), ("bits", np.uint8)))
        cell, bit = np.nonzero(np.unpackbits(bits[:, None], axis=1, bitorder="little"))
        doc, pair = cells[cell].astype(np.int64) * 8 + bit, np.repeat(np.arange(len(sizes)), sizes)[cell]
        np.add.at(n_best, doc, top[pair] * _weight(k))
        np.add.at(total, doc, count[pair] * _weight(k))
    return n_best, total


def build_index(docs: DataFrame, definition: str, model: str) -> DataFrame:
    """The inverted index, a row for each block of documents: pairs with their number of holders and their bitmaps."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = load_aligner(*shared.value), TaskContext.get().partitionId()
        parts = (part for batch in batches for part in arrays.slices(batch, "text", BLOCK_BYTES))
        short = (part.slice(at, MOST_ROWS) for part in parts for at in range(0, len(part), MOST_ROWS))
        for k, part in enumerate(short):
            row = index_block(part, aligner)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (pa.array(row["pairs"]), pa.array(row["holders"]), pa.array(row["planes"], PLANE), row["documents"])]
            yield pa.RecordBatch.from_arrays([pa.array([(task << 32) + k]), *lists], ["block", "pairs", "holders", "planes", "documents"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, BLOCK)


def count_pairs(index: DataFrame) -> DataFrame:
    """How many documents of the corpus hold each ``pair`` linked (``holders``), and whether that is the ``best`` of its first id."""
    counts = index.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("holders"))
    same_first = Window.partitionBy(F.shiftright("pair", PAIR_BITS))  # at most as many rows as the other tokenizer has ids
    return counts.withColumn("best", F.col("holders") == F.max("holders").over(same_first))


def align_tokens(docs: DataFrame, definition: str, model: str) -> DataFrame:
    """Align two tokenizers on every text, and judge each document's links by how common they are in the corpus.

    ``definition`` is the text of a byte-level BPE file (tokenizer A), ``model`` a sentencepiece model in Base64 (B).
    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches that begin and end with tokens of both),
    ``n_links``, ``n_best`` (links that are the most common of their A id, ties included), ``count_sum`` (documents
    that hold a link, added over all links) and ``groups_sha256``. Texts that are null or empty, or that B doesn't
    give back byte by byte, have no tokens: zeros and an empty digest. A repeated row counts as one more document.
    Other columns are ignored. The index is written to the shared work folder, so that a lost task repeats little.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "token-alignment")
    build_index(docs, definition, model).write.parquet(path)
    index = spark.read.schema(BLOCK).parquet(path)
    places = index.select("block", F.posexplode("pairs").alias("place", "pair"))
    known = places.join(count_pairs(index), "pair").select("block", "place", "holders", "best")

    def score(stored: pa.Table, counts: pa.Table) -> pa.Table:
        block = stored.select(["planes", "documents"]).to_pylist()[0]
        figures = score_block(block, *(counts[c].to_numpy() for c in ("place", "holders", "best")))
        documents = stored["documents"].combine_chunks().flatten()
        columns = dict(zip(DOCUMENT, documents.flatten())) | dict(zip(("n_best", "count_sum"), map(pa.array, figures)))
        return pa.table({c: columns[c] for c in RESULT})

    stored = spark.read.schema(BLOCK).parquet(path).select("block", "planes", "documents")
    return stored.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in RESULT))


def read_model(path: str | None = None) -> str:
    """A sentencepiece model file in Base64, read by the caller so that tasks need no access to it."""
    with open(path or tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        return base64.b64encode(f.read()).decode()


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' links between the byte-level tokenizer's tokens and the sentencepiece model's."""
    return align_tokens(read_table(spark, tables_dir, "documents"), read_definition(), read_model())
