"""Pack documents into training sequences next to texts that use the same words.

Documents are dealt to shards by their most telling word, so that texts on one subject meet. Each shard holds
a BM25 inverted index of its documents. The next document that isn't used up seeds a window; what room it
leaves is filled greedily with unused neighbours that the index returns, best first: those by the seed's heaviest
terms, then those by its next terms, until the window is full or no term is left. A text that doesn't fit is
cut and its rest stays available, so only a shard's last window is ever short. Words are weighed by their
document frequency in the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import arrays
from pricevault.llm.bpe import load_encoder, read_definition
from pricevault.llm.frames import id_or_last, id_or_null
from pricevault.llm.vocabulary import Vocabulary
from pricevault.sources.tables import read_table

TERM_BITS = 18
SHARD_BYTES = 8 << 20
#: What a row counts for besides its text, so that many short or empty texts get several shards as well.
ROW_BYTES = 64
QUERY_TERMS = 12
K1, B = 1.2, 0.75
LONG_SPACE = 50_000
LONG_RUN = re.compile(rf"\s{{{LONG_SPACE}}}")
WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
SPLIT_WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""  # enough, and faster, where white space stands singly
SPLIT = SPLIT_WORD + r"+(?!\S)|\s+"


@cache
def _token_ids(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    words = Vocabulary(definition)
    return {words.token_bytes[i]: int(words.ids[i]) for i in words.number.values()}, {s: int(words.ids[i]) for s, i in words.specials.items()}


@cache
def load_fast_encoder(definition: str, split: str = SPLIT) -> tiktoken.Encoding:
    """A compiled encoder that gives the ids of a byte-level BPE definition."""
    ranks, specials = _token_ids(definition)
    return tiktoken.Encoding("packing", pat_str=split, mergeable_ranks=ranks, special_tokens=specials)


def encode_text(text: str, definition: str) -> np.ndarray:
    """Token ids of one text, special strings as their tokens."""
    if len(text) > LONG_SPACE and LONG_RUN.search(text):  # the compiled pattern fails on such runs, and its own encoder has none
        return np.frombuffer(load_encoder(definition).encode([text])[0], np.uint32)
    return load_fast_encoder(definition).encode_to_numpy(text, allowed_special="all")


def encode_texts(column: pa.Array, definition: str) -> list[np.ndarray]:
    """Token ids of every text (null: none), as :func:`encode_text` gives them.

    Texts are cut where no token reaches across: into words, each with the space before it, and other white space. Each
    distinct part is encoded once. Texts with special strings, or with white space beyond ASCII, are encoded as a whole.
    """
    encoder = load_fast_encoder(definition)
    unusual = "|".join([WIDE_SPACE, *map(re.escape, encoder.special_tokens_set)])
    odd = pc.fill_null(pc.or_(pc.match_substring_regex(column, unusual), pc.greater(pc.binary_length(column), LONG_SPACE)), False)
    plain = column.filter(pc.invert(odd))

    raw, offsets = arrays.utf8(plain)
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    found = arrays.words(plain)
    inner = found.starts[~cut[found.starts]]  # words with white space before them
    cut[found.ends] = cut[inner - 1] = True
    cut[inner[raw[inner - 1] != ord(" ")]] = True
    cuts = np.flatnonzero(cut[:-1])
    bounds = np.append(cuts, len(raw)).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(bounds), pa.py_buffer(raw)).dictionary_encode()

    # words on lines of their own are encoded in one go, and the few kinds of white space singly
    blank = pc.match_substring_regex(parts.dictionary, r"[\x09-\x0D ]$")
    lines = pa.concat_arrays([parts.dictionary.filter(pc.invert(blank)), pa.array([""])])
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), "\n")[0].as_py()
    encoded = load_fast_encoder(definition, SPLIT_WORD).encode_to_numpy(text, disallowed_special=())
    ends = np.flatnonzero(encoded == encoder.encode_ordinary("\n")[0])
    spaces = [encoder.encode_to_numpy(part, disallowed_special=()) for part in parts.dictionary.filter(blank).to_pylist()]
    blank = blank.to_numpy(zero_copy_only=False)
    firsts, lengths = np.empty((2, len(blank)), np.int64)
    firsts[~blank] = np.concatenate([[0], ends + 1])[:-1]
    lengths[~blank] = ends - firsts[~blank]
    lengths[blank] = [len(part) for part in spaces]
    firsts[blank] = len(encoded) + np.cumsum(lengths[blank]) - lengths[blank]
    encoded = np.concatenate([encoded, *spaces])
    which = parts.indices.to_numpy()
    sizes = lengths[which]
    at = np.concatenate([[0], np.cumsum(sizes)])
    ids = encoded[np.repeat(firsts[which] - at[:-1], sizes) + np.arange(at[-1])]
    texts = iter(np.split(ids, at[np.searchsorted(cuts, offsets[1:-1])]))
    return [encode_text(column[i].as_py(), definition) if whole else next(texts) for i, whole in enumerate(odd.to_pylist())]


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs in order, with their counts. Terms are words by hash."""
    found = arrays.words(column, lower=True)
    text = np.repeat(np.arange(len(found.counts)), found.counts)
    pairs, counts = np.unique((text << TERM_BITS) | (found.hashes() >> np.uint64(64 - TERM_BITS)).astype(np.int64), return_counts=True)
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1), counts


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(1 << TERM_BITS, np.int64), 0
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                counts += np.bincount(_terms(part["text"])[1], minlength=len(counts))
                n += len(part)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1).astype(np.int32)), pa.array(np.append(counts[used], n))], ["term", "n"])

    table = np.zeros(1 << TERM_BITS, np.int64)
    total = 0
    for row in docs.select("text").mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():  # bounded by TERM_BITS
        if row["term"] < 0:
            total = row["n"]
        else:
            table[row["term"]] = row["n"]
    return table, total


def _weights(df: np.ndarray, n_docs: int) -> np.ndarray:
    return np.log1p((n_docs - df + 0.5) / (df + 0.5)).astype(np.float32)


class ShardIndex:
    """BM25 over one shard: postings by term, and the terms of each text as its query."""

    def __init__(self, text: np.ndarray, term: np.ndarray, count: np.ndarray, n: int, weights: np.ndarray):
        length = np.bincount(text, count, minlength=n)
        scale = K1 * (1 - B + B * length / max(length.mean(), 1)) if n else length
        score = weights[term] * count * (K1 + 1) / (count + scale[text])
        by_term = np.sort((term << 32) | np.arange(len(term))) & 0xFFFFFFFF
        self.text, self.score = text[by_term], score[by_term]
        self.terms, self.starts = np.unique(term[by_term], return_index=True)
        self.ends = np.append(self.starts[1:], len(term))
        sizes = self.ends - self.starts
        shared = np.empty(len(term), np.int64)
        shared[by_term] = np.repeat(np.arange(len(sizes)), sizes)
        useful = np.flatnonzero(sizes[shared] > 1)  # a term of one text finds nothing
        self.query_terms, self.query_scores = shared[useful], score[useful]
        self.query_starts = np.searchsorted(text[useful], np.arange(n + 1))
        self.n = n

    def neighbours(self, seed: int) -> Iterator[np.ndarray]:
        """All texts that share a term with the seed: by its heaviest terms, then by the next ones; best first in each."""
        own = slice(self.query_starts[seed], self.query_starts[seed + 1])
        terms = self.query_terms[own][np.argsort(-self.query_scores[own], kind="stable")]
        for at in range(0, len(terms), QUERY_TERMS):
            spans = [(self.starts[t], self.ends[t]) for t in terms[at : at + QUERY_TERMS]]
            scores = np.bincount(np.concatenate([self.text[x:y] for x, y in spans]), np.concatenate([self.score[x:y] for x, y in spans]), minlength=self.n)
            found = np.flatnonzero(scores)
            yield found[np.argsort(-scores[found], kind="stable")]


def fill_windows(sizes: np.ndarray, index: ShardIndex, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (text, start, length, sequence, offset) that use up all texts; all windows but the last are full."""
    used = np.zeros(len(sizes), np.int64)
    pieces, sequence, offset = [], 0, 0

    def take(text: int) -> None:
        nonlocal sequence, offset
        length = int(min(sizes[text] - used[text], window - offset))
        pieces.append((text, int(used[text]), length, sequence, offset))
        used[text] += length
        offset += length
        if offset == window:
            sequence, offset = sequence + 1, 0

    for seed in range(len(sizes)):
        if used[seed] == sizes[seed]:  # went into earlier windows: the next text that is left goes on with an open one
            continue
        while used[seed] < sizes[seed]:
            take(seed)
        near = index.neighbours(seed)
        while offset and (found := next(near, None)) is not None:
            for text in found[used[found] < sizes[found]].tolist():
                take(text)
                if not offset:
                    break
    return pieces


def pack_documents(docs: DataFrame, definition: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents in sequences of ``window`` tokens, each document followed by ``end_id``.

    Per piece: ``doc_id``, ``start`` in its document, ``token_ids`` (little-endian unsigned 32-bit numbers),
    ``length``, ``doc_tokens``, ``sequence_id`` and ``offset`` there. Null and empty texts are just the end id.
    Repeated rows are packed as often as they occur. Other columns are ignored.
    """
    source = docs.select(id_or_last("doc_id").alias("doc_id"), "text")
    df, n_docs = document_frequencies(source)
    total = source.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    shards = max(1, round(total / SHARD_BYTES))
    context = source.sparkSession.sparkContext
    shared = context.broadcast((definition, df, _weights(df, n_docs)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, df, weights = shared.value
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                text, term, count = _terms(part["text"])
                score = np.where(df[term] > 1, weights[term] * count / (count + K1), 0)
                order = np.lexsort((term, -score, text))
                first = order[np.flatnonzero(np.diff(text[order], prepend=-1))]
                top = np.full(len(part), -1)
                top[text[first]] = np.where(score[first] > 0, term[first], -1)
                # a word of many documents gets several shards, by the most of them that it can bring together
                spread = np.where(top >= 0, np.ceil(df[top] * shards / max(n_docs, 1)), shards).astype(np.int64)
                salt = arrays.mix(part["doc_id"].to_numpy().astype(np.uint64) + np.arange(len(part), dtype=np.uint64)) >> np.uint64(1)
                place = arrays.mix(top.astype(np.uint64)) >> np.uint64(1)
                to = (place.astype(np.int64) % shards + salt.astype(np.int64) % np.maximum(spread, 1)) % shards
                yield pa.RecordBatch.from_arrays([pa.array(to.astype(np.int32)), part["doc_id"], part["text"]], ["shard", "doc_id", "text"])

    def pack(table: pa.Table) -> pa.Table:
        definition, _, weights = shared.value
        table = table.sort_by("doc_id")
        ids, terms, at = [], [], 0
        for batch in table.to_batches():
            for part in arrays.slices(batch, "text"):
                text, term, count = _terms(part["text"])
                terms.append((text + at, term, count))
                at += len(part)
            for part in arrays.slices(batch, "text", SHARD_BYTES):
                ids += [np.append(found, np.uint32(end_id)).astype("<u4") for found in encode_texts(part["text"], definition)]
        index = ShardIndex(*(np.concatenate(x) for x in zip(*terms)), len(ids), weights)
        sizes = np.array([len(i) for i in ids], np.int64)
        text, start, length, sequence, offset = np.array(fill_windows(sizes, index, window), np.int64).T
        shard = int(table["shard"][0].as_py())
        pieces = [ids[t][a : a + n].tobytes() for t, a, n in zip(text, start, length)]
        return pa.table({
            "doc_id": table["doc_id"].combine_chunks().take(pa.array(text)), "start": start, "length": length, "token_ids": pa.array(pieces, pa.binary()),
            "doc_tokens": sizes[text], "sequence_id": (shard << 32) + sequence, "offset": offset,
        })

    dealt = source.mapInArrow(deal, "shard int, doc_id long, text string")
    packed = dealt.groupBy("shard").applyInArrow(pack, "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumn("doc_id", id_or_null("doc_id"))


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: where each piece lies, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), read_definition())
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
