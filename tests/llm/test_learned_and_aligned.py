"""Vector codes, token alignment and the quality network against plain brute force, on small rows made up for these tests."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pricevault.llm import quality_classifier, token_alignment, vector_codes
from pricevault.llm.bpe import read_definition
from pricevault.llm.vocabulary import load_vocabulary, tokenizer_path

TEXTS = [
    None, "", " ", "\n\t", "one", "It's we'll  'S 're\r\n<|endoftext|> x　y", "日本語 é 🎉 a  b", " leads", "ends ", "a▁b", "<s>x</s> <unk>", "a\x00b",
    "tab\t x   y  z", "unbelievable reorganisations " * 50, "unbelievable", " " * 3000 + "x", "é è ê ö ß", "one",
]


def _same(got, want):
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def _aligned(rows):
    """Walk along both token sequences of every text."""
    a_tokens, b_tokens = Tokenizer.from_file(tokenizer_path()), sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    a_tokens.encode_special_tokens = True
    words = load_vocabulary(read_definition())
    spelled = {int(i): t for i, t in zip(words.ids, words.token_bytes)}
    piece = lambda i: bytes([int(b_tokens.id_to_piece(i)[3:5], 16)]) if b_tokens.is_byte(i) else b_tokens.id_to_piece(i).replace("▁", " ").encode()
    found, holders = [], Counter()
    for doc_id, text in rows:
        a = a_tokens.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tokens.encode(text) if text else []
        if b"".join(map(spelled.get, a)) != (whole := f" {text}".encode()) or b"".join(map(piece, b)) != whole:
            a, b = [], []
        links, groups, own, a_left, b_left, x, y = [], [], ([], []), 0, 0, iter(a), iter(b)
        for _ in range(len(a) + len(b)):
            if not a_left and not b_left and own[0]:
                groups.append("|".join(",".join(map(str, ids)) for ids in own))
                own = ([], [])
            if not a_left:
                if (i := next(x, None)) is None:
                    break
                own[0].append(i)
                a_left = len(spelled[i])
            if not b_left:
                j = next(y)
                own[1].append(j)
                b_left = len(piece(j))
            links.append((i, j))
            step = min(a_left, b_left)
            a_left, b_left = a_left - step, b_left - step
        if own[0]:
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
        holders.update(set(links))
        found.append((doc_id, len(a), len(b), groups, links))
    best = {}
    for (i, _), n in holders.items():
        best[i] = max(n, best.get(i, 0))
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [
        (doc_id, a, b, len(groups), len(links), sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links), digest(groups))
        for doc_id, a, b, groups, links in found
    ]


def test_alignment_equals_a_walk_along_both_sequences(spark):
    rows = [*enumerate(TEXTS), (None, "no id"), (4, "one")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, block string, n_a int").repartition(3)
    model = token_alignment.read_model()
    _same(token_alignment.align_tokens(docs, read_definition(), model).collect(), _aligned(rows))
    assert token_alignment.align_tokens(docs.limit(0), read_definition(), model).count() == 0


def test_very_long_runs_of_white_space_are_aligned():
    aligner = token_alignment.load_aligner(read_definition(), token_alignment.read_model())
    words = [" " * 1_000_000 + "x"]
    slow = Tokenizer.from_file(tokenizer_path())
    assert aligner.tokens(words)[0] == [slow.encode(words[0], add_special_tokens=False).ids]


def _quantised(rows, rounds=2):
    """Measure every part against every entry."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    vectors = np.array([v for _, v, _ in rows])
    parts = np.split(vectors, 16, axis=1)
    first = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0], rows[k][1]))[:64]
    books = [p[first].copy() for p in parts]
    nearest = lambda: [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books)]
    for _ in range(rounds):
        for book, part, distance in zip(books, parts, nearest()):
            for k in range(len(book)):
                mine = part[distance.argmin(axis=1) == k]
                if len(mine):
                    book[k] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    distances = nearest()
    errors = sum(d.min(axis=1) for d in distances)
    by_label = Counter()
    for (_, _, label), e in zip(rows, errors):
        by_label[label] += int(e)
    codes = np.column_stack([d.argmin(axis=1) for d in distances]).astype(np.uint8)
    written = ",".join(str(x) for b in books for x in b.ravel())
    return [(i, bytes(c), int(e), by_label[label], written) for (i, _, label), c, e in zip(rows, codes, errors)]


@pytest.mark.parametrize("n,dimensions", [(400, 32), (20, 16), (1, 16)])
def test_codes_equal_full_comparison(spark, n, dimensions):
    rng = np.random.default_rng(n)
    rows = [(int(i), [float(x) for x in rng.normal(size=dimensions).round(1)], int(i) % 3 or None) for i in rng.permutation(n)]
    rows += [(n, None, 1), (n + 1, [None] * dimensions, 1), (n + 2, [float("nan")] * dimensions, None), (n + 3, [float("inf")] * dimensions, 2), rows[0]]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, codes string").repartition(3)
    as_stored = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    _same([(r[0], bytes(r[1]), *r[2:]) for r in vector_codes.compress_vectors(vectors).collect()], _quantised(as_stored))


def test_codes_of_no_vectors_and_of_enormous_components(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema)).count() == 0
    huge = spark.createDataFrame([(1, [3e38] * 16, 1), (2, [-3e38] * 16, 1)], schema)
    assert [r.error for r in vector_codes.compress_vectors(huge).collect()] == [0, 0]


def test_slices_leave_the_nearest_entry():
    rng = np.random.default_rng(3)
    entries, points = rng.integers(-50, 50, (64, 4)), rng.integers(-70, 70, (3000, 4))
    entry, error = vector_codes.Codebook(entries).nearest(points)
    distance = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (entry == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def _labelled(n):
    """Made-up prose, and made-up junk with signs between its words."""
    rng = np.random.default_rng(5)
    words = ["river", "stone", "under", "light", "the", "a", "walked", "garden"]
    prose = lambda k: " ".join(rng.choice(words, 5 + k % 40)) + "."
    return [(i, prose(i) if i % 2 else prose(i).replace(" ", " $# " if i % 4 else "!! ").upper(), i % 2) for i in range(n)]


def test_network_tells_held_out_junk_from_prose(spark):
    rows = _labelled(600)
    odd = [(None, None, None), (600, "", 0), (601, None, 1), (602, "x" * 700_000, 1), (602, "x" * 700_000, 1)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in [*rows, *odd]], "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(i, q, 0.5) for i, _, q in [*rows, *odd]], "doc_id long, quality int, text double")
    texts, known = quality_classifier.training_sample(docs, labels)
    assert all(len(t) <= quality_classifier.LONGEST_SAMPLE for t in texts) and set(known) == {0, 1}
    held = {r[0] for r in docs.filter(quality_classifier.held_out(docs.doc_id)).select("doc_id").collect()}
    assert not {t for i, t, _ in rows if i in held} - {t for i, t, _ in rows if i not in held} & {t.decode() for t in texts}
    network = quality_classifier.ByteNetwork().train(texts, known)
    scores = quality_classifier.score_documents(docs, network).collect()
    assert len(scores) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scores)
    by_id = {r.doc_id: r.score for r in scores}
    right = [(by_id[i] >= 0.5) == q for i, _, q in rows if i in held]
    assert len(right) > 100 and np.mean(right) > 0.95
    assert quality_classifier.score_documents(docs.limit(0), network).count() == 0


def test_long_texts_score_like_short_ones_read_whole():
    network, whole = quality_classifier.ByteNetwork(), b" ".join(b"w%d" % i for i in range(120_000))
    import pyarrow as pa

    raw = np.frombuffer(whole, np.uint8)
    want = network.probability(network.strongest(raw, np.array([len(raw)])))
    assert np.allclose(network.score(pa.array([whole.decode()])), want, atol=1e-5)


def test_training_without_labels_still_scores(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    texts, known = quality_classifier.training_sample(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_classifier.score_documents(docs, quality_classifier.ByteNetwork().train(texts, known)).count() == 1
