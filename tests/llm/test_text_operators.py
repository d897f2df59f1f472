"""Text operators against the tokenizers library and plain brute force, on small rows made up for these tests."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pricevault.llm import bpe, exact_dedup, hash_ring, license_scan, near_duplicates, packing, passage_dedup, quality_rules, token_counts, web_archive
from pricevault.llm.vocabulary import tokenizer_path

COLUMNS = "doc_id long, text string, source string, kept boolean, n_words int"
PASSAGE = " ".join(f"shared{i}" for i in range(20))
LONG = " ".join(f"w{i % 997}x{i}" for i in range(30_000))
BODY = " ".join(f"term{i * i % 83}-{i}" for i in range(90))


def _texts():
    near = BODY.replace("term1-1 ", "changed ")
    return [
        None, "", " ", "\n\t", "one", "One", "one two three four", "It's we'll  'S 're\r\n<|endoftext|> x　y", "日本語 é 🎉", LONG, LONG, BODY, near, near + " end",
        "before a b c " + PASSAGE + " after", PASSAGE + " elsewhere", "x " + PASSAGE + " y", "a b " * 60, "cc by cc by 4.0, all rights reserved",
        "GNU General Public License v3", "Apache License, Version 2.0", "# | # | #\n# | # | #\n# | # | #", "a\x00b", "o ne",
    ]


@pytest.fixture(scope="module")
def rows():
    out = [(i, t, f"host{i % 3}") for i, t in enumerate(_texts())]
    return [*out, (None, "no id here", None), out[11]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, True, 1) for r in rows], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _words(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def _same(got, want):
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_tokens_equal_the_library(docs, rows, empty):
    library, definition = Tokenizer.from_file(tokenizer_path()), bpe.read_definition()
    ids = [library.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    _same(token_counts.count_tokens(docs, definition).collect(), [(i, len((t or "").encode()), len(x)) for (i, t, _), x in zip(rows, ids)])
    got = bpe.encode_documents(docs, definition).collect()
    _same([(r[0], list(r[1]), r[2]) for r in got], [(i, x, library.decode(x, skip_special_tokens=False)) for (i, _, _), x in zip(rows, ids)])
    assert token_counts.count_tokens(empty, definition).count() == bpe.encode_documents(empty, definition).count() == 0


def test_shards_are_balanced_and_slots_have_no_gaps(docs, rows, empty):
    got = hash_ring.assign_shards(docs, 4).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    _same([(r.doc_id, r.size, r.text_crc32) for r in got], [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows])
    assert hash_ring.assign_shards(empty).count() == 0


def test_archives_round_trip(spark, rows, tmp_path):
    pages = [(i, "http://a\r\nb" if i == 3 else None, t) for i, t, _ in rows] + [(90, "u", BODY)]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    least = {t: min(i for i, _, x in pages if x == t and i is not None) for i, _, t in pages if i is not None}
    want = []
    for i, _, t in pages:
        again = len((t or "").encode()) >= 100 and least[t] != i
        want.append((i, len((t or "").encode()), hashlib.sha256((t or "").encode()).hexdigest(), "revisit" if again else "response", least[t] if again else None))
    got = web_archive.read_archives(spark, str(tmp_path / "a")).collect()
    _same([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got], want)
    record = web_archive.format_record({"page_id": 1, "url": "u", "payload": b"abc", "digest": hashlib.sha256(b"abc").hexdigest(), "refers_to": None})
    assert web_archive.parse_record(record)["payload"] == b"abc"
    for broken in (record[:-1], record.replace(b"abc", b"abd"), b"HTTP" + record):
        with pytest.raises(ValueError):
            web_archive.parse_record(broken)


def test_exact_copies(docs, rows, empty):
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i if i is not None else 2**63))
    got = exact_dedup.find_copies(docs, bucket_rows=2).collect()
    want = [(None if i == 2**63 else i, None if min(g)[1] == 2**63 else min(g)[1], len(g)) for g in groups.values() for _, i in g]
    _same([(r.doc_id, r.keep_id, r.group_size) for r in got], want)
    assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.find_copies(empty).count() == 0


def test_repeated_passages(docs, rows, empty):
    first, last = {}, 2**63
    order = lambda i: last if i is None else i
    for i, t, _ in rows:
        w = _words(t)
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), last), order(i))
    want = []
    for i, t, _ in rows:
        w = _words(t)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < order(i) for j in range(k, k + 13)}
        spans, left, at = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", t or "")], "", 0
        for j in sorted(gone):
            left += "" if j - 1 in gone else t[at : spans[j][0]]
            at = spans[j][1]
        want.append((i, left + (t or "")[at:], len(w), len(gone)))
    got = passage_dedup.remove_repeated_passages(docs).select("doc_id", "text", "n_words", "n_removed").collect()
    _same(got, want)
    assert sum(r.n_removed for r in got) > 30_000
    assert passage_dedup.remove_repeated_passages(empty).count() == 0


def test_text_around_repeated_passages_keeps_its_layout(spark, tmp_path):
    code = "def é():\n\tif x:\n\t\treturn  1\n\n"
    rows = [(1, PASSAGE), (2, f"{code}{PASSAGE}\n\n  the end\n"), (3, f" \n{PASSAGE}\n"), (4, code)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = {1: PASSAGE, 2: f"{code}\n\n  the end\n", 3: " \n\n", 4: code}
    assert {r.doc_id: r.text for r in passage_dedup.remove_repeated_passages(docs).collect()} == want
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = {r.doc_id: r.kept_sha256 for r in passage_dedup.repeated_passages_job(spark, str(tmp_path)).collect()}
    assert digests == {i: hashlib.sha256(" ".join(_words(t)).encode()).hexdigest() for i, t in want.items()}


def test_licenses():
    found = lambda text: {r.label for _, _, r in license_scan.scan(text)[2]}
    assert found("under the GNU Lesser General Public License, version 2.1") == {"lgpl-2.1"}
    assert found("Apache License, Version 2.0") == {"apache-2.0"}
    assert found("nothing to see") == set()
    n_words, base, _ = license_scan.scan("CC-BY cc by; all rights reserved")
    assert (n_words, base) == (7, [(0, "cc-by"), (2, "cc-by"), (4, "reserved")])


@pytest.mark.parametrize("text, labels", [
    ("# SPDX-License-Identifier: Apache-2.0", {"apache-2.0"}),
    ("SPDX-License-Identifier: GPL-2.0-only\nint x;", {"gpl-2.0"}),
    ("é SPDX-License-Identifier: (MIT OR LGPL-2.1+) AND GPL-2.0 WITH Classpath-exception-2.0 */", {"mit", "lgpl-2.1", "gpl-2.0"}),
    ("SPDX-License-Identifier is a tag", {"spdx"}),
    ("LGPL-2.1", {"lgpl-2.1"}),
    ("AGPL 3", {"agpl-3"}),
    ("LGPLv3 or GPL v2", {"lgpl-3", "gpl-2"}),
    ("GNU Library General Public License version 2", {"lgpl-2"}),
    ("GNU Library General Public License", {"lgpl"}),
    ("GNU General Public License as published by the Free Software Foundation, either version 3 of the License", {"gpl-3"}),
    ("GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1", {"lgpl-2.1"}),
    ("under version 2 of the GNU General Public License", {"gpl-2"}),
    ("GNU General Public License v3", {"gpl-3"}),
    ("Boost Software License 2.5", {"boost"}),
    ("Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.", {"zlib"}),
    ("This Font Software is licensed under the SIL Open Font License, Version 1.1.", {"ofl-1.1"}),
    ("Common Development and Distribution License (CDDL) Version 1.0", {"cddl-1.0"}),
    ("DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE", {"wtfpl"}),
    ("for any purpose, without fee, and without a written agreement is hereby granted; PostgreSQL License", {"postgresql"}),
    ("PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2", {"psf-2.0"}),
    ("This product includes software developed by the OpenSSL Project", {"openssl"}),
    ("made available under the Open Database License (ODbL) v1.0", {"odbl-1.0"}),
])
def test_notices_give_the_license_they_name(text, labels):
    assert {r.label for _, _, r in license_scan.scan(text)[2]} == labels


def test_license_rows(docs, rows, empty):
    assert license_scan.find_licenses(docs).count() == len(rows) and license_scan.find_licenses(empty).count() == 0


def test_near_duplicates(docs, rows, empty):
    sets = []
    for i, t, _ in rows:
        w = _words(t, lower=True)
        sets.append((i, {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())))
    label = {k: k for k in range(len(sets))}
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    least = lambda k: min((sets[j][0] for j in label if label[j] == label[k] and sets[j][0] is not None), default=None)
    got = near_duplicates.find_near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    _same(got, [(i, len(s), least(k)) for k, (i, s) in enumerate(sets)])
    assert near_duplicates.find_near_duplicates(empty).count() == 0


def test_families_of_copies_stay_whole(spark):
    """More similar texts than one round of neighbours links, next to texts that share only a passage with them."""
    common = [f"c{i}" for i in range(60)]
    family = [(i, " ".join([*common, *(f"f{j}" for j in range(100)), f"own{i}"])) for i in range(40)]
    others = [(100 + i, " ".join([*common, *(f"o{i}-{j}" for j in range(100))])) for i in range(40)]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(family + others, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 for i, _ in family} | {i: i for i, _ in others}


def test_variants_of_one_text_do_not_meet_pair_by_pair(spark, monkeypatch):
    """Many variants that share over half of their shingles, none similar enough; and copies of some, which are."""
    rng = np.random.default_rng(5)
    base = [f"b{i}" for i in range(300)]
    texts = []
    for i in range(150):
        cut = int(rng.integers(0, 200))
        texts.append([*base[:cut], *(f"v{i}-{j}" for j in range(80)), *base[cut + 80 :]])
    for i in range(0, 150, 10):  # six words changed, then six more: linked by steps only
        for k in range(1, 4):
            texts.append([w if j % 50 >= k else f"c{i}-{j}" for j, w in enumerate(texts[i])])
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if label[a] != label[b] and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if v == old else v for v in label]
    compared, plausible = [], near_duplicates._plausible
    monkeypatch.setattr(near_duplicates, "_plausible", lambda pairs, *rest: compared.append(pairs.count()) or plausible(pairs, *rest))
    # few of them in each partition, so that none sees how common their shingles are
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(32)
    got = near_duplicates.find_near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label))
    assert sum(compared) < 10 * len(texts)


def test_one_document_stays_of_similar_texts_that_share_an_id(spark):
    near = [BODY, BODY + " end", BODY + " close", BODY + " close"]
    rows = [(None, t) for t in near] + [(7, "other " + LONG[:900]), (7, LONG[:900])]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(str(r.doc_id) for r in left) == ["7", "None"]


def test_quality_figures(docs, rows, empty):
    want = []
    for i, t, _ in rows:
        w, seen, repeats = _words(t), set(), 0
        runs = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        covered = {j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(k, k + 3)}
        for line in (t or "").split("\n"):
            repeats += bool(_words(line)) and line in seen
            seen.add(line)
        want.append((i, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), repeats, len(covered), len(w) < 50 or 2 * len(covered) > len(w)))
    got = quality_rules.judge_documents(docs).collect()
    _same([(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got], want)
    assert quality_rules.judge_documents(empty).count() == 0


def test_bad_hosts_lose_faulty_documents_only(spark):
    clean, noisy = " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i} |" for i in range(60))
    rows = [(i, noisy if i % 10 else clean, "bad") for i in range(100)] + [(100 + i, clean if i else noisy, "good") for i in range(100)]
    got = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("kept").collect()
    assert {r.doc_id for r in got} == {*range(0, 100, 10), *range(100, 200)}


def test_packing(docs, rows, empty):
    library = Tokenizer.from_file(tokenizer_path())
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t, _ in rows}
    times, pieces, sequences = Counter(i for i, _, _ in rows), defaultdict(int), defaultdict(list)
    for r in packing.pack_documents(docs, bpe.read_definition(), window=256).collect():
        assert bytes(r.token_ids) == ids[r.doc_id][r.start : r.start + r.length].tobytes()
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == {i: len(x) * times[i] for i, x in ids.items()}
    for s in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(s), [*sorted(s)[1:], (sum(n for _, n in s), 0)]))
    assert sorted(sum(n for _, n in s) for s in sequences.values())[1:] == [256] * (len(sequences) - 1)
    assert packing.pack_documents(empty, bpe.read_definition()).count() == 0


def test_windows_fill_with_neighbours_by_any_shared_term():
    """Text 0 shares 12 heavy terms with text 3 and a light one with text 2; text 1 shares none."""
    terms = [[*range(12), 20], [30], [20], [*range(12)]]
    text, term = np.repeat(range(4), [len(t) for t in terms]), np.concatenate(terms)
    weights = np.where(np.arange(40) < 12, 5.0, 1.0)
    index = packing.ShardIndex(text, term, np.ones(len(term), np.int64), 4, weights)
    pieces = packing.fill_windows(np.full(4, 10), index, 30)
    assert [p[0] for p in pieces] == [0, 3, 2, 1]


def test_pipeline_stages(spark, docs, empty, tmp_path):
    for k, start in enumerate((docs, empty)):
        kept = start
        for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, kept, "").write.parquet(str(tmp_path / f"{k}-{n}"))
            before, kept = kept, spark.read.parquet(str(tmp_path / f"{k}-{n}"))
            assert n == len(corpus_pipeline.STAGES) - 1 or kept.columns == before.columns
        assert (kept.count() > 0) == (k == 0)


def test_packing_encodes_repeated_words_once_and_like_whole_texts():
    definition = bpe.read_definition()
    # made-up texts: white space of all kinds between, before and after words
    gaps = ["", " ", "  ", "\n", "\n\n ", " \n", "\t", " \t ", "\x0b", "\x1c", "\r\n", "\u3000", " \u3000", "\xa0 ", "  <|endoftext|> "]
    texts = [None, "", *(f"{a}It's{b}x1, é\u0301!{c}'re" + a for a in gaps for b in gaps for c in gaps), ""]
    got = packing.encode_texts(pa.array(texts, pa.string()), definition)
    assert [g.tolist() for g in got] == [packing.encode_text(t or "", definition).tolist() for t in texts]
    assert not packing.encode_texts(pa.array([None], pa.string()), definition)[0].size
    later = packing.encode_texts(pa.array(["first text", "a b", "c"]).slice(1), definition)
    assert [g.tolist() for g in later] == [packing.encode_text(t, definition).tolist() for t in ("a b", "c")]


def test_packing_encodes_very_long_white_space_like_the_library():
    text, library = "a" + " " * 1_000_000 + "b <|endoftext|>", Tokenizer.from_file(tokenizer_path())
    assert packing.encode_text(text, bpe.read_definition()).tolist() == library.encode(text, add_special_tokens=False).ids


def test_texts_that_are_used_up_search_for_nothing():
    searches = []

    class Everything:
        """Stands in for an index in which every text is near every other."""

        def neighbours(self, seed):
            searches.append(seed)
            yield np.arange(3000)

    pieces = packing.fill_windows(np.full(3000, 20), Everything(), 2000)
    assert sum(p[2] for p in pieces) == 60_000 and len(searches) <= 31
