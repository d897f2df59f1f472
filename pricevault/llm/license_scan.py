"""Find license notices with ordered signature rules.

A rule is a regular expression over the text's words (lower case, single spaces), tried only where its
keyword, the longest text that all its matches contain, occurs. One automaton finds all keywords of all rules in
a single pass, so texts without any cost next to nothing. SPDX notices give the licenses that they name. Where detections overlap, the rule that comes first wins, and a detection inside a stronger
one is dropped: "GNU Lesser General Public License 2.1" is one license, not three.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import arrays
from pricevault.sources.tables import read_table

# Phrases that are always reported, wherever their words stand side by side.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Versions that were published, by family, as written in notices.
CC = "4.0 3.0 2.5 2.1 2.0 1.0"
GPL, LGPL, AGPL = "3.0 2.0 1.0 3 2 1", "3.0 2.1 2.0 3 2", "3.0 1.0 3 1"
VERSION = r"(?: license)?(?: version | ver | v ?| )"
HEADER = r" as published by (?:the free software foundation|affero)(?: inc)?(?: either)? version "
# Certain to uncertain: (label, pattern, certainty, versions). "{v}" stands for each of the versions.
RULES = [
    ("agpl-{v}", r"(?:gnu )?affero general public license" + VERSION + "{v}", 1.0, AGPL),
    ("agpl-{v}", r"(?:gnu )?affero general public license" + HEADER + "{v}", 1.0, AGPL),
    ("agpl-{v}", r"version {v} of the (?:gnu )?affero general public license", 1.0, AGPL),
    ("lgpl-{v}", r"(?:gnu )?(?:lesser|library) general public license" + VERSION + "{v}", 1.0, LGPL),
    ("lgpl-{v}", r"(?:gnu )?(?:lesser|library) general public license" + HEADER + "{v}", 1.0, LGPL),
    ("lgpl-{v}", r"version {v} of the (?:gnu )?(?:lesser|library) general public license", 1.0, LGPL),
    ("gpl-{v}", r"(?:gnu )?general public license" + VERSION + "{v}", 1.0, GPL),
    ("gpl-{v}", r"(?:gnu )?general public license" + HEADER + "{v}", 1.0, GPL),
    ("gpl-{v}", r"version {v} of the (?:gnu )?general public license", 1.0, GPL),
    ("agpl-3.0", r"the gnu affero general public license is a free copyleft license for software and other kinds of works", 1.0, ""),
    ("lgpl-3.0", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license", 1.0, ""),
    ("gpl-3.0", r"the gnu general public license is a free copyleft license for software and other kinds of works", 1.0, ""),
    ("agpl-{v}", r"agpl(?: version| v)? ?v?{v}", 0.9, AGPL),
    ("lgpl-{v}", r"lgpl(?: version| v)? ?v?{v}", 0.9, LGPL),
    ("gpl-{v}", r"gpl(?: version| v)? ?v?{v}", 0.9, GPL),
    ("gfdl-{v}", r"gnu free documentation" + VERSION + "{v}", 1.0, "1.3 1.2 1.1"),
    ("gfdl-{v}", r"gnu free documentation license" + HEADER + "{v}", 1.0, "1.3 1.2 1.1"),
    ("gfdl-{v}", r"gfdl(?: version| v)? ?v?{v}", 0.9, "1.3 1.2 1.1"),
    ("cc-by-nc-sa-{v}", r"cc by nc sa {v}", 1.0, CC),
    ("cc-by-nc-nd-{v}", r"cc by nc nd {v}", 1.0, CC),
    ("cc-by-nc-{v}", r"cc by nc {v}", 1.0, CC),
    ("cc-by-sa-{v}", r"cc by sa {v}", 1.0, CC),
    ("cc-by-nd-{v}", r"cc by nd {v}", 1.0, CC),
    ("cc-by-{v}", r"cc by {v}", 1.0, CC),
    ("cc-by-nc-sa-{v}", r"creative commons attribution non ?commercial share ?alike" + VERSION + "{v}", 1.0, CC),
    ("cc-by-nc-nd-{v}", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?" + VERSION + "{v}", 1.0, CC),
    ("cc-by-nc-{v}", r"creative commons attribution non ?commercial" + VERSION + "{v}", 1.0, CC),
    ("cc-by-sa-{v}", r"creative commons attribution share ?alike" + VERSION + "{v}", 1.0, CC),
    ("cc-by-nd-{v}", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?" + VERSION + "{v}", 1.0, CC),
    ("cc-by-{v}", r"creative commons attribution" + VERSION + "{v}", 1.0, CC),
    ("cc-by-nc-sa-{v}", r"creativecommons org licenses by nc sa {v}", 1.0, CC),
    ("cc-by-nc-nd-{v}", r"creativecommons org licenses by nc nd {v}", 1.0, CC),
    ("cc-by-nc-{v}", r"creativecommons org licenses by nc {v}", 1.0, CC),
    ("cc-by-sa-{v}", r"creativecommons org licenses by sa {v}", 1.0, CC),
    ("cc-by-nd-{v}", r"creativecommons org licenses by nd {v}", 1.0, CC),
    ("cc-by-{v}", r"creativecommons org licenses by {v}", 1.0, CC),
    ("cc0", r"creativecommons org publicdomain zero 1 0", 1.0, ""),
    ("cc0", r"cc0(?: 1 0)?(?: universal)?", 1.0, ""),
    ("cc0", r"creative commons zero(?: v?1 0)?(?: universal)?", 1.0, ""),
    ("apache-{v}", r"apache(?: software)?" + VERSION + "{v}", 1.0, "2.0 1.1 1.0 2"),
    ("apache-{v}", r"apache org licenses license {v}", 1.0, "2.0 1.1 1.0"),
    ("apache-1.1", r"the end user documentation included with the redistribution if any must include the following acknowledge?ment", 0.9, ""),
    ("mpl-{v}", r"mozilla public" + VERSION + "{v}", 1.0, "2.0 1.1 1.0 2"),
    ("mpl-{v}", r"mpl(?: version| v)? ?v?{v}", 0.9, "2.0 1.1 1.0"),
    ("npl-{v}", r"netscape public" + VERSION + "{v}", 1.0, "1.1 1.0"),
    ("epl-{v}", r"eclipse public" + VERSION + "{v}", 1.0, "2.0 1.0 2"),
    ("epl-{v}", r"epl(?: version| v)? ?v?{v}", 0.8, "2.0 1.0"),
    ("edl-1.0", r"eclipse distribution" + VERSION + "1 0", 1.0, ""),
    ("eupl-{v}", r"european union public" + VERSION + "{v}", 1.0, "1.2 1.1 1.0"),
    ("eupl-{v}", r"eupl(?: version| v)? ?v?{v}", 0.9, "1.2 1.1 1.0"),
    ("cddl-{v}", r"common development and distribution license(?: cddl)?(?: version | v ?| ){v}", 1.0, "1.1 1.0"),
    ("cddl-{v}", r"cddl(?: version| v)? ?v?{v}", 0.9, "1.1 1.0"),
    ("cpl-1.0", r"common public" + VERSION + "1 0", 1.0, ""),
    ("cpal-1.0", r"common public attribution" + VERSION + "1 0", 1.0, ""),
    ("ipl-1.0", r"ibm public" + VERSION + "1 0", 1.0, ""),
    ("boost-1.0", r"boost software" + VERSION + "1 0", 1.0, ""),
    ("boost-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", 1.0, ""),
    ("ofl-{v}", r"sil open font" + VERSION + "{v}", 1.0, "1.1 1.0"),
    ("odbl-1.0", r"open database license(?: odbl)?(?: version | v ?| )1 0", 1.0, ""),
    ("odc-by-1.0", r"open data commons attribution" + VERSION + "1 0", 1.0, ""),
    ("pddl-1.0", r"(?:open data commons )?public domain dedication (?:and|&) license(?: pddl)?(?: v?1 0)?", 1.0, ""),
    ("pddl-1.0", r"(?:open data commons )?public domain dedication license(?: pddl)?(?: v?1 0)?", 1.0, ""),
    ("psf-2.0", r"(?:python software foundation|psf) license(?: agreement)?(?: version| v)? 2(?: 0)?", 1.0, ""),
    ("psf", r"this license agreement is between the python software foundation", 1.0, ""),
    ("php-{v}", r"php license(?: version | v ?| ){v}", 1.0, "3.01 3.0"),
    ("php-3.01", r"this source file is subject to version 3 01 of the php license", 1.0, ""),
    ("zpl-{v}", r"zope public" + VERSION + "{v}", 1.0, "2.1 2.0 1.1"),
    ("artistic-{v}", r"artistic" + VERSION + "{v}", 0.9, "2.0 1.0"),
    ("artistic-1.0", r"the intent of this document is to state the conditions under which a package may be copied", 1.0, ""),
    ("afl-{v}", r"academic free" + VERSION + "{v}", 1.0, "3.0 2.1 2.0 1.2 1.1"),
    ("osl-{v}", r"open software" + VERSION + "{v}", 1.0, "3.0 2.1 2.0 1.1 1.0"),
    ("ecl-{v}", r"educational community" + VERSION + "{v}", 1.0, "2.0 1.0"),
    ("ms-pl", r"microsoft public license", 1.0, ""),
    ("ms-rl", r"microsoft reciprocal license", 1.0, ""),
    ("apsl-{v}", r"apple public source" + VERSION + "{v}", 1.0, "2.0 1.2 1.1 1.0"),
    ("rpl-{v}", r"reciprocal public" + VERSION + "{v}", 1.0, "1.5 1.1"),
    ("qpl-1.0", r"q public" + VERSION + "1 0", 1.0, ""),
    ("lppl-{v}", r"latex project public" + VERSION + "{v}", 1.0, "1.3c 1.3a 1.3 1.2 1.1 1.0"),
    ("cecill-{v}", r"cecill(?: free software)?" + VERSION + "{v}", 1.0, "2.1 2.0 1.1 1.0"),
    ("mulan-psl-{v}", r"mulan (?:psl|permissive software license) ?v?(?:ersion )?{v}", 1.0, "2 1"),
    ("sspl-1.0", r"server side public license(?: version | v ?| )1(?: 0)?", 1.0, ""),
    ("busl-1.1", r"business source" + VERSION + "1 1", 1.0, ""),
    ("elastic-2.0", r"elastic" + VERSION + "2(?: 0)?", 1.0, ""),
    ("vim", r"vim license", 0.9, ""),
    ("x11", r"except as contained in this notice the names? of the x consortium shall not be used in advertising", 1.0, ""),
    ("unicode", r"permission is hereby granted free of charge to any person obtaining a copy of the unicode data files", 1.0, ""),
    ("unicode", r"unicode license agreement data files and software", 1.0, ""),
    ("json", r"the software shall be used for good not evil", 1.0, ""),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", 1.0, ""),
    ("0bsd", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided", 1.0, ""),
    ("isc", r"permission to use copy modify and or distribute this software", 1.0, ""),
    ("isc", r"permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted", 1.0, ""),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted", 1.0, ""),
    ("hpnd", r"permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee", 1.0, ""),
    ("hpnd", r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted", 1.0, ""),
    ("w3c", r"permission to copy modify and distribute this software and its documentation with or without modification for any purpose and without fee or royalty is hereby granted", 1.0, ""),
    ("tcl", r"the authors hereby grant permission to use copy modify distribute and license this software and its documentation for any purpose", 1.0, ""),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages", 1.0, ""),
    ("zlib", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software", 1.0, ""),
    ("libpng", r"the png reference library is supplied as is", 1.0, ""),
    ("openssl", r"this product includes software developed by the openssl project", 1.0, ""),
    ("ssleay", r"this product includes cryptographic software written by eric young", 1.0, ""),
    ("ijg", r"this software is based in part on the work of the independent jpeg group", 1.0, ""),
    ("bsd-4-clause", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment", 1.0, ""),
    ("bsd-3-clause", r"neither the name of .{0,80}? nor the names of its contributors may be used", 1.0, ""),
    ("bsd-2-clause", r"redistribution and use in source and binary forms with or without modification", 0.9, ""),
    ("unlicense", r"this is free and unencumbered software released into the public domain", 1.0, ""),
    ("wtfpl", r"do what the fuck you want to(?: public license)?", 1.0, ""),
    ("beerware", r"if we meet some day and you think this stuff is worth it you can buy me a beer", 1.0, ""),
    ("cc-by-nc-sa", r"cc by nc sa", 0.9, ""),
    ("cc-by-nc-nd", r"cc by nc nd", 0.9, ""),
    ("cc-by-nc", r"cc by nc", 0.9, ""),
    ("cc-by-sa", r"cc by sa", 0.9, ""),
    ("cc-by-nd", r"cc by nd", 0.9, ""),
    ("creative-commons", r"creative commons(?: attribution)?(?: license)?", 0.7, ""),
    ("agpl", r"(?:gnu )?affero general public license", 0.9, ""),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public license", 0.9, ""),
    ("gpl", r"(?:gnu )?general public license", 0.8, ""),
    ("gfdl", r"gnu free documentation license", 0.9, ""),
    ("mpl", r"mozilla public license", 0.9, ""),
    ("epl", r"eclipse public license", 0.9, ""),
    ("eupl", r"european union public licen[cs]e", 0.9, ""),
    ("cddl", r"common development and distribution license", 0.9, ""),
    ("cpl", r"common public license", 0.9, ""),
    ("boost", r"boost software license", 0.9, ""),
    ("ofl", r"(?:sil )?open font license", 0.9, ""),
    ("odbl", r"open database license", 0.9, ""),
    ("odbl", r"odbl", 0.8, ""),
    ("psf", r"python software foundation license", 0.9, ""),
    ("postgresql", r"postgresql license", 0.9, ""),
    ("openssl", r"openssl license", 0.9, ""),
    ("zlib", r"zlib(?: libpng)? license", 0.9, ""),
    ("isc", r"isc license", 0.9, ""),
    ("wtfpl", r"wtfpl", 0.9, ""),
    ("php", r"php license", 0.9, ""),
    ("zpl", r"zope public license", 0.9, ""),
    ("artistic", r"artistic license", 0.8, ""),
    ("ncsa", r"university of illinois ncsa open source license", 1.0, ""),
    ("freetype", r"freetype (?:project )?license", 0.9, ""),
    ("w3c", r"w3c software (?:notice and|and document) license", 1.0, ""),
    ("cecill", r"cecill", 0.7, ""),
    ("mit", r"(?:under the |the )?mit license", 0.9, ""),
    ("mit", r"(?:under the |the )?expat license", 0.9, ""),
    ("bsd-{v}-clause", r"{v} clause bsd(?: style)? license", 0.9, "4 3 2"),
    ("bsd-{v}-clause", r"bsd {v} clause(?: license)?", 0.9, "4 3 2"),
    ("bsd", r"bsd(?: style)? license", 0.9, ""),
    ("apache", r"apache(?: software)? license", 0.8, ""),
    ("unlicense", r"released into the public domain", 0.9, ""),
    ("public-domain", r"in the public domain", 0.6, ""),
    ("public-domain", r"to the public domain", 0.6, ""),
    ("as-is", r"provided as is without (?:any )?warranty", 0.5, ""),
    ("reserved", r"(?:copyright (?:c )?\d{4}.{0,60}? )?all rights reserved", 0.7, ""),
    ("copyright", r"copyright (?:c )?(?:19|20)\d\d", 0.4, ""),
    ("spdx", r"spdx license identifier", 0.4, ""),
]


@dataclass(frozen=True)
class Rule:
    """One signature; a smaller ``rank`` is stronger."""

    rank: int
    label: str
    keyword: str
    pattern: re.Pattern
    certainty: float


def _keyword(pattern: str) -> str:
    """The longest text that every match of a pattern contains."""
    before = None
    while before != pattern:
        before, pattern = pattern, re.sub(r"\((?:\?:)?[^()]*\)\??", "\0", pattern)
    return max(re.split(r"\0|(?:\\.|\[[^]]*\]|\.)(?:[?*+]|\{[\d,]+\}\??)?|.[?*+]", pattern), key=len)


@cache
def rules() -> list[Rule]:
    """All rules in order, one for each version of a versioned license."""
    out = []
    for label, pattern, certainty, versions in RULES:
        for v in versions.split() or [""]:
            signature = pattern.replace("{v}", v.replace(".", " "))
            out.append(Rule(len(out), label.replace("{v}", v), _keyword(f" {signature} "), re.compile(rf"(?<= )(?:{signature})(?= )"), certainty))
    return out


@cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in {r.keyword for r in rules()} | set(BASE_PHRASES):
        found.add_word(word, word)
    found.make_automaton()
    return found


_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


_SPDX = re.compile(r"(?<![a-z0-9])spdx[- ]license[- ]identifier[\"'` \t]*[:=][\"'`( \t]*", re.I)
_SPDX_ID = re.compile(r"([a-z0-9][a-z0-9.+:-]*)(?:[ \t)]+(or|and|with)[ \t(]+)?", re.I)


def _named_by_spdx(text: str, line: str) -> list[tuple[int, int, Rule]]:
    """The licenses that SPDX notices name, by their place in ``line``; the first takes in the notice's own words."""
    starts = [m.end() for m in re.finditer(" ", line)]
    word = lambda place: len(text[:place].encode().translate(_WORD_BYTES).split())
    out = []
    for notice in _SPDX.finditer(text):
        start, at, joint = notice.start(), notice.end(), "or"
        while joint and (m := _SPDX_ID.match(text, at)):
            name = re.sub(r"(?:-only|-or-later|\+)$", "", m[1].lower().rstrip(".:-"))
            if joint.lower() != "with" and name not in ("none", "noassertion"):  # "with" adds an exception, not a license
                out.append((starts[word(start)], starts[word(m.end(1))] - 1, Rule(-1, name, "", _SPDX, 1.0)))
            start = at = m.end()
            joint = m[2]
    return out


def scan(text: str) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, Rule]]]:
    """Number of words, base phrases by first word, and the detections that stand: (from word, to word, rule)."""
    words = text.encode().translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode()} "
    found = {word for _, word in _keywords().iter(line)}
    if not found:
        return len(words), [], []
    base = sorted((line.count(" ", 0, m.start()), label) for phrase, label in BASE_PHRASES.items() if phrase in found for m in re.finditer(f"(?= {phrase} )", line))
    kept = _named_by_spdx(text, line) if " spdx license identifier " in found else []
    for rule in rules():
        if rule.keyword in found:
            for m in rule.pattern.finditer(line):
                if not any(a <= m.start() and m.end() <= b or (a < m.end() and m.start() < b) for a, b, _ in kept):
                    kept.append((m.start(), m.end(), rule))
    at = lambda place: line.count(" ", 0, place)
    return len(words), base, [(at(a) - 1, at(b), rule) for a, b, rule in sorted(kept, key=lambda k: k[0])]


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``base`` and ``detections``, both arrays in text order.

    ``base`` holds (first word, label) of every base phrase, ``detections`` (from word, to word, label,
    certainty) of the rules that stand. Null and empty texts have none. Other columns are ignored.
    """
    schema = "doc_id long, n_words long, base array<struct<word: long, label: string>>, detections array<struct<start: long, stop: long, label: string, certainty: double>>"
    kinds = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("base", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
        ("detections", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("label", pa.string()), ("certainty", pa.float64())]))),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    n, base, found = scan(text or "")
                    rows.append({
                        "doc_id": doc_id, "n_words": n, "base": [{"word": w, "label": x} for w, x in base],
                        "detections": [{"start": a, "stop": b, "label": r.label, "certainty": r.certainty} for a, b, r in found],
                    })
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def license_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where base phrases stand, all license labels, and how certain the surest one is."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    base, rule = F.col("base.label"), F.col("detections.label")
    listed = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    surest = F.array_max(F.concat(F.array(F.lit(0.0)), F.col("detections.certainty"), F.transform("base", lambda _: F.lit(0.5))))
    return found.select(
        "doc_id", "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, rule)).alias("labels"),
        surest.alias("score"),
    )
