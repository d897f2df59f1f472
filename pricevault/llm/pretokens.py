"""The word split of byte-level BPE tokenizers as a finite-state machine run over many texts at once.

Byte-level tokenizers first cut a text into pieces: English contraction endings, runs of letters, digits
or other signs with at most one leading space, and white space. Here that split is a small deterministic
transducer that emits "a piece begins here". Each character class is a map from state to state; all maps
that products of them can give form a small closed set, so the effect of any stretch of text is one number.
Stretches are run side by side, their maps are composed by a parallel prefix scan, and the entry state of
every stretch follows without walking the text from its start.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import regex

LETTER, NUMBER, SIGN, SHORT, LONG, LEAD, LONE, BLANK, CUT, KEPT = range(10)
CLASSES = 10
START, LETTERS, NUMBERS, SIGNS, LED, BLANKS, ONE_LEFT, TWO_LEFT = range(8)
STATES = 8
STRETCH = 128

# What a piece that begins with this class leads to.
_OPENS = {LETTER: LETTERS, NUMBER: NUMBERS, SIGN: SIGNS, SHORT: ONE_LEFT, LONG: TWO_LEFT, LEAD: LED, LONE: START, BLANK: BLANKS, CUT: START, KEPT: START}
# (state, class) pairs that go on with the open piece.
_GOES_ON = {
    (LETTERS, LETTER): LETTERS, (NUMBERS, NUMBER): NUMBERS, (BLANKS, BLANK): BLANKS,
    (LED, LETTER): LETTERS, (LED, NUMBER): NUMBERS,
    **{(s, c): SIGNS for s in (LED, SIGNS) for c in (SIGN, SHORT, LONG)},
    **{(ONE_LEFT, c): START for c in (LETTER, KEPT)}, **{(TWO_LEFT, c): ONE_LEFT for c in (LETTER, KEPT)},
    (START, KEPT): START,
}


@cache
def _machine() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each reachable map: its product with each other map, its effect on states; and the emissions."""
    begins = np.ones((STATES, CLASSES), bool)
    step = np.tile([_OPENS[c] for c in range(CLASSES)], (STATES, 1))
    for (s, c), to in _GOES_ON.items():
        step[s, c], begins[s, c] = to, False
    maps = [tuple(step[:, c]) for c in range(CLASSES)] + [tuple(range(STATES))]
    known = {m: i for i, m in reversed(list(enumerate(maps)))}
    at = 0
    while at < len(maps):  # close the set under products with single characters
        for c in range(CLASSES):
            both = tuple(step[s, c] for s in maps[at])
            if both not in known:
                known[both] = len(maps)
                maps.append(both)
        at += 1
    product = np.array([[known[tuple(b[s] for s in a)] for b in maps] for a in maps], np.uint8)
    return product, np.array(maps, np.uint8), begins


@cache
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space (as BLANK) or other sign."""
    table = np.full(0x110000, SIGN, np.uint8)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            table[ord(m[0][0]) : ord(m[0][-1]) + 1] = kind
    table[0xD800:0xE000] = SIGN
    return table


def _classify(chars: np.ndarray, cuts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Classes with the next characters taken into account, so that the machine itself needs no lookahead."""
    kinds = _classes()[chars]
    kinds[kept], kinds[cuts] = KEPT, CUT
    after = np.append(kinds[1:], CUT)
    last_blank = (kinds == BLANK) & (after <= SIGN)
    out = np.where(last_blank, np.where(chars == 32, LEAD, LONE), kinds).astype(np.uint8)
    quotes = np.flatnonzero((chars[:-1] == 39) & (kinds[:-1] == SIGN) & (after[:-1] == LETTER))
    one = chars[quotes + 1]
    two = np.where(quotes + 2 < len(chars), chars[np.minimum(quotes + 2, len(chars) - 1)], 0)
    out[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    out[quotes[(np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))]] = LONG
    return out


def piece_starts(classes: np.ndarray) -> np.ndarray:
    """Positions at which the machine begins a piece."""
    product, effect, begins = _machine()
    n, size = len(classes), len(product)
    rows = -(-n // STRETCH)
    padded = np.full(rows * STRETCH, CUT, np.uint8)
    padded[:n] = classes
    lanes = np.ascontiguousarray(padded.reshape(rows, STRETCH).T)
    flat = product.ravel()
    before = np.empty_like(lanes)  # the map of everything in the stretch before each character
    so_far = np.full(rows, CLASSES, np.uint8)  # the map that changes nothing
    for k in range(STRETCH):
        before[k] = so_far
        so_far = flat[so_far.astype(np.intp) * size + lanes[k]]
    whole, reach = so_far, 1
    while reach < rows:  # parallel prefix scan over the stretches
        whole = np.concatenate([whole[:reach], flat[whole[:-reach].astype(np.intp) * size + whole[reach:]]])
        reach *= 2
    entry = np.concatenate([[START], effect[whole[:-1], START]]).astype(np.intp)
    state = effect.ravel()[before.astype(np.intp) * STATES + entry]
    return np.flatnonzero(begins.ravel()[state.astype(np.intp) * CLASSES + lanes].T.ravel()[:n])


def split(texts: list[str], specials: tuple[str, ...] = ()) -> tuple[list[str], np.ndarray]:
    """Cut texts into pieces: all pieces in order, and the first piece of each text (one more at the end).

    ``specials`` are strings that stand alone as one piece wherever they occur, as added tokens do.
    """
    line = "".join(t + "\n" for t in texts)
    if not line:
        return [], np.zeros(1, np.int64)
    chars = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    cuts, kept = [ends - 1], []
    if any(s in line for s in specials):
        for m in regex.finditer("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))), line):
            cuts.append([m.start()])
            kept.append(np.arange(m.start() + 1, m.end()))
    kept = np.concatenate(kept) if kept else np.empty(0, np.int64)
    starts = piece_starts(_classify(chars, np.concatenate(cuts).astype(np.int64), kept))
    firsts = np.searchsorted(starts, np.concatenate([[0], ends]))
    at = starts.tolist()
    pieces = [line[a:b] for a, b in zip(at, [*at[1:], len(line)])]
    return pieces, firsts


def split_each(texts: list[str], specials: tuple[str, ...] = ()) -> list[list[str]]:
    """The pieces of each text."""
    pieces, firsts = split(texts, specials)
    return [pieces[a : b - 1] for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
