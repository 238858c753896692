"""Plain single-machine versions of the operators, for small inputs: lists of (id, text) rows."""

import base64
import functools
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def exact(rows):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    return {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, sha(t)) for i, t in texts.items()}


def _first_holder(rows, items, width):
    first = {}
    for i, _ in sorted(rows, key=lambda r: r[0]):
        seq = items[i]
        for k in range(len(seq) - width + 1):
            first.setdefault(seq[k : k + width], i)
    return first


def _covered(seq, width, first, i):
    cover = np.zeros(len(seq), bool)
    for k in range(len(seq) - width + 1):
        if first[seq[k : k + width]] < i:
            cover[k : k + width] = True
    return cover


def substrings(rows, width=50):
    texts = {i: (t or "").encode() for i, t in rows}
    first = _first_holder(rows, texts, width)
    out = {}
    for i, raw in texts.items():
        cover = _covered(raw, width, first, i)
        spans = int((np.diff(np.concatenate([[0], cover.astype(int)])) == 1).sum())
        out[i] = (len(raw), int(cover.sum()), spans, sha(np.frombuffer(raw, np.uint8)[~cover].tobytes()))
    return out


def windows(rows, width=13):
    words = {i: tuple(WORD.findall(t or "")) for i, t in rows}
    first = _first_holder(rows, words, width)
    out = {}
    for i, seq in words.items():
        cover = _covered(seq, width, first, i)
        out[i] = (len(seq), int(cover.sum()), sha(" ".join(w for w, c in zip(seq, cover, strict=True) if not c)))
    return out


def shingles(text, width=5):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}


def components(rows):
    sets = {i: shingles(t) for i, t in rows}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        shared = defaultdict(int)
        for x in s:
            for j in holders[x]:
                if j < i:
                    shared[j] += 1
        for j, n in shared.items():
            if 100 * n >= 75 * (len(s) + len(sets[j]) - n):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


def tiktoken_encoding():
    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def bpe(rows):
    enc = tiktoken_encoding()
    out = {}
    for i, t in rows:
        ids = enc.encode_ordinary(t or "")
        out[i] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(t or ""))
    return out


def records(rows):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, out = 0, {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        ids = [*tok.encode(t or "", add_special_tokens=False).ids, 1]
        out[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return out


def secrets(rows):
    out = {}
    for i, t in rows:
        t = t or ""
        spans = []
        assign = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        for m in re.finditer(assign, t):
            if len(m[1]) >= 6:
                spans.append((m.start(), 0, "assign", m.end()))
        for order, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
            for m in re.finditer(pattern, t):
                if len(m[0]) >= least:
                    spans.append((m.start(), order, kind, m.end()))
        kinds = [s[2] for s in spans]
        out[i] = (kinds.count("assign"), kinds.count("access"), kinds.count("hex"), sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))))
    return out


def guess_bits(value, ranks):
    """The cheapest of all divisions of a short value into parts."""
    char = lambda c: np.log2(10 if c.isdigit() else 26 if c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" else 33 if ord(c) < 128 else 100)
    rows = ["`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz"]
    year, month, day = r"(19|20)[0-9]{2}", r"(0[1-9]|1[0-2])", r"(0[1-9]|[12][0-9]|3[01])"
    date = re.compile(f"{year}[-./]?{month}[-./]?{day}|{day}[-./]?{month}[-./]?({year}|[0-9]{{2}})|{year}")

    @functools.cache
    def part(text):
        low, costs = text.lower(), [char(text)] if len(text) == 1 else [np.inf]
        if len(text) >= 3:
            upper = text != low
            plain = low.translate(str.maketrans("430157$@!", "aeoistsai"))
            costs += [1 + np.log2(ranks.get(low, np.inf) + 1) + upper, 2 + np.log2(ranks.get(plain, np.inf) + 1) + upper]
            costs += [1 + np.log2(365 * 130)] * bool(date.fullmatch(text)) + [1 + char(text[0]) + np.log2(len(text))] * (len(set(text)) == 1)
            steps = all(any(low[k : k + 2] in r or low[k : k + 2] in r[::-1] for r in rows) for k in range(len(low) - 1))
            costs += [1 + np.log2(94) + np.log2(len(text))] * steps
        return min(costs)

    if not value:
        return 0.0
    return min(sum(part(value[a:b]) for a, b in zip(cuts, cuts[1:])) for cuts in _divisions(len(value)))


def _divisions(n):
    for chosen in range(1 << (n - 1)):
        yield [0, *(k for k in range(1, n) if chosen >> (k - 1) & 1), n]
