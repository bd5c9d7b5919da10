"""Plain-Python restatements of the lake's rules, used as test oracles.

They follow the written rules character by character and favour clarity over
speed; the Spark jobs must agree with them on real and odd rows.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from fractions import Fraction

KEEP = set("abcdefghijklmnopqrstuvwxyz0123456789áéíóúç")


def is_word(ch: str) -> bool:
    return ch.isalpha() or ch.isdecimal() or ch == "_"


def clean_description(d):
    d = "" if d is None else d
    d = re.sub(r"&[\w#]+;", lambda m: " " if all(is_word(c) or c == "#" for c in m.group(0)[1:-1]) else m.group(0), d)
    d = re.sub(r"\s+", " ", d)
    return d.strip(" ")


def search_text(name, desc):
    if name is None or desc is None:
        return ""
    s = (name + " " + desc).lower()
    out, in_gap = [], False
    for ch in s:
        if ch in KEEP:
            out.append(ch)
            in_gap = False
        elif not in_gap:
            out.append(" ")
            in_gap = True
    return "".join(out)


def norm_terms(terms):
    out = []
    for t in terms:
        if t is None:
            continue
        t = t.strip().lower()
        if len(t) >= 2 and t not in out:
            out.append(t)
    return out


def boundary(text: str, i: int) -> bool:
    before = i > 0 and is_word(text[i - 1])
    after = i < len(text) and is_word(text[i])
    return before != after


def matches(text: str, terms) -> list[str]:
    """Leftmost, non-overlapping; at a position phrases first, then longer first."""
    terms = norm_terms(terms)
    order = sorted(terms, key=lambda t: (0 if " " in t else 1, -len(t)))
    found, i = [], 0
    while i < len(text):
        hit = None
        for t in order:
            if text.startswith(t, i):
                if " " in t or (boundary(text, i) and boundary(text, i + len(t))):
                    hit = t
                    break
        if hit:
            found.append(hit)
            i += len(hit)
        else:
            i += 1
    return found


ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?$")


def iso_instant(s):
    if s is None:
        return None
    m = ISO.fullmatch(s)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                           int(((frac or ".")[1:] + "000000")[:6] or 0))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        off = dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        if int(zone[1:3]) > 18 or int(zone[4:6]) > 59:
            return None
        base = base - sign * off
    return base  # naive UTC


def feed_records(body):
    """The records of one page body, as (position, dict) pairs, or [] when unusable."""
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return []
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
        return []
    return list(enumerate(doc["data"]))


def fold_accents(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


def stale_cut(run_records, limit=10):
    """run_records: (order_key, state) in feed order with state 'fresh', 'stale' or 'invalid'.

    Returns the order key of the record where the run stops, or None.
    """
    count = 0
    for key, state in run_records:
        if state == "invalid":
            continue
        if state == "fresh":
            count = 0
            continue
        count += 1
        if count == limit:
            return key
    return None


def rake(text, stops, k=5):
    text = (text or "").lower()
    phrases = []
    for chunk in re.split(r"[^\w\s]|_", text):
        current = []
        for w in re.findall(r"[^\W_]+", chunk):
            if w in stops:
                if current:
                    phrases.append(current)
                current = []
            else:
                current.append(w)
        if current:
            phrases.append(current)
    freq, deg = {}, {}
    for p in phrases:
        for w in p:
            freq[w] = freq.get(w, 0) + 1
            deg[w] = deg.get(w, 0) + len(p)
    scores = {}
    for p in phrases:
        scores[" ".join(p)] = sum(Fraction(deg[w], freq[w]) for w in p)
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))
    return ", ".join(p for p, _ in ranked[:k])
