"""Text normalisation and dictionary matching, as Spark column expressions.

Everything here builds JVM-side expressions (regexp_replace, regexp_count,
regexp_extract_all, rlike), so the work stays in whole-stage codegen and needs
no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character for boundaries: a Unicode letter, a decimal digit or "_".
WORD_CLASS = r"[\p{L}\p{Nd}_]"
# An HTML entity such as &nbsp; &#39; or &#x2F; (letters, digits, "_" or "#").
ENTITY_PATTERN = r"&[\p{L}\p{Nd}_#]+;"
# Characters kept in the search text; every other run becomes one space.
SEARCH_KEEP_PATTERN = r"[^a-z0-9áéíóúç]+"


def clean_description(description: Column) -> Column:
    """Description with entities blanked and whitespace collapsed; tags are kept.

    Null reads as empty. Entities are replaced by a space, never decoded.
    """
    text = F.coalesce(description, F.lit(""))
    text = F.regexp_replace(text, F.lit(ENTITY_PATTERN), F.lit(" "))
    text = F.regexp_replace(text, F.lit(r"(?U)\s+"), F.lit(" "))
    return F.trim(text)


def search_text(title: Column, description: Column) -> Column:
    """Lower-cased ``title + ' ' + description`` reduced to a-z, 0-9, á é í ó ú ç.

    Runs of any other character become one space and the result is not
    trimmed. A null title or description gives the empty string.
    """
    joined = F.lower(F.concat(title, F.lit(" "), description))
    return F.coalesce(F.regexp_replace(joined, F.lit(SEARCH_KEEP_PATTERN), F.lit(" ")), F.lit(""))


def normalise_terms(terms: Iterable[str | None]) -> list[str]:
    """Trimmed, lower-cased, distinct terms of at least two characters."""
    seen = set()
    out = []
    for term in terms:
        if term is None:
            continue
        t = str(term).strip().lower()
        if len(t) >= 2 and t not in seen:
            seen.add(t)
            out.append(t)
    return out


def quote_literal(term: str) -> str:
    """Escape a term so the regex engine matches it literally."""
    return "".join(ch if ch.isalnum() or ch == "_" else "\\" + ch for ch in term)


def _is_word(ch: str) -> bool:
    return ch.isalpha() or ch.isdecimal() or ch == "_"


def _boundaries(term: str) -> tuple[str, str]:
    """Look-arounds equal to a word boundary before and after ``term``.

    A boundary before a word character means no word character precedes it;
    before any other character it means a word character precedes it, and
    likewise at the end.
    """
    before = f"(?<!{WORD_CLASS})" if _is_word(term[0]) else f"(?<={WORD_CLASS})"
    after = f"(?!{WORD_CLASS})" if _is_word(term[-1]) else f"(?={WORD_CLASS})"
    return before, after


def _trie_pattern(terms: list[str], end_assertion) -> str:
    """A regex equal to trying ``terms`` longest-first, written as a prefix trie.

    At one position all candidate terms are prefixes of one another, so
    "longest first" means: follow the trie as deep as possible and accept a
    term ending at a node only after its longer continuations failed. Each
    node tests one character, so a position costs one comparison per distinct
    next character instead of one per dictionary term.
    """
    trie: dict = {}
    for term in terms:
        node = trie
        for ch in term:
            node = node.setdefault(ch, {})
        node[""] = term

    def render(node: dict) -> str:
        branches = []
        for ch in sorted(k for k in node if k):
            child = node[ch]
            edge = ch
            # compress chains of single-child nodes into one literal edge
            while len(child) == 1 and "" not in child:
                (nxt, child), = child.items()
                edge += nxt
            branches.append(quote_literal(edge) + render(child))
        if "" in node:
            branches.append(end_assertion(node[""]))
        if len(branches) == 1:
            return branches[0]
        return "(?:" + "|".join(branches) + ")"

    return render(trie)


def dictionary_pattern(terms: Iterable[str | None]) -> str | None:
    """One regular expression matching a dictionary leftmost-first without overlap.

    Phrases (terms with a space) match anywhere; single words need a word
    boundary at both ends. At one position phrases are tried before words, and
    longer terms before shorter ones, so ``power bi`` wins over ``bi``.
    Returns None for a dictionary without usable terms, which matches nothing.
    """
    cleaned = normalise_terms(terms)
    if not cleaned:
        return None
    phrases = [t for t in cleaned if " " in t]
    words = [t for t in cleaned if " " not in t]
    parts = []
    if phrases:
        parts.append(_trie_pattern(phrases, lambda t: ""))
    # Words are split by the kind of their first character, which fixes the
    # look-behind; the look-ahead at each word's end depends on its last one.
    for starts_word in (True, False):
        group = [t for t in words if _is_word(t[0]) == starts_word]
        if group:
            before = _boundaries(group[0])[0]
            parts.append(before + _trie_pattern(group, lambda t: _boundaries(t)[1]))
    return "|".join(parts)


def extract_terms(text: Column, pattern: str | None) -> Column:
    """Sorted, distinct dictionary hits in ``text``; empty when none."""
    if pattern is None:
        return F.array().cast("array<string>")
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # sort_array (no comparator lambda) keeps the projection in whole-stage codegen
    return F.sort_array(F.array_distinct(hits))


def count_terms(text: Column, pattern: str | None) -> Column:
    """Number of non-overlapping dictionary hits in ``text``; repeats count."""
    if pattern is None:
        return F.lit(0)
    return F.regexp_count(text, F.lit(pattern))


def has_term(text: Column, pattern: str | None) -> Column:
    if pattern is None:
        return F.lit(False)
    return text.rlike(pattern)


def casefold_contains(text: Column, needle: Column) -> Column:
    """Case-insensitive substring test (Unicode case folding on both sides)."""
    return F.lower(text).contains(F.lower(needle))
