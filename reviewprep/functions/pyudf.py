"""The only Python-worker code: HTML5 entity decoding and Porter stemming, Arrow-batched.

Both run inside ``pandas_udf`` on Arrow batches. This module imports nothing from the package
and is pickled by value, so executors need not have ``reviewprep`` installed.
"""

from __future__ import annotations

import html
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType


def unescape_one(text):
    """Decode HTML5 character references once (the standard library follows HTML5)."""
    if text is None:
        return None
    return html.unescape(text)


_VOWELS = frozenset("aeiou")


def _is_cons(w: str, i: int) -> bool:
    ch = w[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_cons(w, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    m = 0
    prev_vowel = False
    for i in range(len(stem)):
        vowel = not _is_cons(stem, i)
        if prev_vowel and not vowel:
            m += 1
        prev_vowel = vowel
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_cons(stem, i) for i in range(len(stem)))


def _double_cons(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    return (n >= 3 and _is_cons(w, n - 3) and not _is_cons(w, n - 2) and _is_cons(w, n - 1)
            and w[-1] not in "wxy")


# Suffix rules of Porter (1980), steps 2, 3 and 4, as published: (suffix, replacement).
_STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
_STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
]
_STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion",
    "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _longest(word: str, suffixes):
    best = None
    for item in suffixes:
        suf = item[0] if isinstance(item, tuple) else item
        if word.endswith(suf) and (best is None or len(suf) > len(best[0] if isinstance(best, tuple) else best)):
            best = item
    return best


def _step1ab(w: str) -> str:
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
        return w
    for suf in ("ed", "ing"):
        if w.endswith(suf) and _has_vowel(w[: -len(suf)]):
            w = w[: -len(suf)]
            if w.endswith(("at", "bl", "iz")):
                return w + "e"
            if _double_cons(w) and w[-1] not in "lsz":
                return w[:-1]
            if _measure(w) == 1 and _cvc(w):
                return w + "e"
            return w
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _replace_step(w: str, rules, min_m: int) -> str:
    hit = _longest(w, rules)
    if hit is None:
        return w
    suf, rep = hit
    stem = w[: -len(suf)]
    if _measure(stem) > min_m:
        return stem + rep
    return w


def _step4(w: str) -> str:
    suf = _longest(w, _STEP4)
    if suf is None:
        return w
    stem = w[: -len(suf)]
    if _measure(stem) <= 1:
        return w
    if suf == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    if _measure(w) > 1 and _double_cons(w) and w.endswith("l"):
        w = w[:-1]
    return w


def porter_stem(token: str) -> str:
    """Stem one token by the original Porter (1980) algorithm, steps 1a to 5b.

    The token is lower-cased first; tokens of two characters or fewer are returned as is.
    """
    w = token.lower()
    if len(w) <= 2:
        return w
    w = _step1ab(w)
    w = _step1c(w)
    w = _replace_step(w, _STEP2, 0)
    w = _replace_step(w, _STEP3, 0)
    w = _step4(w)
    return _step5(w)


_STEM_CACHE: dict[str, str] = {}
_STEM_CACHE_LIMIT = 200_000


def _cached_stem(token: str) -> str:
    hit = _STEM_CACHE.get(token)
    if hit is None:
        if len(_STEM_CACHE) >= _STEM_CACHE_LIMIT:
            _STEM_CACHE.clear()
        hit = _STEM_CACHE[token] = porter_stem(token)
    return hit


def stem_tokens(tokens):
    """Stem a token list; tokens of two characters or fewer stay as they are."""
    if tokens is None:
        return None
    return [t if len(t) <= 2 else _cached_stem(t) for t in tokens]


@pandas_udf(StringType())
def unescape_udf(texts: pd.Series) -> pd.Series:
    return texts.map(unescape_one, na_action="ignore")


@pandas_udf(ArrayType(StringType()))
def stem_udf(token_lists: pd.Series) -> pd.Series:
    return token_lists.map(lambda toks: None if toks is None else stem_tokens(list(toks)))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
