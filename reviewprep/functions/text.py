"""Review text cleaning as composable ``Column`` expressions.

Regex classes are written so that Java's engine matches exactly what Python's Unicode-aware
``\\w`` and ``\\s`` match: word characters are Unicode letters, numbers and ``_``; whitespace
is tab to carriage return, U+001C to U+001F, U+0085 and Unicode category Z.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewprep.functions import pyudf

WORD_CLASS = r"\p{L}\p{N}_"
SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"
SENTENCE_PUNCT = ".!?,;:"

TAG_PATTERN = r"<[^>]+>"
URL_PATTERNS = {
    "full": r"https?://[!$-_a-z]+",
    "prefix": r"https?://[!$-_a-z]",
}
SPECIAL_PATTERN = f"[^{WORD_CLASS}{SPACE_CLASS}{SENTENCE_PUNCT}]"
SPACE_RUN_PATTERN = f"[{SPACE_CLASS}]+"
BLANK_PATTERN = f"^[{SPACE_CLASS}]*$"
TOKEN_PATTERN = f"[{WORD_CLASS}]+|[{SENTENCE_PUNCT}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unescape_html(c) -> Column:
    """Decode HTML5 character references once. Only texts containing '&' reach Python."""
    c = _col(c)
    return F.coalesce(pyudf.unescape_udf(F.when(c.contains("&"), c)), c)


def strip_tags(c) -> Column:
    """Delete every ``<...>`` tag, inserting nothing: ``a<br>b`` gives ``ab``."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def strip_urls(c, mode: str = "full") -> Column:
    """Delete lower-case http(s) links; ``mode='prefix'`` removes the scheme and one character."""
    if mode not in URL_PATTERNS:
        raise ValueError(f"url mode must be one of {sorted(URL_PATTERNS)}, got {mode!r}")
    return F.regexp_replace(_col(c), URL_PATTERNS[mode], "")


def strip_special(c) -> Column:
    """Replace each character that is not a word character, whitespace or . ! ? , ; : by a space."""
    return F.regexp_replace(_col(c), SPECIAL_PATTERN, " ")


def normalize_whitespace(c) -> Column:
    """Collapse whitespace runs to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), SPACE_RUN_PATTERN, " "))


def is_blank(c) -> Column:
    """True for null, '' and whitespace-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def tokenize(c) -> Column:
    """Word runs and single sentence-punctuation marks, in order; '' gives an empty list."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def english_stop_words() -> list[str]:
    """Spark ML's default English stop list (181 function words)."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def remove_stopwords(tokens, stop_words: list[str] | None = None) -> Column:
    """Drop tokens whose lower-case form is a stop word; order and repeats of the rest kept."""
    words = stop_words or english_stop_words()
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def stem_words(tokens) -> Column:
    """Porter-stem every token longer than two characters."""
    return pyudf.stem_udf(_col(tokens))


def clean_text(
    c,
    *,
    remove_html: bool = True,
    remove_urls: bool = True,
    url_mode: str = "full",
    lowercase: bool = True,
    remove_special_chars: bool = True,
    remove_stop_words: bool = False,
    stem: bool = False,
    stop_words: list[str] | None = None,
) -> Column:
    """The full cleaning chain; never null (null input gives '')."""
    out = F.coalesce(_col(c).cast("string"), F.lit(""))
    if remove_html:
        out = strip_tags(unescape_html(out))
    if remove_urls:
        out = strip_urls(out, url_mode)
    if lowercase:
        out = F.lower(out)
    if remove_special_chars:
        out = strip_special(out)
    out = normalize_whitespace(out)
    if remove_stop_words or stem:
        toks = tokenize(out)
        if remove_stop_words:
            toks = remove_stopwords(toks, stop_words)
        if stem:
            toks = stem_words(toks)
        out = F.array_join(toks, " ")
    return out


def clean_text_from_config(c, cfg) -> Column:
    return clean_text(
        c,
        remove_html=cfg.remove_html,
        remove_urls=cfg.remove_urls,
        url_mode=cfg.url_mode,
        lowercase=cfg.lowercase,
        remove_special_chars=cfg.remove_special_chars,
        remove_stop_words=cfg.remove_stopwords,
        stem=cfg.stem_words,
    )


def code_points(c) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts characters, not bytes)."""
    return F.length(_col(c))


def word_count(c) -> Column:
    """Maximal runs of non-space characters; 0 for ''."""
    return F.regexp_count(_col(c), F.lit("[^ ]+"))
