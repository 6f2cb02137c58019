"""Text-cleaning jobs over the review bodies."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewprep.functions import text as T
from reviewprep.jobs._common import CFG, reviews
from reviewprep.session import spread_rows


def _text_job(spark, data_dir, fn, out):
    r = spread_rows(reviews(spark, data_dir).select("review_id", "text"))
    return r.select("review_id", fn(F.col("text")).alias(out))


def clean_text(spark, data_dir):
    """The default cleaning chain."""
    return _text_job(spark, data_dir, lambda c: T.clean_text_from_config(c, CFG), "text_clean")


def unescape_html(spark, data_dir):
    """HTML5 character references decoded once."""
    return _text_job(spark, data_dir, T.unescape_html, "text_unescaped")


def strip_tags(spark, data_dir):
    """Entities decoded, then tags removed."""
    return _text_job(spark, data_dir, lambda c: T.strip_tags(T.unescape_html(c)), "text_untagged")


def strip_urls(spark, data_dir, url_mode="full"):
    """Lower-case http(s) links removed from the raw text."""
    return _text_job(spark, data_dir, lambda c: T.strip_urls(c, url_mode), "text_no_urls")


URLS_REMOVED_SQL = """SELECT review_id, regexp_replace(text, 'https?://[!$-_a-z]+', '', 'g') AS text_no_urls FROM reviews"""


def strip_special(spark, data_dir):
    """Symbols replaced by spaces in the raw text."""
    return _text_job(spark, data_dir, T.strip_special, "text_plain")


SYMBOLS_REPLACED_SQL = r"""SELECT review_id,
  regexp_replace(text, '[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}.!?,;:]', ' ', 'g') AS text_plain FROM reviews"""


def tokenize_text(spark, data_dir):
    """Word and punctuation tokens of the cleaned text."""
    return _text_job(spark, data_dir, lambda c: T.tokenize(T.clean_text_from_config(c, CFG)), "tokens")


def remove_stopwords(spark, data_dir):
    """Tokens without English stop words."""
    toks = tokenize_text(spark, data_dir)
    kept = toks.withColumn("tokens_kept", T.remove_stopwords(F.col("tokens")))
    return kept.select("review_id", "tokens_kept", F.array_join("tokens_kept", " ").alias("text_kept"))


def stem_words(spark, data_dir):
    """Porter stems of the tokens."""
    toks = tokenize_text(spark, data_dir)
    stems = toks.withColumn("stems", T.stem_words(F.col("tokens")))
    return stems.select("review_id", "stems", F.array_join("stems", " ").alias("text_stemmed"))
