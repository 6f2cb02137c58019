"""Text jobs against the plain-Python statement of the cleaning rules."""

import duckdb
import pytest
from pyspark.sql import functions as F

from reviewprep.functions import pyudf
from reviewprep.functions import text as T
from reviewprep.jobs import features, reports, text
from tests import brute


@pytest.fixture(scope="module")
def raw(sf001):
    return duckdb.sql(f"SELECT review_id, text, title, category FROM '{sf001}/reviews.parquet'").fetchall()


def _by_id(df, col):
    return {r["review_id"]: r[col] for r in df.collect()}


def test_clean_text_matches_python(spark, sf001, raw):
    got = _by_id(text.clean_text(spark, sf001), "text_clean")
    bad = [(rid, t, got[rid], brute.clean_text(t)) for rid, t, _, _ in raw if got[rid] != brute.clean_text(t)]
    assert not bad, bad[:3]


def test_unescape_and_strip_tags_match_python(spark, sf001, raw):
    import html
    import re
    un = _by_id(text.unescape_html(spark, sf001), "text_unescaped")
    tags = _by_id(text.strip_tags(spark, sf001), "text_untagged")
    for rid, t, _, _ in raw:
        want = None if t is None else html.unescape(t)
        assert un[rid] == want
        assert tags[rid] == (None if t is None else re.sub(r"<[^>]+>", "", want))


def test_tokens_stopwords_and_stems(spark, sf001, raw):
    toks = _by_id(text.tokenize_text(spark, sf001), "tokens")
    kept = _by_id(text.remove_stopwords(spark, sf001), "tokens_kept")
    stems = _by_id(text.stem_words(spark, sf001), "stems")
    stop = set(T.english_stop_words())
    for rid, t, _, _ in raw:
        want = brute.tokens(brute.clean_text(t))
        assert list(toks[rid]) == want
        assert list(kept[rid]) == [w for w in want if w.lower() not in stop]
        assert list(stems[rid]) == [w if len(w) <= 2 else pyudf.porter_stem(w) for w in want]


def test_text_and_title_features(spark, sf001, raw):
    tf = {r["review_id"]: r for r in text_features_rows(spark, sf001)}
    ti = {r["review_id"]: r for r in features.title_features(spark, sf001).collect()}
    for rid, t, title, _ in raw:
        c = brute.clean_text(t)
        row = tf[rid]
        assert (row["text_length"], row["word_count"]) == (len(c), brute.word_count(c))
        if t is None:
            assert row["exclamation_count"] is None and row["caps_ratio"] is None
        else:
            assert row["exclamation_count"] == t.count("!") and row["question_count"] == t.count("?")
            caps = sum(1 for ch in t if "A" <= ch <= "Z")
            assert row["caps_ratio"] == pytest.approx(caps / max(len(t), 1))
        ct = brute.clean_text(title)
        assert (ti[rid]["title_clean"], ti[rid]["title_length"], ti[rid]["title_word_count"]) == (
            ct, len(ct), brute.word_count(ct))


def text_features_rows(spark, sf001):
    return features.text_features(spark, sf001).collect()


def test_text_filter_report(spark, sf001, raw):
    got = {r["category"]: r for r in reports.text_filter_report(spark, sf001).collect()}
    want = {}
    for _, t, _, cat in raw:
        n = len(brute.clean_text(t))
        w = want.setdefault(cat, [0, 0, 0, 0, 0])
        w[0] += 1
        w[1 if n == 0 else 2 if n < 10 else 3 if n > 2000 else 4] += 1
    for cat, (rows, empty, short, long_, kept) in want.items():
        r = got[cat]
        assert (r["rows"], r["empty_after_cleaning"], r["too_short"], r["too_long"], r["kept"]) == (
            rows, empty, short, long_, kept)
        assert r["kept_share"] == pytest.approx(kept / rows)


@pytest.mark.parametrize("word,stem", [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "ti"), ("caress", "caress"), ("cats", "cat"),
    ("feed", "feed"), ("agreed", "agre"), ("plastered", "plaster"), ("bled", "bled"), ("motoring", "motor"),
    ("sing", "sing"), ("conflated", "conflat"), ("troubled", "troubl"), ("sized", "size"), ("hopping", "hop"),
    ("tanned", "tan"), ("falling", "fall"), ("hissing", "hiss"), ("fizzed", "fizz"), ("failing", "fail"),
    ("filing", "file"), ("happy", "happi"), ("sky", "sky"), ("relational", "relat"), ("conditional", "condit"),
    ("rational", "ration"), ("valenci", "valenc"), ("digitizer", "digit"), ("conformabli", "conform"),
    ("radicalli", "radic"), ("differentli", "differ"), ("vileli", "vile"), ("analogousli", "analog"),
    ("vietnamization", "vietnam"), ("predication", "predic"), ("operator", "oper"), ("feudalism", "feudal"),
    ("decisiveness", "decis"), ("hopefulness", "hope"), ("callousness", "callous"), ("formaliti", "formal"),
    ("sensitiviti", "sensit"), ("sensibiliti", "sensibl"), ("triplicate", "triplic"), ("formative", "form"),
    ("formalize", "formal"), ("electriciti", "electr"), ("electrical", "electr"), ("hopeful", "hope"),
    ("goodness", "good"), ("revival", "reviv"), ("allowance", "allow"), ("inference", "infer"),
    ("airliner", "airlin"), ("gyroscopic", "gyroscop"), ("adjustable", "adjust"), ("defensible", "defens"),
    ("irritant", "irrit"), ("replacement", "replac"), ("adjustment", "adjust"), ("dependent", "depend"),
    ("adoption", "adopt"), ("homologou", "homolog"), ("communism", "commun"), ("activate", "activ"),
    ("angulariti", "angular"), ("homologous", "homolog"), ("effective", "effect"), ("bowdlerize", "bowdler"),
    ("probate", "probat"), ("rate", "rate"), ("cease", "ceas"), ("controll", "control"), ("roll", "roll"),
    ("running", "run"), ("runs", "run"), ("runner", "runner"),
])
def test_porter_examples(word, stem):
    assert pyudf.porter_stem(word) == stem


def test_clean_text_unit_cases(spark):
    # Texts at the limits of the rules: a tag never closed, tags inside a link, a link that ends the text, letters
    # outside ASCII next to symbols, and entities decoded once only.
    cases = [
        "1 < 2 <b x", "http://x.test/<i>p</i>/q z", "_ https://x.test", "ß±Ä=½", "a<br>b &amp;lt; &copy 2020 &#150; x",
        "Café olé\tdon't  HTTPS://X.com  ", None, "", "    ",
    ]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(T.clean_text(F.col("t"))).collect()]
    assert got == [brute.clean_text(c) for c in cases]
    assert got[:4] == ["1 2 b x", "z", "_", "ß ä ½"]
    prefix = df.select(T.strip_urls(F.col("t"), "prefix")).collect()[2][0]
    assert prefix == "_ .test"
    again = spark.createDataFrame([(g,) for g in got], "t string").select(T.clean_text(F.col("t"))).collect()
    assert [r[0] for r in again] == got
