"""The corpus pipeline: what each stage keeps, changes and hands on."""

import corpus_pipeline as pipeline

# Made-up documents; the credential was never valid.
ROWS = [(1, "the small cat sat on the old mat near the door", "en", "a", 0), (2, None, None, "a", 0), (3, "12 34", "en", None, 0),
        (4, "the small cat sat on the old mat near the door", "en", "b", 0), (5, "a note with secret=abcdefgh12 inside", None, None, 0)]


def test_stages_take_effect(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = docs.collect()
    assert {r["doc_id"] for r in kept["language ID"]} == {1, 4, 5}
    assert {r["doc_id"] for r in kept["near duplicates"]} == {1, 5}
    assert {r["doc_id"]: r["text"] for r in kept["secrets"]}[5] == "a note with [assign] inside"
    assert all(r["n_chars"] == len(r["text"]) for r in kept["secrets"])
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r["n_words"] for r in packed) == sum(len(r["text"].split()) for r in kept["source mix"])


def test_one_of_near_copies_stays_whatever_their_ids(spark, tmp_path):
    cat, dog = "the small cat sat on the old mat near the door", "a large dog ran over seven green hills last summer"
    docs = spark.createDataFrame([(1, cat), (1, cat), (None, cat), (1, dog), (None, dog)], "doc_id long, text string")
    kept = pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(r["text"] for r in kept) == [dog, cat]


def test_texts_stay_when_no_language_is_labelled(spark, tmp_path):
    docs = spark.createDataFrame([(1, "the small cat", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    kept = pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()
    assert [(r["doc_id"], r["lang"]) for r in kept] == [(1, "und")]


def test_pipeline_over_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
