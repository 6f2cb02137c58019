"""One catalog record per product, whatever the order and number of its scrapes."""

from reviewprep.operators.catalog import product_catalog

META = ("parent_asin string, main_category string, title string, average_rating double, rating_number long, "
        "features array<string>, description array<string>")
REVIEWS = "review_id long, parent_asin string, rating double"


def test_best_scrape_wins_and_reviews_count_once(spark):
    nan = float("nan")
    # Made-up products for the test.
    meta = [
        ("lamp", "Home", "Desk Lamp", 4.9, None, ["bright"], []),
        ("lamp", "Light", "Desk <b>Lamp</b>", 3.0, 7, ["dim", None], ["steel"]),
        ("lamp", "Light", "Old Lamp", nan, 7, [], []),
        ("rope", None, "b", nan, 2, [], []),
        ("rope", "Zoo", "a", None, 2, None, None),
        ("rope", "Yard", "a", None, 2, None, None),
        (None, "Home", "nobody", 5.0, 9, [], []),
    ]
    reviews = [(1, "lamp", 5.0), (1, "lamp", 5.0), (2, "lamp", nan), (3, "lamp", 9.0), (4, "kite", None), (5, None, 1.0)]
    want = {
        ("lamp", "Light", 3.0, 7, "desk lamp dim steel", 3, 7.0),
        ("rope", "Yard", None, 2, "a", 0, None),
        ("kite", "Unknown", None, None, "", 1, None),
    }
    for rows in (meta, meta[::-1]):
        found = product_catalog(spark.createDataFrame(rows, META), spark.createDataFrame(reviews, REVIEWS)).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_empty_tables_give_an_empty_catalog(spark):
    assert product_catalog(spark.createDataFrame([], META), spark.createDataFrame([], REVIEWS)).isEmpty()
