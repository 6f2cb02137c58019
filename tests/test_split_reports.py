"""The cold-start report agrees with a plain-Python count over the same split assignment."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewprep.jobs import reports as report_jobs
from reviewprep.operators import reports


def brute_cold_start(rows, scheme):
    """rows: (user, product, split). Returns {(scheme, split, entity): (entities, cold, rows, cold_rows)}."""
    out = {}
    for entity, pos in (("user", 0), ("product", 1)):
        train = {r[pos] for r in rows if r[2] == "train" and r[pos] is not None}
        by_split = defaultdict(lambda: defaultdict(int))
        for r in rows:
            if r[pos] is not None and r[2] not in (None, "train"):
                by_split[r[2]][r[pos]] += 1
        labels = {r[2] for r in rows if r[2] not in (None, "train")}
        for s in labels:
            keys = by_split[s]
            cold = [k for k in keys if k not in train]
            out[(scheme, s, entity)] = (len(keys), len(cold), sum(keys.values()), sum(keys[k] for k in cold))
    return out


rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["x", "y", None]),
                                   st.sampled_from(["train", "valid", "test", None])), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_cold_start_matches_brute_force(spark, rows):
    if not any(r[2] not in (None, "train") for r in rows):
        return
    df = spark.createDataFrame(rows, "user_id string, parent_asin string, split string")
    got = {(r["scheme"], r["split"], r["entity"]): (r["entities"], r["cold_entities"], r["rows"], r["cold_rows"])
           for r in reports.cold_start_report(df, "s").collect()}
    assert got == brute_cold_start(rows, "s")


def test_split_leakage_job_counts_every_evaluation_row(spark, sf001):
    out = report_jobs.split_leakage_report(spark, sf001).collect()
    assert {(r["scheme"], r["split"], r["entity"]) for r in out} == {
        (s, p, e) for s in ("temporal", "random") for p in ("valid", "test") for e in ("user", "product")}
    by_scheme = defaultdict(int)
    for r in out:
        assert 0 <= r["cold_entities"] <= r["entities"] and 0 <= r["cold_rows"] <= r["rows"]
        if r["entity"] == "user":
            by_scheme[r["scheme"]] += r["rows"]
    assert by_scheme["temporal"] == by_scheme["random"] > 0
