"""Dataset statistics and reports. Every report is one or two grouped aggregations whose
measures share a single pass; results are small tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewprep.config import PrepConfig
from reviewprep.functions.numeric import nan_to_null
from reviewprep.functions.text import clean_text_from_config, code_points
from reviewprep.functions.time import epoch_ms
from reviewprep.session import small_values


def rating_histogram(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compact JSON text {"1.0": n, ...} of non-missing ratings per group, ascending by value."""
    g = list(group_cols)
    r = nan_to_null(F.col("rating"))
    counts = (df.select(*g, r.alias("_r")).filter(F.col("_r").isNotNull())
              .groupBy(*g, "_r").agg(F.count(F.lit(1)).alias("_n")))
    entries = F.array_sort(F.collect_list(F.struct("_r", "_n")))
    as_map = F.map_from_entries(F.transform(entries, lambda e: F.struct(
        e["_r"].cast("string"), e["_n"])))
    return counts.groupBy(*g).agg(F.to_json(as_map).alias("rating_histogram"))


def _sparsity(rows: Column, users: Column, items: Column) -> Column:
    denom = users.cast("double") * items.cast("double")
    return F.when(denom > 0, F.lit(1.0) - rows.cast("double") / denom)


def dataset_summary(df: DataFrame, cfg: PrepConfig | None = None) -> DataFrame:
    """One row: rows, users, items, sparsity, mean rating, rating counts, mean cleaned text
    length, time range and the sorted category list (each part only when its column exists)."""
    cfg = cfg or PrepConfig()
    aggs = [
        F.count(F.lit(1)).alias("total_interactions"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("parent_asin").alias("unique_items"),
        F.avg(nan_to_null(F.col("rating"))).alias("avg_rating"),
    ]
    if "text" in df.columns:
        clean = F.col("text_clean") if "text_clean" in df.columns else clean_text_from_config(F.col("text"), cfg)
        aggs.append(F.avg(code_points(clean)).cast("double").alias("avg_text_length"))
    if "timestamp" in df.columns:
        ts = F.timestamp_millis(epoch_ms(F.col("timestamp"), cfg.time_unit))
        aggs += [F.min(ts).alias("min_datetime"), F.max(ts).alias("max_datetime")]
    if "category" in df.columns:
        aggs.append(F.sort_array(F.collect_set("category")).alias("categories"))
    main = df.agg(*aggs).withColumn("sparsity", _sparsity(
        F.col("total_interactions"), F.col("unique_users"), F.col("unique_items")))
    hist = rating_histogram(df).withColumn("_one", F.lit(1))
    out = main.withColumn("_one", F.lit(1)).join(hist, "_one").drop("_one")
    order = ["total_interactions", "unique_users", "unique_items", "sparsity", "avg_rating",
             "rating_histogram", "avg_text_length", "min_datetime", "max_datetime", "categories"]
    return out.select(*[c for c in order if c in out.columns])


def density_stats(df: DataFrame, category_col: str = "category") -> DataFrame:
    """Per category and overall (category null): rows, users, items, sparsity, rows per user
    and per item. Overall distinct counts are across categories, not sums."""
    agg = df.rollup(category_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("parent_asin").alias("items"),
        F.grouping(category_col).alias("_g"))
    return agg.select(
        F.when(F.col("_g") == 0, F.col(category_col)).alias(category_col),
        "rows", "users", "items",
        _sparsity(F.col("rows"), F.col("users"), F.col("items")).alias("sparsity"),
        F.try_divide(F.col("rows").cast("double"), F.col("users")).alias("avg_user_interactions"),
        F.try_divide(F.col("rows").cast("double"), F.col("items")).alias("avg_item_interactions"))


def rating_distribution(df: DataFrame, category_col: str = "category") -> DataFrame:
    """Rows per non-missing rating with their share of all rows (missing ratings included in
    the denominator), per category and for the whole table (category null)."""
    d = df.select(F.col(category_col), nan_to_null(F.col("rating")).alias("rating"))
    agg = d.cube(category_col, "rating").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping(category_col).alias("_gc"),
        F.grouping("rating").alias("_gr"))
    totals = agg.filter(F.col("_gr") == 1).select(
        F.col(category_col).alias("_tc"), F.col("_gc").alias("_tgc"), F.col("rows").alias("_total"))
    detail = agg.filter((F.col("_gr") == 0) & F.col("rating").isNotNull())
    joined = detail.join(totals, (detail["_gc"] == totals["_tgc"])
                         & detail[category_col].eqNullSafe(totals["_tc"]))
    return joined.select(
        F.when(F.col("_gc") == 0, F.col(category_col)).alias(category_col), "rating", "rows",
        (F.col("rows") / F.col("_total")).alias("share"))


def category_counts(df: DataFrame, category_col: str = "category") -> DataFrame:
    """Rows per category with position 1 for the largest, ties by name.

    The position window has no partitioning, so one task orders the aggregate: one row per
    category, a dimension of tens to thousands of values, never the review rows.
    """
    counts = df.groupBy(category_col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc(category_col))
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def degree_stats(df: DataFrame, user_col: str = "user_id", item_col: str = "parent_asin") -> DataFrame:
    """Mean, min, max and sample std of rows per user and per item (null keys ignored)."""
    def one(entity, key):
        deg = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("d"))
        return deg.agg(F.avg("d").alias("avg_interactions"), F.min("d").alias("min_interactions"),
                       F.max("d").alias("max_interactions"),
                       F.stddev_samp("d").alias("std_interactions")).select(
            F.lit(entity).alias("entity"), "*")
    return one("user", user_col).unionByName(one("item", item_col))


def metadata_coverage(reviews: DataFrame, meta: DataFrame, category_col: str = "category",
                      item_col: str = "parent_asin") -> DataFrame:
    """Per category: reviewed products, those with metadata, and those with repeated metadata."""
    reviewed = reviews.select(category_col, item_col).filter(F.col(item_col).isNotNull()).distinct()
    records = meta.groupBy(item_col).agg(F.count(F.lit(1)).alias("_m"))
    joined = reviewed.join(records, item_col, "left")
    out = joined.groupBy(category_col).agg(
        F.count(F.lit(1)).alias("reviewed_items"),
        F.count_if(F.col("_m") >= 1).alias("with_metadata"),
        F.count_if(F.col("_m") >= 2).alias("with_repeated_metadata"))
    present = reviews.select(category_col).distinct()
    out = present.join(out, category_col, "left").fillna(0, ["reviewed_items", "with_metadata",
                                                            "with_repeated_metadata"])
    return out.withColumn("coverage", F.try_divide(F.col("with_metadata").cast("double"),
                                                   F.col("reviewed_items")))


def text_filter_report(df: DataFrame, cfg: PrepConfig | None = None,
                       category_col: str = "category") -> DataFrame:
    """Per category: how many rows the cleaned-length filter keeps, and why it drops the rest."""
    cfg = cfg or PrepConfig()
    n = code_points(clean_text_from_config(F.col("text"), cfg))
    d = df.select(category_col, n.alias("_len"))
    out = d.groupBy(category_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_len") == 0).alias("empty_after_cleaning"),
        F.count_if((F.col("_len") >= 1) & (F.col("_len") < cfg.min_text_length)).alias("too_short"),
        F.count_if(F.col("_len") > cfg.max_text_length).alias("too_long"),
        F.count_if(F.col("_len").between(cfg.min_text_length, cfg.max_text_length)).alias("kept"))
    return out.withColumn("kept_share", F.col("kept") / F.col("rows"))


def approx_cardinality(df: DataFrame, category_col: str = "category", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users and items per category and overall (category null)."""
    agg = df.rollup(category_col).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.approx_count_distinct("parent_asin", rsd).cast("double").alias("approx_items"),
        F.grouping(category_col).alias("_g"))
    return agg.select(F.when(F.col("_g") == 0, F.col(category_col)).alias(category_col),
                      "approx_users", "approx_items")


def approx_length_quantiles(df: DataFrame, category_col: str = "category",
                            accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of raw text length per category (rank error 1/accuracy)."""
    n = F.length(F.col("text"))
    q = F.percentile_approx(n, [0.5, 0.9], accuracy)
    out = df.groupBy(category_col).agg(F.count("text").alias("texts"), q.alias("_q"))
    return out.select(category_col, "texts", F.col("_q")[0].cast("bigint").alias("median_length"),
                      F.col("_q")[1].cast("bigint").alias("p90_length"))


def category_profile(df: DataFrame, category_col: str = "category") -> DataFrame:
    """Per category, unsampled: rows, distinct users and items, mean rating, rating counts, and
    mean, exact median and sample std of raw text length (null texts skipped).

    The exact median keeps a count per distinct length and merges partial maps, so its state
    is bounded by the number of distinct lengths, not by the rows of a large category.
    """
    length = F.length(F.col("text"))
    main = df.groupBy(category_col).agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.count_distinct("user_id").alias("num_unique_users"),
        F.count_distinct("parent_asin").alias("num_unique_items"),
        F.avg(nan_to_null(F.col("rating"))).alias("avg_rating"),
        F.avg(length).cast("double").alias("text_length_mean"),
        F.median(length).cast("double").alias("text_length_median"),
        F.stddev_samp(length).alias("text_length_std"))
    hist = rating_histogram(df, [category_col])
    out = main.join(hist, category_col, "left").withColumn(
        "rating_histogram", F.coalesce(F.col("rating_histogram"), F.lit("{}")))
    return out.select(category_col, "num_reviews", "num_unique_users", "num_unique_items",
                      "avg_rating", "rating_histogram", "text_length_mean", "text_length_median",
                      "text_length_std")


def stage_report(spark: SparkSession, stages: list[tuple[str, int]]) -> DataFrame:
    """Rows after each stage with percentages of the input and of the previous stage."""
    rows = []
    first = stages[0][1] if stages else 0
    prev = None
    for i, (name, n) in enumerate(stages, start=1):
        pct_in = 100.0 * n / first if first else None
        pct_prev = (100.0 * n / prev if prev else None) if prev is not None else None
        rows.append((i, name, int(n), pct_in, pct_prev))
        prev = n
    return spark.createDataFrame(
        rows, "step int, stage string, rows bigint, pct_of_input double, pct_of_previous double")


def group_graph_stats(edges: DataFrame, roster: DataFrame, group_col: str = "category",
                      user_col: str = "user_id", item_col: str = "parent_asin") -> DataFrame:
    """Rows, distinct users and distinct items per group; groups of ``roster`` without rows get
    zeros. The roster is unioned in as weightless rows, so no join is needed."""
    w = edges.select(group_col, user_col, item_col, F.lit(1).alias("_w"))
    empty = roster.select(group_col, F.lit(None).cast("string").alias(user_col),
                          F.lit(None).cast("string").alias(item_col), F.lit(0).alias("_w"))
    return w.unionByName(empty).groupBy(group_col).agg(
        F.sum("_w").cast("bigint").alias("rows"),
        F.count_distinct(user_col).alias("users"),
        F.count_distinct(item_col).alias("products"))


def round_changes(per_round: DataFrame, group_col: str = "category") -> DataFrame:
    """Add ``rows_removed`` (against the previous round) and ``stable`` (the round removed
    nothing) to per-round group statistics. Each group has one row per round, so the window
    holds a handful of rows."""
    w = Window.partitionBy(group_col).orderBy("round")
    removed = F.coalesce(F.lag("rows").over(w) - F.col("rows"), F.lit(0)).cast("bigint")
    return (per_round.withColumn("rows_removed", removed)
            .withColumn("stable", (F.col("round") > 0) & (F.col("rows_removed") == 0)))


def cold_start_report(df: DataFrame, scheme: str, split_col: str = "split", train_label: str = "train",
                      user_col: str = "user_id", item_col: str = "parent_asin") -> DataFrame:
    """Per non-train split and entity (user, product): distinct entities, those never seen in the
    train split, and the rows they carry.

    One aggregation per entity builds a per-key row with its row count in each split (partial
    aggregation, so a key holding a third of all rows is combined map-side); a second
    aggregation counts keys per split. Nothing is joined.
    """
    evals = sorted(s for s in small_values(df, split_col) if s is not None and s != train_label)
    if not evals:
        raise ValueError(f"no split other than {train_label!r} in column {split_col!r}")

    def one(entity: str, key: str) -> DataFrame:
        per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.count_if(F.col(split_col) == train_label).alias("_train"),
            *[F.count_if(F.col(split_col) == s).alias(f"_n{i}") for i, s in enumerate(evals)])
        cold = F.col("_train") == 0
        measures = []
        for i in range(len(evals)):
            n = F.col(f"_n{i}")
            measures += [F.count_if(n > 0).alias(f"_e{i}"), F.count_if((n > 0) & cold).alias(f"_c{i}"),
                         F.coalesce(F.sum(n), F.lit(0)).alias(f"_r{i}"),
                         F.coalesce(F.sum(F.when(cold, n).otherwise(0)), F.lit(0)).alias(f"_cr{i}")]
        per_split = F.array(*[F.struct(
            F.lit(s).alias("split"), F.col(f"_e{i}").alias("entities"), F.col(f"_c{i}").alias("cold_entities"),
            F.col(f"_r{i}").cast("bigint").alias("rows"), F.col(f"_cr{i}").cast("bigint").alias("cold_rows"))
            for i, s in enumerate(evals)])
        return per_key.agg(*measures).select(F.inline(per_split)).select(
            F.lit(scheme).alias("scheme"), "split", F.lit(entity).alias("entity"), "entities",
            "cold_entities", "rows", "cold_rows")

    out = one("user", user_col).unionByName(one("product", item_col))
    return (out.withColumn("cold_entity_share", F.try_divide(F.col("cold_entities").cast("double"), F.col("entities")))
            .withColumn("cold_row_share", F.try_divide(F.col("cold_rows").cast("double"), F.col("rows"))))


def duplicate_edit_report(df: DataFrame, category_col: str = "category", user_col: str = "user_id",
                          item_col: str = "parent_asin", order_col: str = "review_id") -> DataFrame:
    """Per category: pairs delivered more than once, and how often a later row carries a
    different rating than the pair's first row (smallest ``order_col``).

    Two aggregations, both combined map-side: rows per (pair, rating value) with the earliest
    row of that value, then per pair the row count and the size of the first row's value group.
    Later rows whose rating differs from the first = pair rows - that group's rows. A missing
    rating differs from any value; NaN equals NaN.
    """
    keys = [category_col, user_col, item_col]
    by_value = (df.select(*keys, order_col, F.col("rating").alias("_r"))
                .groupBy(*keys, "_r").agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first")))
    pairs = by_value.groupBy(*keys).agg(
        F.sum("_n").alias("_rows"),
        F.min_by("_n", "_first").alias("_same_as_first"),
        F.count(F.lit(1)).alias("_values"))
    changed = F.col("_rows") - F.col("_same_as_first")
    out = pairs.groupBy(category_col).agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("_rows") > 1).alias("repeated_pairs"),
        F.sum(F.col("_rows") - 1).alias("later_rows"),
        F.count_if(F.col("_values") > 1).alias("pairs_rating_changed"),
        F.sum(changed).alias("later_rows_rating_changed"))
    return (out.withColumn("changed_pair_share", F.try_divide(F.col("pairs_rating_changed").cast("double"),
                                                              F.col("repeated_pairs")))
            .withColumn("changed_row_share", F.try_divide(F.col("later_rows_rating_changed").cast("double"),
                                                          F.col("later_rows"))))


def _figures(df: DataFrame, section: str | Column, names: Sequence[str]) -> DataFrame:
    """One row (section, name, value) for each of the columns ``names``; a null figure keeps its row."""
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for n in names])
    return df.select((F.lit(section) if isinstance(section, str) else section).alias("section"), F.inline(pairs))


def interaction_report(rows: DataFrame) -> DataFrame:
    """Size, sparsity, ratings, categories and activity of an interaction table as (section, name, value).

    Ratings are counted once per category and value, so every figure but the activity comes from
    that small table. Percentages are shares of all rows, those without a rating included.
    """
    counts = rows.groupBy("category", nan_to_null(F.col("rating")).alias("rating")).agg(F.count(F.lit(1)).alias("n"))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_interactions"),
                      F.try_divide(F.sum(F.col("rating") * F.col("n")), F.sum(F.when(F.col("rating").isNotNull(), F.col("n"))))
                      .alias("avg_rating"))
    keys = rows.agg(F.count_distinct("user_id").alias("unique_users"), F.count_distinct("parent_asin").alias("unique_items"))
    dataset = size.crossJoin(keys).withColumn("sparsity", _sparsity(
        F.col("total_interactions"), F.col("unique_users"), F.col("unique_items")))
    ratings = (counts.filter(F.col("rating").isNotNull()).groupBy("rating").agg(F.sum("n").alias("rating_rows"))
               .crossJoin(size.select("total_interactions")))
    name = F.col("rating").cast("string").alias("name")
    activity = ["avg_interactions", "min_interactions", "max_interactions", "std_interactions"]
    parts = [
        _figures(dataset, "dataset", ["total_interactions", "unique_users", "unique_items", "sparsity", "avg_rating"]),
        counts.groupBy("category").agg(F.sum("n").cast("double").alias("value")).select(
            F.lit("category").alias("section"), F.col("category").alias("name"), "value"),
        ratings.select(F.lit("rating").alias("section"), name, F.col("rating_rows").cast("double").alias("value")),
        ratings.select(F.lit("rating_pct").alias("section"), name,
                       (100.0 * F.col("rating_rows") / F.col("total_interactions")).alias("value")),
        _figures(degree_stats(rows), F.col("entity"), activity),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dense_set_report(kcore: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per category whether its ready-made dense set loads, why not, and how dense it is.

    A category the catalog does not offer is rejected; one without rows or with a timestamp that is
    no whole number fails, but still shows its figures.
    """
    bad = ~F.coalesce(F.col("timestamp").cast("string").rlike(r"^\s*[+-]?[0-9]+\s*\z"), F.lit(False))
    stats = kcore.filter(F.col("split").isin("train", "valid", "test")).groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad_timestamps"),
        F.count_distinct("user_id").alias("users"), F.count_distinct("parent_asin").alias("items"))
    offered = catalog.groupBy("category").agg(F.coalesce(F.bool_or("has_kcore"), F.lit(False)).alias("offered"))
    names = catalog.select("category").union(kcore.select("category")).distinct()
    counted = ["rows", "bad_timestamps", "users", "items"]
    d = names.join(offered, "category", "left").join(stats, "category", "left").fillna(0, counted).fillna(False, ["offered"])
    message = (F.when(~F.col("offered"), "the catalog offers no dense set")
               .when(F.col("rows") == 0, "no rows")
               .when(F.col("bad_timestamps") > 0, F.concat("bad_timestamps", F.lit(" timestamps are no whole numbers"))))
    figures = {c: F.col(c) for c in counted} | {
        "sparsity": _sparsity(F.col("rows"), F.col("users"), F.col("items")),
        "avg_user_interactions": F.try_divide(F.col("rows").cast("double"), F.col("users")),
        "avg_item_interactions": F.try_divide(F.col("rows").cast("double"), F.col("items"))}
    status = F.when(~F.col("offered"), "rejected").when(message.isNotNull(), "failed").otherwise("loaded")
    return d.select("category", status.alias("status"), message.alias("message"),
                    *[F.when(F.col("offered"), c).alias(n) for n, c in figures.items()])
