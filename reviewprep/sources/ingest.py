"""Landing raw inputs as typed Parquet.

JSON lines are parsed into Spark's VARIANT type; each declared field is then taken only
when its JSON type fits (numbers held in text are accepted for ``rating`` and ``timestamp``).
Lines that are empty, not JSON, or not a JSON object are quarantined with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewprep.functions.numeric import nan_to_null, parse_double, parse_long
from reviewprep.operators.quality import META_COLUMNS, missing_columns, validate_table
from reviewprep.session import materialize
from reviewprep.sources.sinks import write_partitioned, write_table

STRING_FIELDS = ("user_id", "parent_asin", "asin", "title", "text")
INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
REVIEW_JSON_COLUMNS = ("line_id", "category", "user_id", "parent_asin", "asin", "rating", "title",
                       "text", "images", "timestamp", "helpful_vote", "verified_purchase")


def _field(v: Column, name: str) -> tuple[Column, Column]:
    value = F.try_variant_get(v, f"$['{name}']", "variant")
    return value, F.schema_of_variant(value)


def _is_numeric(kind: Column) -> Column:
    return kind.isin(*INTEGRAL_TYPES, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL(")


def _is_integral(kind: Column) -> Column:
    return kind.isin(*INTEGRAL_TYPES) | kind.rlike(r"^DECIMAL\(\d+,0\)$")


def review_fields(v: Column) -> dict[str, Column]:
    """Typed review fields from a parsed JSON object; a wrongly typed field gives null."""
    out = {}
    for name in STRING_FIELDS:
        val, kind = _field(v, name)
        out[name] = F.when(kind == "STRING", F.try_variant_get(val, "$", "string"))
    val, kind = _field(v, "rating")
    out["rating"] = F.when(kind == "STRING", parse_double(F.try_variant_get(val, "$", "string"))).when(
        _is_numeric(kind), nan_to_null(F.try_variant_get(val, "$", "double")))
    val, kind = _field(v, "timestamp")
    out["timestamp"] = F.when(kind == "STRING", parse_long(F.try_variant_get(val, "$", "string"))).when(
        _is_integral(kind), F.try_variant_get(val, "$", "bigint"))
    val, kind = _field(v, "images")
    out["images"] = F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"),
                           F.try_variant_get(val, "$", "array<string>"))
    val, kind = _field(v, "helpful_vote")
    out["helpful_vote"] = F.when(_is_integral(kind), F.try_variant_get(val, "$", "bigint"))
    val, kind = _field(v, "verified_purchase")
    out["verified_purchase"] = F.when(kind == "BOOLEAN", F.try_variant_get(val, "$", "boolean"))
    return out


@dataclass
class ParsedLines:
    rows: DataFrame
    quarantine: DataFrame


def parse_review_json(lines: DataFrame, line_col: str = "line") -> ParsedLines:
    """Split raw lines into typed review rows and quarantined lines (line_id, category, reason)."""
    # The parser ignores text after a complete value. Inside both a list and an object, a line that holds
    # more than one value fails in at least one of them.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(line_col), F.lit("}")))
    v = F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))
    staged = lines.withColumn("_v", v).withColumn("_kind", F.schema_of_variant(F.col("_v")))
    ok = F.col("_v").isNotNull() & F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False))
    fields = review_fields(F.col("_v"))
    rows = staged.filter(ok).select("line_id", "category", *[fields[c].alias(c) for c in REVIEW_JSON_COLUMNS[2:]])
    reason = (F.when(F.col(line_col).isNull() | (F.trim(F.col(line_col)) == ""), "empty line")
              .when(F.col("_v").isNull(), "not valid JSON")
              .otherwise(F.concat(F.lit("not a JSON object: "), F.col("_kind"))))
    quarantine = staged.filter(~ok).select("line_id", "category", reason.alias("reason"))
    return ParsedLines(rows, quarantine)


@dataclass
class IngestResult:
    path: str
    quarantine_path: str
    validation: DataFrame
    schema: StructType

    def read(self, spark) -> DataFrame:
        """The landed rows; with their known schema a category named 007 stays text."""
        return spark.read.schema(self.schema).parquet(self.path)


# Upper bound on quarantined line ids broadcast to pick their lines out again (8 bytes each).
DEFAULT_BROADCAST_IDS = 2_000_000


def _unlanded_lines(lines: DataFrame, landed: DataFrame, categories: list, expected: int,
                    broadcast_ids: int) -> DataFrame | None:
    """The input lines whose line_id did not land in this run, or None when that is not exact.

    Only ids are shuffled: the lines' ids anti-joined with the ids landed in the categories this
    run replaced. The result is exact when every unlanded id belongs to a failed line, which holds
    exactly when their count equals lines minus landed rows (a repeated id shared by a landed and
    a failed line would lower it). The failed lines are then picked out by a broadcast of their
    ids, so no line travels through a shuffle.
    """
    landed_ids = landed.filter(F.col("category").isin(categories)).select("line_id")
    counted = Observation("unlanded_ids")
    ids = materialize(lines.select("line_id").join(landed_ids, "line_id", "left_anti")
                      .observe(counted, F.count(F.lit(1)).alias("n")))
    n = int(counted.get["n"])
    if n != expected or n > broadcast_ids:
        return None
    return lines.join(F.broadcast(ids), "line_id", "left_semi")


def ingest_review_json(lines: DataFrame, output_path: str, quarantine_path: str,
                       broadcast_ids: int = DEFAULT_BROADCAST_IDS) -> IngestResult:
    """Parse, quarantine and land typed reviews partitioned by category.

    Only the partitions of categories present in the input are replaced, so a rerun after a
    failure rewrites the same categories instead of landing them twice. The validation report
    warns; it never blocks landing.

    Every line is parsed once, for the landed rows. The quarantine comes from the lines whose id
    did not land, and only those are parsed again to name the reason; when that cannot be shown
    exact (repeated ids) or too many lines failed, all lines are parsed a second time instead.
    """
    conf, key = lines.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(key)
    conf.set(key, "true")  # an object that repeats a field name is still a complete object
    try:
        counted = Observation("input_lines")
        written = Observation("landed_rows")
        parsed = parse_review_json(lines.observe(counted, F.count(F.lit(1)).alias("lines")))
        # The categories written are gathered while writing; the set holds one entry per category.
        write_partitioned(parsed.rows.observe(written, F.collect_set("category").alias("categories"),
                                              F.count(F.lit(1)).alias("rows")),
                          output_path, "category")
        landed = lines.sparkSession.read.schema(parsed.rows.schema).parquet(output_path)
        cats = sorted(written.get["categories"] or [])
        expected = int(counted.get["lines"]) - int(written.get["rows"])
        failed = _unlanded_lines(lines, landed, cats, expected, broadcast_ids)
        source = lines if failed is None else failed
        write_table(parse_review_json(source).quarantine, quarantine_path)
        # Computed now: a later rerun replaces the landed files this report would read.
        validation = materialize(validate_table(landed.filter(F.col("category").isin(cats))))
    finally:
        conf.set(key, before)
    return IngestResult(output_path, quarantine_path, validation, parsed.rows.schema)


def ingest_item_metadata(meta: DataFrame, output_path: str) -> tuple[str, list[str]]:
    """Land product metadata unsampled and unchanged, after checking the required columns.

    Returns the path and the list of missing required columns (empty when the check passes).
    """
    missing = missing_columns(meta.columns, META_COLUMNS)
    write_table(meta, output_path)
    return output_path, missing
