"""From raw documents to packed training batches.

Each stage takes (spark, docs, data_dir) and returns what is left of ``docs``. ``run`` stores every stage's
result as Parquet before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.llm.language import UNDETERMINED, fit_language_model, language_columns
from reviewprep.llm.mixing import mix_sources, taken_texts
from reviewprep.llm.packing import pack
from reviewprep.llm.secret_scan import redact
from reviewprep.llm.simhash import near_duplicates
from reviewprep.llm.tables import small_side
from reviewprep.session import remove_scratch_table, write_scratch_table, write_temp_table

BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """From now on, hand texts to Python in batches of about ``BATCH_BYTES``. By default a batch may hold 64 MB, which
    each worker, and the executor beside it, would need several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language (no text or no letters), and fill in missing language labels.

    Without any labelled text no language is known; then every text with letters stays, as undetermined."""
    bound_batches(spark)
    model = fit_language_model(docs)
    found = language_columns(model, docs)["lang_pred"]
    # As a generated column it is computed once; a filter on a plain one would compute it again.
    found = docs.select("*", F.explode(F.array(found)).alias("_found"))
    lang = F.coalesce("lang", "_found").alias("lang")
    known = F.col("_found") != UNDETERMINED if model.languages else F.col("text").rlike(r"\p{L}")
    return found.filter(known).select(*[lang if c == "lang" else F.col(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies. Ids may repeat or be missing, so rows get numbers of their own."""
    bound_batches(spark)
    docs = write_temp_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(docs.select(F.col("_row").alias("doc_id"), "text"))
    extra = write_temp_table(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("extra")), "near-copies")
    return docs.join(small_side(extra), docs["_row"] == F.col("extra"), "left_anti").drop("_row")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; every document stays."""
    bound_batches(spark)
    return with_length(redact(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take words from each source towards its target; what is taken twice becomes two rows."""
    return with_length(taken_texts(mix_sources(docs)))


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the texts into sequences and put them into batches of similar length."""
    return pack(docs, with_text=True)


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``. A stage's table goes once the next one is stored."""
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for name, stage in STAGES:
        docs, path = write_scratch_table(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
        if before:
            remove_scratch_table(spark, before)
        before = path
    return docs
