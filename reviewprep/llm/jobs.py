"""Ready-to-run jobs over a folder of corpus tables: documents, embeddings and conversations.

Each takes (spark, data_dir), reads whole tables and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.llm.chat import rotate_perspectives
from reviewprep.llm.language import fit_language_model, identify_languages
from reviewprep.llm.language_model import score_documents
from reviewprep.llm.licenses import find_licenses
from reviewprep.llm.mixing import mix_sources
from reviewprep.llm.packing import pack
from reviewprep.llm.secret_scan import RULES, find_secrets
from reviewprep.llm.simhash import near_duplicates
from reviewprep.llm.token_files import read_documents, shard_starts, write_token_files
from reviewprep.llm.vector_search import encode_vectors, fit_encoder, nearest_codes, nearest_vectors, usable_vectors
from reviewprep.session import work_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(folds: int, fold: int = 2) -> Column:
    """Whether a document belongs to the fold kept from learning, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(4)))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each participant sees it, with loss masks."""
    return rotate_perspectives(read(spark, data_dir, "conversations"))


def nearest_binary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact ten nearest 64-bit codes of every twentieth embedding, against all."""
    vectors = usable_vectors(read(spark, data_dir, "embeddings"))
    encoder = fit_encoder(vectors)
    codes = encode_vectors(vectors, encoder) if encoder else vectors.selectExpr("id", "cast(null as long) as code")
    return nearest_codes(codes, "id % 20 = 0")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    mix = mix_sources(read(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's sequences with their length bucket and batch."""
    return pack(read(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts inside the documents."""
    return find_licenses(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one, by inner product."""
    return nearest_vectors(usable_vectors(read(spark, data_dir, "embeddings")), "id % 20 = 0")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked over steps of two bits at most."""
    return near_duplicates(read(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model learned from six sevenths of them."""
    scored = score_documents(read(spark, data_dir, "documents"), ~held_out(7))
    return scored.select("doc_id", held_out(7).alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three general kinds, a digest of their spans, and all spans."""
    found = find_secrets(read(spark, data_dir, "documents"))
    general = [r.kind for r in RULES[:3]]
    line = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in general],
                        F.sha2(line(F.filter("found", lambda s: s["kind"].isin(general))), 256).alias("base_sha256"),
                        line(F.col("found")).alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document lies in the token files of the corpus, read back from these files, with a checksum of its
    ids. ``tokenizer_dir`` (by default the environment's TOKENIZER_DIR) holds byte_bpe_50k.json."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = write_token_files(read(spark, data_dir, "documents"), work_path(spark, "tokens"), tokenizer)
    found = read_documents(shards).select("doc_id", "part", "shard", "inside", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return found.join(shard_starts(shards), ["part", "shard"]).select(
        "doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
