"""The corpus operators applied to the tables of a folder, each reduced to ids and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, text_bytes
from strata.llm.embeddings import embedding_groups
from strata.llm.exact import exact_groups
from strata.llm.filter_audit import filter_interactions
from strata.llm.language import detect_language, fit_languages
from strata.llm.licenses import scan_licenses
from strata.llm.packing import pack_documents
from strata.llm.passages import remove_repeated_passages
from strata.llm.pieces import decode_documents, encode_documents
from strata.llm.sharding import shard_of, shuffle_into_shards
from strata.llm.simhash import simhash_groups
from strata.llm.token_files import read_token_files, write_token_files
from strata.llm.toxicity import fit_toxicity, toxicity_score
from strata.llm.whitening import whiten_vectors
from strata.session import scratch_path
from strata.sources.tables import read_table

SHARDS = 24
SHARD_SEED = 17


def held_out(parts: int, part: int) -> Column:
    """True for the documents, one in ``parts``, that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(documents(spark, sf_dir), shingle_words=3, radius=3)
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hexed.alias("fingerprint"), "component_id")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and licence names of every document."""
    return scan_licenses(documents(spark, sf_dir))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of every vector, and whether it represents its group."""
    groups = embedding_groups(read_table(spark, sf_dir, "embeddings"), threshold=0.98)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    packed = pack_documents(documents(spark, sf_dir))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; one document in four is held out from learning."""
    docs = documents(spark, sf_dir).withColumn("held_out", held_out(4, 2))
    model = fit_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", detect_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; one document in five is held out from learning."""
    docs = documents(spark, sf_dir)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one shard more."""
    shuffled = shuffle_into_shards(documents(spark, sf_dir).select("doc_id", "text"), SHARDS, SHARD_SEED)
    return shuffled.select(
        "doc_id",
        (F.octet_length(text_bytes()) + 8).cast("long").alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("doc_id", SHARDS + 1, SHARD_SEED).alias("grown_shard"),
    )


def encoded_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's piece ids and of their decoding."""
    decoded = decode_documents(encode_documents(documents(spark, sf_dir)))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, how many an earlier document repeats, and a digest of the rest."""
    cut = remove_repeated_passages(documents(spark, sf_dir).select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of equal texts of every document; the latest document of each group stays."""
    groups = exact_groups(documents(spark, sf_dir))
    return groups.select(
        "doc_id",
        F.col("last_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id") == F.col("last_id")).alias("kept"),
        "text_sha256",
    )


def filter_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove per language, in every order in which they could run."""
    return filter_interactions(documents(spark, sf_dir), read_table(spark, sf_dir, "labels"), part="lang")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector on the eight largest principal components, each scaled to variance one."""
    return whiten_vectors(read_table(spark, sf_dir, "embeddings"), components=8)


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from binary files."""
    folder = scratch_path(spark, "token-files")
    write_token_files(documents(spark, sf_dir), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
