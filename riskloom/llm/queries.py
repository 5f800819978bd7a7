"""Predefined reports that run each corpus operator on a full table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.boilerplate import remove_boilerplate
from riskloom.llm.decontamination import flag_contaminated
from riskloom.llm.language_model import score_documents, train_model
from riskloom.llm.near_duplicates import group_near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import MEASURES, evaluate_documents
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.secret_scan import BASE_RULES, SecretLedger
from riskloom.llm.sharding import shard_documents
from riskloom.llm.warc import read_archives, write_archives
from riskloom.workspace import new_folder


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate substrings of 200+ bytes, with a digest of the remainder."""
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model trained on a 6/7 split of the corpus."""
    docs = read_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_model(docs.filter(~is_held_out), new_folder(spark, "language-model"))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and its closest matching item."""
    return flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document as `kind:start:end`, with counts and a digest for the base rules."""

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    ledger = SecretLedger(spark, new_folder(spark, "secret-ledger"))
    base_findings = F.filter(
        "findings",
        lambda finding: finding["kind"].isin([rule.kind for rule in BASE_RULES]),
    )
    return ledger.scan(read_table(spark, data_dir)).select(
        "path.doc_id",
        *[count_findings(rule.kind) for rule in BASE_RULES],
        F.sha2(format_findings(base_findings), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot across eight shards balanced by byte size."""
    return shard_documents(read_table(spark, data_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so that data loaders can verify integrity."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece within the 2048-token training sequences."""
    return with_checksums(pack_documents(read_table(spark, data_dir))).drop("ids")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, and whether it and its host pass the rules."""
    evaluated_df = evaluate_documents(read_table(spark, data_dir))
    return evaluated_df.select(
        "doc_id", *MEASURES, "base_failed", "kept", "host_failure_rate", "host_rejected"
    )


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove site-level boilerplate lines from each document."""
    return remove_boilerplate(read_table(spark, data_dir)).drop("document")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return group_near_duplicates(read_table(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, and read them back."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_folder(spark, "archives")
    )
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


REPORTS = (
    suffix_array_dedup,
    language_model_scores,
    benchmark_decontamination,
    secret_scan,
    balanced_shards,
    sequence_packing,
    host_quality_rules,
    site_line_dedup,
    simhash_near_dedup,
    warc_round_trip,
)
