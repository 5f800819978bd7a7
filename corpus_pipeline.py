"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the input tables. All but the
last preserve the input columns. Cheap filters run first, and boilerplate is removed before near-duplicate
detection so that a shared template cannot cause false matches.

Every stage handles nulls in any column, empty and very long texts, duplicate rows, extra columns and
empty tables; see each stage's docstring for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.boilerplate import remove_boilerplate
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import drop_low_quality
from riskloom.llm.queries import read_table, with_checksums
from riskloom.llm.tables import materialize
from riskloom.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive or from a rejected host."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-site boilerplate lines and update `n_chars`. All rows are kept, and null text stays null."""
    cleaned_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        cleaned_doc = cleaned_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.col("n_removed_lines") > 0, cleaned_doc).otherwise(
        F.col("document")
    )
    return (
        remove_boilerplate(docs).select(document.alias("document")).select("document.*")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences, one row per document chunk. Null or empty text yields only the EOS token."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
