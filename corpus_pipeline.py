"""Pipeline that transforms raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the snapshot directory
containing ``labels.parquet``. All stages except the last preserve their input columns, including
extra ones. No stage truncates text; all treat null text as empty and accept empty DataFrames.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.mixing import Recipe, fit_mixture
from wardflow.llm.packing import pack_documents
from wardflow.llm.plans import (
    train_language_classifier,
    train_quality_model,
    read_table,
)
from wardflow.llm.secret_scan import redact_secrets
from wardflow.llm.simhash import drop_near_duplicates
from wardflow.session import build_session
from wardflow.sources.scratch import generate_scratch_path

# Sample each document at most once so that mixing does not undo deduplication. Within that limit,
# keep as many tokens as the weights allow, with a minimum budget of 50%.
MIXTURE_RECIPE = Recipe(budget=0.5, max_rate=1.0, fill=True)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a text-only quality classifier. Keep all rows if there are no labels."""
    return train_quality_model(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to one row per near-duplicate group, keeping the lowest ID. Drop null IDs."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows to increase the share of underrepresented languages.

    Duplicate rows are kept or dropped together. With one language or no labels, all rows are kept.
    """
    classifier = train_language_classifier(docs, read_table(spark, sf_dir, "labels"))
    return fit_mixture(docs, classifier, MIXTURE_RECIPE).draw(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into sequences with token IDs and a checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_copy),
    ("secret_scan", remove_secrets),
    ("domain_mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in a shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = generate_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "snapshot", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.snapshot).write.parquet(args.output)


if __name__ == "__main__":
    main()
