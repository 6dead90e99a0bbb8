"""Plans that run each operator on a snapshot, given a Spark session and the snapshot directory.

A snapshot contains ``documents``, ``labels`` and ``pages`` as ``<name>.parquet``. The results are
compact reports, with digests in place of texts and token ids, so that two runs are easy to compare.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import capture_index, licenses, packing, warc
from wardflow.llm.domains import DomainClassifier, fit_domain_classifier
from wardflow.llm.expressions import array_literal
from wardflow.llm.mixing import fit_mixture
from wardflow.llm.quality_classifier import (
    THRESHOLD,
    QualityClassifier,
    fit_quality_classifier,
)
from wardflow.llm.quality_rules import quality_report
from wardflow.llm.secret_scan import CORE_RULES, find_secrets
from wardflow.llm.simhash import near_duplicate_groups
from wardflow.llm.substrings import remove_repeated_passages
from wardflow.sources import files
from wardflow.sources.scratch import generate_scratch_path

_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if needed for parallelism.

    Spark cannot split a row group, so a single file that may contain only one is repartitioned.
    Processing the text costs far more than shuffling it.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    size = (
        sum(files.get_file_sizes(spark, path).values())
        if files.is_file(spark, path)
        else 0
    )
    n_partitions = min(
        size // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size <= _ROW_GROUP_BYTES
        else df
    )


def is_held_out() -> Column:
    """Return true for the third of the documents held out to evaluate the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train the quality classifier, excluding the held-out labels."""
    return fit_quality_classifier(docs, labels.filter(~is_held_out()))


def train_language_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a domain classifier to predict ``lang``, using the documents listed in ``labels``."""
    languages = docs.select("doc_id", "lang").join(
        labels.select("doc_id"), "doc_id", "left_semi"
    )
    return fit_domain_classifier(docs, languages, "lang")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions and the similarity score of its best match.

    The base columns cover only exact matches of the core notices.
    """
    core = [notice.phrase for notice in licenses.CORE_NOTICES]
    base_matches = F.filter(
        "matches", lambda m: (m["edits"] == 0) & m["phrase"].isin(core)
    )
    similarities = F.transform(
        "matches", lambda m: 1 - m["edits"] / F.length(m["phrase"])
    )

    def format_labels(column: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.col(column)["label"])), ",")

    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        _format_spans(F.col("matches"), "label").alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up each URL and read its records back."""
    pages = read_table(spark, data_dir, "pages")
    crawl_dir = generate_scratch_path(spark, "crawl")
    capture_index.write_index(
        warc.write_archives(pages, crawl_dir, datetime.now(UTC)), crawl_dir
    )
    captures = capture_index.find_urls(
        pages.select(warc.target_uri().alias("url")), crawl_dir
    )
    records = warc.read_records(captures, crawl_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed word count and a digest of its deduplicated text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the core rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    core_kinds = [rule.kind for rule in CORE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(_format_spans(filter_spans(*core_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length, symbol and repetition metrics, and whether it passes."""
    return quality_report(read_table(spark, data_dir, "documents"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's training sequence and a checksum of its token ids."""
    pieces = packing.tokenize_and_split(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    checksummed = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.assign_sequence_ids(checksummed)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and whether it was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document sampling rates that upweight low-resource languages.

    ``domain`` is the document's most likely language, and the token totals are corpus-wide totals
    for that language. ``posteriors`` is a JSON object of the document's probability for each
    language, from which those totals are derived.
    """
    docs = read_table(spark, data_dir, "documents")
    mixture = fit_mixture(
        docs, train_language_classifier(docs, read_table(spark, data_dir, "labels"))
    )
    top_domain_index = (
        F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    )

    def get_domain_value(values: list, data_type: str) -> Column:
        return array_literal(values, f"array<{data_type}>")[top_domain_index]

    posteriors = F.map_from_arrays(
        array_literal(mixture.domains, "array<string>"), "posterior"
    )
    return mixture.rates.select(
        "doc_id",
        "n_tokens",
        get_domain_value(mixture.domains, "string").alias("domain"),
        F.array_max("posterior").alias("membership"),
        "rate",
        "copies",
        get_domain_value(mixture.targets.round(2).tolist(), "double").alias(
            "target_tokens"
        ),
        get_domain_value(mixture.expected.round(2).tolist(), "double").alias(
            "expected_tokens"
        ),
        F.to_json(posteriors).alias("posteriors"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated list of ``label:start:end``."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
