"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size, when

from eventlake.llm import toxicity, url_filter
from eventlake.llm.decontamination import find_leaks
from eventlake.llm.licenses import scan_licenses
from eventlake.llm.line_dedup import LineIndex
from eventlake.llm.mixing import MixPlan, assign_round_robin_weights, plan_mix
from eventlake.llm.quality import classify_quality
from eventlake.llm.simhash import find_near_duplicate_groups
from eventlake.llm.token_files import TokenFiles, write_tokens
from eventlake.llm.tokenizing import TextEncoder
from eventlake.llm.warc_reading import read_archives
from eventlake.llm.warc_writing import write_archives
from eventlake.sources.extracts import read_extract
from eventlake.sources.workspace import new_scratch_path

SQL_FOLDER = Path(__file__).parent / "sql"
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
WEIGHT_CYCLE = (1, 2, 3)
# Site rules as (action, host, path).
SITES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each benchmark item with documents containing at least 80% of its 5-word shingles."""
    return find_leaks(
        _read_documents(spark, data_dir), read_extract(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    predictions = classify_quality(
        _read_documents(spark, data_dir), read_extract(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return predictions.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of labels from training and calibration.

    `predicted` uses a fixed threshold of 0.5, while `flagged` uses a per-language threshold.
    """
    docs = _read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    train_labels = read_extract(spark, data_dir, "labels").filter(~is_held_out)
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, train_labels))
    return toxicity.flag_by_language(scores, train_labels).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        col("threshold").alias("language_threshold"),
        "flagged",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document by fuzzy matching its passages."""
    matches = scan_licenses(_read_documents(spark, data_dir))
    return matches.withColumn("licenses", array_join("licenses", ","))


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's token offset and checksum."""
    return tokenize(_read_documents(spark, data_dir)).documents(with_ids=False)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus, drop lines shared by three or more documents, and summarize by document."""
    docs = _read_documents(spark, data_dir)
    index = LineIndex.create(spark, new_scratch_path(spark, "lines"))
    index.insert(docs)
    return index.deduplicate(docs).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight and return the number of words sampled from each document."""
    doc_stats = mix_sources(_read_documents(spark, data_dir)).taken()
    return doc_stats.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching site `rule`, falling back to the host blocklist.

    `decided_by` names the rule that was applied, whether a site rule or a blocklist rule.
    """
    site_rules = url_filter.build_site_rules(SITES)
    rules = [*site_rules, *url_filter.build_blocklist_rules()]
    classified_pages = url_filter.classify_urls(
        read_extract(spark, data_dir, "pages"), rules
    )
    matched_site_rule = when(
        col("rule").isin([rule.name for rule in site_rules]), col("rule")
    )
    return classified_pages.withColumns(
        {"rule": matched_site_rule, "decided_by": col("rule")}
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read them back."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_extract(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


QUERIES = (
    benchmark_leaks,
    quality_verdicts,
    toxicity_scores,
    simhash_groups,
    license_findings,
    token_checksums,
    repeated_line_removal,
    source_mix,
    url_verdicts,
    warc_round_trip,
)


def mix_sources(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with round-robin weights 1, 2, 3 and at most three epochs."""
    return plan_mix(
        docs, assign_round_robin_weights(docs, WEIGHT_CYCLE), share=1.0, max_repeats=3
    )


def tokenize(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> TokenFiles:
    """Write token files, defaulting to a scratch path and the tokenizer in `TOKENIZER_DIR`."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    encoder = TextEncoder.from_file(str(tokenizer_path), EOS_TOKEN_ID, by_word=True)
    return write_tokens(
        docs, encoder, path or new_scratch_path(docs.sparkSession, "tokens")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "documents")
