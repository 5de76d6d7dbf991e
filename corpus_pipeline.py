"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the previous stage's output and returns the same schema, except the last, which
returns one row per encoded document. Each result is written as Parquet before the next stage reads
it, so losing an executor recomputes at most part of one stage. To persist the results, run

    spark-submit corpus_pipeline.py TABLES OUTPUT

Rerunning this command resumes after the last completed stage.

All stages process texts without truncation and return empty output for empty input. Extra columns
pass through unchanged, whatever their names, and are nullable like `doc_id`, `text` and `source`.
Quality is evaluated per row, and each near-duplicate group keeps its first row by id, then text.
Only decontamination treats rows that share an id as one document and drops them together.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm.decontamination import drop_contaminated
from eventlake.llm.output_folder import OutputFolder, write_atomically
from eventlake.llm.quality import drop_low_quality
from eventlake.llm.queries import mix_sources, tokenize
from eventlake.llm.simhash import drop_near_duplicates
from eventlake.llm.token_files import TokenFiles
from eventlake.session import build_session
from eventlake.sources.extracts import read_extract
from eventlake.sources.filesystem import Location
from eventlake.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and short texts."""
    return drop_low_quality(docs, read_extract(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_extract(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times by source weight, dropping those with no words."""
    return mix_sources(docs).documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, to token files and list the encoded documents."""
    return tokenize(docs).documents(with_ids=False)


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each in shared scratch space."""
    docs = read_extract(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, sf_dir: str, output: str) -> TokenFiles:
    """Run all stages and write each result under `output`, skipping completed stages."""
    docs = read_extract(spark, sf_dir, "documents")
    *selection_stages, (final_stage_name, _) = PIPELINE_STAGES
    for name, stage in selection_stages:
        if not Location(spark, f"{output}/{name}/_SUCCESS").exists():
            write_atomically(stage(spark, docs, sf_dir), f"{output}/{name}")
        docs = spark.read.schema(docs.schema).parquet(f"{output}/{name}")
    if OutputFolder(spark, f"{output}/{final_stage_name}").is_complete():
        return TokenFiles(spark, f"{output}/{final_stage_name}")
    return tokenize(docs, f"{output}/{final_stage_name}")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into token files.")
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    build(build_session("corpus-pipeline"), arguments.tables, arguments.output)
