"""From raw documents to token ids that are fit for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's output. Results are written as Parquet and read back, so
losing an executor recomputes at most part of one stage, and each stage's output can be inspected.
All stages but the last preserve their input columns, regardless of name, and an empty input
produces an empty output.
"""

import argparse
from itertools import count, dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.decontamination import Benchmark, drop_contaminated
from cartlens.llm.encoding import encode_texts
from cartlens.llm.jobs import encoding_report_columns, fit_quality_model
from cartlens.llm.quality import drop_low_quality
from cartlens.llm.sanitisation import sanitise_texts
from cartlens.llm.simhash import drop_near_duplicates
from cartlens.llm.structures.byte_bpe import load_vocabulary
from cartlens.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from cartlens.operators.joins import unique_column_name
from cartlens.session import build_session
from cartlens.sources.files import StepTracker, listing_fingerprint
from cartlens.sources.formats import write_table, write_report
from cartlens.sources.literals import create_literal_df
from cartlens.workspace import resolve_output_dir

_REPORT_SCHEMA = "position int, stage string, rows_in long, rows_out long"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a classifier trained on the labelled data in ``sf_dir``.

    Null text is treated as empty, and duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, fit_quality_model(spark, sf_dir))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the smallest id in each cluster.

    Exact duplicates are also removed, and all null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``.

    The whole document is dropped because the text around a test question often reveals its answer.
    Null and empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, Benchmark.of(BENCHMARK.read(spark, sf_dir)))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and update ``n_chars``.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    original_hash_col = unique_column_name(docs, "original")
    masked = sanitise_texts(docs.withColumn(original_hash_col, F.xxhash64("text")))
    is_changed = F.xxhash64("text") != F.col(original_hash_col)
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).drop(original_hash_col)


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document into ``token_ids``, with digests of the ids and the decoded text.

    Null and empty texts produce no tokens. Of the input columns, only ``doc_id``, ``lang`` and
    ``source`` are kept.
    """
    encoded = encode_texts(docs, load_vocabulary(), round_trip=True)
    return encoded.select(
        "doc_id", *encoding_report_columns(), "token_ids", "lang", "source"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_sanitisation", mask_personal_data),
    ("bpe_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under its stage name.

    The CSV table ``stage_report`` records each stage's input and output row counts. A rerun with
    the same ``output_dir`` and unchanged input tables resumes from the first unfinished stage.
    """
    run_dir = resolve_output_dir(spark, "corpus_pipeline", output_dir)
    tables = (DOCUMENTS, LABELS, BENCHMARK)
    version = " ".join(
        listing_fingerprint(spark, table.path_in(sf_dir)) for table in tables
    )
    tracker = StepTracker(spark, f"{run_dir}/_ledger")
    stage_names = [name for name, _ in STAGES]
    unfinished = list(
        dropwhile(lambda name: tracker.is_finished(name, version), stage_names)
    )
    for name in unfinished:
        tracker.mark_pending(name)

    docs = DOCUMENTS.read(spark, sf_dir)
    row_counts = [docs.count()]
    for name, stage in STAGES:
        if name in unfinished:
            docs = write_table(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
            tracker.mark_finished(name, version)
        else:
            docs = spark.read.parquet(f"{run_dir}/{name}")
        row_counts.append(docs.count())
    report = create_literal_df(
        spark, zip(count(1), stage_names, row_counts, row_counts[1:]), _REPORT_SCHEMA
    )
    write_report(report, f"{run_dir}/stage_report")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="gets one Parquet table for each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
