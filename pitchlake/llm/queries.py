"""Queries that run each text operator on a data directory with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_replace, sha2, trim

from pitchlake.llm import mixing, warc
from pitchlake.llm.chat import format_conversations
from pitchlake.llm.corpus import read_table
from pitchlake.llm.decontamination import flag_contamination
from pitchlake.llm.language_id import fit_text_model, identify_languages
from pitchlake.llm.near_dedup import near_duplicate_classes
from pitchlake.llm.quality_rules import evaluate_quality
from pitchlake.llm.substring_dedup import remove_repeated_passages
from pitchlake.llm.suffix_dedup import remove_repeated_bytes
from pitchlake.llm.toxicity import fit_and_score
from pitchlake.runtime import scratch_folder

# Weights are assigned round-robin. The mix targets 150% of the words, at most 2 copies per source.
SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2

# Hold out the labels of 20% of the documents to evaluate the toxicity scores.
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 5 = 0"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(docs, labels)
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized = regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    digest = sha2(trim(normalized), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier document and hash the remainder."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(starts)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a text model trained on the documents."""
    model = fit_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return a page index."""
    archive_dir = output_dir or scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.index_pages(warc.read_archives(spark, archive_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or edited."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation, returning the text and its training spans."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix."""
    return standard_mix(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}")
    _, scores = fit_and_score(read_table(spark, data_dir, "documents"), labels)
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Build the mixture plan with the production weights."""
    sizes = mixing.document_sizes(docs)
    weights = mixing.cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mixture(sizes, weights, TOTAL_SHARE, MAX_COPIES)
