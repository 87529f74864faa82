"""Queries that run each operator with its production parameters on the full tables of a corpus directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``, each stored as
``<name>.parquet``. Where an operator outputs text, these queries report its digest.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.llm import (
    decontamination,
    html_extraction,
    language_id,
    line_dedup,
    packing,
    secret_scan,
    simhash,
    substring_dedup,
    toxicity,
)
from lateflow.llm.documents import WHITE_SPACE
from lateflow.llm.words import BLOCK_BYTES
from lateflow.sources.datasets import input_bytes, input_path
from lateflow.sources.sizes import repartition_small_input

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOXICITY_THRESHOLD = 0.5
CONVERSATION_LIMITS = packing.SequenceLimits(tokens=4096, segments=16, loss_tokens=3072)

# Arrow batches default to at most 64 MB, and each task holds several copies of a batch off-heap.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LANGUAGE_FOLDS, _HELD_OUT_FOLD = 4, 2
_KNOWN_FORMAT_RULES = (
    secret_scan.ASSIGNMENT,
    secret_scan.ACCESS_KEY,
    secret_scan.HEX_KEY,
)
_MIN_DOCUMENTS_PER_PACKING_TASK = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning small inputs so that even a single file uses all cores.

    Also lowers the Arrow batch byte limit to suit long texts, unless the session already sets it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * BLOCK_BYTES)
    df = spark.read.parquet(input_path(data_dir, name))
    repartitioned = repartition_small_input(df, input_bytes(spark, data_dir, name))
    # Row order after a shuffle is nondeterministic, and packing needs the same order when a task is retried.
    return (
        df if repartitioned is df else repartitioned.sortWithinPartitions(df.columns[0])
    )


def tokenizer_file() -> Path:
    """Return the path of the production tokenizer vocabulary under ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fit_toxicity_chain(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityChain:
    """Fit a classifier chain on the ``labels`` table that predicts ``junk`` first, then ``toxic``."""
    labels = read_table(spark, data_dir, "labels")
    return toxicity.fit_chain(
        docs, labels.withColumn("junk", F.col("quality") == 0), ["junk", "toxic"]
    )


def pack_stored_documents(docs: DataFrame) -> DataFrame:
    """Return packed document pieces with their token ``ids`` and checksum. ``docs`` should be cheap to count."""
    # Each task leaves one partially filled sequence, which only matters if it produces few sequences.
    num_tasks = max(1, docs.count() // _MIN_DOCUMENTS_PER_PACKING_TASK)
    pieces = packing.pack_documents(docs.coalesce(num_tasks), tokenizer_file(), END_ID)
    return pieces.select(
        F.col("example_id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_stored_documents(read_table(spark, data_dir, "documents")).drop("ids")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack instruction data, capping loss tokens at 75% of a sequence so that no sequence dominates a training step."""
    examples = packing.build_conversation_examples(
        read_table(spark, data_dir, "conversations"), tokenizer_file(), END_ID
    )
    pieces = packing.pack_examples(examples, CONVERSATION_LIMITS)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "loss_mask")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of passages of 20 or more words; return word counts and a digest of the remaining text."""
    deduplicated = substring_dedup.remove_repeats(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = F.regexp_replace(
        F.btrim("text", F.lit(WHITE_SPACE)), r"\s\s+|[\x09-\x0D]", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, using ``source`` as the owner and ``doc_id`` as the repository.

    ``spans`` lists the full matches of the three known formats. It also lists, as kind ``owned``, each
    occurrence of a high-entropy value that has a single owner, regardless of format.
    """
    scanned = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), owner="source", repository="doc_id"
    )
    kinds = [rule.kind for rule in _KNOWN_FORMAT_RULES]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def build_ranked_spans(
        secrets: Column, rank: int, kind: str, start_field: str = "start"
    ) -> Column:
        def to_span(secret: Column) -> Column:
            text = F.concat_ws(":", F.lit(kind), secret[start_field], secret.end)
            return F.struct(
                secret[start_field].alias("start"),
                F.lit(rank).alias("rank"),
                text.alias("text"),
            )

        return F.array_distinct(F.transform(secrets, to_span))

    def format_spans(*spans: Column) -> Column:
        return F.array_join(F.sort_array(F.concat(*spans))["text"], ",")

    known_spans = [
        build_ranked_spans(filter_secrets("kind", kind), rank, kind, "match_start")
        for rank, kind in enumerate(kinds)
    ]
    owned_spans = build_ranked_spans(
        filter_secrets("verdict", secret_scan.LIVE), len(kinds), "owned"
    )
    example_spans = build_ranked_spans(
        filter_secrets("verdict", secret_scan.EXAMPLE), len(kinds), "example"
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(spans).cast("long").alias(f"n_{kind}")
            for kind, spans in zip(kinds, known_spans)
        ),
        F.sha2(format_spans(*known_spans), 256).alias("base_sha256"),
        format_spans(*known_spans, owned_spans).alias("spans"),
        F.size(owned_spans).cast("long").alias("n_owned"),
        F.size(example_spans).cast("long").alias("n_examples"),
    )


def removed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by five or more documents; return line counts and a digest of the remaining text."""
    deduplicated = line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a verbatim or edited copy of a benchmark item, paired with that item."""
    return decontamination.find_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", html_extraction.extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` quarter of the documents."""
    fold = F.crc32(F.col("doc_id").cast("string")) % _LANGUAGE_FOLDS
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(_HELD_OUT_FOLD)
    )
    model = language_id.fit_language_model(docs.filter(~F.col("held_out")))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its ``toxic`` and ``junk`` probabilities from the classifier chain."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, fit_toxicity_chain(spark, docs, data_dir)
    ).select(
        "doc_id",
        (F.col("toxicity.toxic") > TOXICITY_THRESHOLD).alias("is_toxic"),
        F.col("toxicity.toxic").alias("p_toxic"),
        F.col("toxicity.junk").alias("p_junk"),
    )
