"""Queries that run the operators with production settings. Most take (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    flatten,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
)

from rollcall.files.scratch import new_scratch_path, stage
from rollcall.llm.chat import (
    TURNS_PER_PART,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from rollcall.llm.corpus import assign_fold
from rollcall.llm.decision_lists import Rule
from rollcall.llm.decontamination import find_benchmark_passages
from rollcall.llm.exact_duplicates import find_exact_duplicates
from rollcall.llm.lexicon import Lexicon
from rollcall.llm.manifests import write_manifest
from rollcall.llm.near_duplicates import cluster_near_duplicates
from rollcall.llm.packing import tokenize_and_split, pack_pieces
from rollcall.llm.periodic_runs import collapse_runs
from rollcall.llm.quality import apply_quality_rules, learn_quality_rules
from rollcall.llm.suffix_tree import score_with_suffix_tree
from rollcall.llm.token_files import read_token_files, write_token_files
from rollcall.llm.tokens import Vocabulary
from rollcall.llm.toxicity import learn_lexicon, score_toxicity
from rollcall.llm.warc import read_index, read_pages, write_archive
from rollcall.operators.joins import broadcast_if_small
from rollcall.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and loss span text.

    Each part of a long conversation is formatted and parsed independently. Only those parts are
    shuffled a second time, because hashing needs the whole conversation in one row.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    overflow_ids = turns.filter(f"turn div {TURNS_PER_PART} <> 0").selectExpr(
        "conv_id as long_id"
    )
    long_ids = broadcast_if_small(
        stage(overflow_ids.distinct().withColumn("is_long", lit(True)))
    )
    flagged = turns.join(long_ids, expr("conv_id <=> long_id"), "left")
    short_df, long_df = (
        _round_trip_conversations(flagged.filter(cond))
        for cond in ("is_long is null", "is_long")
    )
    parts = sort_array(collect_list(struct("part", "lines", "loss")))
    merged_df = long_df.groupBy("conv_id").agg(
        flatten(parts["lines"]), array_join(parts["loss"], ""), F.sum("formatted_chars")
    )
    conversations = short_df.drop("part").union(merged_df)
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(lines)) as n_turns",
        "sha2(array_join(lines, ''), 256) as turns_sha256",
        "bigint(length(loss)) as loss_chars",
        "sha2(loss, 256) as loss_sha256",
        "formatted_chars",
    )


def _round_trip_conversations(turns: DataFrame) -> DataFrame:
    """Format and re-parse each part, returning its turns as ``lines`` and its loss span text."""
    lines = transform(
        parse_turns(col("formatted")),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    return format_conversations(turns).select(
        "conv_id",
        "part",
        lines.alias("lines"),
        array_join(
            extract_loss_span_texts(col("formatted"), col("loss_spans")), ""
        ).alias("loss"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def find_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages, and summarize the matched items."""
    matches = find_benchmark_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(item_ids) as bigint) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read them back, and return metadata for each payload."""
    output_dir = output or new_scratch_path(spark, "archive").uri
    write_archive(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_pages(read_index(spark, output_dir), output_dir).selectExpr(
        "page_id",
        "cast(length(payload) as bigint) as payload_bytes",
        "sha2(payload, 256) as payload_digest",
        "record_type",
        "refers_to",
    )


def train_quality_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Learn filtering rules from the quality labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return learn_quality_rules(docs, labels)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the rejecting rule, if any."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(docs, train_quality_rules(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document piece a position in sequences of 4096 word-end BPE tokens."""
    vocabulary = Vocabulary.read("word_bpe_49k.json", end_id=1, by_words=True)
    return pack_pieces(tokenize_and_split(docs, vocabulary, with_ids=False))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def write_and_checksum_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as byte-level BPE token files, and checksum the ids read back."""
    output_dir = output or new_scratch_path(spark, "tokens").uri
    vocabulary = Vocabulary.read("byte_bpe_50k.json", end_id=0, by_words=True)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, vocabulary
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a probabilistic suffix tree trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_with_suffix_tree(docs, assign_fold("doc_id", 10) != 0)


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a lexicon from 80% of the toxicity labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return learn_lexicon(docs, labels.filter(assign_fold("doc_id", 5) != 0))


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, and flag the 20% whose labels were held out."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = (assign_fold("doc_id", 5) == 0).alias("held_out")
    scored = score_toxicity(docs, train_toxicity_lexicon(spark, data_dir))
    return scored.select("doc_id", held_out, "score", "predicted", "n_matches")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def audit_against_manifest(
    docs: DataFrame, candidate_docs: DataFrame, output: str | None = None
) -> DataFrame:
    """Write a manifest for ``docs``, and verify each row of ``candidate_docs`` against it."""
    output_dir = output or new_scratch_path(docs.sparkSession, "manifest").uri
    siblings_expr = (
        "array_join(transform(proof, step -> step.before || step.after), '')"
    )
    proof_sha256 = sha2(expr(siblings_expr), 256).alias("proof_sha256")
    results = write_manifest(docs, output_dir).verify(candidate_docs)
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )


def compute_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run, with digests of its runs and collapsed text."""
    ranked_expr = (
        "transform(runs, run -> struct(-run.length, run.start, run.period, run))"
    )
    lines_expr = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    collapsed = collapse_runs(docs.select("doc_id", "text"))
    return collapsed.withColumn(
        "longest", expr(f"array_min({ranked_expr}).run")
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) as n_runs",
        "longest.*",
        "1000 * longest.length div longest.period as exponent_milli",
        f"sha2(array_join({lines_expr}, ''), 256) as runs_sha256",
        "sha2(collapsed, 256) as collapsed_sha256",
    )
