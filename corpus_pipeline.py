"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir``
is the directory containing the label and benchmark tables. All stages but the last preserve the
input columns. Every stage processes full texts of any length and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from rollcall.llm.corpus import stage_and_clean_shuffle
from rollcall.llm.decontamination import remove_benchmark_passages
from rollcall.llm.near_duplicates import drop_near_duplicates
from rollcall.llm.quality import apply_quality_rules
from rollcall.llm.queries import (
    build_packing_plan,
    train_quality_rules,
    read_corpus_table,
    train_toxicity_lexicon,
)
from rollcall.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the trained lexicon classifies as toxic. Null texts and duplicates are kept."""
    scored = score_toxicity(
        _nest_input_row(docs), train_toxicity_lexicon(spark, sf_dir)
    )
    return scored.filter("predicted = 0").select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts.

    Rows are evaluated independently, so duplicates are either all kept or all dropped.
    """
    evaluated = apply_quality_rules(
        _nest_input_row(docs), train_quality_rules(spark, sf_dir)
    )
    return evaluated.filter("kept").select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Drop rows with a null id.

    Identical rows count as duplicates, as do null and empty texts.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and update ``n_chars``. Drop rows that contain nothing else.

    Null and empty texts are unchanged, and duplicate rows are processed identically.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return remove_benchmark_passages(docs, benchmark, length_column=length_column)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence.

    A null or empty text yields only its end token. Duplicate rows are each packed.
    """
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_and_clean_shuffle(stage_fn(spark, docs, sf_dir))
    return docs


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Nest the input row in a struct so that columns added by an operator cannot overwrite it."""
    return docs.select("text", struct("*").alias("document"))
