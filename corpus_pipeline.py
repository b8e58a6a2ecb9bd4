"""From raw documents to a training mix: the text operators one after another.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents with the
columns it was given; the last returns those that the mix takes and adds
``copies``, how many times it takes them.  Between stages the documents are
written and read again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.llm.common import Workspace, documents
from viewpulse.llm.decontamination import without_contaminated
from viewpulse.llm.line_dedup import with_unrepeated_text
from viewpulse.llm.minhash_dedup import one_of_each_group
from viewpulse.llm.mixing import taken_documents
from viewpulse.llm.quality_rules import passing
from viewpulse.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return passing(docs, read_table(spark, tables_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return with_unrepeated_text(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return taken_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the stored documents: all stages in turn."""
    work = Workspace(spark, "corpus_pipeline")
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = work.save(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
