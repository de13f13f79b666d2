"""From raw documents to a training mix, one written table a stage.

Each stage works on everything that the one before it kept, and its decisions
take effect: toxic documents go, common lines are cut, one document of each
near-duplicate group stays, documents with benchmark passages go, and sources
are mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm.benchmark_overlap import benchmark_overlap
from revtide.llm.common import join_rows, read
from revtide.llm.line_dedup import drop_common_lines
from revtide.llm.near_duplicates import near_duplicate_groups
from revtide.llm.source_mix import source_thresholds, with_copies, word_sizes
from revtide.llm.toxicity import score_toxicity, train_toxicity
from revtide.sources.tables import materialize

# Documents are only dropped where the score is well above that of a doubtful case.
TOXIC_FROM = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, which operators carry along whatever their names."""
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*(c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; null and empty texts stay."""
    model = train_toxicity(docs, read(spark, sf_dir, "labels"))
    scored = score_toxicity(_packed(docs), model, carry=("others",))
    return _unpacked(scored.where(F.col("score") < TOXIC_FROM), docs.columns)


def cut_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that five or more of them share but for the last copy."""
    return _unpacked(drop_common_lines(spark, _packed(docs), carry=("others",)), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least ``doc_id`` of each near-duplicate group; repeated rows stay once."""
    groups = near_duplicate_groups(spark, docs)
    chosen = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "text_key")
    return _unpacked(_rows(docs, chosen, "left_semi").dropDuplicates(["doc_id", "text_key"]), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = benchmark_overlap(spark, docs, read(spark, sf_dir, "benchmark")).where("n_hit > 0")
    return _unpacked(_rows(docs, found.select("doc_id", "text_key"), "left_anti"), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, each once, with ``copies``: how often (in place of a column of that name)."""
    thresholds = source_thresholds(spark, word_sizes(docs))
    docs = docs.drop("copies")
    mixed = with_copies(docs.select("doc_id", "source", F.struct("*").alias("row")), thresholds)
    return mixed.where("copies > 0").select("row.*", "copies")


def _rows(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Packed rows of ``docs`` with ``text_key``, joined to ``keys``."""
    return join_rows(_packed(docs).withColumn("text_key", F.xxhash64("text")), keys, how)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared scratch folder and read again by the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
