"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last return the ``documents`` schema. See the operators in :mod:`platewear.llm` for how
nulls, empty and long texts, ties and duplicate rows are handled. Extra columns pass through
unchanged until packing, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from platewear import cli
from platewear.llm.mixing import SourceMixer, assign_cyclic_weights
from platewear.llm.packing import SequencePacker
from platewear.llm.quality_classifier import CoTrainer
from platewear.llm.quality_rules import QualityRules
from platewear.llm.simhash import SimHash
from platewear.llm.tables import read
from platewear.sources import files
from platewear.sources.stages import Stages
from platewear.workspace import output_path


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier co-trained on ``docs`` and the labels table."""
    return CoTrainer().fit(docs, read(spark, sf_dir, "labels")).filter(docs)


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers from their language's profile."""
    return QualityRules().filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash on 4-word shingles, keeping the lowest id in each cluster.

    Documents are linked into a cluster when their Hamming distance is at most 4.
    """
    return SimHash(shingle_words=4, max_distance=4).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with cyclic weights 1, 2, 3, preserving the total word count.

    A document appears once per epoch in which it is sampled. If only some of its blocks are
    sampled, the row contains that text span, and ``n_chars`` is the span's length.
    """
    mixed_df = SourceMixer().mix(docs, assign_cyclic_weights(docs)).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 token ids, with document boundary records."""
    return SequencePacker().pack(docs)


STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_within_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the input documents and return the packed sequences.

    Each stage is checkpointed as Parquet under ``output``/corpus and read back by the next. A rerun
    with the same ``output`` and unchanged input resumes after the last completed stage.
    """
    origin = files.origin(
        spark, [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    )
    checkpoints = Stages(spark, output_path(spark, output, "corpus"), origin)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.load_or_build(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
