"""Jobs that run the corpus operators on a data directory with production settings.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding) and ``conversations`` (conv_id, turn, role, text). Each job reads only those it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from platewear.llm.capture_index import build_capture_histories
from platewear.llm.chat import format_conversations, to_message_events
from platewear.llm.language_model import LanguageModel
from platewear.llm.mixing import SourceMixer, assign_cyclic_weights
from platewear.llm.neighbours import IndexBuilder
from platewear.llm.packing import TOKEN_ID_DTYPE, SequencePacker
from platewear.llm.quality_classifier import CoTrainer
from platewear.llm.quality_rules import QualityRules
from platewear.llm.simhash import SimHash
from platewear.llm.tables import read
from platewear.llm.toxicity import ToxicityClassifier
from platewear.llm.unigrams import UnigramModel
from platewear.llm.warc import ArchiveWriter
from platewear.workspace import output_path


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is held out for evaluation. Null ids are never held out."""
    return expr(f"crc32(CAST(string(doc_id) AS BINARY)) % {num_folds} <=> {fold}")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of its assistant turns."""
    return format_conversations(
        to_message_events(read(spark, data_dir, "conversations"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the global and per-language thresholds.

    One third of the documents are marked ``held_out``; their labels are excluded from training.
    """
    documents = read(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    classifier = ToxicityClassifier()
    model = classifier.fit(documents, read(spark, data_dir, "labels").filter(~held_out))
    return model.corpus_verdicts().select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= classifier.default_threshold).cast("int").alias("predicted"),
        col("threshold").alias("language_threshold"),
        "flagged",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to ``output``/archives, and index the readable records.

    ``output``/manifest lists the files written by this run.
    """
    pages = read(spark, data_dir, "pages")
    manifest = ArchiveWriter().write(pages, output_path(spark, output, "archives"))
    manifest.write.parquet(output_path(spark, output, "manifest"), mode="overwrite")
    histories = build_capture_histories(manifest)
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return histories.select(
        *record_columns, "position", "url_key", "timestamp", "capture_no", "changed"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a source mix with cyclic weights 1, 2, 3."""
    documents = read(spark, data_dir, "documents")
    return SourceMixer().mix(documents, assign_cyclic_weights(documents)).usage()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = SimHash().groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    index = IndexBuilder().build(embeddings)
    hits = index.search(embeddings.filter("vec_id % 20 = 0"))
    return hits.withColumns(
        {"probes": lit(index.probes), "sampled_recall": lit(index.recall)}
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's combined and per-view probabilities of good quality.

    One third of the documents are marked ``held_out``; their labels are excluded from training.
    """
    documents = read(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = CoTrainer().fit(
        documents, read(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id",
        "score",
        "kept",
        "content_score",
        "metadata_score",
        held_out.alias("held_out"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    sequences = SequencePacker(tokenizer_path).pack(read(spark, data_dir, "documents"))
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    return sequences.selectExpr(f"""inline(transform(pieces, piece -> struct(
            piece.doc_id, piece.start, piece.length,
            crc32(substr(ids, {bytes_per_token} * piece.offset + 1, {bytes_per_token} * piece.length)) AS ids_crc32,
            piece.doc_tokens, sequence_id, piece.offset)))""")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, language profile distances and ``kept`` flag."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return QualityRules().assess(documents).drop("text", "lang")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and a unigram baseline.

    Both models are trained on six sevenths of the documents; the rest are marked ``held_out``.
    """
    documents = read(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    baseline = UnigramModel.fit(documents, ~held_out)
    model = LanguageModel.fit(documents.filter(~held_out))
    passthrough_columns = {
        "doc_id": col("doc_id"),
        "held_out": held_out,
        "part": model.frequent_part(),
    }
    return model.complete(
        baseline.score(documents, passthrough_columns), "part"
    ).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{baseline.tokens}L AS train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
