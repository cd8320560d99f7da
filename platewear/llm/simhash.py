"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are fingerprinted map-side and never shuffled for comparison. Documents with the same
fingerprint share one leaf in the trie join, so exact duplicates cost no more than one document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, struct, to_json, xxhash64

from platewear.llm.components import MAX_EDGES_PER_TASK, connected_components
from platewear.llm.hamming_trie import MAX_LEAVES_PER_TASK, find_spanning_edges
from platewear.llm.tables import column, join_lookup
from platewear.llm.texts import (
    WordBatch,
    histograms,
    compute_text_metrics,
    concat_ranges,
    clean_text_column,
    to_bytes,
)
from platewear.workspace import materialize

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHash:
    """Transitively groups documents with fingerprints within Hamming distance ``max_distance``.

    A text is lower-cased (ASCII only) and split into shingles of ``shingle_words`` words, including
    duplicates; a shorter text is one shingle. A fingerprint bit is set if it is set in more than
    half of the shingles' XXH64 hashes, so a tie gives 0. A null or wordless text has fingerprint 0
    and is grouped like any other. Texts are never truncated.

    ``task_leaves`` and ``task_links`` limit the work per task and do not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    id_column: str = "doc_id"
    text_column: str = "text"
    task_leaves: int = MAX_LEAVES_PER_TASK
    task_links: int = MAX_EDGES_PER_TASK

    def fingerprint(self) -> Column:
        """Return the fingerprint of the text column as a signed 64-bit integer."""
        columns = compute_text_metrics(
            self._fingerprints,
            "fingerprint BIGINT",
            clean_text_column(self.text_column),
        )
        return columns["fingerprint"]

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id).

        The output has one row per input row, including duplicates, and is empty for empty input.
        The minimum ignores null ids; a group with only null ids has a null ``component_id``.
        """
        return self._grouped(documents).select("doc_id", "fingerprint", "component_id")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each group, preserving all columns.

        Null ids sort last. Ties on id are broken by a hash of the text. If several rows have the
        same id and text, only one is kept.
        """
        duplicate_keys = materialize(
            self._grouped(documents)
            .groupBy("identity")
            .agg(
                expr("bool_or(identity = keeper) AS is_keeper"),
                count("*").alias("copies"),
            )
            .filter("NOT is_keeper OR copies > 1")
            .select("identity", "is_keeper")
        )
        records_df = documents.select(
            struct("*").alias("record"), self._identity().alias("identity")
        )
        records_df = join_lookup(records_df, duplicate_keys, "identity")
        unique_df = records_df.filter("is_keeper IS NULL").select("record.*")
        if duplicate_keys.filter("is_keeper").isEmpty():
            return unique_df
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy(to_json("record"))
        )
        ranked_df = records_df.filter("is_keeper").withColumn("copy_no", row_number)
        return unique_df.union(ranked_df.filter("copy_no = 1").select("record.*"))

    def _identity(self) -> Column:
        """Build a composite key that distinguishes documents even with null or duplicate ids."""
        digest = F.hex(xxhash64(column(self.text_column)))
        return concat_ws(":", digest, column(self.id_column).cast("string"))

    def _grouped(self, documents: DataFrame) -> DataFrame:
        fingerprints_df = materialize(
            documents.select(
                column(self.id_column).alias("doc_id"),
                self._identity().alias("identity"),
                self.fingerprint().alias("fingerprint"),
            )
        )
        first_doc = expr(
            "min(struct(doc_id IS NULL AS unnamed, doc_id, identity)) AS first"
        )
        vertices = materialize(fingerprints_df.groupBy("fingerprint").agg(first_doc))
        edges = find_spanning_edges(vertices, self.max_distance, self.task_leaves)
        components = connected_components(edges, self.task_links).toDF(
            "fingerprint", "component"
        )
        members = materialize(vertices.join(components, "fingerprint", "left"))
        connected = members.filter("component IS NOT NULL")
        representatives = materialize(
            connected.groupBy("component").agg(F.min("first").alias("leader"))
        )
        groups = join_lookup(
            members, representatives, "component", "fingerprint"
        ).selectExpr(
            "fingerprint",
            "coalesce(leader, first).doc_id AS component_id",
            "coalesce(leader, first).identity AS keeper",
        )
        return join_lookup(
            fingerprints_df, materialize(groups), "fingerprint", "identity"
        )

    def _fingerprints(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = WordBatch.of(pc.ascii_lower(texts))
        data, offsets = to_bytes(pc.binary_join_element_wise(words.values, "", " "))
        doc_ends = np.cumsum(words.counts)
        shingle_counts = np.maximum(
            words.counts - self.shingle_words + 1, words.counts > 0
        )
        starts = concat_ranges(doc_ends - words.counts, shingle_counts)
        ends = np.minimum(
            starts + self.shingle_words, np.repeat(doc_ends, shingle_counts)
        )
        buffer = data.tobytes()
        hash_fn = xxhash.xxh64_intdigest
        seed = self.seed
        spans = zip(memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
        hashes = np.fromiter(
            (hash_fn(buffer[a:b], seed) for a, b in spans), "<u8", len(starts)
        )

        doc_indices = np.repeat(np.arange(len(texts)), shingle_counts)
        bit_counts = [
            histograms(doc_indices, byte, (len(texts), 256)) @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
        return {"fingerprint": np.packbits(majority, bitorder="little").view("<i8")}
