"""Mix sources to target weights at block level, using only built-in Spark functions.

1. Each source's documents are concatenated in pseudorandom order and split into blocks with a
   fixed word count.
2. Each output shard samples its slot count per source from a multinomial distribution. A prefix
   sum of these counts over the shards gives each source's draw indices.
3. A separate pseudorandom permutation per source and epoch maps each draw to a block index, so
   an epoch uses every block exactly once.
4. Slots and blocks are joined on that index.

These steps only need word counts. The text is not read again until the mixed text is requested.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    least,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from platewear.functions.randomness import DEFAULT_SEED, random_below
from platewear.functions.sql import quote
from platewear.llm.tables import column, join_lookup, with_prefix_sum
from platewear.llm.texts import WORD_PATTERN
from platewear.operators.ordering import add_row_numbers
from platewear.session import get_shuffle_partitions
from platewear.workspace import materialize

_PERMUTATION_STEPS = 24


@dataclass(frozen=True)
class SourceMixer:
    """Mixes document sources by weight. Sizes are measured in words.

    A budget of ``total_share`` times the corpus size is allocated by weight. Each source is capped
    at ``max_epochs`` times its own size, and the excess is redistributed to the others.
    """

    total_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"
    seed: int = DEFAULT_SEED

    def mix(self, documents: DataFrame, weights: DataFrame) -> Mixture:
        """Mix ``documents`` using a table with ``source`` and ``weight`` columns.

        Each source contributes its target, rounded to a whole word, regardless of partitioning.
        Null is treated as a regular source. Sources without a positive weight and texts that are
        null or have no words contribute nothing. Long texts span multiple blocks. Rows with null
        or duplicate ids are included. Empty input produces an empty mixture.
        """
        if (
            min(self.max_epochs, self.block_words, self.shard_blocks) < 1
            or self.total_share < 0
        ):
            raise ValueError(
                "Epochs, block and shard sizes must be positive, the share at least 0"
            )
        word_count = coalesce(
            regexp_count(column(self.text_column), lit(WORD_PATTERN)), lit(0)
        )
        sizes = documents.select(
            self.identity(),
            _null_safe_source_key(column(self.source_column)),
            word_count.cast("bigint"),
        )
        sizes = materialize(sizes.toDF("identity", "source_key", "size"))
        offsets = materialize(
            with_prefix_sum(sizes, ["source_key"], ["identity"], "size", "offset")
        )
        sources = self._targets(sizes, weights)
        slots = self._slots(sources)
        return Mixture(self, documents, offsets, sources, self._pieces(offsets, slots))

    def identity(self) -> Column:
        """Return the document key, which also sorts a source's documents pseudorandomly."""
        doc_id = column(self.id_column)
        text = column(self.text_column)
        digest = xxhash64(
            lit(self.seed),
            doc_id,
            _null_safe_source_key(column(self.source_column)),
            text,
        )
        return struct(digest.alias("digest"), doc_id.alias("doc_id"))

    def _targets(self, sizes: DataFrame, weights: DataFrame) -> DataFrame:
        grouped_weights = weights.filter(
            "weight > 0 AND weight < double('inf')"
        ).groupBy(_null_safe_source_key(col("source")).alias("source_key"))
        sources = materialize(
            sizes.groupBy("source_key")
            .agg(F.sum("size").alias("source_size"))
            .join(
                grouped_weights.agg(expr("double(sum(weight)) AS weight")),
                "source_key",
                "left",
            )
            .fillna(0.0, "weight")
        )
        word_budget = F.sum("source_size") * self.total_share
        source_cap = col("source_size") * self.max_epochs
        # Redistribute the remaining budget among uncapped sources until no more reach their cap.
        words_per_weight, prev_num_capped = 0.0, None
        while True:
            is_capped = col("weight") * words_per_weight >= source_cap
            num_capped, remaining, uncapped_weight = sources.agg(
                count_if(is_capped),
                word_budget - F.sum(when(is_capped, source_cap).otherwise(0)),
                F.sum(when(~is_capped, col("weight"))),
            ).first()
            if num_capped == prev_num_capped or not uncapped_weight:
                break
            words_per_weight = max(words_per_weight, remaining / uncapped_weight)
            prev_num_capped = num_capped
        return (
            sources.withColumn(
                "target", least(col("weight") * words_per_weight, source_cap)
            )
            .withColumn("quota", expr("floor(target + 0.5D)"))
            .withColumn("blocks", expr(self._blocks_for("source_size")))
        )

    def _blocks_for(self, word_count_sql: str) -> str:
        return f"({word_count_sql} + {self.block_words - 1}) DIV {self.block_words}"

    def _slots(self, sources: DataFrame) -> DataFrame:
        """Return one row per slot with its ``shard``, ``block`` and number of ``words`` to take.

        A source's partial final block comes last in each epoch. Its last draw is truncated to
        fit its quota.
        """
        draws_sql = f"quota DIV source_size * blocks + {self._blocks_for('quota % source_size')}"
        source_draws = sources.filter("quota > 0").withColumn("draws", expr(draws_sql))
        counts = self._shard_counts(source_draws)
        counts = with_prefix_sum(counts, ["source_key"], ["shard"], "count", "first")
        full_blocks = f"(source_size DIV {self.block_words})"
        permuted_index = permuted_index_sql(
            "place", full_blocks, f"xxhash64({self.seed}L, source_key, epoch)"
        )
        word_offset = f"epoch * source_size + place * {self.block_words}"
        return (
            join_lookup(counts, source_draws, "source_key", "shard", "inner")
            .filter("first < draws")
            .repartition(
                get_shuffle_partitions(sources.sparkSession), "source_key", "shard"
            )
            .withColumn(
                "draw",
                expr("explode(sequence(first, least(first + count, draws) - 1))"),
            )
            .withColumns(
                {"epoch": expr("draw DIV blocks"), "place": expr("draw % blocks")}
            )
            .selectExpr(
                "source_key",
                "shard",
                f"xxhash64({self.seed}L, draw, source_key) AS slot",
                "epoch",
                f"explode(array(IF(place < {full_blocks}, {permuted_index}, place))) AS block",
                f"least({self.block_words}, quota - ({word_offset})) AS words",
            )
        )

    def _shard_counts(self, sources: DataFrame) -> DataFrame:
        """Sample each shard's slot count per source, weighted by the sources' ``draws``.

        Each source gets an integer range, and each slot selects one with a random ``ticket``.
        Sampling noise would skew the totals, so the last shard gets the full ``draws`` as an upper
        bound, which the caller truncates to the remaining draws.
        """
        total_draws = sources.agg(F.sum("draws")).first()[0] or 0
        shard_size = self.shard_blocks
        last_shard = max(0, math.ceil(total_draws / shard_size) - 1)
        last_shard_counts = sources.selectExpr(
            "source_key", f"{last_shard}L AS shard", "draws AS count"
        )
        if last_shard == 0:
            return last_shard_counts
        draws = sources.select("source_key", "draws")
        source_ranges = with_prefix_sum(draws, [], ["source_key"], "draws", "low")
        binned_ranges = source_ranges.selectExpr(
            "*",
            f"explode(sequence(low DIV {shard_size}, (low + draws - 1) DIV {shard_size})) AS cell",
        )
        samples = sources.sparkSession.range(last_shard * shard_size).selectExpr(
            f"id DIV {shard_size} AS shard",
            f"{random_below(f'{total_draws}L', ['id'], 'source of slot', self.seed)} AS ticket",
        )
        counts = (
            samples.withColumn("cell", expr(f"ticket DIV {shard_size}"))
            .join(_disable_broadcast(binned_ranges), "cell")
            .filter("ticket >= low AND ticket < low + draws")
            .groupBy("source_key", "shard")
            .count()
        )
        return materialize(counts.unionByName(last_shard_counts))

    def _pieces(self, offsets: DataFrame, slots: DataFrame) -> DataFrame:
        block_size = self.block_words
        block_range = (
            f"sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})"
        )
        blocks = offsets.filter("size > 0").selectExpr(
            "*", f"explode({block_range}) AS block"
        )
        piece_start = f"greatest(offset, block * {block_size})"
        return (
            blocks.join(_disable_broadcast(slots), ["source_key", "block"])
            .selectExpr(
                "shard",
                "slot",
                f"{piece_start} - block * {block_size} AS block_offset",
                "identity",
                "row",
                "size",
                "epoch",
                f"{piece_start} - offset AS start",
                f"least(offset + size, block * {block_size} + words) - {piece_start} AS length",
            )
            .filter("length > 0")
        )


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture. Each row of ``pieces`` assigns ``length`` words of a document to a slot.

    Shards are numbered from 0. Within a shard, ``slot`` is a random sort key.
    """

    settings: SourceMixer
    corpus: DataFrame
    placed: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, words ``taken``, and its source's size and target."""
        sampled_counts = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return (
            join_lookup(self.placed, self.sources, "source_key", "row")
            .join(sampled_counts, "row", "left")
            .selectExpr(
                "identity.doc_id",
                "size",
                "source_size",
                "target",
                "nvl(taken, 0) AS taken",
                "IF(source_key = '', NULL, substr(source_key, 2)) AS source",
            )
        )

    def blocks(self) -> DataFrame:
        """Return one row per slot, in training order, with its ``(doc_id, start, text)`` pieces."""
        piece = struct(
            "block_offset", "identity.doc_id", "start", self._text().alias("text")
        )
        return (
            self._with_records(self.pieces)
            .select("shard", "slot", "length", piece.alias("piece"))
            .repartition("shard")
            .groupBy("shard", "slot")
            .agg(
                expr("sum(length) AS words"),
                expr("sort_array(collect_list(piece)) AS pieces"),
            )
            .sortWithinPartitions("shard", "slot")
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, one row per contiguous document span and epoch.

        Adjacent pieces are merged into the first piece's shard. A fully sampled document therefore
        keeps its exact text and appears once for each epoch that samples it.
        """
        sort_columns = ["shard", "slot", "block_offset"]
        running_length = F.sum("length").over(
            Window.partitionBy("row", "epoch").orderBy("start")
        )
        spans = (
            self.pieces.withColumn(
                "skipped", col("start") + col("length") - running_length
            )
            .groupBy("row", "epoch", "skipped", "identity", "size")
            .agg(
                F.min("start").alias("start"),
                F.sum("length").alias("length"),
                *(min_by(name, "start").alias(name) for name in sort_columns),
            )
        )
        record = col("record").withField(quote(self.settings.text_column), self._text())
        rows = self._with_records(spans).select(*sort_columns, record.alias("record"))
        return (
            rows.repartition("shard")
            .sortWithinPartitions(*sort_columns)
            .select("record.*")
        )

    def _with_records(self, pieces: DataFrame) -> DataFrame:
        """Join pieces to their input records, deduplicated map-side by ``identity``."""
        identity = self.settings.identity().alias("identity")
        rows = self.corpus.select(identity, struct("*").alias("record"))
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy("variant")
        )
        rows = rows.withColumn("variant", xxhash64(col("record").cast("string")))
        return pieces.join(
            rows.withColumn("copy_no", row_number).filter("copy_no = 1"), "identity"
        )

    def _text(self) -> Column:
        text = col("record")[self.settings.text_column]
        words = regexp_extract_all(text, lit(rf"(?:^\s*+)?{WORD_PATTERN}\s*"), 0)
        span_text = array_join(F.slice(words, col("start") + 1, "length"), "")
        return when(col("length") == col("size"), text).otherwise(span_text)


def assign_cyclic_weights(
    documents: DataFrame,
    cycle: Sequence[float] = (1, 2, 3),
    source_column: str = "source",
) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to sources in code point order, nulls last."""
    sources = documents.select(column(source_column).alias("source")).distinct()
    numbered_sources, _ = add_row_numbers(sources, ["source"], "place")
    weight = array(*(lit(float(weight)) for weight in cycle))[
        (col("place") - 1) % len(cycle)
    ]
    return numbered_sources.select("source", weight.alias("weight"))


def permuted_index_sql(index: str, count: str, key: str) -> str:
    """Build SQL that maps ``index`` through a permutation of 0 to ``count - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any count.
    """
    partner = f"pmod(pmod(xxhash64({key}, step), {count}) - x, {count})"
    swap = f"IF(xxhash64({key}, step, greatest(x, {partner})) < 0, {partner}, x)"
    return f"aggregate(sequence(1, {_PERMUTATION_STEPS}), bigint({index}), (x, step) -> {swap})"


def _disable_broadcast(exploded_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because Spark's size estimate ignores rows added by explode."""
    return exploded_df.hint("merge")


def _null_safe_source_key(source: Column) -> Column:
    """Encode a source as a null-safe join key."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))
