"""Pack documents into training sequences using an island-model grouping genetic algorithm.

Only documents longer than a sequence are split. Pieces that fill a sequence skip the search. The rest are randomly
assigned to *shards* of a few thousand, each an independent bin-packing problem with the same length distribution.
Several islands evolve each shard in separate tasks, and between epochs a shuffle migrates each island's best packing
to the next island in a ring. The search uses only lengths; the pieces are shuffled once, to join their placements.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reckonry.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from reckonry.llm.bin_evolution import Island
from reckonry.llm.tasks import (
    Columns,
    select_documents,
    map_batches,
    checkpoint_with_metrics,
)
from reckonry.llm.tokenizing import broadcast_vocabulary, text_encoder
from reckonry.runtime.session import get_shuffle_partitions
from reckonry.runtime.shipping import ship_library

_POPULATION_SCHEMA = "shard long, island int, cost double, sizes binary, packing binary"
_INITIAL_PERTURBATION = 0.02


@dataclass(frozen=True)
class PackingConfig:
    """Genetic algorithm settings. ``births`` is the number of crossovers per island per epoch."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 6
    epochs: int = 3
    births: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shard_pieces, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "a search needs at least one piece per shard, island, packing and epoch"
            )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into pieces of ``capacity`` tokens. The first may be shorter.

    Output columns: ``doc_id``, zero-based ``piece``, ``start`` offset in the document, ``length`` and binary ``ids``.
    Null or empty text produces one piece containing only ``end_id``. Null and duplicate document ids pass through,
    and other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = (
            text_encoder(vocabulary.value).encode(batch["text"]).ending_with(end_id)
        )
        piece_counts = -(-token_ids.lengths // capacity)
        row_index = np.repeat(np.arange(len(token_ids)), piece_counts)
        piece_index = concat_ranges(0 * piece_counts, piece_counts)
        starts = np.maximum(
            token_ids.lengths[row_index]
            - (piece_counts[row_index] - piece_index) * capacity,
            0,
        )
        pieces = RaggedArray(
            token_ids.values,
            np.append(token_ids.offsets[row_index] + starts, len(token_ids.values)),
        )
        return (
            batch["doc_id"].take(row_index),
            piece_index,
            starts,
            pieces.lengths,
            pieces.to_arrow(),
        )

    return map_batches(
        select_documents(docs),
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _run_epoch(
    rows: pa.Table, epoch: int, capacity: int, search: PackingConfig
) -> pa.Table:
    """Evolve one island, initializing it in the first epoch, and migrate a copy of its best packing to the next island.

    The RNG is seeded per island and epoch, so a retried task produces the same rows.
    """
    shard_id = rows["shard"][0].as_py()
    island_id = rows["island"][0].as_py()
    sizes = rows["sizes"][0].as_py()
    sizes = np.frombuffer(sizes, np.int32) if epoch else np.array(sizes, np.int32)
    island = Island(
        sizes,
        capacity,
        np.random.default_rng([search.seed, shard_id, island_id, epoch]),
    )
    if epoch:
        packings = [
            np.frombuffer(packing, np.int32) for packing in rows["packing"].to_pylist()
        ]
    else:
        packings = [
            island.founder(_INITIAL_PERTURBATION * i) for i in range(search.population)
        ]
    ranked = island.evolve(packings, search.population, search.births)
    costs, packings = zip(*ranked, ranked[0], strict=True)
    return pa.table(
        {
            "shard": [shard_id] * len(costs),
            "island": pa.array(
                [island_id] * len(ranked) + [(island_id + 1) % search.islands],
                pa.int32(),
            ),
            "cost": costs,
            "sizes": [sizes.tobytes()] * len(costs),
            "packing": [packing.tobytes() for packing in packings],
        }
    )


def _find_best_packings(
    pieces: DataFrame, capacity: int, search: PackingConfig, num_partitions: int
) -> DataFrame:
    """Return the best ``packing`` found per shard: the bin of each piece, in ascending order of piece length."""

    def evolve_populations(populations: DataFrame, epoch: int) -> DataFrame:
        # Populations are small but expensive to evolve, so AQE must not coalesce their partitions by size.
        islands = populations.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        return islands.applyInArrow(
            lambda rows: _run_epoch(rows, epoch, capacity, search), _POPULATION_SCHEMA
        )

    shards = pieces.groupBy("shard").agg(
        sort_array(collect_list("length")).alias("sizes")
    )
    initial_islands = shards.withColumn(
        "island", explode(lit(list(range(search.islands))))
    )
    populations = reduce(evolve_populations, range(search.epochs), initial_islands)
    return populations.groupBy("shard").agg(
        F.min(struct("cost", "packing"))["packing"].alias("packing")
    )


def _assign_bins(pieces: pa.Table, winner: pa.Table) -> pa.Table:
    """Add ``bin`` and ``offset`` to the pieces of one shard."""
    packing = np.frombuffer(winner["packing"][0].as_py(), np.int32)
    order = np.argsort(packing, kind="stable")
    pieces = pieces.sort_by([("length", "ascending"), ("serial", "ascending")]).take(
        order
    )
    bins = packing[order]
    shard_offsets = lengths_to_offsets(pieces["length"].to_numpy())[:-1]
    offsets = shard_offsets - shard_offsets[np.searchsorted(bins, bins)]
    return pieces.append_column("bin", pa.array(bins)).append_column(
        "offset", pa.array(offsets)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, search: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, aiming for the fewest sequences of at most ``capacity`` tokens.

    Each row's ``length`` must not exceed ``capacity``; null is treated as 0. Input columns are preserved, except that
    existing ``sequence_id`` and ``offset`` columns are replaced. Pieces in a sequence are contiguous, and duplicate
    rows are packed separately. Empty input gives empty output.
    """
    spark = pieces.sparkSession
    ship_library(spark)
    length = coalesce(col("length").cast("long"), lit(0))
    validated_length = when(length.between(0, capacity), length).otherwise(
        raise_error(lit("a piece fits no sequence"))
    )
    indexed = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        validated_length.alias("length"),
        monotonically_increasing_id().alias("serial"),
    )
    is_full = col("length") == capacity
    indexed, metrics = checkpoint_with_metrics(indexed, None, short=count_if(~is_full))
    num_shards = max(1, -(-metrics.get("short", 0) // search.shard_pieces))
    short_pieces = (
        indexed.filter(~is_full)
        .drop("row")
        .withColumn("shard", pmod(xxhash64("serial"), lit(num_shards)))
    )

    best_packings = _find_best_packings(
        short_pieces,
        capacity,
        search,
        min(get_shuffle_partitions(spark), 2 * num_shards * search.islands),
    )
    best_packings = best_packings.select(col("shard").alias("solved"), "packing")
    schema = (
        StructType(short_pieces.schema.fields[:])
        .add("bin", "integer")
        .add("offset", "long")
    )
    binned = (
        short_pieces.groupBy("shard")
        .cogroup(best_packings.groupBy("solved"))
        .applyInArrow(_assign_bins, schema)
    )
    even_id = 2 * (col("shard") + col("bin").cast("long") * num_shards)
    odd_id = 2 * col("serial") + 1
    # Placements are narrow, so use them as the hash join's build side. The wide rows then stream without a sort buffering them.
    placements = binned.select("serial", even_id.alias("sequence_id"), "offset").hint(
        "shuffle_hash"
    )
    packed_short = (
        indexed.filter(~is_full)
        .join(placements, "serial")
        .select("row.*", "sequence_id", "offset")
    )
    return packed_short.union(indexed.filter(is_full).select("row.*", odd_id, lit(0)))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary ``ids``, plus its pieces' ``doc_ids`` and ``lengths`` for masking."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
