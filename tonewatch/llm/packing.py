"""Packing pieces of documents into as few training sequences as possible, on islands of a genetic algorithm."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.llm.bin_genetics import Island
from tonewatch.llm.frames import wrap_rows, unwrap_rows
from tonewatch.operators.numbering import assign_ids
from tonewatch.session import get_parallelism
from tonewatch.sources.scratch import materialize

# One row per packing. An island's best also carries the sizes of the items.
_INDIVIDUAL_SCHEMA = "shard bigint, island int, sizes array<int>, packing array<int>, n_bins int, evenness double"


@dataclass(frozen=True)
class Packer:
    """Packs rows with a ``length`` into sequences of at most ``capacity`` tokens.

    The rows are sorted by length and dealt out to shards of at most ``shard_size``, so that every shard gets the
    same blend of long and short and dividing the problem wastes under one sequence per shard. Each shard is
    solved by several ``islands``, which are separate groups on the cluster. In each of the ``epochs`` an island
    breeds up to ``generations`` children in its ``population``, and then sends its best to the next island in the ring.
    Up to ``copies_apart`` rows with the same keys and length are dealt to different shards, and so share no sequence.

    Only lengths take part, so the rows themselves are shuffled once. The search is seeded, so a task that is
    run again gives the same packing.
    """

    capacity: int = 2048
    shard_size: int = 8192
    islands: int = 3
    population: int = 3
    epochs: int = 2
    generations: int = 200
    copies_apart: int = 1
    seed: int = 0

    def pack(
        self, pieces: DataFrame, keys: Sequence[str] = ("doc_id", "piece")
    ) -> DataFrame:
        """Add each row's ``sequence_id`` and its ``offset`` there. Sequences are filled from 0 without gaps.

        ``keys`` break ties between equal lengths; they may be null or repeated, and every row is packed. A length
        that is null or not from 1 to the capacity raises ``ValueError``.
        Other columns pass through unless a result has their name, and no rows give no rows.
        """
        numbered = wrap_rows(
            pieces,
            row_no=F.monotonically_increasing_id(),
            size=F.col("length"),
            draw=F.xxhash64(*keys),
        )
        stored = materialize(numbered)
        n_rows, n_fitting = stored.agg(
            F.count("*"), F.count_if(F.col("size").between(1, self.capacity))
        ).first()
        if n_fitting < n_rows:
            raise ValueError(
                f"{n_rows - n_fitting} lengths are not from 1 to {self.capacity}"
            )
        n_shards = max(math.ceil(n_rows / self.shard_size), self.copies_apart)
        items = assign_ids(
            stored.drop("row"), [F.desc("size"), "draw", "row_no"], "item", start=0
        )

        in_order = F.sort_array(
            F.collect_list(F.struct("item", F.col("size").cast("int").alias("size")))
        )
        shards = items.groupBy((F.col("item") % n_shards).alias("shard")).agg(
            in_order["size"].alias("sizes")
        )
        places = self._best_packings(shards).select(
            "shard", F.posexplode("packing").alias("position", "bin")
        )
        places = places.select(
            (F.col("position").cast("bigint") * n_shards + F.col("shard")).alias(
                "item"
            ),
            (F.col("shard") * self.shard_size + F.col("bin")).alias("sequence_id"),
        )
        end = F.sum("size").over(Window.partitionBy("sequence_id").orderBy("item"))
        placed = items.join(places, "item").select(
            "row_no", "sequence_id", (end - F.col("size")).alias("offset")
        )
        return unwrap_rows(
            stored.join(placed, "row_no"),
            {name: F.col(name) for name in ("sequence_id", "offset")},
        )

    def _best_packings(self, shards: DataFrame) -> DataFrame:
        individuals = shards.select(
            "shard",
            F.explode(F.sequence(F.lit(0), F.lit(self.islands - 1))).alias("island"),
            "sizes",
            F.lit(None).cast("array<int>").alias("packing"),
        )
        for epoch in range(self.epochs):
            # The rows are few and the work is much, so the tasks must not be merged by size.
            islands = individuals.repartition(
                get_parallelism(shards.sparkSession), "shard", "island"
            )
            individuals = islands.groupBy("shard", "island").applyInArrow(
                self._epoch(epoch), _INDIVIDUAL_SCHEMA
            )
        best = F.min(F.struct("n_bins", "evenness", "packing"))["packing"]
        return (
            individuals.filter(F.isnotnull("sizes"))
            .groupBy("shard")
            .agg(best.alias("packing"))
        )

    def _epoch(self, epoch: int):
        capacity = self.capacity
        n_islands = self.islands
        size = self.population
        generations = self.generations
        seed = f"{self.seed}/{epoch}"

        def evolve(rows: pa.Table) -> pa.Table:
            shard = rows["shard"][0].as_py()
            number = rows["island"][0].as_py()
            sizes = rows["sizes"].drop_null()[0].values.to_numpy()
            island = Island(sizes, capacity, f"{seed}/{shard}/{number}")
            arrived = [
                packing.values.to_numpy().astype(np.int64)
                for packing in rows["packing"].drop_null()
            ]
            population = island.evolve(
                sorted(arrived, key=bytes) or island.founders(size), size, generations
            )

            packings = [*population, population[0]]
            n_bins, evenness = zip(*map(island.cost, packings))
            return pa.table(
                {
                    "shard": pa.array([shard] * len(packings), pa.int64()),
                    "island": pa.array(
                        [number] * len(population) + [(number + 1) % n_islands],
                        pa.int32(),
                    ),
                    "sizes": pa.array(
                        [sizes] + [None] * len(population), pa.list_(pa.int32())
                    ),
                    "packing": pa.array(
                        [packing.astype(np.int32) for packing in packings],
                        pa.list_(pa.int32()),
                    ),
                    "n_bins": pa.array(n_bins, pa.int32()),
                    "evenness": pa.array(evenness, pa.float64()),
                }
            )

        return evolve


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """One row per ``sequence_id``: its ``ids`` end to end, its ``length``, and the ``offsets`` of its pieces.

    The rows are those of ``Packer.pack``. Their other columns are ignored, and no rows give no rows.
    """
    gathered = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("length"),
    )
    ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda so_far, more: F.concat(so_far, more)
    )
    return gathered.select(
        "sequence_id",
        ids.alias("ids"),
        "length",
        F.col("pieces.offset").alias("offsets"),
    )
