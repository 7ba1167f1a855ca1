"""Streaming upserts from incoming files into a silver fact table.

There is no event-time watermark, because late data is always accepted, and no state besides the stored tables.
Deduplication by business key does not depend on processing order, so a micro-batch only has to be compared with the
stored rows, and reprocessing one is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc
from pyspark.sql.streaming import StreamingQuery

from pestle.jobs.silver import (
    finalize_fact,
    finalize_partitioned_fact,
    refresh_streaming_totals,
    resolve_foreign_keys,
)
from pestle.jobs.warehouse import Warehouse
from pestle.load import LoadContext, utc_now
from pestle.operators.dedup import (
    deduplicate_by_key,
    mark_latest_version,
    split_duplicate_candidates,
)
from pestle.operators.joins import union_by_name
from pestle.operators.key_sets import KeySet
from pestle.plans.model import Fact
from pestle.runtime import (
    Materializer,
    glob_names,
    read_metadata_file,
    staging,
    write_note,
)
from pestle.sources.deliveries import MicroBatchStore


@dataclass
class FactStream:
    """Streams files from a landing directory into one fact table.

    Foreign keys are resolved against the dimensions as stored at processing time, and a later full load corrects
    them. The stream fails if a dimension was never loaded, unless it is listed in ``without``.
    """

    fact: Fact
    landing_folder: str
    warehouse: Warehouse
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    clock: Callable[[], datetime] = utc_now
    without: Collection[str] = ()

    @property
    def checkpoint_folder(self) -> str:
        return f"{self.warehouse.root}/control/streams/{self.fact.name}"

    @property
    def deliveries(self) -> MicroBatchStore:
        return self.warehouse.bronze.deliveries[self.fact.source.name]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and trigger every ``interval``. Without one, process available files and stop."""
        reader = self.warehouse.spark.readStream.format(self.format).schema(
            self.fact.source.schema
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        first_id = self._first_id()
        writer = reader.options(**self.options).load(self.landing_folder).writeStream
        writer = writer.foreachBatch(
            lambda batch_df, epoch_id: self.take_delivery(batch_df, first_id + epoch_id)
        )
        return (
            writer.option("checkpointLocation", self.checkpoint_folder)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, blocking until done."""
        self.start().awaitTermination()

    def take_delivery(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, unless it is a replay of one that a batch load has since superseded."""
        if not self.deliveries.is_retired(batch_id):
            self.apply(batch_df, batch_id)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the micro-batch to bronze and upsert its business keys into the fact table."""
        context = LoadContext(f"delivery-{batch_id}", self.clock())
        table = self.warehouse.silver.facts[self.fact.name]
        keys = KeySet.stored(
            lambda df: self.deliveries.keep(df, batch_id), batch_df, [table.key]
        )
        with staging() as materializer:
            if table.exists():
                table.upsert(
                    keys,
                    lambda existing_df: self._revised(
                        keys.rows, existing_df, context, materializer
                    ),
                    gathered=True,
                )
            else:
                table.overwrite(
                    self._revised(keys.rows, None, context, materializer), gathered=True
                )
        refresh_streaming_totals(self.fact, self.warehouse)

    def _revised(
        self,
        batch_df: DataFrame,
        existing_df: DataFrame | None,
        context: LoadContext,
        materializer: Materializer,
    ) -> DataFrame:
        """Build the fact rows for the micro-batch's business keys, clustered by table partition.

        Only keys that already exist or occur more than once in the batch are shuffled for deduplication.
        """
        fact, silver = self.fact, self.warehouse.silver
        table = silver.facts[fact.name]
        all_keys_df = union_by_name(
            df.select(table.key) for df in (batch_df, existing_df) if df is not None
        )
        resolved_df = resolve_foreign_keys(
            fact.sole_survivors(batch_df),
            fact,
            silver,
            self.without,
            spread_by=["row_id"],
        )
        candidates_df, unique_df = split_duplicate_candidates(
            resolved_df, table.key, among=all_keys_df, store=materializer
        )
        incoming_df = finalize_fact(candidates_df, fact, silver, context)
        deduped_df = self._winners(
            incoming_df.limit(0) if existing_df is None else existing_df, incoming_df
        )
        return union_by_name(
            [
                finalize_partitioned_fact(unique_df, fact, silver, context),
                table.gather(deduped_df),
            ]
        )

    def _first_id(self) -> int:
        """Return the ID of the checkpoint's first micro-batch. A new checkpoint continues after the last used ID."""
        spark = self.warehouse.spark
        metadata_path = f"{self.checkpoint_folder}/first_delivery.json"
        if not any(glob_names(spark, f"{self.checkpoint_folder}/offsets/*")):
            write_note(spark, metadata_path, {"id": self.deliveries.last_id() + 1})
        return read_metadata_file(spark, metadata_path).get("id", 0)

    def _winners(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Deduplicate existing and incoming rows together, using the fact's survivorship rules.

        A redelivered source row counts once: the latest ``updated_at`` wins, and ties keep the existing row.
        """
        combined_df = union_by_name(
            [
                existing_df.selectExpr("*", "false AS _is_fresh"),
                incoming_df.selectExpr("*", "true AS _is_fresh"),
            ]
        )
        grain = self.fact.grain
        flag = self.fact.survivor_flag
        tiebreakers = [desc("updated_at"), "_is_fresh"]
        if self.fact.source.version:
            versions_df = deduplicate_by_key(
                combined_df, grain, [desc("row_key"), *tiebreakers]
            )
            return mark_latest_version(versions_df, *grain, flag).drop("_is_fresh")
        # The two lowest row keys determine both the survivor and the flag, so drop the rest before the shuffle.
        window = Window.partitionBy(*grain)
        top_two_df = combined_df.withColumn(
            "_place", dense_rank().over(window.orderBy("row_key"))
        ).where("_place <= 2")
        flagged_df = top_two_df.withColumn(
            flag, F.max(col(flag) | (col("_place") == 2)).over(window)
        )
        return deduplicate_by_key(flagged_df, grain, ["row_key", *tiebreakers]).drop(
            "_is_fresh", "_place"
        )
