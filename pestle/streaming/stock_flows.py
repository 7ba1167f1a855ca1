"""Streaming updates of monthly stock flows from inventory movements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pestle.jobs.stock_flows import refresh_stock_flows
from pestle.jobs.warehouse import Warehouse
from pestle.plans.facts import FCT_INVENTORY_MOVEMENT
from pestle.streaming.facts import FactStream


class StockFlowStream(FactStream):
    """Streams the movement fact and initializes its monthly ``totals``, which later micro-batches and loads refresh."""

    def __init__(self, landing_folder: str, warehouse: Warehouse, **kwargs):
        super().__init__(FCT_INVENTORY_MOVEMENT, landing_folder, warehouse, **kwargs)
        self.totals = warehouse.gold.stock_flows

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        if not self.totals.exists():
            refresh_stock_flows(self.warehouse)
