"""The stored history of order states, revised as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundtrip.operators.history import order_states, state_periods
from roundtrip.plans.book import TradeBook
from roundtrip.plans.ingest import DEFAULT_AS_OF, Store
from roundtrip.schemas import ORDER_HISTORY, ORDER_STATES
from roundtrip.session import cut_lineage, fresh_dir
from roundtrip.sources.tables import VersionedTable


class OrderHistory:
    """Two stored tables: what was seen of each order, and the periods that follow from it.

    A row that arrives late may split a period or change where it starts, which
    only the single sightings tell; so they are kept too, one for each instant.
    """

    def __init__(self, spark: SparkSession, store: Store):
        self.states = VersionedTable(spark, store.path("order_states"), ORDER_STATES)
        self.periods = VersionedTable(spark, store.path("order_history"), ORDER_HISTORY)

    def add(self, flat: DataFrame, load: int) -> None:
        """Add flattened order rows as load number ``load``; only their accounts are written again.

        Loads are numbered upwards. One that broke off may be repeated under its number.
        """
        new = cut_lineage(order_states(flat))
        accounts = new.select("account_number").distinct()
        known = self.states.read(of=accounts, before=load)
        self.states.replace(order_states(known.unionByName(new)), accounts, load)
        self.periods.replace(state_periods(self.states.read(of=accounts)), accounts, load)

    def read(self) -> DataFrame:
        """The periods; ``version`` counts the states of an order."""
        return self.periods.read().withColumnRenamed("number", "version")


def order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of all orders of ``data_dir``, from a load at ``DEFAULT_AS_OF`` and one of what came after."""
    flat = TradeBook.shared(spark, data_dir).flat
    history = OrderHistory(spark, Store(fresh_dir(spark, "history")))
    early = F.col("polled_at") < F.lit(DEFAULT_AS_OF)
    history.add(flat.where(early), 1)
    history.add(flat.where(~early), 2)
    return history.read()
