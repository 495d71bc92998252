"""Load and stage the input tables of a data directory in the formats that jobs expect."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from msgledger.operators.clustering import Model
from msgledger.operators.labels import LabelledModel, label_last_wins
from msgledger.operators.partitioning import repartition_if_small
from msgledger.operators.prepare import fill_null_amount, filter_transactions
from msgledger.plans.ledger import import_ledger, read_ledger
from msgledger.plans.sync import import_cursors
from msgledger.session import run_in_parallel, create_work_folder
from msgledger.sources.csv_files import restore_message_files
from msgledger.sources.models import load_model_from_table, save_labels, save_model
from msgledger.sources.tables import read_table

# The as-of date for the built-in reports, and the phones' local time zone.
REPORT_DAY = date(2024, 3, 31)
PHONE_ZONE = "+05:30"


@dataclass
class Inputs:
    """Read-only access to the tables and models in a data directory."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def spread_table(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if small so that parsing or scoring uses all cores."""
        df = self.table(name)
        return repartition_if_small(df, df.columns[0])

    def messages(self) -> DataFrame:
        return self.spread_table("inbox_messages")

    def transactions(self) -> DataFrame:
        return filter_transactions(self.messages())

    def entries(self) -> DataFrame:
        """Return the source ledger entries, with amounts normalized to exact cents."""
        return fill_null_amount(self.table("ledger_entries"))

    def model(self, name: str) -> Model:
        return load_model_from_table(self.table("saved_models"), name)

    @cached_property
    def live(self) -> LabelledModel:
        """The live model with its manually maintained labels."""
        return LabelledModel(
            self.model("live"), label_last_wins(self.table("cluster_labels"))
        )


class Workspace(Inputs):
    """A new working directory. Each ``store_`` method stages an input and returns its path."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self._folder = create_work_folder(spark)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def store_exports(self) -> str:
        restore_message_files(self.spread_table("message_files"), self.path("exports"))
        return self.path("exports")

    def store_model(self) -> str:
        save_model(self.live.model, self.path("model"))
        return self.path("model")

    def store_labels(self) -> str:
        save_labels(self.live, self.path("labels"))
        return self.path("labels")

    def store_ledger(self) -> str:
        import_ledger(self.table("ledger_entries"), self.path("ledger"))
        return self.path("ledger")

    def store_cursors(self) -> str:
        import_cursors(self.table("sync_cursors"), self.path("cursors"))
        return self.path("cursors")

    def store_sync_state(self) -> list[str]:
        """Stage the model, labels, ledger and cursors, and return their paths in that order."""
        steps = (
            self.store_model,
            self.store_labels,
            self.store_ledger,
            self.store_cursors,
        )
        return run_in_parallel(self.spark, *steps)

    def stored_ledger(self) -> DataFrame:
        return read_ledger(self.spark, self.path("ledger")).drop("n_merged", "month")
