"""Customers, orders and the wide table of both, kept current as files land.

A checkpointed stream over the raw zone takes only files that landed since the
last run. Each run appends what is new to a log per table: typed records, lines
it could not accept, and the wide rows of orders that are new, changed or belong
to a changed customer. Other orders and customers are not joined again.

Readers use three views, which resolve the logs to the latest row of each key.
All three look no further than the last finished run, which is one row in the
table of runs. Writing that row therefore switches all of them at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duneflow.operators.mapping import TableSpec, apply_mapping, classify_lines
from duneflow.functions.json import select_where
from duneflow.plans.catalog import ensure_database, quote
from duneflow.session import configure
from duneflow.sources import raw_zone as rz

DATABASE = "sales_live"
KEYS = {"customers": "customer_id", "orders": "order_id"}
#: Where a record comes from. The greatest is the current one.
ORIGIN = "struct<landing: string, file_name: string, line_no: bigint>"
CUSTOMER = ("customer_name", "email", "country")


class LiveTables:
    """The logs in ``folder`` and their views in ``database``."""

    def __init__(self, spark: SparkSession, folder: str, specs: dict[str, TableSpec], database: str = DATABASE):
        self.spark, self.folder, self.specs, self.database = configure(spark), folder, specs, database

    def create(self) -> None:
        """Start with empty tables, which can be read at once."""
        for name in KEYS:
            typed = self.spark.createDataFrame([], self.specs[name].schema)
            self._write(typed.select(F.lit(None).cast(ORIGIN).alias("origin"), F.lit(None).cast("string").alias("rejected"), "*"), name, -1)
        self._write(self._wide(-1), "customer_orders", -1)
        self._finish(-1)
        ensure_database(self.spark, self.database)
        for name, key in KEYS.items():
            columns = [c.target_name for c in self.specs[name].columns]
            self._view(name, self._current(name, columns, key, "origin", f"rejected IS NULL AND {key} IS NOT NULL"))
        wide = [c for c in self._log("customer_orders").columns if c != "run"]
        self._view("customer_orders", f"SELECT * EXCEPT (known) FROM ({self._current('customer_orders', wide, 'order_id', 'run')}) WHERE known")
        self._view("rejected_lines", " UNION ALL ".join(
            f"SELECT '{name}' AS table_name, origin.file_name, origin.line_no, rejected AS line FROM {self._finished(name)} AND rejected IS NOT NULL" for name in KEYS))

    def refresh(self, zone: str, checkpoint: str) -> DataFrame:
        """Take in what has landed in the raw zone ``zone`` since the last run. Returns the wide table."""
        lines = self.spark.readStream.schema(rz.RAW_ZONE_SCHEMA).parquet(zone)
        (lines.writeStream.foreachBatch(self._take_in).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
         .awaitTermination())
        return self.spark.table(f"{self.database}.customer_orders")

    def _take_in(self, lines: DataFrame, run: int) -> None:
        for name in KEYS:
            classified = classify_lines(rz.ingestible(lines).where(F.col("table_name") == name))
            rejected = F.when(F.col("status") == "rejected", F.col("line")).alias("rejected")
            kept = select_where(classified, F.col("status") != "blank", F.struct("landing", "file_name", "line_no").alias("origin"), rejected, "payload", "line")
            self._write(apply_mapping(kept, self.specs[name], keep=("origin", "rejected")), name, run)
        self._write(self._wide(run), "customer_orders", run)
        self._finish(run)

    def _wide(self, run: int) -> DataFrame:
        """Wide rows of all orders that this run may change. Those whose customer is not known are marked."""
        customers, orders = (self._log(name).where((F.col("run") <= run) & F.col("rejected").isNull() & F.col(key).isNotNull()) for name, key in KEYS.items())
        changed = customers.where(F.col("run") == run).select("customer_id").distinct()
        touched = orders.where(F.col("run") == run).select("order_id").unionByName(orders.join(changed, "customer_id", "left_semi").select("order_id")).distinct()
        current = _latest(orders.join(touched, "order_id", "left_semi"), "order_id")
        buyers = _latest(customers.join(current.select("customer_id").distinct(), "customer_id", "left_semi"), "customer_id").select(
            "customer_id", F.col("name").alias("customer_name"), "email", "country", F.lit(True).alias("known"))
        return current.join(buyers, "customer_id", "left").select(
            "order_id", "customer_id", *CUSTOMER, "product", "amount", "order_date", F.coalesce("known", F.lit(False)).alias("known"))

    def _log(self, name: str) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.folder}/{name}").parquet(f"{self.folder}/{name}")

    def _write(self, rows: DataFrame, name: str, run: int) -> None:
        """Add a run's rows. After a failure they are added again, which changes nothing, as the latest row of a key counts."""
        rows.write.mode("append").parquet(f"{self.folder}/{name}/run={run}")

    def _finish(self, run: int) -> None:
        self.spark.range(run, run + 1).coalesce(1).withColumnRenamed("id", "run").write.mode("append").parquet(f"{self.folder}/runs")

    def _finished(self, name: str) -> str:
        """A log up to the last finished run, in SQL."""
        return f"parquet.`{self.folder}/{name}` WHERE run <= (SELECT max(run) FROM parquet.`{self.folder}/runs`)"

    def _current(self, name: str, columns: list[str], key: str, order: str, condition: str = "true") -> str:
        """The latest row of each key, in SQL."""
        row = ", ".join(map(quote, columns))
        return f"SELECT row.* FROM (SELECT max_by(struct({row}), {order}) AS row FROM {self._finished(name)} AND {condition} GROUP BY {key})"

    def _view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {quote(f'{self.database}.{name}')} AS {query}")


def _latest(log: DataFrame, key: str) -> DataFrame:
    return log.groupBy(key).agg(F.max_by(F.struct(*[c for c in log.columns if c != key]), "origin").alias("row")).select(key, "row.*")
