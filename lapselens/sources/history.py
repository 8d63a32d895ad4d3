"""A stored log whose every past state stays readable.

Only changes are stored. Version 0 holds each line of the log once; a later
version adds just the lines that its delivery brought or replaced, so disk use
grows with the changed lines, not with the number of versions. Stored rows are
never rewritten or removed: a reader that has begun is not disturbed, and
loading more never alters an earlier version.

A stored row carries ``_since``, the version it came with, and ``_was``: the
version and role values of the row that it replaced, null for a new line.
Version *v* is every row that came by then and was not replaced by then.

A load is one write, visible all at once, however many versions it holds. A
stopped load leaves a folder that readers ignore, and the next run repeats it.
One load may run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapselens.operators.dedupe import PASS_THROUGH, ROLE_FIELDS, dedupe_lines, latest_delivery
from lapselens.sources.store import TableMissing, TableStore
from lapselens.sources.transactions import LOG_COLUMNS


class LogHistory:
    """The versions of one line-item log, kept in ``store`` under ``name``."""

    def __init__(self, store: TableStore, name: str = "log") -> None:
        self.store = store
        self.name = name

    def _load_name(self, number: int) -> str:
        return f"{self.name}/load_{number:05d}"

    def _load_paths(self) -> list[str]:
        paths: list[str] = []
        while path := self.store.current_path(self._load_name(len(paths))):
            paths.append(path)
        return paths

    def _stored(self, first: int = 0) -> DataFrame | None:
        """The rows of load ``first`` and all later ones; None if there are none."""
        paths = self._load_paths()[first:]
        return self.store.spark.read.parquet(*paths) if paths else None

    def latest(self) -> int | None:
        """The newest version, or None before the log is loaded."""
        rows = self._stored(max(len(self._load_paths()) - 1, 0))
        return None if rows is None else rows.agg(F.max("_since")).first()[0] or 0

    def start(self, log: DataFrame) -> None:
        """Store ``log``, copies collapsed, as version 0 unless that was done before."""
        if self._load_paths():
            return
        was = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in log.select(*ROLE_FIELDS).schema).replace(": ", ":")
        lines = dedupe_lines(log).select(*LOG_COLUMNS, F.lit(0).alias("_since"), F.lit(None).cast(f"struct<since:int,{was}>").alias("_was"))
        self.store.write(self._load_name(0), lines)

    def _state(self, version: int | None) -> DataFrame:
        rows = self._stored()
        if rows is None:
            raise TableMissing(f"the log {self.name!r} has no version yet; load it first")
        changes = self._stored(1)
        if version is not None:
            rows = rows.where(F.col("_since") <= version)
        if changes is None:
            return rows
        if version is not None:
            changes = changes.where(F.col("_since") <= version)
        replaced = changes.where(F.col("_was").isNotNull()).select("line_id", F.col("_was.since").alias("_since"))
        return rows.join(replaced, ["line_id", "_since"], "left_anti")

    def read(self, version: int | None = None) -> DataFrame:
        """The whole log as it stood at ``version``, by default the newest."""
        return self._state(version).select(*LOG_COLUMNS)

    def load_months(self, accepted: DataFrame) -> None:
        """Merge accepted feed rows, each calendar month of arrival as a version of its own.

        Months up to the newest loaded one are skipped, so load a month once it
        is over. All new months are merged in one job: a line's deliveries, at
        most one a month, follow its present row, and each replaces the one before.
        """
        month = F.trunc("received_at", "month")
        newest = self.latest()
        if newest is None:
            raise TableMissing(f"the log {self.name!r} has no version yet; load it first")
        if newest:
            loaded = self._stored(1).agg(F.trunc(F.max("loaded_at"), "month")).first()[0]
            accepted = accepted.where(month > F.lit(loaded))
        months = sorted(r[0] for r in accepted.select(month).distinct().collect())
        if not months:
            return
        since = F.array_position(F.array(*[F.lit(m) for m in months]), month).cast("int") + newest
        delivered = latest_delivery(accepted.withColumn("_since", since), ["_since"])
        delivered = delivered.withColumnRenamed("received_at", "loaded_at")
        present = self._state(None).join(delivered.select("line_id"), "line_id", "left_semi")
        line = Window.partitionBy("line_id").orderBy("_since")
        before = F.lag(F.struct(F.col("_since").alias("since"), *ROLE_FIELDS)).over(line)
        merged = present.drop("_was").unionByName(delivered, allowMissingColumns=True).select(
            "line_id", *ROLE_FIELDS, *[F.first(c).over(line).alias(c) for c in PASS_THROUGH], "loaded_at", "_since", before.alias("_was")
        )
        changes = merged.where(F.col("_since") > newest).select(*LOG_COLUMNS, "_since", "_was")
        self.store.write(self._load_name(len(self._load_paths())), changes)

    def summary(self) -> DataFrame:
        """Per version: its month, lines and amount, and how many lines it added and changed.

        A line counts as changed if one of its role values did. Stored rows carry
        what they replaced, so this is one aggregate over them, with no join.
        """
        rows = self._stored()
        if rows is None:
            raise TableMissing(f"the log {self.name!r} has no version yet; load it first")
        same = F.lit(True)
        for name in ROLE_FIELDS:
            same = same & F.col(name).eqNullSafe(F.col(f"_was.{name}"))
        new = F.col("_was").isNull()
        amount = F.coalesce("item_net_amount", F.lit(0)) - F.coalesce("_was.item_net_amount", F.lit(0))
        per_version = rows.groupBy(F.col("_since").alias("version")).agg(
            F.trunc(F.max("loaded_at"), "month").alias("month"),
            F.count_if(new).alias("added"),
            F.count_if(~new & ~same).alias("changed"),
            F.sum(amount).alias("amount"),
        )
        so_far = Window.orderBy("version")  # a row for each version, not for each line
        return per_version.select(
            "version",
            F.when(F.col("version") > 0, F.col("month")).alias("month"),
            F.sum("added").over(so_far).alias("lines"),
            "added",
            "changed",
            F.sum("amount").over(so_far).cast("decimal(28,2)").alias("amount"),
        )
