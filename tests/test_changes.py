"""Deliveries of changes against a table held in memory."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from cardlens.plans import changes
from cardlens.plans.load import TRANSACTIONS_SCHEMA


def _row(i: int, date: str | None, amount: str = "1.00") -> tuple:
    return (i, date and dt.datetime.fromisoformat(date), 7, Decimal(amount), "Chip Transaction", 3, "12345", 5411)


def test_deliveries_rewrite_only_the_months_they_touch(spark, tmp_path):
    root = str(tmp_path)
    schema = T.StructType([*TRANSACTIONS_SCHEMA.fields, T.StructField("cancelled", T.BooleanType())])
    table = {r[0]: r for r in (_row(1, "2019-01-05"), _row(2, "2019-02-05"), _row(3, "2019-03-05"), _row(4, "2019-03-06"),
                               _row(5, None), _row(6, "2019-05-01"))}
    changes.store_transactions(spark.createDataFrame(list(table.values()), TRANSACTIONS_SCHEMA), root)

    def check() -> None:
        assert {r.id: tuple(r) for r in changes.read_transactions(spark, root).collect()} == table
        assert changes.read_transactions(spark, root).count() == len(table)

    check()
    deliveries = [
        # corrected into an earlier month, cancelled, new in a new month, cancelled but never stored
        ([(_row(3, "2019-02-07", "-2.00"), False), (_row(6, "2019-05-01"), True), (_row(7, "2019-04-01"), False),
          (_row(8, "2019-01-01"), True)], {"2019-02", "2019-03", "2019-04", "2019-05"}),
        ([(_row(5, "2019-01-01"), False), (_row(9, None), False)], {"2019-01", None}),
        ([], set())]
    for delivery, months in deliveries:
        before = changes._month_folders(spark, root)
        rows = [(*row, cancelled) for row, cancelled in delivery] * 2
        frame = spark.createDataFrame(rows, schema)
        assert set(changes.apply_changes(frame, root)) == months
        for row, cancelled in delivery:
            table.pop(row[0], None)
            if not cancelled:
                table[row[0]] = row
        check()
        after = changes._month_folders(spark, root)
        assert all(after[m] == run for m, run in before.items() if m not in months)
        assert "2019-05" not in after or not delivery
        changes.apply_changes(frame, root)
        check()
