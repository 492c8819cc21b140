"""Sources and view registration on small files the tests write."""

from __future__ import annotations

import json
import tempfile
from collections import Counter

import pytest

from cardlens.plans.context import CardTables, answer_sql, register_views
from cardlens.plans.load import load_card_database, load_card_files, loaded_columns
from cardlens.sources.raw import read_raw, read_raw_csv
from cardlens.sources.tables import read_table, temporary_tables


def test_read_raw_csv_keeps_text_and_flags_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="cardlens-csv-")
    # Made-up card rows: a quoted comma, a CRLF line end and a short line.
    text = ('id,brand,limit\r\n'
            '1,Visa,"$1,234"\r\n'
            '2,"Master, card",$50\n'
            '3,Amex\n')
    with open(f"{folder}/cards.csv", "w", newline="") as fh:
        fh.write(text)
    rows = read_raw_csv(spark, folder, ["id", "brand", "limit"]).orderBy("id").collect()
    assert [(r.id, r.brand, r.limit) for r in rows] == [("1", "Visa", "$1,234"), ("2", "Master, card", "$50"),
                                                         ("3", "Amex", None)]
    assert rows[0]._corrupt_record is None
    assert rows[2]._corrupt_record is not None


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_fields_keep_every_character(spark, tmp_path, end):
    # Made-up records: line breaks, quotes, white space, null and empty fields, and two malformed ones.
    values = [("1", "a\nb", "c\r\nd"), ("2", " x ", None), ("3", "", ""), ("4", 'say "hi", é', "\\"), ("5", None, "\n"),
              ("6", "\r", " $3.10 "), ("7", '"', "日本\u2028"), ("8", "\t", "l\r\n\r\nm")]

    def line(fields: tuple) -> str:
        return ",".join("" if f is None else '"' + f.replace('"', '""') + '"' if f == "" or set(f) & set(',"\r\n') else f
                        for f in fields)

    lines = ["id,t,u", *map(line, values[:4]), "broken", "9,x,y,z", *map(line, values[4:])]
    (tmp_path / "a.csv").write_bytes((end.join(lines) + end).encode())
    (tmp_path / "b.csv").write_bytes(("id,t,u" + end + '10,"last",line').encode())
    rows = read_raw_csv(spark, str(tmp_path), ["id", "t", "u"]).collect()
    good = {r.id: (r.id, r.t, r.u) for r in rows if r._corrupt_record is None}
    assert good == {v[0]: v for v in [*values, ("10", "last", "line")]}
    assert sorted(r._corrupt_record for r in rows if r._corrupt_record is not None) == ["9,x,y,z", "broken"]


def test_csv_and_json_files_load_like_parquet(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="cardlens-files-")
    raw = {name: read_raw(spark, sf0001, name) for name in ("users_data", "cards_data", "transactions_data", "mcc_codes")}
    raw["transactions_data"] = raw["transactions_data"].where("id % 10 = 0")
    for name in ("users_data", "cards_data", "transactions_data"):
        raw[name].selectExpr(*(f"CAST({c} AS STRING) AS {c}" for c in raw[name].columns)).toPandas().to_csv(
            f"{folder}/{name}.csv", index=False, lineterminator="\r\n")
    with open(f"{folder}/transactions_data.csv", "a") as file:
        file.write("7,made-up line that is too short\n")
    with open(f"{folder}/mcc_codes.json", "w") as file:
        json.dump({r.mcc_code: r.description for r in raw["mcc_codes"].collect()}, file)
    load_card_database(*raw.values(), f"{folder}/from_parquet", audit=False)
    counts = load_card_files(spark, *(f"{folder}/{name}.csv" for name in ("users_data", "cards_data", "transactions_data")),
                             f"{folder}/mcc_codes.json", f"{folder}/from_files", audit=False).collect()
    assert len(counts) == 7
    for table, n in counts:
        want, got = (read_table(spark, f"{folder}/{source}/{table}") for source in ("from_parquet", "from_files"))
        assert got.schema == want.schema and got.count() == n > 0
        assert want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty(), table
    malformed, = read_table(spark, f"{folder}/from_files/malformed_records").collect()
    assert tuple(malformed) == ("transactions_data", "7,made-up line that is too short")
    columns = {(r.table_name, r.column_name): r for r in loaded_columns(spark, f"{folder}/from_files").collect()}
    zips = read_table(spark, f"{folder}/from_files/transactions").where("zip IS NULL").count()
    assert len(columns) == 44 and columns["transactions", "zip"].null_count == zips > 0


def test_temporary_tables_go_when_the_block_ends(spark):
    with temporary_tables(spark) as keep:
        kept = keep(spark.range(5))
        assert kept.count() == 5
    with pytest.raises(Exception):
        spark.read.parquet(kept.inputFiles()[0])


def test_named_views_answer_any_sql(spark, sf0001):
    tables = CardTables.from_raw(spark, sf0001)
    names = register_views(tables)
    assert len(names) == 10
    counts = {n: spark.sql(f"SELECT count(*) AS n FROM {n.upper()}").first().n for n in names}
    assert counts["Users"] == tables.users.count() and counts["TransactionErrors"] > 0
    assert counts["Transactions_Sample"] == spark.sql("SELECT * FROM transactions WHERE id % 133 = 0").count()
    rows = answer_sql(tables).collect()
    assert len(rows) == counts["UserSpendingSummaryMonthly"]
    assert rows == sorted(rows, key=lambda r: (-r.alerts, r.id))
    owners = {c.id: c.client_id for c in tables.cards.collect()}
    alerts = Counter(owners.get(r.card_id) for r in spark.sql("SELECT * FROM rapid_transaction_alerts").collect())
    assert all(r.alerts == alerts[r.id] for r in rows)
    assert answer_sql(tables, "SELECT max(id) AS top FROM zipcodes z JOIN transactions t ON t.zip = z.zip").first().top > 0
