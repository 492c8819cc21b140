"""Anomaly and fraud signals over transactions.

Per-client means are computed as aggregates and joined back to the rows
(rather than as windows over fact rows), so partial aggregation and
adaptive skew-join splitting apply even when one client owns a large
share of the rows.  Thresholds against a mean are compared exactly in
decimal or integer arithmetic: ``amount * n > factor * sum``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.calendar import week_number_sunday
from cardlens.plans.cleaning_sql import mean_sql as _mean, with_clean as _with
from cardlens.operators.dedupe import dealt, tasks_for
from cardlens.operators.topk import top_k
from cardlens.plans.common import mean_2, with_client
from cardlens.plans.spending import per_client_totals
from cardlens.sources.tables import staged


def _client_card_stats(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Per card: its owner's amount sum and non-null amount count (card-level join key)."""
    stats = per_client_totals(tx, cards).select("client_id", F.col("total").alias("_sum"),
                                                F.col("n_amount").alias("_n"))
    return cards.select(F.col("id").alias("card_id"), "client_id").join(stats, "client_id")


def _above_client_mean(tx: DataFrame, cards: DataFrame, factor: float) -> DataFrame:
    """Transaction rows whose amount exceeds ``factor`` times the owner's mean amount."""
    rows = tx.where(F.col("card_id").isNotNull() & F.col("amount").isNotNull())
    joined = rows.join(_client_card_stats(tx, cards), "card_id")
    exact_factor = F.lit(Decimal(str(factor)))
    return joined.where(F.col("amount") * F.col("_n") > exact_factor * F.col("_sum"))


def outsized_transactions(tx: DataFrame, cards: DataFrame, zips: DataFrame, factor: float = 5,
                          k: int = 20) -> DataFrame:
    """The ``k`` largest transactions above ``factor`` x their client's mean, with zip location.

    Every zip of a transaction has a row in ``zips``, so the largest are chosen first.
    """
    order = [F.desc("amount"), F.asc("trans_id")]
    hits = _above_client_mean(tx, cards, factor).where(F.col("zip").isNotNull())
    top = top_k(hits.select(F.col("id").alias("trans_id"), "client_id", "amount", "date", "zip"), order, k)
    return top.join(zips, "zip").select("trans_id", "client_id", "amount", "date", "city", "state").orderBy(*order)


def rapid_alerts(tx: DataFrame, start: str = "2019-01-01 00:00:00", end: str = "2019-12-31 23:59:59",
                 minutes: int = 2) -> DataFrame:
    """Rapid-use alerts, unordered: each kept row against the card's previous kept row.

    The comparison window is partitioned by (card, hour), not by card alone,
    so a card holding a third of all rows, or the rows without a card, are
    spread over many tasks.  An alert needs a gap under ``minutes``, so the
    first row of an hour can only alert against the last ``minutes`` of the
    hour before.  Those tail rows (a small fraction of all rows) are reduced
    to the last one per (card, hour) and joined to the next hour's rows.
    """
    width = minutes * 60
    slot = max(3600, width)
    second = (F.datediff("date", F.lit("1970-01-01")).cast("long") * 86400
              + F.hour("date") * 3600 + F.minute("date") * 60 + F.second("date"))
    kept = (tx.where((F.col("amount") > 0) & F.col("date").between(F.lit(start).cast("timestamp_ntz"),
                                                                   F.lit(end).cast("timestamp_ntz")))
            .select("id", "card_id", "merchant_id", "date", "amount",
                    # A null card is one card: key it by a null flag plus a stand-in id.
                    F.col("card_id").isNull().alias("_cnull"), F.coalesce("card_id", F.lit(0)).alias("_ccard"),
                    F.floor(second / slot).alias("_slot"), (second % slot).alias("_into")))
    key = ["_cnull", "_ccard", "_slot"]
    in_slot = Window.partitionBy(*key).orderBy("date", "id")
    paired = kept.select(
        "*",
        F.lag("date").over(in_slot).alias("_pd"),
        F.lag("amount").over(in_slot).alias("_pa"),
        F.lag("merchant_id").over(in_slot).alias("_pm"))
    tail = (kept.where(F.col("_into") >= slot - width - 1)
            .groupBy(*key)
            .agg(F.max_by(F.struct("date", "amount", "merchant_id"), F.struct("date", "id")).alias("_carry"))
            .select("_cnull", "_ccard", (F.col("_slot") + 1).alias("_slot"), "_carry"))
    linked = paired.join(tail, key, "left").select(
        "id", "card_id", "merchant_id", "date", "amount",
        F.coalesce("_pd", "_carry.date").alias("prev_date"),
        F.when(F.col("_pd").isNotNull(), F.col("_pa")).otherwise(F.col("_carry.amount")).alias("prev_amount"),
        F.when(F.col("_pd").isNotNull(), F.col("_pm")).otherwise(F.col("_carry.merchant_id")).alias("prev_merchant"))

    return _alerts_from(linked, width)


def _alerts_from(linked: DataFrame, width: int) -> DataFrame:
    """Alert rows: gap under ``width`` seconds, different amount and different merchant."""
    gap = F.col("date") - F.col("prev_date")
    return (linked.where(F.col("prev_date").isNotNull()
                         & (gap < F.expr(f"INTERVAL '{width}' SECOND"))
                         & (F.col("amount") != F.col("prev_amount"))
                         & ~F.col("merchant_id").eqNullSafe(F.col("prev_merchant")))
            .select("id", "card_id", F.col("merchant_id").alias("current_merchant_id"),
                    F.col("date").alias("current_trans_time"), F.col("prev_date").alias("prev_trans_time"),
                    F.col("amount").alias("current_amount"), "prev_amount",
                    F.abs(F.col("amount") - F.col("prev_amount")).cast("decimal(13,2)").alias("amount_diff")))


def rapid_transactions(tx: DataFrame, start: str = "2019-01-01 00:00:00", end: str = "2019-12-31 23:59:59",
                       minutes: int = 2) -> DataFrame:
    """Card uses under ``minutes`` apart at a different merchant for a different amount.

    Only positive amounts inside the period take part, so refunds and rows
    outside it are never the previous row.
    """
    return rapid_alerts(tx, start, end, minutes).orderBy("card_id", "current_trans_time", "id")


def _per_client(uses: DataFrame, cards: DataFrame, week: list[str], tasks: Sequence[int]) -> DataFrame:
    """Card uses counted by client and the columns of ``week``, all weeks of a client in one task."""
    per_card = dealt(uses, tasks, "card_id", *week).groupBy("card_id", *week).agg(F.count(F.lit(1)).alias("n"))
    owned = with_client(dealt(per_card, tasks, "card_id"), cards)
    return (dealt(owned, tasks, "client_id").groupBy("client_id", *week)
            .agg(F.sum("n").alias("weekly_transactions")))


def _client_weeks(tx: DataFrame, cards: DataFrame, by_year: bool = False, tasks: Sequence[int] = ()) -> DataFrame:
    week_keys = [week_number_sunday("date").alias("week_number")]
    if by_year:
        week_keys.insert(0, F.year("date").alias("year"))
    names = ["year", "week_number"] if by_year else ["week_number"]
    uses = tx.where(F.col("card_id").isNotNull() & F.col("date").isNotNull()).select("card_id", *week_keys)
    return _per_client(uses, cards, names, tasks)


def weekly_count_outliers(tx: DataFrame, cards: DataFrame, z: int = 3, more_than: int = 2,
                          by_year: bool = False, tasks: Sequence[int] = ()) -> DataFrame:
    """Client weeks whose count is more than ``z`` population deviations from the client's mean.

    By default week numbers pool all years, so a client has at most 54 week
    rows and the per-client statistics are a window partitioned by client
    over those rows: bounded work per client, however active the client
    is.  ``by_year=True`` keeps the years apart and adds a ``year`` column
    (at most 54 rows per client and year).
    The threshold is tested in integers, ``(n*x - s)^2 > z^2 * (n*q - s^2)``,
    so rows exactly at ``z`` are decided the same way everywhere; the
    reported statistics are doubles.  ``tasks`` (from ``tasks_for``) is how many
    tasks share the rows of a large table.
    """
    weeks = _client_weeks(tx, cards, by_year, tasks)
    per_client = Window.partitionBy("client_id")
    joined = weeks.select(
        "*", F.count(F.lit(1)).over(per_client).alias("_n"),
        F.sum("weekly_transactions").over(per_client).alias("_s"),
        F.sum(F.col("weekly_transactions") * F.col("weekly_transactions")).over(per_client).alias("_q"))
    n, s, q, x = (F.col(c).cast("decimal(38,0)") for c in ("_n", "_s", "_q", "weekly_transactions"))
    var_n2 = n * q - s * s
    hits = joined.where((F.col("weekly_transactions") > more_than) & (var_n2 > 0)
                        & ((n * x - s) * (n * x - s) > F.lit(z * z) * var_n2))
    mean = F.col("_s") / F.col("_n")
    std = F.sqrt(var_n2.cast("double")) / F.col("_n")
    keys = ["client_id", "year", "week_number"] if by_year else ["client_id", "week_number"]
    return (hits.select(*keys, "weekly_transactions",
                        mean.cast("double").alias("customer_mean"), std.alias("customer_std"))
            .withColumn("z_score", (F.col("weekly_transactions") - F.col("customer_mean")) / F.col("customer_std"))
            .orderBy(F.desc("weekly_transactions"), *keys))


#: Weeks that set a client's usual activity, slack per week and the sum beyond which it counts as changed.
BASELINE_WEEKS, SLACK, CHANGED = 26, 0.5, 5.000001


def _next_week(state: Column, x: Column) -> Column:
    """One step of the cumulative sums: weeks read so far, the baseline's sums, both sums and changes found."""
    n, total = F.lit(BASELINE_WEEKS), state["total"]
    mean = total / n
    deviation = F.greatest(F.sqrt((n * state["squares"] - total * total).cast("double")) / n, F.lit(1.0))
    up = F.greatest(F.lit(0.0), state["up"] + (x - mean) / deviation - SLACK)
    down = F.greatest(F.lit(0.0), state["down"] + (mean - x) / deviation - SLACK)

    def moved(week: Column, weeks: Column, total: Column, squares: Column, up: Column, down: Column,
              found: Column) -> Column:
        return F.struct(week.alias("week"), weeks.alias("weeks"), total.alias("total"), squares.alias("squares"),
                        up.alias("up"), down.alias("down"), found.alias("found"))

    nothing, zero, week = F.lit(0).cast("bigint"), F.lit(0.0), state["week"] + 1
    change = F.struct(state["week"].alias("week"), F.when(up > CHANGED, "up").otherwise("down").alias("direction"),
                      mean.alias("usual_count"))
    return (F.when(state["weeks"] < BASELINE_WEEKS,
                   moved(week, state["weeks"] + 1, total + x, state["squares"] + x * x, zero, zero, state["found"]))
            .when((up > CHANGED) | (down > CHANGED),
                  moved(week, nothing, nothing, nothing, zero, zero, F.array_append(state["found"], change)))
            .otherwise(moved(week, state["weeks"], total, state["squares"], up, down, state["found"])))


def activity_change_points(tx: DataFrame, cards: DataFrame, tasks: Sequence[int] = ()) -> DataFrame:
    """Weeks in which a client's number of transactions lastingly rose or fell.

    Two cumulative sums follow how far each week lies above and below the mean
    of the first 26, in deviations of these weeks, one at least.  When one passes
    5, that week is a change and the next begins a new baseline.  Weeks run from
    Sunday to Saturday; those without transactions count as 0.  A client with a
    short history has no change.  Rows are counted per card and week first, and a
    client's weeks, bounded by the calendar, are walked as one array.  ``tasks``
    (from ``tasks_for``) is how many tasks share the rows of a large table.
    """
    sunday = F.lit("1970-01-04").cast("date")
    week = F.floor(F.datediff(F.col("date"), sunday) / 7).cast("bigint")
    uses = tx.where(F.col("card_id").isNotNull() & F.col("date").isNotNull()).select("card_id", week.alias("week"))
    weeks = _per_client(uses, cards, ["week"], tasks).withColumnRenamed("weekly_transactions", "n")
    clients = weeks.groupBy("client_id").agg(
        F.min("week").alias("first"), F.max("week").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("counts"))
    series = F.transform(F.sequence("first", "last"), lambda w: F.coalesce(F.try_element_at("counts", w),
                                                                           F.lit(0).cast("bigint")))
    nothing = F.lit(0).cast("bigint")
    changes = F.array().cast("array<struct<week: bigint, direction: string, usual_count: double>>")
    start = F.struct(F.col("first").alias("week"), nothing.alias("weeks"), nothing.alias("total"),
                     nothing.alias("squares"), F.lit(0.0).alias("up"), F.lit(0.0).alias("down"),
                     changes.alias("found"))
    found = F.aggregate(series, start, _next_week, lambda state: state["found"])
    return (clients.select("client_id", F.explode(found).alias("c"))
            .select("client_id", F.date_add(sunday, (F.col("c.week") * 7).cast("int")).alias("week_start"),
                    "c.direction", "c.usual_count")
            .orderBy("client_id", "week_start"))


def habitual_high_spenders(tx: DataFrame, cards: DataFrame, users: DataFrame, factor: float = 2,
                           k: int = 10) -> DataFrame:
    """The ``k`` users with the most transactions above ``factor`` x their own mean amount."""
    hits = _above_client_mean(tx, cards, factor)
    agg = hits.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("unusually_high_transactions"),
        F.sum("amount").alias("_hs"),
        F.first("_sum").alias("_sum"), F.first("_n").alias("_n"))
    out = (agg.join(users.select(F.col("id").alias("client_id"), "gender"), "client_id")
           .select("client_id", "gender", "unusually_high_transactions",
                   mean_2("_hs", "unusually_high_transactions").alias("avg_high_transaction"),
                   mean_2("_sum", "_n").alias("user_normal_avg")))
    return top_k(out, [F.desc("unusually_high_transactions"), F.desc("avg_high_transaction"),
                       F.asc("client_id")], k)


def client_fraud_signals(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per card owner with at least one signal, counting each signal.

    Uses the default parameters of the four signals over all rows, without
    their top-k limits or zip match.  The columns they need are stored once,
    de-duplicated, and all signals read that copy.  The two mean-based signals (amount
    above 5x and above 2x the client's mean) are counted in one pass over
    the rows; each signal is reduced to a count per client before the
    three counts are combined with full outer joins.
    """
    tx = staged(tx.where(F.col("card_id").isNotNull()).select("id", "date", "card_id", "amount", "merchant_id"),
                "card_uses")
    rows = tx.where(F.col("amount").isNotNull()).join(
        _client_card_stats(tx, cards), "card_id")
    scaled = F.col("amount") * F.col("_n")
    means = rows.groupBy("client_id").agg(
        F.count(F.when(scaled > F.lit(5) * F.col("_sum"), 1)).alias("n_outsized"),
        F.count(F.when(scaled > F.lit(2) * F.col("_sum"), 1)).alias("n_high"))
    means = means.where((F.col("n_outsized") > 0) | (F.col("n_high") > 0))
    rapid = (with_client(rapid_alerts(tx).select("card_id"), cards)
             .groupBy("client_id").agg(F.count(F.lit(1)).alias("n_rapid")))
    outliers = weekly_count_outliers(tx, cards, tasks=tasks_for(tx))
    weeks = outliers.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_outlier_weeks"))
    out = means.join(rapid, "client_id", "full").join(weeks, "client_id", "full")
    return out.select("client_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("n_outsized", "n_rapid", "n_outlier_weeks", "n_high")])


# --- DuckDB statements of the same results, used by the tests --------------

_RAPID_CTES = """
, k AS (SELECT * FROM tx WHERE amount > 0
        AND "date" BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2019-12-31 23:59:59'),
p AS (SELECT id, card_id, merchant_id, "date", amount,
        lag("date") OVER w AS prev_date, lag(amount) OVER w AS prev_amount, lag(merchant_id) OVER w AS prev_merchant
      FROM k WINDOW w AS (PARTITION BY card_id ORDER BY "date", id)),
rapid AS (
  SELECT id, card_id, merchant_id AS current_merchant_id, "date" AS current_trans_time, prev_date AS prev_trans_time,
    amount AS current_amount, prev_amount, CAST(abs(amount - prev_amount) AS DECIMAL(13,2)) AS amount_diff
  FROM p WHERE prev_date IS NOT NULL AND epoch("date") - epoch(prev_date) < 120
    AND amount <> prev_amount AND merchant_id IS DISTINCT FROM prev_merchant)
"""

RAPID_TRANSACTIONS_SQL = _with(_RAPID_CTES + "SELECT * FROM rapid")

_WEEKLY_CTES = """
, w AS (SELECT client_id, CAST(floor((dayofyear("date") + 7 - (dayofweek("date") + 1)) / 7) AS INTEGER) AS week_number,
          count(*) AS x FROM txc WHERE "date" IS NOT NULL GROUP BY 1, 2),
s AS (SELECT client_id, count(*) AS n, sum(x) AS s, sum(x * x) AS q FROM w GROUP BY 1),
weekly AS (
  SELECT w.client_id, w.week_number, w.x AS weekly_transactions, s.s / s.n AS customer_mean,
    sqrt((s.n * s.q - s.s * s.s)::DOUBLE) / s.n AS customer_std,
    (w.x - s.s / s.n) / (sqrt((s.n * s.q - s.s * s.s)::DOUBLE) / s.n) AS z_score
  FROM w JOIN s USING (client_id)
  WHERE w.x > 2 AND s.n * s.q - s.s * s.s > 0
    AND CAST(s.n * w.x - s.s AS HUGEINT) * CAST(s.n * w.x - s.s AS HUGEINT) > 9 * CAST(s.n * s.q - s.s * s.s AS HUGEINT))
"""

WEEKLY_COUNT_OUTLIERS_SQL = _with(_WEEKLY_CTES + """
SELECT * FROM weekly ORDER BY weekly_transactions DESC, client_id, week_number
""")

_CLIENT_MEANS = """
, cm AS (SELECT client_id, sum(amount) AS cs, count(amount) AS cn FROM txc GROUP BY client_id)
"""

OUTSIZED_TRANSACTIONS_SQL = _with(_CLIENT_MEANS + """
SELECT t.id AS trans_id, t.client_id, t.amount, t."date", z.city, z.state
FROM txc t JOIN cm USING (client_id) JOIN zips z ON z.zip = t.zip
WHERE t.amount * cm.cn > 5 * cm.cs ORDER BY t.amount DESC, t.id LIMIT 20
""")

HABITUAL_HIGH_SPENDERS_SQL = _with(_CLIENT_MEANS + f"""
, h AS (SELECT t.client_id, count(*) AS c, sum(t.amount) AS hs, any_value(cm.cs) AS cs, any_value(cm.cn) AS cn
        FROM txc t JOIN cm USING (client_id) WHERE t.amount * cm.cn > 2 * cm.cs GROUP BY 1)
SELECT h.client_id, u.gender, h.c AS unusually_high_transactions, {_mean('h.hs', 'h.c')} AS avg_high_transaction,
  {_mean('h.cs', 'h.cn')} AS user_normal_avg
FROM h JOIN users u ON u.id = h.client_id
ORDER BY unusually_high_transactions DESC, avg_high_transaction DESC, client_id LIMIT 10
""")

CLIENT_FRAUD_SIGNALS_SQL = _with(_CLIENT_MEANS + _RAPID_CTES + _WEEKLY_CTES + """
, o AS (SELECT t.client_id, count(*) AS n FROM txc t JOIN cm USING (client_id)
        WHERE t.amount * cm.cn > 5 * cm.cs GROUP BY 1),
h AS (SELECT t.client_id, count(*) AS n FROM txc t JOIN cm USING (client_id)
      WHERE t.amount * cm.cn > 2 * cm.cs GROUP BY 1),
r AS (SELECT c.client_id, count(*) AS n FROM rapid JOIN cards c ON c.id = rapid.card_id GROUP BY 1),
wk AS (SELECT client_id, count(*) AS n FROM weekly GROUP BY 1),
ids AS (SELECT client_id FROM o UNION SELECT client_id FROM h UNION SELECT client_id FROM r
        UNION SELECT client_id FROM wk)
SELECT ids.client_id, coalesce(o.n, 0) AS n_outsized, coalesce(r.n, 0) AS n_rapid,
  coalesce(wk.n, 0) AS n_outlier_weeks, coalesce(h.n, 0) AS n_high
FROM ids LEFT JOIN o USING (client_id) LEFT JOIN r USING (client_id) LEFT JOIN wk USING (client_id)
  LEFT JOIN h USING (client_id)
""")
