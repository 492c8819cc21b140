"""Cards at risk: where stolen ones were used, copied and shared ones, and how close cards come to their limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.calendar import month_text
from cardlens.functions.money import money_value
from cardlens.functions.text import in_list_ignoring_case
from cardlens.operators.components import components
from cardlens.operators.dedupe import dealt, tasks_for
from cardlens.plans.common import SUM_TYPE
from cardlens.sources.tables import staged

#: How a card is used when it is at hand.
IN_PERSON = ["Swipe Transaction", "Chip Transaction"]
WHITE_SPACE = " \t\n\r\v\f"
DAY_SECONDS = 86_400


def breach_source_merchants(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Merchants where cards now on the dark web were used, by how much more often than elsewhere.

    ``lift`` compares a merchant's share of such cards with their share among all
    cards used anywhere.  A card counts once per merchant, so repeated raw rows
    change nothing.  Pairs of card and merchant are made distinct before any
    count: a merchant with a third of all transactions is spread by card, and
    only one row per task is left of it after that.
    """
    flags = cards.select(F.col("id").alias("card_id"),
                         F.coalesce(F.col("card_on_dark_web") == "Yes", F.lit(False)).alias("flagged"))
    pairs = tx.where(F.col("card_id").isNotNull()).select("card_id", "merchant_id").distinct().join(flags, "card_id")
    used = flags.join(tx.select("card_id").distinct(), "card_id", "left_semi")
    everywhere = used.agg(F.count_if("flagged") / F.count(F.lit(1))).scalar()
    found = pairs.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("cards_used"),
                                             F.count_if("flagged").alias("flagged_cards"))
    return (found.where(F.col("flagged_cards") > 0)
            .withColumn("flagged_share", F.col("flagged_cards") / F.col("cards_used"))
            .withColumn("lift", F.col("flagged_share") / everywhere)
            .orderBy(F.desc("lift"), "merchant_id"))


def credit_limit_usage(tx: DataFrame, cards: DataFrame, tasks: Sequence[int] = ()) -> DataFrame:
    """Each credit card's spend by month against its limit, with the month that came closest.

    Refunds are netted and nothing carries over from month to month.  Rows are
    summed per card and month before they meet the cards.  ``tasks`` (from
    ``tasks_for``) is how many tasks share the rows of a large table.
    """
    limits = cards.where((F.col("card_type") == "Credit") & (F.col("credit_limit") > 0)).select(
        F.col("id").alias("card_id"), "client_id", "credit_limit")
    spent = (tx.where(F.col("card_id").isNotNull() & F.col("date").isNotNull() & F.col("amount").isNotNull())
             .select("card_id", month_text("date").alias("month"), "amount"))
    months = (dealt(spent, tasks, "card_id", "month").groupBy("card_id", "month")
              .agg(F.sum("amount").cast(SUM_TYPE).alias("spend")))
    # The smallest of (-spend, month) is the highest spend, in its earliest month.
    peak = F.min(F.struct((-F.col("spend")).alias("less"), "month"))
    usage = dealt(months, tasks, "card_id").join(limits, "card_id").groupBy("card_id", "client_id", "credit_limit").agg(
        F.count(F.lit(1)).alias("active_months"),
        F.count_if(F.col("spend") > F.col("credit_limit")).alias("months_over_limit"), peak.alias("peak"))
    spend = (-F.col("peak.less")).cast(SUM_TYPE)
    return (usage.select("card_id", "client_id", "credit_limit", "active_months", "months_over_limit",
                         F.col("peak.month").alias("peak_month"), spend.alias("peak_spend"),
                         (spend.cast("double") / F.col("credit_limit")).alias("peak_usage"))
            .orderBy(F.desc("peak_usage"), "card_id"))


def distant_card_uses(raw_tx: DataFrame, minutes: int = 60) -> DataFrame:
    """Uses of a card in person less than ``minutes`` after its last one, in another state.

    Uses abroad carry a country in place of the state.  Refunds, online
    payments and uses without a state or card are not compared at all.  Rows are
    compared by card and day, so that one card with a third of all rows is spread
    over many tasks; those of a day's last ``minutes`` (at most a day's) are also
    given to the next day.  Repeated raw rows drop out in the same shuffle.
    """
    width = minutes * 60
    if not 0 < width <= DAY_SECONDS:
        raise ValueError("minutes must be between 1 and 1440")
    second = F.hour("date") * 3600 + F.minute("date") * 60 + F.second("date")
    day = F.to_date("date")
    days = F.when(second >= DAY_SECONDS - width, F.array(day, F.date_add(day, 1))).otherwise(F.array(day))
    place = F.lower(F.btrim("merchant_state", F.lit(WHITE_SPACE)))
    uses = (raw_tx.where(F.col("date").isNotNull() & F.col("card_id").isNotNull() & (place != "")
                         & in_list_ignoring_case("use_chip", IN_PERSON) & (money_value("amount") > 0))
            .select("id", "card_id", "date", F.col("merchant_state").alias("state"), place.alias("place"),
                    F.explode(days).alias("day"))
            .repartition(*tasks_for(raw_tx), "card_id", "day").distinct())
    before = F.lag(F.struct("id", "date", "state", "place")).over(
        Window.partitionBy("card_id", "day").orderBy("date", "id"))
    return (uses.withColumn("before", before)
            .where((F.col("day") == day) & (F.col("place") != F.col("before.place"))
                   & (F.col("date") - F.col("before.date") < F.expr(f"INTERVAL '{width}' SECOND")))
            .select("id", "card_id", "date", "state", F.col("before.id").alias("previous_id"),
                    F.col("before.date").alias("previous_date"), F.col("before.state").alias("previous_state"))
            .orderBy("card_id", "date", "id"))


def shared_card_groups(raw_tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Clients connected by the use of one another's cards, over chains of any length.

    A payment by a client with another one's card links the two.  Links are
    distinct before any group is formed, and a group with a third of all clients is
    counted by partial sums, never gathered in one task.
    """
    owners = cards.select(F.col("id").alias("card_id"), F.col("client_id").alias("owner"))
    used = raw_tx.where(F.col("card_id").isNotNull()).select("card_id", "client_id").distinct()
    links = staged(used.join(owners, "card_id").where("client_id != owner")
                   .select(F.least("client_id", "owner").alias("a"), F.greatest("client_id", "owner").alias("b"))
                   .distinct(), "shared_cards")
    groups = components(links)
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    direct = (links.select(F.explode(F.array("a", "b")).alias("node"))
              .groupBy("node").agg(F.count(F.lit(1)).alias("direct_links")))
    return (groups.join(direct, "node").join(sizes, "root")
            .select(F.col("node").alias("client_id"), F.col("root").alias("group_id"), "group_size", "direct_links"))
