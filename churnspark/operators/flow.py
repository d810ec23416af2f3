"""Customers gained, won back and lost from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnspark.columns import CARD, DEFAULT_CHURN_DAYS, TS


def _month(time: F.Column) -> F.Column:
    return F.year(time) * 12 + F.month(time) - 1


def monthly_flow(sales: DataFrame, ref: F.Column, churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """One row per calendar month up to that of ``ref``, the latest sale time.

    A card is active for ``churn_days`` whole days after a sale. Sales of one
    card and day are taken together first, and then spells of activity, so the
    rows for each card are few however much it buys. Months are numbered, and
    card states compared at their ends; the last month ends with ``ref``.
    """
    days = sales.groupBy(CARD, F.to_date(TS).alias("day")).agg(F.min(TS).alias("first"), F.max(TS).alias("last"))
    reach = F.make_dt_interval(F.lit(churn_days + 1))
    by_card = Window.partitionBy(CARD)
    along = by_card.orderBy("first")
    spells = days.withColumn("before", F.lag("last").over(along)).withColumn(
        "spell", F.sum((F.col("before").isNull() | (F.col("first") >= F.col("before") + reach)).cast("int")).over(along)
    ).groupBy(CARD, "spell").agg(F.min("first").alias("start"), (F.max("last") + reach).alias("end"))
    # Ends of months at which a spell is active, by the number of the month after; the last is that of ref.
    now = _month(ref)
    active = spells.select(
        CARD, "spell", _month(F.min("start").over(by_card)).alias("joined"), (_month(F.col("start")) + 1).alias("from"),
        F.when(F.col("end") > ref, now + 1).otherwise(_month(F.col("end") - F.expr("INTERVAL '0.000001' SECOND"))).alias("to"))
    by_time = by_card.orderBy("spell")
    cards = active.where("spell = 1").select(CARD, "joined")
    seen = active.where(F.col("to") >= F.col("from")).withColumns({
        "left": F.lag("to").over(by_time), "next": F.lead("from").over(by_time)})
    came, went = F.col("left").isNull() | (F.col("from") > F.col("left") + 1), F.col("next").isNull() | (F.col("next") > F.col("to") + 1)
    at_once = came & (F.col("from") == F.col("joined") + 1)

    def change(month: F.Column, name: str) -> F.Column:
        return F.struct(month.cast("int").alias("month"), *[F.lit(int(n == name)).alias(n) for n in ("new", "back", "lost", "kept")])

    # A new card counts as lost in its first month unless it is active at the end ("kept").
    changes = cards.select(F.inline(F.array(change(F.col("joined"), "new"), change(F.col("joined"), "lost")))).unionByName(
        seen.select(F.inline(F.array_compact(F.array(
            F.when(at_once, change(F.col("joined"), "kept")),
            F.when(came & ~at_once, change(F.col("from") - 1, "back")),
            F.when(went & (F.col("to") <= now), change(F.col("to"), "lost")))))))
    totals = changes.groupBy("month").agg(*[F.sum(n).alias(n) for n in ("new", "back", "lost", "kept")])
    months = totals.agg(F.min("month").alias("a")).select(F.explode(F.sequence("a", now.cast("int"))).alias("month"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    lost = number(F.col("lost") - F.col("kept"))
    upto = Window.orderBy("month")  # one row a month
    return months.join(totals, "month", "left").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("mes"),
        number(F.col("new")).alias("nuevos"), number(F.col("back")).alias("recuperados"), lost.alias("perdidos"),
        F.sum(number(F.col("new")) + number(F.col("back")) - lost).over(upto).alias("activos_fin")).select(
        "mes", (F.col("activos_fin") - F.col("nuevos") - F.col("recuperados") + F.col("perdidos")).alias("activos_inicio"),
        "nuevos", "recuperados", "perdidos", "activos_fin")
