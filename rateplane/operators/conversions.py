"""Amounts converted at the rates of a date.

A lookup wants a currency's latest quotation on or before some date. Each quotation is spread over the days until the
currency's next one, which makes the lookup an equi-join on the day: no pairs of requests and quotations are formed, and the
requests of a busy currency spread over its days.

Parities are quoted against one reference currency, the dollar, code 61. The quotation type says which way round: type A
counts units of the currency for a dollar, type B dollars for a unit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateplane.operators.reports import point_in_time_quotes
from rateplane.plans.warehouse import materialize
from rateplane.schemas import CURRENCY_KEY, FACT_KEY

REFERENCE_CODE = 61


def quotes_by_day(quotes: DataFrame, values: list[str], last_day: Column, day: str = "day") -> DataFrame:
    """A row for each currency and calendar day up to ``last_day``: its latest quotation's date (``rate_date``) and values."""
    following = F.lead("data_fechamento").over(Window.partitionBy(*CURRENCY_KEY).orderBy("data_fechamento"))
    end = F.coalesce(F.date_sub(following, 1), last_day)
    spans = quotes.withColumn("_end", end).withColumn(day, F.explode(F.sequence("data_fechamento", "_end")))
    return spans.select(*CURRENCY_KEY, day, F.col("data_fechamento").alias("rate_date"), *values)


def with_quote_as_of(requests: DataFrame, quotes: DataFrame, values: list[str], as_of: Column | str = "as_of") -> DataFrame:
    """Adds ``rate_date`` and the values of each request's latest quotation on or before its date, null without one."""
    quotes = quotes.select(*FACT_KEY, *values)
    last_day = quotes.select(F.max("data_fechamento")).scalar()
    as_of = F.col(as_of) if isinstance(as_of, str) else as_of
    asked = requests.withColumn("_day", F.when(as_of.isNotNull(), F.least(as_of, last_day)))
    # Far more days than the size of their quotations suggests: merged, never sent whole to every executor.
    days = quotes_by_day(quotes, values, last_day, "_day").hint("merge")
    return asked.join(days, [*CURRENCY_KEY, "_day"], "left").drop("_day")


def _local_amount(rate: str) -> Column:
    return F.round(F.col("amount") * F.col(rate), 2).cast("decimal(38,2)")


def _sell_rates(fact: DataFrame, name: str = "rate") -> DataFrame:
    return fact.where(F.col("taxa_venda").isNotNull()).withColumn(name, F.col("taxa_venda"))


def restated_conversions(requests: DataFrame, old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Requests whose cost in local currency differs between two states of the fact."""
    both = requests.select("request_id", *CURRENCY_KEY, "as_of", "amount")
    for state, fact in (("old", old_fact), ("new", new_fact)):
        both = (with_quote_as_of(both, _sell_rates(fact, f"{state}_rate"), [f"{state}_rate"])
                .withColumnRenamed("rate_date", f"{state}_rate_date")
                .withColumn(f"{state}_amount", _local_amount(f"{state}_rate")))
    return both.where(~F.col("old_amount").eqNullSafe(F.col("new_amount"))).select(
        "request_id", *[f"{state}_{c}" for state in ("old", "new") for c in ("rate_date", "rate", "amount")])


def import_cost_impact(purchases: DataFrame, fact: DataFrame) -> DataFrame:
    """What purchases cost each month, against their cost at the last rate of the month before."""
    rates = _sell_rates(fact)
    priced = (with_quote_as_of(purchases.select(*CURRENCY_KEY, "as_of", "amount"), rates, ["rate"])
              .withColumn("_actual", _local_amount("rate")).drop("rate", "rate_date"))
    month_before = F.date_sub(F.trunc("as_of", "month"), 1)
    priced = with_quote_as_of(priced, rates, ["rate"], month_before).withColumn("_base", _local_amount("rate"))
    both = F.col("_actual").isNotNull() & F.col("_base").isNotNull()

    def total(column: str) -> Column:
        return F.sum(F.when(both, F.col(column).cast("decimal(38,2)"))).cast("decimal(38,2)")

    months = priced.groupBy(*CURRENCY_KEY, F.trunc("as_of", "month").alias("month")).agg(
        F.count_if(both).alias("n_priced"), F.count_if(~both).alias("n_unpriced"),
        total("amount").alias("amount"), total("_actual").alias("actual_cost"), total("_base").alias("base_cost"))
    return months.withColumn("rate_effect", (F.col("actual_cost") - F.col("base_cost")).cast("decimal(38,2)"))


def rate_calendar(fact: DataFrame) -> DataFrame:
    """Every currency on every day from its first rate to its feed's last one; days without a rate carry the one before."""
    rates = fact.where(F.col("taxa_venda").isNotNull())
    last_days = rates.groupBy("feed").agg(F.max("data_fechamento").alias("_last_day"))
    values = ["taxa_compra", "taxa_venda"]
    days = quotes_by_day(rates.join(last_days, "feed"), values, F.col("_last_day"))
    return days.select(*CURRENCY_KEY, "day", "rate_date", *values, F.datediff("day", "rate_date").alias("days_carried"))


# -- conversions by parity ----------------------------------------------------

def usable_parities(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Quotations with a parity above 0 and the type, A or B, that their currency had on their own date."""
    typed = point_in_time_quotes(fact, dim, ["paridade_compra"])
    return typed.where((F.col("paridade_compra") > 0) & F.col("moeda_tipo").isin("A", "B")).select(
        *FACT_KEY, "moeda_tipo", "paridade_compra")


def type_aware_conversion(requests: DataFrame, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each requested amount in dollars, by the parity and the type valid on the date of the rate."""
    found = with_quote_as_of(requests, usable_parities(fact, dim), ["moeda_tipo", "paridade_compra"])
    amount, parity = F.col("amount").cast("double"), F.col("paridade_compra").cast("double")
    converted = F.when(F.col("moeda_tipo") == "A", amount / parity).otherwise(amount * parity)
    return found.select("request_id", "rate_date", "moeda_tipo", "paridade_compra", converted.alias("converted"))


def _last_of(days: Column, month: Column | str) -> Column:
    """The last date of a month's set of days, in which bit 0 stands for the first; null for an empty set."""
    return F.when(days != 0, F.date_add(month, F.length(F.bin(days)) - 1))


def latest_common_dates(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Adds ``rate_date``: the latest date on or before ``as_of`` on which both currencies of a request are quoted.

    A currency's dates are kept as a set of bits for each month, so the dates common to two currencies are one operation a
    month, for the pairs that are asked for alone. A month without common dates points to the last one before.
    All sides grow with the quotations and are merged, however small their compressed files look.
    """
    day_bit = F.expr("shiftleft(1L, dayofmonth(data_fechamento) - 1)")
    months = (quotes.groupBy(*CURRENCY_KEY, F.trunc("data_fechamento", "month").alias("_month"))
                    .agg(F.bit_or(day_bit).alias("_days")))
    pair = ["feed", "_low", "_high"]
    asked = requests.withColumns({"_low": F.least("de_codigo", "para_codigo"), "_high": F.greatest("de_codigo", "para_codigo")})
    low, high = (months.select("feed", F.col("moeda_codigo").alias(f"_{side}"), "_month", F.col("_days").alias(f"_{side}_days")).hint("merge")
                 for side in ("low", "high"))
    common = (asked.select(*pair).distinct().join(low, ["feed", "_low"]).join(high, ["feed", "_high", "_month"])
              .withColumn("_days", F.col("_low_days").bitwiseAND(F.col("_high_days"))).where(F.col("_days") != 0))
    in_order = Window.partitionBy(*pair).orderBy("_month")
    last_day = quotes.select(F.max("data_fechamento")).scalar()
    spans = common.select(
        *pair, "_days", F.col("_month").alias("_quoted"),
        F.lag(_last_of(F.col("_days"), "_month")).over(in_order).alias("_before"),
        F.coalesce(F.add_months(F.lead("_month").over(in_order), -1), F.trunc(last_day, "month")).alias("_end"))
    by_month = spans.withColumn("_month", F.explode(F.expr("sequence(_quoted, _end, interval 1 month)"))).drop("_end")
    day = F.least(F.col("as_of"), last_day)
    j = asked.withColumn("_day", day).withColumn("_month", F.trunc("_day", "month")).join(by_month.hint("merge"), [*pair, "_month"], "left")
    until = F.col("_days").bitwiseAND(F.expr("shiftleft(1L, dayofmonth(_day)) - 1"))
    date = F.when(F.col("_month") == F.col("_quoted"), F.coalesce(_last_of(until, "_quoted"), "_before")).otherwise(
        _last_of(F.col("_days"), "_quoted"))
    return j.withColumn("rate_date", date).select(*requests.columns, "rate_date")


def cross_rate_conversion(requests: DataFrame, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Amounts in one foreign currency of a feed converted into another, through what both are worth in dollars."""
    parity = F.col("paridade_compra").cast("double")
    # Read five times below, so found once.
    worth = materialize(usable_parities(fact, dim).select(
        *FACT_KEY, F.when(F.col("moeda_tipo") == "A", 1 / parity).otherwise(parity).alias("worth")))
    found = latest_common_dates(requests, worth)
    for side in ("de", "para"):
        one = worth.select("feed", F.col("data_fechamento").alias("rate_date"), F.col("moeda_codigo").alias(f"{side}_codigo"),
                           F.col("worth").alias(f"_{side}"))
        found = found.join(one.hint("merge"), ["feed", "rate_date", f"{side}_codigo"], "left")
    rate = F.col("_de") / F.col("_para")
    return found.select("request_id", "rate_date", rate.alias("cross_rate"), (F.col("amount").cast("double") * rate).alias("converted"))


def quotation_type_check(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Quotations whose parity contradicts their type, by the local rates of the currency and of the dollar that day.

    A currency of type A with a parity above 1 must be cheaper than the dollar, one of type B dearer; below 1 the reverse.
    """
    typed = point_in_time_quotes(fact, dim, ["taxa_compra", "paridade_compra"]).where(F.col("moeda_tipo").isin("A", "B"))
    dollar = fact.where(F.col("moeda_codigo") == REFERENCE_CODE).select("feed", "data_fechamento", F.col("taxa_compra").alias("taxa_61"))
    rate, reference, parity = F.col("taxa_compra"), F.col("taxa_61"), F.col("paridade_compra")
    above, below = (parity > 1) & (rate > reference), (parity < 1) & (rate < reference)
    crossed = ((parity > 1) & (rate < reference)) | ((parity < 1) & (rate > reference))
    # A row for each feed and date, so it grows with the quotations: merged, never sent whole to every executor.
    checked = typed.join(dollar.hint("merge"), ["feed", "data_fechamento"]).where((rate > 0) & (reference > 0) & (parity > 0))
    return checked.where(F.when(F.col("moeda_tipo") == "A", above | below).otherwise(crossed)).select(
        *FACT_KEY, "moeda_tipo", "taxa_compra", "taxa_61", "paridade_compra")
