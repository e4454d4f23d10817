"""Load-validation views and rate analytics over staging, fact and dimension.

Every report is a grouped aggregation or a window over one currency's dates;
none of them pairs rows, and per-currency windows hold at most one row per
business date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateplane.functions.clock import local_wall_clock
from rateplane.operators.scd2 import open_versions
from rateplane.schemas import CURRENCY_KEY, FACT_COLUMNS, FACT_KEY, RATES, TRACKED


def active_dimension_count(dim: DataFrame) -> DataFrame:
    """Active and total versions per feed, plus a row with feed null for all feeds."""
    return (dim.rollup("feed")
               .agg(F.count_if("registro_ativo").alias("n_active"),
                    F.count(F.lit(1)).alias("n_versions"),
                    F.count_distinct("moeda_codigo").alias("n_currencies")))


def daily_volume(fact: DataFrame) -> DataFrame:
    """Fact rows per business date and the running total up to that date.

    The running total is a window over the per-date counts: one row per date,
    a size bounded by the calendar rather than by the data.
    """
    per_day = fact.groupBy("data_fechamento").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy("data_fechamento").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("running_total", F.sum("n_rows").over(w))


_PROFILED = [*RATES, "data_processamento"]


def null_zero_profile(fact: DataFrame) -> DataFrame:
    """Null and zero counts per feed and fact column, in one pass over the fact."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in _PROFILED:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        zero = F.count_if(F.col(c) == 0) if c in RATES else F.lit(0).cast("bigint")
        aggs.append(zero.alias(f"{c}__zero"))
    wide = fact.groupBy("feed").agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__null`, `{c}__zero`" for c in _PROFILED)
    long = wide.selectExpr(
        "feed", "n_rows", f"stack({len(_PROFILED)}, {stacked}) as (column_name, n_null, n_zero)")
    return long.select("feed", "column_name", "n_rows", "n_null", "n_zero")


def load_validation_report(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The three validation views in long form: (report, item, value)."""
    dimension = dim.agg(F.count_if("registro_ativo").alias("active"),
                        F.count(F.lit(1)).alias("versions")).selectExpr(
        "stack(2, 'dimension', 'active', active, 'dimension', 'versions', versions) as (report, item, value)")
    volume = daily_volume(fact).withColumn("item", F.date_format("data_fechamento", "yyyy-MM-dd"))
    daily = volume.select(F.lit("daily").alias("report"), "item", F.col("n_rows").alias("value"))
    running = volume.select(F.lit("running").alias("report"), "item", F.col("running_total").alias("value"))
    nulls = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in _PROFILED])
    null_rows = nulls.selectExpr(
        f"stack({len(_PROFILED)}, " + ", ".join(f"'null', '{c}', `{c}`" for c in _PROFILED)
        + ") as (report, item, value)")
    zeros = fact.agg(*[F.count_if(F.col(c) == 0).alias(c) for c in RATES])
    zero_rows = zeros.selectExpr(
        f"stack({len(RATES)}, " + ", ".join(f"'zero', '{c}', `{c}`" for c in RATES)
        + ") as (report, item, value)")
    out = dimension.unionByName(daily).unionByName(running).unionByName(null_rows).unionByName(zero_rows)
    return out.withColumn("value", F.col("value").cast("bigint"))


def constraint_violations(staging: DataFrame, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Breaches of the primary keys and NOT NULL rules, one row per rule.

    One grouped pass per table and key: the per-key counts give both the
    repeated keys and the rows with a null key part.
    """
    code = F.col("moeda_codigo")
    c = F.col("_c")
    null_key = F.col("feed").isNull() | F.col("data_fechamento").isNull() | code.isNull()

    staging_counts = staging.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.count_if(code.isNotNull() & (c > 1)).alias("staging_repeated_fact_key"),
        F.sum(F.when(code.isNull(), c)).alias("staging_null_code"))
    fact_counts = fact.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.count_if(~null_key & (c > 1)).alias("fact_repeated_key"),
        F.sum(F.when(null_key, c)).alias("fact_null_key"))
    id_counts = dim.groupBy("moeda_id").agg(F.count(F.lit(1)).alias("_c"),
                                            F.count_if(F.col("data_inicio").isNull()).alias("_null_start")).agg(
        F.count_if(F.col("moeda_id").isNotNull() & (c > 1)).alias("dim_repeated_id"),
        F.sum("_null_start").alias("dim_null_start"))
    active_counts = (dim.where(F.col("registro_ativo")).groupBy(*CURRENCY_KEY)
                        .agg(F.count(F.lit(1)).alias("_c"))
                        .agg(F.count_if(c > 1).alias("dim_multiple_active")))

    def long(wide: DataFrame) -> DataFrame:
        rules = wide.columns
        pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
        return wide.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, n)")

    out = long(staging_counts).unionByName(long(fact_counts)).unionByName(long(id_counts)) \
        .unionByName(long(active_counts))
    return out.select("rule", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def monthly_average_rates(fact: DataFrame) -> DataFrame:
    month = F.trunc("data_fechamento", "month").alias("month")
    return (fact.groupBy("feed", "moeda_codigo", month)
                .agg(F.count(F.lit(1)).alias("n_days"),
                     F.avg("taxa_compra").cast("double").alias("avg_compra"),
                     F.avg("taxa_venda").cast("double").alias("avg_venda"),
                     F.min("taxa_venda").alias("min_venda"),
                     F.max("taxa_venda").alias("max_venda")))


def bid_ask_spread_profile(fact: DataFrame) -> DataFrame:
    rows = fact.where((F.col("taxa_compra") > 0) & F.col("taxa_venda").isNotNull())
    spread = ((F.col("taxa_venda") - F.col("taxa_compra")) / F.col("taxa_compra")).cast("double")
    return (rows.withColumn("spread", spread)
                .groupBy("feed", "moeda_codigo")
                .agg(F.count(F.lit(1)).alias("n"), F.avg("spread").alias("mean_spread"),
                     F.max("spread").alias("max_spread"),
                     F.count_if(F.col("taxa_venda") < F.col("taxa_compra")).alias("n_inverted")))


def _by_currency_dates():
    return Window.partitionBy(*CURRENCY_KEY).orderBy("data_fechamento")


def rate_jumps(fact: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Quotation-to-quotation sell-rate changes above ``threshold`` per currency."""
    rows = fact.where(F.col("taxa_venda") > 0).select(*CURRENCY_KEY, "data_fechamento", "taxa_venda")
    w = _by_currency_dates()
    prev = rows.withColumn("prev_date", F.lag("data_fechamento").over(w)) \
               .withColumn("prev_rate", F.lag("taxa_venda").over(w))
    change = (F.col("taxa_venda") / F.col("prev_rate") - F.lit(1)).cast("double")
    return (prev.where(F.col("prev_rate").isNotNull())
                .select(*CURRENCY_KEY, "data_fechamento", "prev_date", change.alias("change"))
                .where(F.abs("change") > threshold))


def stale_rates(fact: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive quotations with an unchanged sell rate.

    Gaps-and-islands: the difference of two row numbers is constant along a run.
    """
    rows = fact.where(F.col("taxa_venda").isNotNull()).select(*CURRENCY_KEY, "data_fechamento", "taxa_venda")
    w_all = _by_currency_dates()
    w_val = Window.partitionBy(*CURRENCY_KEY, "taxa_venda").orderBy("data_fechamento")
    islands = rows.withColumn("_island", F.row_number().over(w_all) - F.row_number().over(w_val))
    runs = (islands.groupBy(*CURRENCY_KEY, "taxa_venda", "_island")
                   .agg(F.min("data_fechamento").alias("start_date"),
                        F.max("data_fechamento").alias("end_date"),
                        F.count(F.lit(1)).alias("n_days")))
    return runs.where(F.col("n_days") >= min_days).select(
        *CURRENCY_KEY, "start_date", "end_date", "n_days", "taxa_venda")


def approx_rate_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile sell rate per currency.

    ``percentile_approx`` keeps a bounded sketch per group, so a currency with
    very many quotations costs no more memory than one with few.
    """
    rows = fact.where(F.col("taxa_venda").isNotNull())
    q = F.percentile_approx(F.col("taxa_venda").cast("double"), [0.05, 0.5, 0.95], accuracy)
    return (rows.groupBy(*CURRENCY_KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                .select(*CURRENCY_KEY, "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                        F.col("q")[2].alias("p95")))


def approx_daily_currency_counts(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (feed, code) pairs per business date (HyperLogLog++)."""
    pair = F.when(F.col("moeda_codigo").isNotNull(), F.struct("feed", "moeda_codigo"))
    return (staging.groupBy("data_fechamento")
                   .agg(F.approx_count_distinct(pair, rsd).cast("double").alias("approx_pairs")))


def late_arrivals(staging: DataFrame, max_lag_days: int = 3) -> DataFrame:
    load_date = F.to_date("data_processamento")
    rows = staging.select("feed", "data_fechamento", load_date.alias("load_date")) \
                  .withColumn("lag", F.datediff("load_date", "data_fechamento"))
    return (rows.where(F.col("lag") > max_lag_days)
                .groupBy("feed", "load_date")
                .agg(F.count(F.lit(1)).alias("n_late_rows"),
                     F.max("lag").cast("int").alias("max_lag_days"),
                     F.min("data_fechamento").alias("oldest_date")))


def duplicate_lines_report(staging: DataFrame) -> DataFrame:
    """Exact repeated rows and repeated fact keys per feed and business date."""
    per_row = staging.groupBy(*staging.columns).agg(F.count(F.lit(1)).alias("_c"))
    has_code = F.col("moeda_codigo").isNotNull()
    per_day = per_row.groupBy("feed", "data_fechamento").agg(
        (F.sum("_c") - F.count(F.lit(1))).alias("n_exact_repeats"),
        (F.coalesce(F.sum(F.when(has_code, F.col("_c"))), F.lit(0))
         - F.count_distinct("moeda_codigo")).alias("n_key_repeats"))
    return per_day.where((F.col("n_exact_repeats") > 0) | (F.col("n_key_repeats") > 0)).select(
        "feed", "data_fechamento", F.col("n_exact_repeats").cast("bigint"),
        F.col("n_key_repeats").cast("bigint"))


def currency_coverage(staging: DataFrame) -> DataFrame:
    """Per feed and date: lines, distinct codes, and codes dropped since the previous date."""
    per_day = staging.groupBy("feed", "data_fechamento").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("moeda_codigo").alias("n_codes"))
    w = Window.partitionBy("feed").orderBy("data_fechamento")
    days = per_day.select("feed", "data_fechamento", F.lead("data_fechamento").over(w).alias("_next"))
    codes = staging.where(F.col("moeda_codigo").isNotNull()) \
                   .select("feed", "data_fechamento", "moeda_codigo").distinct()
    carried = (codes.join(days, ["feed", "data_fechamento"])
                    .where(F.col("_next").isNotNull())
                    .select("feed", F.col("_next").alias("data_fechamento"), "moeda_codigo"))
    dropped = (carried.join(codes, ["feed", "data_fechamento", "moeda_codigo"], "left_anti")
                      .groupBy("feed", "data_fechamento").agg(F.count(F.lit(1)).alias("_dropped")))
    first = per_day.withColumn("_is_first", F.row_number().over(w) == 1)
    j = first.join(dropped, ["feed", "data_fechamento"], "left")
    n_dropped = F.when(F.col("_is_first"), F.lit(None)).otherwise(F.coalesce("_dropped", F.lit(0)))
    return j.select("feed", "data_fechamento", "n_lines", "n_codes",
                    n_dropped.cast("bigint").alias("n_dropped"))


def missing_business_days(staging: DataFrame, runs: DataFrame) -> DataFrame:
    """Weekdays in each feed's date range without a staging row, and whether a run was scheduled."""
    spans = staging.groupBy("feed").agg(F.min("data_fechamento").alias("_lo"),
                                        F.max("data_fechamento").alias("_hi"))
    days = spans.select("feed", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    weekdays = days.where(~F.dayofweek("day").isin(1, 7))
    present = staging.select("feed", F.col("data_fechamento").alias("day")).distinct()
    missing = weekdays.join(present, ["feed", "day"], "left_anti")
    scheduled = runs.select("feed", F.col("ds").alias("day")).distinct().withColumn("_run", F.lit(True))
    j = missing.join(scheduled, ["feed", "day"], "left")
    return j.select("feed", "day", F.coalesce("_run", F.lit(False)).alias("had_run"))


def last_write_wins(runs: DataFrame) -> DataFrame:
    """Per feed day in the run log, the run that loaded it last."""
    distinct_runs = runs.dropDuplicates(["run_id"])
    return (distinct_runs.groupBy("feed", "ds")
                         .agg(F.max(F.struct("run_at", "run_id", "kind")).alias("_last"),
                              F.count(F.lit(1)).alias("n_runs"))
                         .select("feed", "ds", F.col("_last.run_id").alias("run_id"),
                                 F.col("_last.run_at").alias("run_at"),
                                 F.col("_last.kind").alias("kind"), "n_runs"))


def local_load_clock(runs: DataFrame) -> DataFrame:
    """Each run's UTC start as the São Paulo wall-clock time and date of the load."""
    local = local_wall_clock("run_at")
    return runs.dropDuplicates(["run_id"]).select(
        "run_id", "run_at", local.alias("local_time"), local.cast("date").alias("local_date"))


def quotes_with_currency(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows with their currency's current type and symbol (null if none is active)."""
    current = open_versions(dim).select(*CURRENCY_KEY, *TRACKED)
    return fact.select(*FACT_COLUMNS).join(current, CURRENCY_KEY, "left").select(*FACT_COLUMNS, *TRACKED)


def _calendar_rows(df: DataFrame, start, end, day: str = "day") -> DataFrame:
    return df.withColumn(day, F.explode(F.sequence(start, end)))


def _version_changes(dim: DataFrame) -> DataFrame:
    """The version (``_version``) that holds from a day (``data_fechamento``) until the currency's next such day.

    It can change only where a version starts or has ended, so there are about
    as many rows as versions, however long they hold.  Null: none holds.
    """
    held = dim.where((F.col("data_fim").isNull() | (F.col("data_fim") >= F.col("data_inicio")))
                     & F.col("feed").isNotNull() & F.col("moeda_codigo").isNotNull())
    held = held.withColumn("_start", F.coalesce("data_inicio", F.lit("0001-01-01").cast("date"))) \
               .withColumn("_after", F.date_add("data_fim", 1))
    currency = Window.partitionBy(*CURRENCY_KEY)
    days = F.array_union(F.collect_set("_start").over(currency), F.collect_set("_after").over(currency))
    own = held.withColumn("_days", days).withColumn("data_fechamento", F.explode(F.filter(
        "_days", lambda day: (day >= F.col("_start")) & (F.col("_after").isNull() | (day <= F.col("_after"))))))
    holds = F.col("_after").isNull() | (F.col("data_fechamento") < F.col("_after"))
    pick = F.max(F.when(holds, F.struct("data_inicio", "moeda_id", *TRACKED)))
    return own.groupBy(*CURRENCY_KEY, "data_fechamento").agg(pick.alias("_version"))


def point_in_time_quotes(fact: DataFrame, dim: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Fact rows, with ``measures`` (by default the sell rate), joined to the version valid on their own business date.

    The days on which a currency's version changes are put among its fact rows,
    and each row takes the latest change on or before its date: one pass in
    order of date, with no pairing of facts and versions and no calendar.
    """
    measures = measures or ["taxa_venda"]
    changes = _version_changes(dim).select(*FACT_KEY, F.struct("_version").alias("_change"))
    rows = fact.select(*FACT_KEY, *measures).unionByName(changes, allowMissingColumns=True)
    latest = F.last("_change", ignorenulls=True).over(_by_currency_dates())
    found = rows.withColumn("_v", latest["_version"]).where(F.col("_change").isNull())
    return found.select(*FACT_KEY, *measures, F.col("_v.moeda_id").alias("moeda_id"),
                        F.col("_v.moeda_tipo").alias("moeda_tipo"),
                        F.col("_v.moeda_descricao").alias("moeda_descricao"))


def as_of_conversion(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Each requested amount converted at the latest sell rate on or before its date.

    The as-of lookup becomes an equi-join: every rate is spread over the days
    until the currency's next rate, the last one up to the last day of all
    rates, and later requests look up that day.  A currency with very many
    requests is then spread over many join keys, one per day.
    """
    rates = fact.where(F.col("taxa_venda").isNotNull()).select(
        *CURRENCY_KEY, "data_fechamento", "taxa_venda")
    nxt = F.lead("data_fechamento").over(_by_currency_dates())
    timeline = rates.withColumn("_next", nxt)
    last_day = rates.select(F.max("data_fechamento")).scalar()
    end = F.coalesce(F.date_sub("_next", 1), last_day)
    spread = _calendar_rows(timeline, F.col("data_fechamento"), end, "_day").select(
        *CURRENCY_KEY, "_day", F.col("data_fechamento").alias("rate_date"),
        F.col("taxa_venda").alias("rate"))
    day = F.when(F.col("as_of").isNotNull(), F.least(F.col("as_of"), last_day))
    j = requests.withColumn("_day", day).join(spread, [*CURRENCY_KEY, "_day"], "left")
    local = F.round(F.col("amount") * F.col("rate"), 2).cast("decimal(38,2)")
    return j.select("request_id", "rate_date", F.col("rate").cast("decimal(15,6)"),
                    local.alias("local_amount"))


def rate_trends(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each positive sell rate beside its currency's rate of 30 days before, its 30-day average and its 90-day range.

    Days are calendar days, so the windows go by date and not by row; all four share one sort of a currency's dates.
    """
    rows = point_in_time_quotes(fact.where(F.col("taxa_venda") > 0), dim).withColumn("_day", F.unix_date("data_fechamento"))
    days = Window.partitionBy(*CURRENCY_KEY).orderBy("_day")
    month, quarter = days.rangeBetween(-29, 0), days.rangeBetween(-89, 0)
    before = F.last("taxa_venda").over(days.rangeBetween(Window.unboundedPreceding, -30))
    rate = F.col("taxa_venda").cast("double")
    mean = F.sum("taxa_venda").over(month).cast("double") / F.count("taxa_venda").over(month)  # an exact sum, in any order
    return rows.withColumn("rate_30d", before).select(
        *FACT_KEY, "moeda_descricao", "taxa_venda", "rate_30d", (rate / F.col("rate_30d").cast("double") - 1).alias("change_30d"),
        mean.alias("avg_30d"), F.min("taxa_venda").over(quarter).alias("low_90d"),
        F.max("taxa_venda").over(quarter).alias("high_90d"))


def currency_correlations(fact: DataFrame, least_shared: int = 20) -> DataFrame:
    """How closely the sell rates of two currencies of a feed move together: the correlation of their log changes.

    A change counts for a pair only if both currencies have it between the same two dates. The dates are part of the join's
    key, so a feed's currencies meet date by date and a pair is summed up before anything is shuffled again. The correlation
    is null where a currency did not move at all.
    """
    in_order = Window.partitionBy(*CURRENCY_KEY).orderBy("data_fechamento")
    rate = F.col("taxa_venda").cast("double")
    moves = fact.where(F.col("taxa_venda") > 0).select(
        *FACT_KEY, F.lag("data_fechamento").over(in_order).alias("_since"), F.log(rate / F.lag(rate).over(in_order)).alias("_move"))
    a, b = (moves.where(F.col("_since").isNotNull()).select(
        "feed", "_since", "data_fechamento", F.col("moeda_codigo").alias(f"codigo_{side}"), F.col("_move").alias(f"_{side}"))
        for side in ("a", "b"))
    shared = a.join(b, ["feed", "_since", "data_fechamento"]).where(F.col("codigo_a") < F.col("codigo_b"))
    pairs = shared.groupBy("feed", "codigo_a", "codigo_b").agg(
        F.count("*").alias("n_moves"), F.covar_pop("_a", "_b").alias("_both"),
        (F.stddev_pop("_a") * F.stddev_pop("_b")).alias("_each"))
    correlation = F.when(F.col("_each") > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_both") / F.col("_each"))))
    return pairs.where(F.col("n_moves") >= least_shared).select(
        "feed", "codigo_a", "codigo_b", "n_moves", correlation.alias("correlation"))


def uncovered_fact_currencies(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Currencies with fact rows that no dimension version covers on their date.

    The fact carries only the natural key, so nothing enforces that a version
    exists; a gap breaks point-in-time reports.  One row per (feed, code) with
    at least one uncovered fact row.
    """
    pit = point_in_time_quotes(fact, dim)
    per_key = pit.groupBy(*CURRENCY_KEY).agg(
        F.count(F.lit(1)).alias("n_fact_rows"),
        F.count_if(F.col("moeda_id").isNull()).alias("n_uncovered"),
        F.min(F.when(F.col("moeda_id").isNull(), F.col("data_fechamento"))).alias("first_uncovered"),
        F.max(F.when(F.col("moeda_id").isNull(), F.col("data_fechamento"))).alias("last_uncovered"))
    keys = dim.select(*CURRENCY_KEY).distinct().withColumn("has_versions", F.lit(True))
    # Far more currencies than the size of their files suggests: merged, never sent whole to every executor.
    j = per_key.where(F.col("n_uncovered") > 0).join(keys.hint("merge"), CURRENCY_KEY, "left")
    return j.select(*CURRENCY_KEY, "n_fact_rows", "n_uncovered", "first_uncovered", "last_uncovered",
                    F.coalesce("has_versions", F.lit(False)).alias("has_versions"))


def feed_freshness(feeds: DataFrame, runs: DataFrame, files: DataFrame, staging: DataFrame,
                   fact: DataFrame) -> DataFrame:
    """Per feed: the latest run day, loadable file day, staged day and fact day.

    ``fact_lag_days`` counts the days from the latest fact date to the latest
    run day; a growing lag means loads are failing somewhere upstream.
    """
    from rateplane.sources.feed_files import is_loadable
    last_run = runs.groupBy("feed").agg(F.max("ds").alias("last_run_ds"))
    last_file = (files.where(is_loadable()).groupBy("feed").agg(F.max("ds").alias("last_loadable_ds")))
    last_staged = staging.groupBy("feed").agg(F.max("data_fechamento").alias("last_staged_date"))
    last_fact = fact.groupBy("feed").agg(F.max("data_fechamento").alias("last_fact_date"))
    j = (feeds.select("feed", "active")
              .join(last_run, "feed", "left").join(last_file, "feed", "left")
              .join(last_staged, "feed", "left").join(last_fact, "feed", "left"))
    return j.select("feed", "active", "last_run_ds", "last_loadable_ds", "last_staged_date", "last_fact_date",
                    F.datediff("last_run_ds", "last_fact_date").alias("fact_lag_days"))
