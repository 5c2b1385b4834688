"""Stock figures that need prices on one share basis, and the upkeep of those prices.

* Bars restated for splits, and why each extract changed what the one before it said.
* What to request again after failed extracts.
* Volatility and market risk, closest peers, and a backtest of last year's winners.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start
from tidemark.operators.splits import adjust_for_splits, shares, split_lists
from tidemark.sources import tables

AS_OF = dt.date(2027, 1, 4)
TRADING_DAYS_A_YEAR = 252


def split_adjusted_prices(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every staged bar on the share basis of `as_of`, so that splits don't look like price jumps."""
    return adjust_for_splits(tables.stock_prices(spark, root), tables.stock_splits(spark, root), as_of)


def revision_causes(raw: DataFrame, splits: DataFrame) -> DataFrame:
    """Per symbol and extract, how many closes a split, a correction or nothing changed since the extract before.

    A close may be a cent off after a split.  That is compared in whole share counts and decimals,
    so closes exactly a cent off are told apart rightly.
    """
    closes = (raw.where("extract_date IS NOT NULL").groupBy("symbol", "extract_date", "date")
              .agg(F.max(F.struct("loaded_at", "close_price"))["close_price"].alias("new")))
    extracts = (closes.select("symbol", "extract_date").distinct()
                .withColumn("previous_extract", F.lag("extract_date").over(
                    Window.partitionBy("symbol").orderBy("extract_date")))
                .where("previous_extract IS NOT NULL").join(split_lists(splits), "symbol", "left"))
    before = F.lag(F.struct("extract_date", "new")).over(Window.partitionBy("symbol", "date").orderBy("extract_date"))
    since = F.greatest("date", "previous_extract")
    pairs = (closes.withColumn("before", before).join(extracts, ["symbol", "extract_date"])
             .withColumn("old", F.when(F.col("before.extract_date") == F.col("previous_extract"), F.col("before.new")))
             .withColumn("n_new", shares(F.col("splits"), "new_shares", since, F.col("extract_date")).cast("decimal(16,0)"))
             .withColumn("n_old", shares(F.col("splits"), "old_shares", since, F.col("extract_date")).cast("decimal(16,0)")))
    compared = F.col("new").isNotNull() & F.col("old").isNotNull()
    same_basis = F.col("n_new") == F.col("n_old")
    off = F.abs(F.col("new") * F.col("n_new") - F.col("old") * F.col("n_old")) * 100
    counts = pairs.groupBy("symbol", "extract_date", "previous_extract").agg(
        F.count_if(compared).alias("n_compared"),
        F.count_if(compared & same_basis & (F.col("new") == F.col("old"))).alias("n_unchanged"),
        F.count_if(compared & ~same_basis & (off <= F.col("n_new"))).alias("n_split"))
    return counts.withColumn("n_corrected", F.expr("n_compared - n_unchanged - n_split"))


def price_revision_causes(spark: SparkSession, root: str) -> DataFrame:
    return revision_causes(tables.stock_prices(spark, root), tables.stock_splits(spark, root))


def backfill_plan(raw: DataFrame, universe: DataFrame, compact: int = 100) -> DataFrame:
    """Per configured symbol, the market days without a close and the kind of request that brings them.

    Market days are the weekdays on which any symbol has a row.  A compact request returns the
    newest `compact` of them.  Lists of days are bounded by the calendar, not by the rows.
    """
    days = raw.where(F.weekday("date") < 5).agg(F.sort_array(F.collect_set("date")).alias("days"))
    held = raw.groupBy("symbol").agg(F.min("date").alias("first"), F.collect_set(
        F.when(F.col("close_price").isNotNull(), F.col("date"))).alias("closed"))
    wanted = universe.where("feed = 'stocks'").select(F.col("entity_id").alias("symbol")).distinct()
    missing = F.array_except(F.filter("days", lambda d: d > F.col("first")), "closed")
    oldest = F.get("days", F.greatest(F.size("days") - compact, F.lit(0)))
    request = (F.when(F.col("first").isNull() | (F.col("first_missing") < oldest), "full")
               .when(F.col("missing_days") > 0, "compact").otherwise("none"))
    return (wanted.join(held, "symbol", "left").crossJoin(F.broadcast(days)).withColumn("missing", missing)
            .withColumn("missing_days", F.when(F.col("missing").isNotNull(), F.size("missing")).cast("long"))
            .withColumn("first_missing", F.array_min("missing"))
            .select("symbol", "missing_days", "first_missing", F.array_max("missing").alias("last_missing"),
                    request.alias("request")))


def plan_price_backfill(spark: SparkSession, root: str) -> DataFrame:
    return backfill_plan(tables.stock_prices(spark, root), tables.tracked_universe(spark, root))


def close_returns(adjusted: DataFrame, max_days: int = 7) -> DataFrame:
    """Each bar's return on the symbol's previous close, unless that is over `max_days` older."""
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    return (adjusted.where("close_price > 0")
            .withColumn("last", F.lag(F.struct("trade_date", "close_price")).over(by_day))
            .where(F.date_diff("trade_date", "last.trade_date") <= max_days)
            .select("symbol", "trade_date", (F.col("close_price") / F.col("last.close_price") - 1).alias("ret")))


def market_risk(returns: DataFrame) -> DataFrame:
    """Yearly volatility of each symbol, and its beta and correlation with the mean return of all symbols."""
    market = returns.groupBy("trade_date").agg(F.avg("ret").alias("market"))
    market_moves, moves = F.min("market") < F.max("market"), F.min("ret") < F.max("ret")
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("ret", "market")))
    return (returns.join(market, "trade_date").groupBy("symbol").agg(
        F.count("ret").alias("n_returns"),
        (F.stddev_samp("ret") * (TRADING_DAYS_A_YEAR ** 0.5 * 100)).alias("volatility_pct"),
        F.when(market_moves, F.try_divide(F.covar_pop("ret", "market"), F.var_pop("market"))).alias("beta"),
        F.when(market_moves & moves, within).alias("correlation"))
        .where("n_returns >= 2"))


def market_risk_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return market_risk(close_returns(split_adjusted_prices(spark, root)))


def _correlations(left: pd.DataFrame, right: pd.DataFrame, least: int) -> pd.DataFrame:
    """Correlations of all columns of two tables of returns by date, over the dates that both columns have."""
    x, y = (t.to_numpy() for t in (left, right))
    has_x, has_y = (~np.isnan(t) for t in (x, y))
    x0, y0, one_x, one_y = np.where(has_x, x, 0), np.where(has_y, y, 0), has_x.astype(float), has_y.astype(float)
    n = one_x.T @ one_y
    shared = np.maximum(n, 1)
    sum_x, sum_y = x0.T @ one_y, one_x.T @ y0
    square_x, square_y = (x0 ** 2).T @ one_y, one_x.T @ y0 ** 2
    var_x, var_y = square_x - sum_x ** 2 / shared, square_y - sum_y ** 2 / shared
    usable = n >= least
    # sums can't tell equal returns from nearly equal ones, so the few pairs close to that are looked at
    for i, j in np.argwhere(usable & ((var_x <= 1e-9 * square_x) | (var_y <= 1e-9 * square_y))):
        both = has_x[:, i] & has_y[:, j]
        usable[i, j] = np.ptp(x[both, i]) > 0 and np.ptp(y[both, j]) > 0
    i, j = np.nonzero(usable)
    with np.errstate(invalid="ignore", divide="ignore"):
        found = ((x0.T @ y0 - sum_x * sum_y / shared) / np.sqrt(var_x * var_y))[i, j]
    return pd.DataFrame({"a": left.columns.to_numpy()[i], "b": right.columns.to_numpy()[j],
                         "n_shared": n[i, j].astype("int64"), "correlation": np.clip(found, -1, 1)})


def closest_peers(returns: DataFrame, k: int = 5, least: int = 60, blocks: int = 16) -> DataFrame:
    """Per symbol, the `k` others whose returns correlate most with its own.

    Symbols are dealt into blocks, and each pair of blocks is one matrix product in its own task.
    A return is thus sent `blocks` times, instead of once for each other symbol, and a task hands on
    only the best `k` of each of its symbols.  Choose `blocks` so that two blocks fit a task.
    """
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    dealt = (returns.withColumn("block", block).withColumn("other", F.explode(others))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = int(rows["low"].iloc[0]), int(rows["high"].iloc[0])
        table = rows.pivot(index="trade_date", columns="symbol", values="ret")
        in_low = rows.drop_duplicates("symbol").set_index("symbol")["block"].reindex(table.columns) == low
        left, right = table.loc[:, in_low.to_numpy()], table.loc[:, (in_low == (low == high)).to_numpy()]
        pairs = _correlations(left, right, least).query("a != b")
        if low != high:
            pairs = pd.concat([pairs, pairs.rename(columns={"a": "b", "b": "a"})])
        pairs = pairs.assign(rounded=pairs["correlation"].round(9)).sort_values(["rounded", "b"], ascending=[False, True])
        return pairs.groupby("a").head(k)[["a", "b", "n_shared", "correlation"]]

    found = dealt.groupBy("low", "high").applyInPandas(best, "a string, b string, n_shared long, correlation double")
    order = Window.partitionBy("a").orderBy(F.round("correlation", 9).desc(), "b")
    return (found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
            .select(F.col("a").alias("symbol"), "place", F.col("b").alias("peer"), "n_shared", "correlation"))


def closest_peers_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return closest_peers(close_returns(split_adjusted_prices(spark, root)))


def momentum(adjusted: DataFrame) -> DataFrame:
    """Month by month, the mean return of last year's strongest tenth of stocks and of all stocks.

    A month's close serves three months: as its own close, as the one before the next month, and as the
    one a year before that.  Each close is sent there, so that one grouping finds all three.
    """
    closes = (adjusted.where("close_price > 0").groupBy("symbol", month_start(F.col("trade_date")).alias("closed"))
              .agg(F.max_by("close_price", "trade_date").alias("close")))
    used = closes.withColumn("ahead", F.explode(F.array(*map(F.lit, (0, 1, 13)))))
    stocks = used.groupBy("symbol", F.add_months("closed", F.col("ahead")).alias("month")).agg(
        *[F.max(F.when(F.col("ahead") == n, F.col("close"))).alias(name) for n, name in ((0, "now"), (1, "last"), (13, "base"))])
    eligible = F.col("last").isNotNull() & F.col("base").isNotNull()
    month, so_far = Window.partitionBy("month"), Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    strongest = month.orderBy(F.desc_nulls_last("strength"), "symbol")
    ranked = (stocks.withColumn("strength", F.when(eligible, F.round(F.col("last") / F.col("base"), 9)))
              .withColumn("ret", F.when(eligible, F.coalesce(F.col("now") / F.col("last") - 1, F.lit(0.0))))
              .withColumn("held", F.row_number().over(strongest) <= F.ceil(F.count("strength").over(month) / 10)))
    months = ranked.groupBy("month").agg(
        F.count("strength").alias("n_eligible"), F.count(F.when(F.col("held"), F.col("ret"))).alias("n_held"),
        F.avg(F.when(F.col("held"), F.col("ret"))).alias("held_return"), F.avg("ret").alias("all_return"),
        F.count("now").alias("n_now"))
    # one row a month from here on
    to_end = Window.orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    return (months.withColumn("over", F.sum("n_now").over(to_end) == 0).where("n_eligible > 0 AND NOT over")
            .withColumn("held_growth", F.product(1 + F.col("held_return")).over(so_far))
            .withColumn("all_growth", F.product(1 + F.col("all_return")).over(so_far))
            .drop("n_now", "over"))


def momentum_backtest(spark: SparkSession, root: str) -> DataFrame:
    return momentum(split_adjusted_prices(spark, root))
