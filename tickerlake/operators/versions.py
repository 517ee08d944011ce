"""Publications of the history over time: what a reload changed, and
upserting a batch of newly landed bars into an existing history.

Both compare two current-version tables keyed by (symbol, trade_date) with
one full outer join; nothing is sorted or collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import before_days_after, utc_date
from tickerlake.operators.bars import VERSION_ORDER_SQL, latest_bars, version_order

KEY = ["symbol", "trade_date"]
DEFAULT_CUTOFF = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def _epoch_micros(moment: dt.datetime) -> int:
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def landed_before(cutoff: dt.datetime) -> Column:
    """True for rows landed strictly before ``cutoff`` (naive means UTC)."""
    return F.unix_micros(F.col("landed_at")) < F.lit(_epoch_micros(cutoff))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def _versions_around(bars: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per (symbol, trade_date), in one aggregation: ``_before``, the current
    version among rows landed before ``cutoff``; ``_after``, the one among
    rows landed at or after it; and ``_all``, the one over every row."""
    keyed = bars.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    version = version_order(keyed)
    before = landed_before(cutoff)
    return keyed.groupBy(*KEY).agg(
        F.max(F.when(before, version)).alias("_before"),
        F.max(F.when(~before, version)).alias("_after"),
        F.max(version).alias("_all"))


def history_diff(bars: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Bars added, removed or changed (close or volume, NULL equal to NULL)
    between the history published from rows landed before ``cutoff`` and the
    history published from all rows. Both histories come out of one
    aggregation over the bars."""
    v = _versions_around(bars, cutoff)
    old_close, new_close = F.col("_before._close"), F.col("_all._close")
    old_volume, new_volume = F.col("_before._volume"), F.col("_all._volume")
    change = (F.when(F.col("_before").isNull(), F.lit("added"))
              .when(F.col("_all").isNull(), F.lit("removed"))
              .when(_differs(old_close, new_close) | _differs(old_volume, new_volume), F.lit("changed")))
    return (v.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*KEY, "change", old_close.alias("old_close"), new_close.alias("new_close"),
                    old_volume.alias("old_volume"), new_volume.alias("new_volume")))


MERGED_COLUMNS = ["symbol", "trade_date", "close", "volume", "landed_at"]


def merge_bars(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of landed rows into a history of current bars.

    The batch's current version of a key replaces the history row when it
    landed later; new keys are inserted; nothing is deleted. Returns the
    merged rows with ``action`` inserted, updated or unchanged. Merging the
    same batch again changes nothing.
    """
    hist = history.select(*MERGED_COLUMNS).withColumn("_h", F.lit(True))
    incoming = latest_bars(batch).select(*[F.col(c).alias(f"b_{c}") if c not in KEY else F.col(c)
                                           for c in MERGED_COLUMNS]).withColumn("_b", F.lit(True))
    both = hist.join(incoming, KEY, "full_outer")
    take_batch = F.col("_h").isNull() | (F.col("_b").isNotNull() & (F.col("b_landed_at") > F.col("landed_at")))
    action = (F.when(F.col("_h").isNull(), F.lit("inserted"))
              .when(take_batch, F.lit("updated")).otherwise(F.lit("unchanged")))
    return both.select(
        *KEY,
        *[F.when(take_batch, F.col(f"b_{c}")).otherwise(F.col(c)).alias(c) for c in MERGED_COLUMNS[2:]],
        action.alias("action"))


def merge_bars_into_history(bars: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The history of rows landed before ``cutoff`` merged with the batch of
    rows landed at or after it (see :func:`merge_bars`), with both sides
    taken from one aggregation over the bars."""
    v = _versions_around(bars, cutoff)
    take_batch = F.col("_before").isNull() | (
        F.col("_after").isNotNull() & (F.col("_after._landed_at") > F.col("_before._landed_at")))
    action = (F.when(F.col("_before").isNull(), F.lit("inserted"))
              .when(take_batch, F.lit("updated")).otherwise(F.lit("unchanged")))
    pick = F.when(take_batch, F.col("_after")).otherwise(F.col("_before"))
    return v.select(*KEY, pick["_close"].alias("close"), pick["_volume"].alias("volume"),
                    pick["_landed_at"].alias("landed_at"), action.alias("action"))


def landed_in_time(month: str) -> Column:
    """True for rows that landed before midnight UTC of the second day after ``month``,
    as bars land on the evening after trading."""
    return before_days_after(F.col("landed_at"), F.add_months(month, 1), 1)


def point_in_time_closes(bars: DataFrame) -> DataFrame:
    """Month-end closes per symbol as they were known when the month ended, beside the final ones.

    Per month with bars: how many days have one, how many of them were missing or had
    another close at the cut-off (see :func:`landed_in_time`), and the last day known
    then, maybe of an earlier month, with its close as known and as it is now."""
    keyed = bars.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    version = version_order(keyed)
    month = F.trunc("trade_date", "month")
    days = (keyed.withColumn("month", month).groupBy("symbol", "trade_date", "month")
            .agg(F.max(version).alias("_final"), F.max(F.when(landed_in_time("month"), version)).alias("_known"),
                 F.min("landed_at").alias("_first")))
    # The first month by whose cut-off the day was known.
    since = F.greatest("month", F.trunc(F.date_sub(utc_date(F.col("_first")), 1), "month"))
    days = days.select("symbol", "month", "trade_date", since.alias("_since"), F.col("_known").isNull().alias("_missing"),
                       (F.col("_known").isNotNull() & ~F.col("_known._close").eqNullSafe(F.col("_final._close"))).alias("_corrected"))
    # Each day counts in its own month, and is there to be known from another on.
    own = days.groupBy("symbol", "month").agg(
        F.count(F.lit(1)).alias("bars"), F.count_if("_missing").alias("missing"), F.count_if("_corrected").alias("corrected"))
    learnt = days.groupBy("symbol", F.col("_since").alias("month")).agg(F.max("trade_date").alias("_day"))
    so_far = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    months = (own.join(learnt, ["symbol", "month"], "full").withColumn("known_date", F.max("_day").over(so_far))
              .where("bars > 0").drop("_day"))
    closes = (keyed.join(months.select("symbol", "month", F.col("known_date").alias("trade_date")), ["symbol", "trade_date"])
              .groupBy("symbol", "month").agg(F.max(F.when(landed_in_time("month"), version)).alias("_known"),
                                              F.max(version).alias("_final")))
    return months.join(closes, ["symbol", "month"], "left").select(
        "symbol", "month", "bars", "missing", "corrected", "known_date",
        F.col("_known._close").alias("known_close"), F.col("_final._close").alias("final_close"))


# Expected-result SQL (DuckDB dialect): the tests compare each query with it.

def _latest_sql(where: str) -> str:
    from tickerlake.operators.bars import VERSION_ORDER_SQL
    return f"""(SELECT * FROM price_bars WHERE symbol IS NOT NULL AND trade_date IS NOT NULL {where}
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {VERSION_ORDER_SQL}) = 1)"""


HISTORY_DIFF_SQL = f"""
WITH o AS {_latest_sql("AND landed_at < TIMESTAMPTZ '2021-01-01 00:00:00+00'")},
n AS {_latest_sql("")}
SELECT coalesce(o.symbol, n.symbol) AS symbol, coalesce(o.trade_date, n.trade_date) AS trade_date,
       CASE WHEN o.symbol IS NULL THEN 'added' WHEN n.symbol IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.close AS old_close, n.close AS new_close, o.volume AS old_volume, n.volume AS new_volume
FROM o FULL OUTER JOIN n ON o.symbol = n.symbol AND o.trade_date = n.trade_date
WHERE o.symbol IS NULL OR n.symbol IS NULL OR o.close IS DISTINCT FROM n.close
   OR o.volume IS DISTINCT FROM n.volume"""

MERGED_HISTORY_SQL = f"""
WITH h AS {_latest_sql("AND landed_at < TIMESTAMPTZ '2021-01-01 00:00:00+00'")},
b AS {_latest_sql("AND landed_at >= TIMESTAMPTZ '2021-01-01 00:00:00+00'")}
SELECT coalesce(h.symbol, b.symbol) AS symbol, coalesce(h.trade_date, b.trade_date) AS trade_date,
       CASE WHEN h.symbol IS NULL OR (b.symbol IS NOT NULL AND b.landed_at > h.landed_at) THEN b.close ELSE h.close END AS close,
       CASE WHEN h.symbol IS NULL OR (b.symbol IS NOT NULL AND b.landed_at > h.landed_at) THEN b.volume ELSE h.volume END AS volume,
       CASE WHEN h.symbol IS NULL OR (b.symbol IS NOT NULL AND b.landed_at > h.landed_at) THEN b.landed_at ELSE h.landed_at END AS landed_at,
       CASE WHEN h.symbol IS NULL THEN 'inserted'
            WHEN b.symbol IS NOT NULL AND b.landed_at > h.landed_at THEN 'updated' ELSE 'unchanged' END AS action
FROM h FULL OUTER JOIN b ON h.symbol = b.symbol AND h.trade_date = b.trade_date"""

POINT_IN_TIME_CLOSES_SQL = f"""
WITH keyed AS (SELECT *, CAST(date_trunc('month', trade_date) AS DATE) AS month FROM price_bars
               WHERE symbol IS NOT NULL AND trade_date IS NOT NULL),
months AS (SELECT symbol, month, count(DISTINCT trade_date) AS bars,
                  CAST(month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMPTZ) AS cut_off FROM keyed GROUP BY ALL),
final AS (SELECT * FROM keyed
          QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {VERSION_ORDER_SQL}) = 1),
known AS (SELECT m.month AS at_month, k.* FROM months m
          JOIN keyed k ON k.symbol = m.symbol AND k.month <= m.month AND k.landed_at < m.cut_off
          QUALIFY row_number() OVER (PARTITION BY k.symbol, m.month, k.trade_date ORDER BY {VERSION_ORDER_SQL}) = 1),
changes AS (SELECT k.symbol, k.at_month AS month, count(*) AS present,
                   count(*) FILTER (WHERE k.close IS DISTINCT FROM f.close) AS corrected
            FROM known k JOIN final f USING (symbol, trade_date) WHERE k.month = k.at_month GROUP BY ALL),
latest_known AS (SELECT k.symbol, k.at_month AS month, k.trade_date AS known_date, k.close AS known_close,
                        f.close AS final_close
                 FROM known k JOIN final f USING (symbol, trade_date)
                 QUALIFY row_number() OVER (PARTITION BY k.symbol, k.at_month ORDER BY k.trade_date DESC) = 1)
SELECT m.symbol, m.month, m.bars, m.bars - coalesce(c.present, 0) AS missing, coalesce(c.corrected, 0) AS corrected,
       known_date, known_close, final_close
FROM months m LEFT JOIN changes c USING (symbol, month) LEFT JOIN latest_known l USING (symbol, month)"""
