"""Daily roll-up of bars per instrument and trading day.

The roll-up is one ``groupBy(ISIN, Date)``. Every measure is mergeable (a
minimum, maximum or sum, or a lexicographic minimum or maximum over a
``(Time, price)`` pair), so Spark aggregates each input partition before the
shuffle and a heavily traded instrument reaches the exchange as one partial row
per map partition and day. The same mergeable state lets a stored roll-up
absorb new bars without re-reading old ones (see ``merge_rollup_state``).

Opening price: StartPrice of the earliest bar that has one; among bars at that
same minute the lowest price wins. Closing price: EndPrice of the latest bar
that has one; among bars at that minute the lowest price wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barbook.sources.bars import normalised_bars

KEYS = ["ISIN", "Date"]

ROLLUP_COLUMNS = [
    "ISIN",
    "Date",
    "Time",
    "opening_price_eur",
    "closing_price_eur",
    "minimum_price_eur",
    "maximum_price_eur",
    "daily_traded_volume",
    "StartPrice_eur",
    "EndPrice_eur",
]

# Partial state per (ISIN, Date); each column merges with the aggregate named.
STATE_MERGE = {
    "Time": F.min,
    "open_key": F.min,
    "close_key": F.max,
    "minimum_price_eur": F.min,
    "maximum_price_eur": F.max,
    "volume_sum": F.sum,
    "StartPrice_eur": F.min,
    "EndPrice_eur": F.min,
}


def state_aggregates() -> list:
    """The aggregate expressions of the mergeable roll-up state."""
    start, end = F.col("StartPrice"), F.col("EndPrice")
    return [
        F.min("Time").alias("Time"),
        F.min(F.when(start.isNotNull(), F.struct(F.col("Time").alias("t"), start.alias("p")))).alias(
            "open_key"
        ),
        # max over (Time, -EndPrice): the latest minute, then the lowest price.
        F.max(F.when(end.isNotNull(), F.struct(F.col("Time").alias("t"), (-end).alias("p")))).alias(
            "close_key"
        ),
        F.min("MinPrice").alias("minimum_price_eur"),
        F.max("MaxPrice").alias("maximum_price_eur"),
        F.sum("TradedVolume").alias("volume_sum"),
        F.min("StartPrice").alias("StartPrice_eur"),
        F.min("EndPrice").alias("EndPrice_eur"),
    ]


def rollup_state(normalised: DataFrame) -> DataFrame:
    """Mergeable per-(ISIN, Date) state of normalised bars."""
    return normalised.groupBy(*KEYS).agg(*state_aggregates())


def merge_rollup_state(states: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Combine several partial states of the same keys into one state per key."""
    return states.groupBy(*keys).agg(*[fn(c).alias(c) for c, fn in STATE_MERGE.items()])


def finish_rollup(state: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Turn roll-up state into the roll-up columns, after the further keys ``by``."""
    return state.select(
        *by,
        "ISIN",
        "Date",
        "Time",
        F.col("open_key.p").alias("opening_price_eur"),
        (-F.col("close_key.p")).alias("closing_price_eur"),
        "minimum_price_eur",
        "maximum_price_eur",
        F.coalesce(F.col("volume_sum"), F.lit(0).cast("bigint")).alias("daily_traded_volume"),
        "StartPrice_eur",
        "EndPrice_eur",
    )


# Exact fixed-width ordering keys for the hash-aggregate path, all in a
# 64-bit integer. A minute "HH:mm" becomes HH * 100 + mm, which orders exactly
# like the text. A price p becomes m = rint(p * 10^6) when m / 10^6 gives back
# exactly the same double and |p| < 10^8: on the rows that qualify (every
# price with up to six decimals) the mapping is monotone and one-to-one.
# key = minute * 2 * 10^14 + m + 10^14 stays below 2^63, and integer division
# by 2 * 10^14 gives the minute back exactly.
# The expressions are SQL text so that each is one call into the JVM.
_MINUTE_SCALE = 2 * 10**14
_PRICE_SHIFT = 10**14
_MINUTE_SQL = (
    "CASE WHEN Time RLIKE '^[0-9]{2}:[0-9]{2}$' "
    "THEN CAST(CAST(substring(Time, 1, 2) AS INT) * 100 + CAST(substring(Time, 4, 2) AS INT) AS BIGINT) END"
)


def _units_sql(price: str) -> str:
    """A price as an exact integer count of millionths, or NULL when it has no
    such exact form or is out of range (1e6 and 1e8 are double literals)."""
    return (
        f"CASE WHEN abs({price}) < 1e8 AND rint({price} * 1e6) / 1e6 = {price} "
        f"THEN CAST(rint({price} * 1e6) AS BIGINT) END"
    )


def _minute_text_sql(minute: str) -> str:
    return f"concat(lpad(CAST({minute} div 100 AS STRING), 2, '0'), ':', lpad(CAST({minute} % 100 AS STRING), 2, '0'))"


def fast_rollup_state(normalised: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """The same state as ``rollup_state``, with the bars hash-aggregated.

    Bars whose minute is two digits, a colon and two digits and whose start
    and end prices have exact integer keys (every ordinary bar) are combined
    with fixed-width buffers only (``min_by``/``max_by`` over 64-bit keys), so
    Spark hash-aggregates them and combines them before the shuffle. Any other
    bar is kept apart by grouping on its own Time and prices as extra keys
    (constant for ordinary bars). One scan, one hash aggregate over the bars;
    the exact merge then runs on the rolled-up rows only. The result is
    identical to ``rollup_state`` for every input. ``keys`` may extend the
    instrument-day with further grouping columns (such as the delivered object)."""
    raw = normalised.selectExpr(
        *keys,
        "Time",
        "StartPrice",
        "EndPrice",
        "MinPrice",
        "MaxPrice",
        "TradedVolume",
        f"{_MINUTE_SQL} AS _m",
        f"{_units_sql('StartPrice')} AS _su0",
        f"{_units_sql('EndPrice')} AS _eu0",
    )
    fits = (
        "coalesce(_m IS NOT NULL AND (StartPrice IS NULL OR _su0 IS NOT NULL) "
        "AND (EndPrice IS NULL OR _eu0 IS NOT NULL), false)"
    )
    keyed = raw.selectExpr(
        *keys,
        "StartPrice",
        "EndPrice",
        "MinPrice",
        "MaxPrice",
        "TradedVolume",
        f"{fits} AS _fits",
        f"CASE WHEN {fits} THEN _m END AS _minute",
        f"CASE WHEN {fits} THEN _su0 END AS _su",
        f"CASE WHEN {fits} THEN _eu0 END AS _eu",
        f"CASE WHEN NOT {fits} THEN Time END AS _rt",
        f"CASE WHEN NOT {fits} THEN StartPrice END AS _rs",
        f"CASE WHEN NOT {fits} THEN EndPrice END AS _re",
    )
    base = f"(_minute * {_MINUTE_SCALE} + {_PRICE_SHIFT})"
    open_key = f"CASE WHEN StartPrice IS NOT NULL THEN {base} + _su END"
    close_key = f"CASE WHEN EndPrice IS NOT NULL THEN {base} - _eu END"
    grouped = keyed.groupBy(*keys, "_fits", "_rt", "_rs", "_re").agg(
        *[
            F.expr(e)
            for e in (
                "min(_minute) AS _tmin",
                f"min({open_key}) AS _okey",
                f"min_by(StartPrice, {open_key}) AS _open",
                f"max({close_key}) AS _ckey",
                f"max_by(EndPrice, {close_key}) AS _close",
                "min(MinPrice) AS minimum_price_eur",
                "max(MaxPrice) AS maximum_price_eur",
                "sum(TradedVolume) AS volume_sum",
                "min(StartPrice) AS StartPrice_eur",
                "min(EndPrice) AS EndPrice_eur",
            )
        ]
    )
    state = grouped.selectExpr(
        *keys,
        f"CASE WHEN _fits THEN {_minute_text_sql('_tmin')} ELSE _rt END AS Time",
        f"CASE WHEN _fits AND _okey IS NOT NULL "
        f"THEN named_struct('t', {_minute_text_sql(f'(_okey div {_MINUTE_SCALE})')}, 'p', _open) "
        "WHEN NOT _fits AND _rs IS NOT NULL THEN named_struct('t', _rt, 'p', _rs) END AS open_key",
        f"CASE WHEN _fits AND _ckey IS NOT NULL "
        f"THEN named_struct('t', {_minute_text_sql(f'(_ckey div {_MINUTE_SCALE})')}, 'p', -_close) "
        "WHEN NOT _fits AND _re IS NOT NULL THEN named_struct('t', _rt, 'p', -_re) END AS close_key",
        "minimum_price_eur",
        "maximum_price_eur",
        "volume_sum",
        "StartPrice_eur",
        "EndPrice_eur",
    )
    return merge_rollup_state(state, keys)


def daily_rollup(bars: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (ISIN, Date) of normalised bars with first bar time, open,
    close, low, high, volume (0 when all are missing) and the lowest start and
    end prices. No time-of-day filter and no null dropping. Columns named in
    ``by`` are further keys: bars that differ in them are never combined."""
    return finish_rollup(fast_rollup_state(normalised_bars(bars, by), [*by, *KEYS]), by)


def first_bar_time(bars: DataFrame) -> DataFrame:
    """Earliest zero-padded bar Time per (ISIN, Date), priced or not. Taken from
    the roll-up, whose unused measures Spark prunes, so it keeps the exact
    hash-aggregate path."""
    return daily_rollup(bars).select("ISIN", "Date", "Time")


def daily_open(bars: DataFrame) -> DataFrame:
    """Opening price per (ISIN, Date); NULL when the day has no StartPrice."""
    return daily_rollup(bars).select("ISIN", "Date", "opening_price_eur")


def daily_close(bars: DataFrame) -> DataFrame:
    """Closing price per (ISIN, Date); NULL when the day has no EndPrice."""
    return daily_rollup(bars).select("ISIN", "Date", "closing_price_eur")


def daily_low_high(bars: DataFrame) -> DataFrame:
    """Lowest MinPrice and highest MaxPrice per (ISIN, Date), used as stored."""
    return (
        normalised_bars(bars)
        .groupBy(*KEYS)
        .agg(
            F.min("MinPrice").alias("minimum_price_eur"),
            F.max("MaxPrice").alias("maximum_price_eur"),
        )
    )


def daily_volume(bars: DataFrame) -> DataFrame:
    """Summed TradedVolume per (ISIN, Date), every delivered bar counted."""
    return (
        normalised_bars(bars)
        .groupBy(*KEYS)
        .agg(F.coalesce(F.sum("TradedVolume"), F.lit(0).cast("bigint")).alias("daily_traded_volume"))
    )


def daily_min_start_end(bars: DataFrame) -> DataFrame:
    """Lowest StartPrice and lowest EndPrice per (ISIN, Date), whatever the bar times."""
    return (
        normalised_bars(bars)
        .groupBy(*KEYS)
        .agg(F.min("StartPrice").alias("StartPrice_eur"), F.min("EndPrice").alias("EndPrice_eur"))
    )


def bar_open_close(bars: DataFrame) -> DataFrame:
    """Every normalised bar with its day's opening and closing price attached.

    The prices come from the roll-up, which combines bars before the shuffle, and
    are joined back to the bars. Both sides are shuffled for the join itself, so
    adaptive execution can split an instrument-day that holds very many bars.
    """
    day = F.struct(*KEYS)
    prices = daily_rollup(bars).select(day.alias("_day"), "opening_price_eur", "closing_price_eur")
    return normalised_bars(bars).join(prices, day == F.col("_day")).select(
        "ISIN",
        "Date",
        "Time",
        "StartPrice",
        "EndPrice",
        F.col("opening_price_eur").alias("opening_price"),
        F.col("closing_price_eur").alias("closing_price"),
    )
