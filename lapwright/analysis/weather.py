"""Session weather statistics and their relationship to tyre and lap data."""

from pyspark.sql import DataFrame

from lapwright.domain import ENTRY_KEY, IN_RACE_SESSION, RACE_KEY, SESSION_KEY
from lapwright.functions.numeric import percent, to_millis
from lapwright.functions.sql import CUMULATIVE_FRAME, is_in, named_columns, over
from lapwright.operators.asof import asof_join
from lapwright.operators.correlation import Pair, correlations
from lapwright.operators.frames import (
    first_per_key,
    create_literal_df,
    melt,
    union_all,
    with_total,
)
from lapwright.operators.quantiles import describe_histogram, histogram

MEASURES = (
    "air_temp",
    "track_temp",
    "humidity",
    "pressure",
    "wind_direction",
    "wind_speed",
)
WET_COMPOUNDS = ("INTERMEDIATE", "WET")

# Readings arrive about once a minute, so a reading older than two minutes indicates an outage.
READING_TOLERANCE_MILLIS = 120_000

_RAIN_AGGREGATES = {
    "rain_known": "count(rainfall)",
    "rain_readings": "count_if(rainfall)",
    "rain_pct": percent("count_if(rainfall)", "count(rainfall)"),
}
_SESSION_STATISTICS = {
    "air_temp": ("mean", "min", "max"),
    "track_temp": ("mean", "min", "max"),
    "humidity": ("mean", "min", "max"),
    "pressure": ("mean",),
    "wind_speed": ("mean", "max"),
}
_PERCENTILES = (5, 25, 50, 75, 95)
_LAP_WEATHER_COLUMNS = ["air_temp", "track_temp", "humidity", "rainfall"]


def summarize_by_session(weather: DataFrame) -> DataFrame:
    """Summarize each session's time coverage, weather conditions and percentage of readings with rain."""
    agg_exprs = {
        f"{measure}_{statistic}": f"{statistic}({measure})"
        for measure, statistics in _SESSION_STATISTICS.items()
        for statistic in statistics
    }
    return weather.groupBy(*SESSION_KEY).agg(
        *named_columns(
            readings="count(*)",
            first_seconds="min(weather_time_seconds)",
            last_seconds="max(weather_time_seconds)",
            covered_minutes="(max(weather_time_seconds) - min(weather_time_seconds)) / 60",
            **agg_exprs,
            **_RAIN_AGGREGATES,
        )
    )


def distribution(weather: DataFrame) -> DataFrame:
    """Compute null counts, distinct counts, moments and exact percentiles for each column in ``MEASURES``."""
    measures = create_literal_df(weather.sparkSession, zip(MEASURES), "measure STRING")
    counts = histogram(melt(weather, [], MEASURES, "measure"), ["measure"])
    summary = describe_histogram(
        counts, ["measure"], _PERCENTILES, measures, fixed_groups=True
    )
    return summary.selectExpr("* EXCEPT (max_value)", "max_value")


def compute_temperature_correlation(weather: DataFrame) -> DataFrame:
    """Correlate air and track temperature per race. An overall row with a null race key is always included."""
    readings = weather.select(*RACE_KEY, "air_temp", "track_temp").dropna()
    coefficients = correlations(
        with_total(readings, *RACE_KEY), [Pair("air_temp", "track_temp")], RACE_KEY
    )
    default_overall = create_literal_df(weather.sparkSession, [[0]], "n BIGINT")
    agg_cols = named_columns(
        n="max(n)", pearson="max(pearson)", spearman="max(spearman)"
    )
    return union_all([coefficients, default_overall]).groupBy(*RACE_KEY).agg(*agg_cols)


def compare_rain_with_wet_tyres(weather: DataFrame, tyres: DataFrame) -> DataFrame:
    """Compare rain readings with wet-tyre laps per race. They can differ because a track stays wet long after rain."""
    wet_count_expr = f"count_if({is_in('compound', WET_COMPOUNDS)})"
    rain = (
        weather.filter(IN_RACE_SESSION)
        .groupBy(*RACE_KEY)
        .agg(*named_columns(readings="count(*)", **_RAIN_AGGREGATES))
    )
    wet_tyres = (
        tyres.filter(IN_RACE_SESSION)
        .groupBy(*RACE_KEY)
        .agg(
            *named_columns(
                tyre_records="count(*)",
                wet_records=wet_count_expr,
                wet_tyre_pct=percent(wet_count_expr, "count(*)"),
            )
        )
    )
    return rain.join(wet_tyres, RACE_KEY, "full")


def estimate_lap_weather(
    laps: DataFrame,
    weather: DataFrame,
    tolerance_millis: int = READING_TOLERANCE_MILLIS,
) -> DataFrame:
    """As-of join each lap's end time to the latest weather reading, reporting the reading's age as ``lag_millis``.

    This is an estimate: lap end times are the driver's cumulative lap times, and the lap and weather clocks are
    assumed to start together.
    """
    elapsed_expr = f"coalesce(sum({to_millis('lap_time_seconds')}) {over(ENTRY_KEY, ['lap'], CUMULATIVE_FRAME)}, 0)"
    readings = first_per_key(
        weather.filter(IN_RACE_SESSION).selectExpr(
            *RACE_KEY,
            f"{to_millis('weather_time_seconds')} AS reading_millis",
            *_LAP_WEATHER_COLUMNS,
        ),
        [*RACE_KEY, "reading_millis"],
        [f"{measure} NULLS LAST" for measure in _LAP_WEATHER_COLUMNS],
    )
    lap_ends = laps.selectExpr(*ENTRY_KEY, "lap", f"{elapsed_expr} AS elapsed_millis")
    return asof_join(
        lap_ends,
        readings,
        RACE_KEY,
        "elapsed_millis",
        "reading_millis",
        tolerance_millis,
    ).selectExpr(
        *lap_ends.columns,
        "elapsed_millis - reading_millis AS lag_millis",
        *_LAP_WEATHER_COLUMNS,
    )
