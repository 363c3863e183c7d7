"""Aggregate weather samples to one row per session."""

from pyspark.sql import DataFrame

from chicane.keys import SESSION_KEY
from chicane.operators.frames import aggregate, add_missing_columns
from chicane.sources.tables import WEATHER_MEASURES

_OPTIONAL_TYPES = {
    "session_time_us": "bigint",
    "rainfall": "boolean",
    **dict.fromkeys([*WEATHER_MEASURES, "wind_direction"], "double"),
}

_STATISTIC_TEMPLATES = {
    "mean": "avg({})",
    "std": "coalesce(stddev_samp({}), 0)",
    "min": "min({})",
    "max": "max({})",
}

# Use the circular mean for wind direction, so that 350 and 30 degrees average to 10, not 190.
# Rounding makes opposite directions cancel exactly.
_WIND_X = "round(avg(cos(radians(wind_direction))), 9)"
_WIND_Y = "round(avg(sin(radians(wind_direction))), 9)"

_WEATHER_AGGREGATES = {
    "wx_samples": "count(*)",
    "wx_span_s": "(max(session_time_us) - min(session_time_us)) / 1e6",
    "rain_rate": "avg(int(rainfall IS TRUE))",
    "rain_any": "bool_or(rainfall IS TRUE)",
    **{
        f"{measure}_{statistic}": template.format(measure)
        for measure in WEATHER_MEASURES
        for statistic, template in _STATISTIC_TEMPLATES.items()
    },
    "wind_dir_x_mean": _WIND_X,
    "wind_dir_y_mean": _WIND_Y,
    "wind_dir_deg_mean": f"pmod(degrees(atan2({_WIND_Y}, {_WIND_X})), 360)",
}

WEATHER_FEATURES = list(_WEATHER_AGGREGATES)


def weather_summary(samples_df: DataFrame) -> DataFrame:
    """Compute sample coverage, rainfall, summary statistics and mean wind direction per session.

    All aggregates use fixed-size state, so ``samples_df`` may be a stream or contain huge sessions.
    """
    return aggregate(
        add_missing_columns(samples_df, _OPTIONAL_TYPES),
        SESSION_KEY,
        _WEATHER_AGGREGATES,
    )
