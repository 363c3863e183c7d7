"""Build the feature table: one row per race result, with lap and weather features."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from threading import Lock

from pyspark.sql import DataFrame

from chicane.keys import EVENT_KEY, EVENT_DRIVER_KEY, QUALIFYING, RACE, in_session
from chicane.operators import lap_features
from chicane.operators.catalog import get_manifest_events, manifest_flag_name
from chicane.operators.frames import lookup_join
from chicane.operators.grouping import Grouped
from chicane.operators.identity import (
    group_laps_by_session_and_driver,
    filter_by_session_code,
)
from chicane.operators.imputation import impute_laps, impute_results
from chicane.operators.results import (
    RESULT_COLUMNS,
    get_leader_times,
    filter_race_results,
    with_standard_columns,
)
from chicane.operators.weather import WEATHER_FEATURES, weather_summary
from chicane.runtime import run_concurrently, materialize
from chicane.sources.timing import TimingData, TimingFrames

# Lap columns that no feature uses, so they do not need to be imputed.
_UNUSED_LAP_COLUMNS = [
    "session_time_us",
    "lap_start_time_us",
    "tyre_life",
    "track_status",
    "track_position",
    "fresh_tyre",
    "received_at",
]


class BlockInputs:
    """Inputs shared by all feature blocks: the timing tables and laps with resolved drivers."""

    def __init__(self, timing: TimingData) -> None:
        self._timing = timing
        self._counting = Lock()

    def __getattr__(self, table: str) -> DataFrame:
        return getattr(self._timing, table)

    def laps_by_driver(self, session_code: str) -> Grouped:
        """Return qualifying or race laps grouped by event and driver.

        Laps for both session types are counted in a single pass.
        """
        with self._counting:
            grouped_laps = self._driver_laps
        return filter_by_session_code(grouped_laps, session_code)

    @cached_property
    def _driver_laps(self) -> Grouped:
        return group_laps_by_session_and_driver(
            self.laps, self.results, [QUALIFYING, RACE]
        )


@dataclass(frozen=True)
class FeatureBlock:
    """Feature columns that ``build`` derives from a single session table, with one row per key.

    ``keys`` is ``EVENT_KEY`` or ``EVENT_DRIVER_KEY``.
    """

    session_code: str
    table_kind: str
    keys: list[str]
    columns: list[str]
    build: Callable[[BlockInputs], DataFrame]


def _build_race_lap_features(inputs: BlockInputs) -> DataFrame:
    return lap_features.race_features(inputs.laps_by_driver(RACE))


def _build_qualifying_lap_features(inputs: BlockInputs) -> DataFrame:
    return lap_features.qualifying_features(inputs.laps_by_driver(QUALIFYING))


def _weather_block(session_code: str) -> FeatureBlock:
    columns = [f"wx_{session_code.lower()}_{name}" for name in WEATHER_FEATURES]

    def build(inputs: BlockInputs) -> DataFrame:
        summary = weather_summary(inputs.weather.where(in_session(session_code)))
        return summary.drop("session_code").toDF(*EVENT_KEY, *columns)

    return FeatureBlock(session_code, "weather", EVENT_KEY, columns, build)


RACE_LAPS = FeatureBlock(
    RACE, "laps", EVENT_DRIVER_KEY, lap_features.RACE_FEATURES, _build_race_lap_features
)
QUALIFYING_LAPS = FeatureBlock(
    QUALIFYING,
    "laps",
    EVENT_DRIVER_KEY,
    lap_features.QUALIFYING_FEATURES,
    _build_qualifying_lap_features,
)
RACE_WEATHER = _weather_block(RACE)
QUALIFYING_WEATHER = _weather_block(QUALIFYING)
ALL_BLOCKS = (RACE_LAPS, QUALIFYING_LAPS, RACE_WEATHER, QUALIFYING_WEATHER)

FEATURE_COLUMNS = [
    *RESULT_COLUMNS,
    *(name for block in ALL_BLOCKS for name in block.columns),
]
TEXT_COLUMNS = [
    "abbreviation",
    "team",
    "status",
    "first_compound",
    "last_compound",
    "q_best_compound",
]


def get_required_blocks(dropped_cols: Collection[str]) -> list[FeatureBlock]:
    """Return the feature blocks with at least one column not in ``dropped_cols``."""
    return [
        block for block in ALL_BLOCKS if not set(block.columns) <= set(dropped_cols)
    ]


def build_features(
    timing: TimingData, blocks: Sequence[FeatureBlock] = ALL_BLOCKS
) -> DataFrame:
    """Build the standard result columns and each block's features for every race result row.

    The manifest is the source of truth: an event is included only if its race results are listed,
    and a block's columns are null unless its table is also listed. Drivers without a valid lap are
    kept, with null lap features.
    """
    race_results = filter_race_results(timing.results)
    tables = {(block.session_code, block.table_kind) for block in blocks}
    event_features = get_manifest_events(timing.manifest, sorted(tables)).join(
        get_leader_times(race_results), EVENT_KEY
    )
    driver_dfs, inputs = [], BlockInputs(timing)
    block_dfs = run_concurrently(
        race_results.sparkSession, (partial(block.build, inputs) for block in blocks)
    )
    for block, features_df in zip(blocks, block_dfs):
        if block.keys == EVENT_KEY:
            event_features = event_features.join(features_df, EVENT_KEY, "left")
        else:
            driver_dfs.append(features_df)

    if driver_dfs:
        features_df = reduce(
            lambda left, right: left.join(right, EVENT_DRIVER_KEY, "full"), driver_dfs
        )
        race_results = lookup_join(race_results, features_df, EVENT_DRIVER_KEY, "left")
    return with_standard_columns(
        lookup_join(race_results, event_features, EVENT_KEY, "inner")
    ).selectExpr(
        *RESULT_COLUMNS,
        *(
            f"if({manifest_flag_name(block.session_code, block.table_kind)}, `{name}`, NULL) AS `{name}`"
            for block in blocks
            for name in block.columns
        ),
    )


def impute_medians(timing: TimingData) -> TimingFrames:
    """Return timing data with missing result and lap values imputed. Weather is omitted.

    Imputation resolves each lap's driver by car number; unmatched laps are dropped afterwards.
    """
    imputed_laps = impute_laps(timing.laps.drop(*_UNUSED_LAP_COLUMNS), timing.results)
    matched_laps = imputed_laps.where("abbreviation IS NOT NULL").drop(
        "driver", "driver_number"
    )
    tables = (
        impute_results(timing.results),
        matched_laps.withColumnRenamed("abbreviation", "driver"),
    )
    materialized_dfs = run_concurrently(
        imputed_laps.sparkSession, (partial(materialize, df) for df in tables)
    )
    return TimingFrames(timing.manifest, *materialized_dfs)
