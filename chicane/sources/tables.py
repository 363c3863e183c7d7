"""Input table schemas and the readers that enforce them."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from chicane.keys import EVENT_CODE_KEY, EVENT_KEY, SESSION_KEY
from chicane.operators.frames import require_columns


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or folder named ``<name>.parquet`` in a data folder."""

    name: str
    types: dict[str, str]
    required: list[str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def select(self, *optional_columns: str) -> "InputTable":
        """Return a copy with only the required columns and the given optional columns."""
        selected_columns = [
            name for name in self.types if name in (*self.required, *optional_columns)
        ]
        return replace(
            self, types={name: self.types[name] for name in selected_columns}
        )

    def path(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.conform(spark.read.parquet(self.path(data_dir)))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns. Only optional columns may be missing."""
        require_columns(df, self.required, self.name)
        available_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
                if name in available_columns
            )
        )


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


_EVENT_TYPES = {"series_id": "bigint", "season": "int", "round_no": "int"}
_SESSION_TYPES = {**_EVENT_TYPES, "session_code": "string"}

SECTOR_TIMES = ["sector1_time", "sector2_time", "sector3_time"]
LAP_DURATIONS = ["session_time", "lap_start_time", "lap_time", *SECTOR_TIMES]
LAP_SPEEDS = ["speed_i1", "speed_i2", "speed_fl", "speed_st"]
LAP_MEASURES = [
    "lap_number",
    *LAP_SPEEDS,
    "stint",
    "tyre_life",
    "track_status",
    "track_position",
]
LAP_FLAGS = ["fresh_tyre", "is_personal_best", "deleted"]
QUALIFYING_SEGMENTS = ["q1", "q2", "q3"]
RESULT_DURATIONS = [*QUALIFYING_SEGMENTS, "race_time"]
RESULT_MEASURES = ["finish_order", "grid_position", "points", "laps_completed"]
WEATHER_MEASURES = ["air_temp", "track_temp", "humidity", "pressure", "wind_speed"]

LAPS = InputTable(
    "laps",
    {
        "lap_id": "bigint",
        **_SESSION_TYPES,
        "driver": "string",
        "driver_number": "bigint",
        **_columns_of_type("string", *LAP_DURATIONS),
        **_columns_of_type("double", *LAP_MEASURES),
        **_columns_of_type("string", "compound", *LAP_FLAGS),
        "received_at": "timestamp",
    },
    required=["lap_id", *SESSION_KEY],
)

SESSION_RESULTS = InputTable(
    "session_results",
    {
        "result_id": "bigint",
        **_SESSION_TYPES,
        "abbreviation": "string",
        "driver_number": "bigint",
        **_columns_of_type(
            "string", "team_id", "classified_position", "status", *RESULT_DURATIONS
        ),
        **_columns_of_type("double", *RESULT_MEASURES),
        "issued_at": "timestamp",
    },
    required=["result_id", *SESSION_KEY, "abbreviation"],
)

WEATHER_SAMPLES = InputTable(
    "weather_samples",
    {
        "sample_id": "bigint",
        **_SESSION_TYPES,
        **_columns_of_type("string", "session_time", "rainfall"),
        **_columns_of_type("double", *WEATHER_MEASURES, "wind_direction"),
        "received_at": "timestamp",
    },
    required=SESSION_KEY,
)

SESSION_MANIFEST = InputTable(
    "session_manifest",
    {
        "manifest_id": "bigint",
        **_SESSION_TYPES,
        "table_kind": "string",
        "declared_rows": "bigint",
        "file_path": "string",
    },
    required=["manifest_id", *SESSION_KEY, "table_kind", "declared_rows", "file_path"],
)

RACE_CALENDAR = InputTable(
    "race_calendar",
    {**_EVENT_TYPES, "event_name": "string", "event_date": "date"},
    required=EVENT_KEY,
)

RAW_FILES = InputTable(
    "raw_files",
    {
        **_columns_of_type("bigint", "file_id", "series_id"),
        "file_path": "string",
        "modified_at": "timestamp",
        "file_text": "string",
    },
    required=["file_id", "series_id", "file_path", "modified_at", "file_text"],
)

ENTRY_SHEETS = InputTable(
    "entry_sheets",
    {
        **_columns_of_type("bigint", "entry_id", "series_id"),
        **_columns_of_type(
            "string", "event_code", "grid_pos", "driver_number", "driver", "team"
        ),
        **_columns_of_type("string", "abbreviation", *QUALIFYING_SEGMENTS),
        "quali_laps": "int",
        "received_at": "timestamp",
    },
    required=["entry_id", *EVENT_CODE_KEY],
)

MODEL_SCORES = InputTable(
    "model_scores",
    {
        "series_id": "bigint",
        **_columns_of_type(
            "string", "event_code", "abbreviation", "model_name", "split_name"
        ),
        "y_true": "int",
        "y_proba": "double",
        "received_at": "timestamp",
    },
    required=[
        *EVENT_CODE_KEY,
        "abbreviation",
        "model_name",
        "split_name",
        "y_true",
        "y_proba",
    ],
)

MODEL_CARDS = InputTable(
    "model_cards",
    {"series_id": "bigint", **_columns_of_type("string", "model_name", "card_json")},
    required=["series_id", "model_name", "card_json"],
)
