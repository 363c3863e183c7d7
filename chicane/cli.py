"""Command-line interface with one subcommand per job. Each prints the first rows of its result."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chicane.models.classifiers import LOGISTIC
from chicane.operators.entry_sheets import normalize_entry_sheets
from chicane.operators.features import impute_medians
from chicane.operators.form import pre_race_form
from chicane.plans import (
    column_selection,
    file_processing,
    landing,
    manifests,
    session_tables,
    studies,
)
from chicane.plans.amendments import LatestResultsTable
from chicane.plans.end_to_end import STAGES, read_published_picks, run_stages
from chicane.plans.evaluation import evaluate_models
from chicane.plans.feature_store import FeatureStore
from chicane.plans.inference import predict_entries, predict_sheet_files
from chicane.plans.own_table import train_custom_table
from chicane.plans.run_folder import Training
from chicane.plans.training import train_models
from chicane.runtime import create_session, materialize
from chicane.settings import Settings
from chicane.sources import tables
from chicane.sources.csv_files import scan_folder
from chicane.sources.feature_files import (
    read_any_table,
    read_feature_csv,
    write_feature_csv,
)
from chicane.sources.folders import Folder
from chicane.sources.output_table import OutputTable
from chicane.sources.sheet_files import read_sheet, read_sheet_files
from chicane.sources.timing import TimingFolder
from chicane.streaming import scoring, timing
from chicane.streaming.feeds import read_feed

type Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

STREAMING_JOBS = {
    "files": timing.FileLanding,
    "laps": timing.LapLanding,
    "weather": timing.WeatherBoard,
    "qualifying": timing.QualifyingBoard,
    "race-pace": timing.RacePaceBoard,
    "sheets": scoring.SheetRanking,
    "picks": scoring.EnsemblePicks,
    "metrics": scoring.ModelMonitor,
}

ARGUMENTS = {
    "source": {"help": "folder of input tables"},
    "target": {"help": "folder for the job's output"},
    "run_dir": {"help": "folder of the run's features, models and reports"},
    "name": {"help": "module and function, such as laps.race_pace"},
    "table": {"help": "folder of an output table"},
    "manifest": {"help": "Parquet table or CSV file in the form of session_manifest"},
    "root": {
        "help": "folder with a subfolder per series id, where relative paths start"
    },
    "own_table": {"help": "Parquet table or CSV file whose columns the settings name"},
    "job": {"choices": STREAMING_JOBS},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "--csv-series": {"type": int, "help": "source is this series' CSV folder or file"},
    "--output": {"help": "folder in which to keep the result"},
    "--seasons": {"type": int, "nargs": "+", "help": "seasons to audit (default: all)"},
    "--sessions": {
        "nargs": "+",
        "default": ["Q", "R"],
        "help": "session codes to expect",
    },
    "--exclude": {"nargs": "+", "default": [], "help": "columns to leave unfilled"},
    "--landed": {
        "action": "store_true",
        "help": "source is the target of the land command",
    },
    "--filled": {"action": "store_true", "help": "fill gaps with medians first"},
    "--resume": {
        "action": "store_true",
        "help": "build only missing and unreadable events",
    },
    "--feature-csv": {
        "help": "train on these CSV files instead of the run's feature table"
    },
    "--settings": {"help": "TOML file of settings"},
    "--models": {"nargs": "+", "help": "use only these models"},
    "--model": {
        "default": LOGISTIC,
        "help": "the saved model that the sheets job uses",
    },
    "--threshold": {
        "type": float,
        "help": "score from which an entrant is predicted to win",
    },
    "--ks": {"type": int, "nargs": "+", "help": "the K values of the hit rates"},
    "--ensemble-mode": {"help": "mean, weighted or rank_rrf"},
    "--top-k": {"type": int, "help": "number of picks per event"},
    "--event": {"help": "event code for all entries, instead of their own"},
    "--stop-after": {"choices": STAGES, "default": STAGES[-1]},
    "--interval": {
        "help": "keep running, such as every '10 seconds' (default: catch up once)"
    },
    "--using": {
        "help": "run folder for the sheets job, or folder of input tables for picks"
    },
}

_SETTING_OPTIONS = ["models", "threshold", "ks", "ensemble_mode", "top_k"]


def land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest exported session files into typed landing tables."""
    return landing.land_session_files(_scan_raw_files(spark, args), args.target)


def land_listed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest the session files listed in a manifest and report missing files."""
    manifest = read_any_table(spark, args.manifest)
    return landing.LandingArea(spark, args.target).land_listed(manifest, args.root)


def process_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Select columns from session files and impute missing values with medians."""
    return file_processing.process_session_files(
        _scan_raw_files(spark, args), args.target
    )


def select_columns(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy session files, keeping only the columns used by downstream jobs."""
    return column_selection.select_session_columns(
        _scan_raw_files(spark, args), args.target
    )


def stitch_manifests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Combine all manifest files into one global manifest."""
    return manifests.stitch_manifests(_scan_raw_files(spark, args), args.target)


def audit_seasons(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the data available for each scheduled session."""
    calendar = tables.RACE_CALENDAR.read(spark, args.source)
    manifest = tables.SESSION_MANIFEST.read(spark, args.source)
    return manifests.audit_seasons(
        calendar, manifest, args.target, args.seasons, args.sessions
    )


def clean_laps(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the lap feed as a typed table."""
    return session_tables.write_clean_laps(
        tables.LAPS.read(spark, args.source), args.target
    )


def merge_results(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge session results into the latest results table."""
    latest_results = LatestResultsTable(spark, args.target)
    latest_results.merge(tables.SESSION_RESULTS.read(spark, args.source))
    return latest_results.lines.read()


def impute(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write results and laps with missing values imputed using medians."""
    return session_tables.impute_session_tables(
        spark, args.source, args.target, args.exclude
    )


def features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the feature table for a run."""
    timing_data = TimingFolder(spark, args.source)
    if args.landed:
        timing_data = landing.LandingArea(spark, args.source).timing()
    if args.filled:
        timing_data = replace(impute_medians(timing_data), weather=timing_data.weather)
    store = FeatureStore(spark, args.run_dir)
    return store.update(timing_data) if args.resume else store.rebuild(timing_data)


def form(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write pre-race form features for each starter."""
    timing_data = TimingFolder(spark, args.source)
    form_df = pre_race_form(timing_data.results, timing_data.laps)
    return OutputTable(Folder(spark, args.target), ["season"]).write(form_df)


def export_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a run's feature table as CSV files."""
    write_feature_csv(FeatureStore(spark, args.run_dir).read(), args.target)


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, calibrate and save the models for a run."""
    if args.feature_csv is None:
        features_df = FeatureStore(spark, args.run_dir).read()
    else:
        features_df = materialize(read_feature_csv(spark, args.feature_csv))
    return train_models(features_df, args.run_dir, _resolve_settings(args))


def train_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save models on a custom table, and write scores for all its rows."""
    input_df = materialize(read_any_table(spark, args.own_table))
    scored_df = train_custom_table(input_df, args.run_dir, _resolve_settings(args))
    return OutputTable(Folder(spark, args.run_dir) / "scores", ["model_name"]).write(
        scored_df
    )


def backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backtest each season in a run's feature table with a model trained on earlier seasons."""
    features_df = FeatureStore(spark, args.run_dir).read()
    return studies.backtest_seasons(features_df, args.target, _resolve_settings(args))


def evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate a run's saved models on its holdout set."""
    settings = _resolve_settings(args)
    return evaluate_models(spark, args.run_dir, settings.threshold, settings.ks)


def predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score entry sheets with a run's saved models and publish picks."""
    settings = _resolve_settings(args)
    predict_entries(_read_entries(spark, args), args.run_dir, settings, args.event)
    return read_published_picks(spark, args.run_dir, settings.top_k)


def predict_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score entry-sheet files, and export each event's predictions and picks as CSV."""
    return predict_sheet_files(
        _scan_raw_files(spark, args), args.run_dir, args.target, _resolve_settings(args)
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run features, training, evaluation and inference, resuming where a run stopped."""
    settings = _resolve_settings(args)
    run_stages(spark, args.source, args.run_dir, settings, args.stop_after)
    is_complete = args.stop_after == STAGES[-1]
    return (
        read_published_picks(spark, args.run_dir, settings.top_k)
        if is_complete
        else None
    )


def live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates its tables as files arrive in the inbox folder."""
    job_class, job_args = STREAMING_JOBS[args.job], []
    if (
        job_class in (scoring.SheetRanking, scoring.EnsemblePicks)
        and args.using is None
    ):
        raise SystemExit(f"The {args.job} job needs --using")
    if job_class is scoring.SheetRanking:
        models_dir = Training.latest(spark, args.using).models.path
        job_args = [models_dir, args.model, _resolve_settings(args).sheet_aliases]
    elif job_class is scoring.EnsemblePicks:
        settings = _resolve_settings(args)
        mode = (
            settings.ensemble_mode
            if args.settings or args.ensemble_mode
            else "weighted"
        )
        job_args = [tables.MODEL_CARDS.read(spark, args.using), mode, settings.top_k]
    job = job_class(spark, args.target, *job_args)
    job.start(
        read_feed(spark, job.source, args.inbox), args.interval
    ).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query from chicane.queries."""
    kwargs = {"settings": _resolve_settings(args)} if args.settings else {}
    result = pkgutil.resolve_name(f"chicane.queries.{args.name}")(
        spark, args.source, **kwargs
    )
    return (
        result
        if args.output is None
        else OutputTable(Folder(spark, args.output)).write(result)
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact an output table into a single version and print the obsolete folders."""
    print(*OutputTable.open(spark, args.table).compact(), sep="\n")


COMMANDS: dict[Command, str] = {
    land: "source target --csv-series",
    land_listed: "manifest root target",
    process_files: "source target --csv-series",
    select_columns: "source target --csv-series",
    stitch_manifests: "source target --csv-series",
    audit_seasons: "source target --seasons --sessions",
    clean_laps: "source target",
    merge_results: "source target",
    impute: "source target --exclude",
    features: "source run_dir --landed --filled --resume",
    form: "source target",
    export_features: "run_dir target",
    train: "run_dir --settings --models --feature-csv",
    train_table: "own_table run_dir --settings --models",
    backtest: "run_dir target --settings",
    evaluate: "run_dir --settings --threshold --ks",
    predict: "source run_dir --csv-series --settings --models --ensemble-mode --top-k --event",
    predict_files: "source run_dir target --csv-series --settings --ensemble-mode --top-k",
    run: "source run_dir --settings --stop-after",
    live: "job inbox target --interval --using --settings --model --ensemble-mode --top-k",
    query: "name source --output --settings",
    compact: "table",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="chicane", description="Race analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chicane").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or create_session(), args)
    if result is not None:
        result.show()


def _scan_raw_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv_series is None:
        return tables.RAW_FILES.read(spark, args.source)
    return scan_folder(spark, args.source, args.csv_series)


def _read_entries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.source.endswith(".csv"):
        if args.csv_series is None or args.event is None:
            raise SystemExit("A single sheet needs --csv-series and --event")
        return read_sheet(spark, args.source, args.csv_series, args.event)
    if args.csv_series is not None:
        return read_sheet_files(_scan_raw_files(spark, args))
    return normalize_entry_sheets(tables.ENTRY_SHEETS.read(spark, args.source))


def _resolve_settings(args: argparse.Namespace) -> Settings:
    """Resolve settings in order of precedence: CLI options, settings file, defaults."""
    settings = Settings.from_toml(args.settings) if args.settings else Settings()
    overrides = {name: getattr(args, name, None) for name in _SETTING_OPTIONS}
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )
