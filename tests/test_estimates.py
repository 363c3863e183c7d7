import math
import random

from chicane.queries.laps import (
    approx_field_pace,
    approx_session_medians,
    valid_race_laps,
)
from chicane.queries.preparation import approx_training_medians, load_training_data
from chicane.sources.tables import LAPS, SESSION_RESULTS
from tests.support import assert_row_contains, format_duration, values, write_input


def assert_near_quantile(estimate, samples, quantile):
    sorted_samples, n = sorted(samples), len(samples)
    min_rank = max(1, math.floor((quantile - 0.01) * n))
    max_rank = min(n, math.ceil((quantile + 0.01) * n) + 1)
    assert sorted_samples[min_rank - 1] <= estimate <= sorted_samples[max_rank - 1]


def test_approx_lap_quantiles_are_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(2)
    times_by_round = {
        1: [round(80 + rng.expovariate(0.2), 3) for _ in range(20_000)],
        2: [91.5],
    }
    laps = [
        {
            "round_no": round_no,
            "driver": f"D{n % 7}",
            "lap_time": format_duration(time),
            "stint": math.nan,
        }
        for round_no, lap_times in times_by_round.items()
        for n, time in enumerate(lap_times)
    ]
    write_input(tmp_path, SESSION_RESULTS, [])
    input_dir = write_input(tmp_path, LAPS, [*laps, {"lap_time": "NaT"}])

    estimates = approx_session_medians(spark, input_dir).collect()
    medians = {(row.round_no, row.column_name): row for row in estimates}
    paces = {row.round_no: row for row in approx_field_pace(spark, input_dir).collect()}
    valid_laps = values(valid_race_laps(spark, input_dir), "round_no", "lap_time_s")
    assert len(medians) == 2 * 15
    for round_no, lap_times in times_by_round.items():
        assert_row_contains(
            medians[round_no, "stint"], n_values=0, median_estimate=None
        )
        assert medians[round_no, "lap_time"].n_values == len(lap_times)
        assert_near_quantile(
            medians[round_no, "lap_time"].median_estimate, lap_times, 0.5
        )
        valid_times = [time for lap_round, time in valid_laps if lap_round == round_no]
        assert_row_contains(
            paces[round_no], n_laps=len(valid_times), best_lap_s=min(valid_times)
        )
        assert_near_quantile(paces[round_no].median_pace_s, valid_times, 0.5)
        assert_near_quantile(paces[round_no].p95_s, valid_times, 0.95)


def test_training_medians_use_train_split(spark, championship):
    train_pdf = load_training_data(spark, championship).part("train").toPandas()
    estimates = approx_training_medians(spark, championship).collect()
    assert len(estimates) == 43
    for feature, n_non_null, estimate in estimates:
        non_null_values = train_pdf[feature].dropna().astype(float)
        assert n_non_null == len(non_null_values)
        if n_non_null:
            assert_near_quantile(estimate, non_null_values, 0.5)
        else:
            assert estimate is None
