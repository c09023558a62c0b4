"""Check that training materializes and shuffles only the columns it uses."""

from gridcast.jobs import training
from tests.builders import make_load_rows, ts
from tests.test_plans import capture_physical_plans

START, NOW = ts("2024-10-01"), ts("2025-01-20")


def test_training_and_scoring_prune_baseline_lag_columns(spark, warehouse_with):
    warehouse = warehouse_with(stg_load=make_load_rows(1, START, 200))
    options = training.TrainingOptions(min_readings=100)
    plans = "".join(
        capture_physical_plans(
            spark, lambda *_: training.build_examples(warehouse, NOW, options), None
        )
    )
    assert "target_time_H1" in plans and "week_before_target" not in plans
