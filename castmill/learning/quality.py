"""Model evaluation metrics on held-out data."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from castmill.model import Table
from castmill.operators.frames import create_literal_df
from castmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ModelMetric:
    """A test set metric. ``value`` is None if it cannot be computed from the test rows."""

    measure: str
    value: float | None
    test_rows: int


def write_metric(warehouse: Warehouse, model_name: str, metric: ModelMetric) -> None:
    """Overwrite the single-row table ``metrics.<model_name>`` and its temp view ``<model_name>``."""
    columns = [("measure", "string"), ("value", "double"), ("test_rows", "bigint")]
    table = Table.of_types("metrics", model_name, columns)
    metric_df = create_literal_df(warehouse.spark, [asdict(metric)], table.schema)
    warehouse.recreate(table, metric_df).createOrReplaceTempView(model_name)
