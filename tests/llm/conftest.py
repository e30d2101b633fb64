import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame the test writes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capturing_init(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capturing_init)
    return plans
