import pytest
from pyspark.sql.functions import lit

from tablehaul.llm.support import packed
from tablehaul.session import report_frame
from tests.llm.corpus import CLASHING_COLUMNS


@pytest.fixture(scope="session")
def table(spark):
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' own columns."""

    def build_df(rows, schema):
        extra_columns = {name: lit("extra") for name in CLASHING_COLUMNS}
        return (
            report_frame(spark, rows, schema).repartition(3).withColumns(extra_columns)
        )

    return build_df


@pytest.fixture(scope="session")
def documents(table):
    """Build a DataFrame of English documents from ``(doc_id, text)`` pairs."""
    return lambda rows: table(rows, "doc_id long, text string").withColumn(
        "lang", lit("en")
    )


@pytest.fixture
def small_shards(monkeypatch):
    """Reduce the shard size so that a few thousand words exercise the same multi-shard code paths as a large corpus."""
    monkeypatch.setattr(packed, "RECORDS_PER_SHARD", 3000)
