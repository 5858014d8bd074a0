import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def frame(spark: SparkSession):
    """Make a DataFrame over several partitions from rows and a schema."""
    return lambda rows, schema, parts=3: spark.createDataFrame(rows, schema).repartition(parts)
