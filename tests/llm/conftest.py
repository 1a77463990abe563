import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from tuples and a DDL schema."""

    def create_df(rows, ddl_schema):
        schema = to_arrow_schema(StructType.fromDDL(ddl_schema))
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        )

    return create_df


@pytest.fixture(scope="session")
def small_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def documents(data_dir):
    """Return the sample documents keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture
def fresh_words():
    """Return a function that generates lists of random words, unique across calls."""
    rng = random.Random(7)
    return lambda count: [f"w{rng.getrandbits(60):x}" for _ in range(count)]


@pytest.fixture(scope="session")
def run_sql():
    """Return a function that runs a DuckDB query on one Parquet table and returns the sorted rows."""

    def run_query(query, input_dir, table_name):
        with duckdb.connect() as connection:
            connection.register(
                table_name, pq.read_table(f"{input_dir}/{table_name}.parquet")
            )
            return sorted(connection.sql(query).fetchall())

    return run_query
