import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{sample.folder}/{name}.parquet").to_pylist()
