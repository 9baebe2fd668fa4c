"""Test data directory of edge-case corpus tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
