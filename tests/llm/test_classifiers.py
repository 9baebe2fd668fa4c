"""Tests for training the toxicity and language classifiers. Insults and groups are synthetic."""

import itertools

import pyarrow as pa
import pytest

from leasecast.llm import language, toxicity
from leasecast.llm.language import fit_languages

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_fit_languages_rejects_too_many_languages_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    df = spark.range(3, numPartitions=3).selectExpr(
        "string(id) AS lang", "'text' AS text"
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(df)
