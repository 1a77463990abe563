"""Tests for literal phrase replacement, using synthetic texts and phrases."""

import re

import pytest
from pyspark.sql import functions as F

from sortdesk.functions.text import replace_phrases


def test_phrases_are_matched_as_binary(spark, capsys):
    spark.range(1).select(
        replace_phrases(F.col("id").cast("string"), [("0", "none")])
    ).explain()
    assert "as binary" in capsys.readouterr().out
