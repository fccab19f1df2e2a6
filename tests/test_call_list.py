"""The call list's laws on the given contacts and on small tables."""

from __future__ import annotations

import pytest
from kestrel.plans.call_list import bank_call_list, call_list_area
from kestrel.sources.tables import BANK_CONTACTS_SCHEMA


def test_without_outcomes_or_rows(spark):
    columns = len(BANK_CONTACTS_SCHEMA) - 1
    unknown = spark.createDataFrame([(2, *[None] * columns), (1, *[None] * columns), (1, *[None] * columns)], BANK_CONTACTS_SCHEMA)
    assert sorted(map(tuple, bank_call_list(unknown).collect())) == [(1, 1, None, 0.5), (2, 2, None, 0.5)]
    assert bank_call_list(unknown.limit(0)).collect() == []
