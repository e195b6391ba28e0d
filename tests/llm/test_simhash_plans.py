"""Tests that SimHash query plans do not broadcast tables with one row per document."""

from kerbstone.llm.simhash import near_duplicate_groups
from tests.comparing import get_final_plan
from tests.llm.corpus import documents, random_text


def test_component_ids_are_not_broadcast(spark):
    docs = documents(spark, *(random_text(20, seed) for seed in range(10)))
    assert "Broadcast" not in get_final_plan(near_duplicate_groups(docs))
