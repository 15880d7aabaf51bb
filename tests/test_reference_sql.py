"""Each query against the SQL stating what it returns, on two table folders:
sf0.01 and the odd copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tributary.jobs import  warehouse
from tributary.operators import star as star_sql


def test_expected_values_gate_on_odd_tables(spark):
    """The odd copy has plays without a user id, so the user-key case fails
    the run, naming the case, exactly when the SQL finds such rows."""
    folder = data_dir("odd")
    failing = [r[0] for r in duck(folder).execute(warehouse.CHECK_EXPECTED_VALUES_SQL).fetchall() if not r[3]]
    if failing:
        with pytest.raises(Exception, match=failing[0]):
            warehouse.check_expected_values(spark, folder)
    else:
        assert warehouse.check_expected_values(spark, folder).count() == 5


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_unique_keys_never_multiply_a_play(spark, name):
    fact = warehouse.star_schema_unique_keys(spark, data_dir(name))
    assert_same_rows(fact.drop("song_play_id"), duck(data_dir(name)), star_sql.PLAYS_ONCE_SQL)
    assert fact.select("song_play_id").dropna().distinct().count() == fact.count()
