"""Every query that has a SQL statement of its result must return exactly those rows."""

from __future__ import annotations

import pytest

from starload.plans import checking_sql, queries
from tests.compare import assert_same, duck

NAMES = sorted(checking_sql.BY_QUERY)


@pytest.fixture(scope="module")
def con_small(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf_small, con_small, name):
    df = getattr(queries, name)(spark, sf_small)
    assert_same(df, con_small, checking_sql.BY_QUERY[name])


@pytest.fixture(scope="module")
def con_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", ["fact_songplays", "song_popularity", "check_play_year", "co_listened_pairs"])
def test_fact_fails_on_play_without_listener(spark, odd_dir, name):
    with pytest.raises(Exception, match="NULL in NOT NULL column"):
        getattr(queries, name)(spark, odd_dir).collect()
