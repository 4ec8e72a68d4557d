"""Each job against its independently written SQL, run by DuckDB on the same tables."""

import pytest

from rollcall.operators import boards, identity
from rollcall.plans import platform
from rollcall.streaming import state

from tests.compare import assert_matches, data_dir


def test_users_current_fixed_columns(spark):
    folder = data_dir("sf0.01")
    fixed = ["state", "email", "id", "accounts"]
    assert_matches(platform.users_current(spark, folder), identity.USERS_CURRENT_SQL, folder, columns=fixed)


def test_approx_people_close_to_exact(spark):
    folder = data_dir("sf0.1")
    got = {r.state: r.people_est for r in platform.approx_people_by_state(spark, folder).collect()}
    from tests.compare import duck
    want = dict(duck(folder).execute(identity.APPROX_PEOPLE_BY_STATE_SQL).fetchall())
    assert set(got) == set(want)
    for s, exact in want.items():
        if exact >= 1000:
            assert abs(got[s] - exact) <= 0.05 * exact, (s, got[s], exact)
        else:
            assert abs(got[s] - exact) < 50, (s, got[s], exact)
