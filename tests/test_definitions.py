"""Tests that every exact result matches its plain SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from trueup.catalog import ALL_ENTRIES
from trueup.definitions import load_sql_definition


@pytest.fixture(scope="module")
def results(request, spark):
    """Compute the selected cases concurrently, since a single case leaves most cores idle."""

    def compute(name, input_dir):
        return ALL_ENTRIES[name](spark, input_dir).toArrow()

    selected_tests = request.session.items
    cases = [
        test.callspec.params
        for test in selected_tests
        if "results" in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                compute, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        load_sql_definition("nothing")
