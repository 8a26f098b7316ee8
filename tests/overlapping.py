"""Run parametrized test cases concurrently, since a single case leaves most cores idle."""

from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_cases(
    request: pytest.FixtureRequest, check_case: Callable[[Hashable], None]
) -> Iterator[dict[Hashable, Future]]:
    """Submit ``check_case`` for each selected test using the fixture; yield futures by ``case``."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [item.callspec.params["case"] for item in test_items]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(check_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)
