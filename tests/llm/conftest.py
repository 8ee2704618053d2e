"""Fixtures that provide the test corpus directories."""

import pytest


@pytest.fixture(scope="session")
def small_corpus(small_fleet) -> str:
    return small_fleet


@pytest.fixture(scope="session")
def corpus(medium_fleet) -> str:
    return medium_fleet
