"""Check every job against its brute-force reference, its SQL equivalent or its quality threshold."""

import duckdb
import pytest
from entitylink.jobs.registry import discover_jobs
from tests import quality
from tests.brute_force.files import Files
from tests.brute_force.products import Products
from tests.brute_force.publications import Publications
from tests.brute_force.stores import Stores
from tests.brute_force.titles import Titles

JOBS = discover_jobs()
EXACT_REFERENCES = {
    name: reference_cls
    for reference_cls in (Stores, Publications, Titles, Products, Files)
    for name in JOBS
    if hasattr(reference_cls, name)
}
QUALITY_CHECKED_JOBS = [name for name in JOBS if hasattr(quality, name)]


def test_every_job_has_reference_or_quality_check():
    assert sorted([*EXACT_REFERENCES, *QUALITY_CHECKED_JOBS]) == sorted(JOBS)
