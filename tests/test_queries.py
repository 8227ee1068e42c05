"""Check each built-in job against its reference SQL, or the brute-force model if it has none."""

import importlib
import inspect
import pkgutil

import pytest

from tests import model
from tests.support import assert_matches_sql, run_selected_jobs
from veiljoin import queries


def _discover_jobs():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            defined_in_job_module = (
                function.__module__ == module.__name__ and module_info.name != "tables"
            )
            if defined_in_job_module and not name.startswith("_"):
                yield pytest.param(
                    function, getattr(module, f"{name.upper()}_SQL", None), id=name
                )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_selected_jobs(request, spark, data_dir)


@pytest.mark.parametrize(("job", "sql"), list(_discover_jobs()))
def test_job_matches_plaintext_reference(results, data_dir, job, sql):
    result = results[job].result()
    if sql is None:
        model.verify(job.__name__, result, data_dir)
    else:
        assert_matches_sql(result, sql, data_dir)
