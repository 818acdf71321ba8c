"""The list of jobs, for the command line, and their counterparts in SQL, for tests."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import wraps
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Job = Callable[..., DataFrame]

OUTPUT_ROOT_CONF = "spark.entitylink.output"
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Mark a function of `(spark, data_dir)` as a job that can be run by name.

    If it takes an `output` and gets none, it uses the folder of its name under the setting `OUTPUT_ROOT`, where that
    is set. Reruns then replace results, reuse models and resume streams.
    """
    signature = inspect.signature(function)

    @wraps(function)
    def run(spark: SparkSession, *positional, **named) -> DataFrame:
        call = signature.bind(spark, *positional, **named)
        root = spark.conf.get(OUTPUT_ROOT_CONF, None)
        if (
            root
            and "output" in signature.parameters
            and call.arguments.get("output") is None
        ):
            call.arguments["output"] = f"{root.rstrip('/')}/{function.__name__}"
        return function(**call.arguments)

    _JOBS[function.__name__] = run
    return run


def discover_jobs() -> dict[str, Job]:
    """Every job in this package, by name."""
    for module in pkgutil.iter_modules(import_module(__package__).__path__):
        import_module(f"{__package__}.{module.name}")
    return dict(sorted(_JOBS.items()))


def load_duckdb_sql(name: str) -> str:
    """The DuckDB query in `<name>.sql`. A line `-- include <other>` stands for the text of `<other>.sql`."""
    text = (files(__package__) / f"{name}.sql").read_text()
    return re.sub(
        r"^-- include (\w+)$",
        lambda line: load_duckdb_sql(line.group(1)),
        text,
        flags=re.MULTILINE,
    )
