"""Registry of reports and jobs by name, for the CLI and for SQL users."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from plantkpi import plans, reports, streaming

EntryPoint = Callable[..., DataFrame]


def get_report_functions() -> dict[str, EntryPoint]:
    """Return the reports by name. Reports compute a result without writing any tables."""
    return _discover_entry_points(reports)


def get_job_functions() -> dict[str, EntryPoint]:
    """Return the batch and streaming jobs by name. Jobs write tables to an output directory."""
    return _discover_entry_points(plans) | _discover_entry_points(streaming)


def register_views(spark: SparkSession, input_dir: str, names: Iterable[str]) -> None:
    """Register the named reports as temporary views for use in ``spark.sql``."""
    report_functions = get_report_functions()
    for name in names:
        report_functions[name](spark, input_dir).createOrReplaceTempView(name)


def _discover_entry_points(package: ModuleType) -> dict[str, EntryPoint]:
    """Find the package's public functions whose first two parameters are ``spark`` and ``input_dir``."""
    entry_points = {}
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "input_dir"]:
                entry_points[name] = function
    return entry_points
