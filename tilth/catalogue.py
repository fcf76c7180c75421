"""Job discovery. A job is a public function that takes ``(spark, data_dir)`` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import DataFrame

from tilth.statements import load_statement

AREAS = (
    "plans",
    "quality",
    "climate",
    "crops",
    "solar",
    "spatial",
    "models",
    "streaming",
)


@dataclass(frozen=True)
class Job:
    """A job function and the subpackage it belongs to."""

    area: str
    run: Callable[..., DataFrame]

    @property
    def summary(self) -> str:
        """The first line of the job's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def stores_tables(self) -> bool:
        """Whether the job takes a ``folder`` parameter for writing its own tables."""
        return "folder" in inspect.signature(self.run).parameters

    @property
    def statement(self) -> str | None:
        """The job's equivalent SQL query, or None if it has no SQL file."""
        name = f"{self.area}/{self.run.__name__}"
        return (
            load_statement(name)
            if files("tilth").joinpath(f"{name}.sql").is_file()
            else None
        )


def find_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, in area order."""
    jobs = {}
    for area in AREAS:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(f"tilth.{area}").__path__
        ):
            module = importlib.import_module(f"tilth.{area}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    function.__module__ == module.__name__
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = Job(area, function)
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
