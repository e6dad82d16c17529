"""The layout of a results folder."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tracetide.functions.names import SERIES_PATH_FORMAT
from tracetide.functions.time import SECOND
from tracetide.sources.workspace import get_default_results_folder

CLUSTER_SCOPE = "all"


@dataclass(frozen=True)
class Results:
    """Builds the output paths under ``root``. Each job overwrites only its own output."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, results_dir: str | None, source: str) -> "Results":
        """Create a layout rooted at ``results_dir``, defaulting to the shared results folder for ``source``."""
        return cls(results_dir or get_default_results_folder(spark, source))

    def bounds_file(self, scope: int | str = CLUSTER_SCOPE) -> str:
        """Return the path of the index of time bounds per input file, for all records or for one job."""
        return f"{self.root}/bounds/{scope}.csv"

    def series_file(self, step: int, job_id: int | None = None) -> str:
        """Return the path of the cluster's or one job's series, named after its step in microseconds."""
        return f"{self.root}/{SERIES_PATH_FORMAT % (CLUSTER_SCOPE if job_id is None else job_id, step)}"

    def job_folder(self, job_id: int, output_type: str) -> str:
        """Return a job's folder for the given output type."""
        return f"{self.root}/{output_type}/{job_id:d}"

    def profile_file(self, step: int, job_id: int) -> str:
        """Return the path of a job's full profile, in a folder named after its step in seconds."""
        return f"{self.job_folder(job_id, 'profiles')}/{step // SECOND}_seconds/profile.csv"

    def repaired_folder(self) -> str:
        """Return the folder for repaired series, laid out as a separate results folder to preserve the originals."""
        return f"{self.root}/repaired"

    def table(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/tables/{name}"

    def model(self, name: str) -> str:
        """Return the path of a fitted model."""
        return f"{self.root}/models/{name}"
