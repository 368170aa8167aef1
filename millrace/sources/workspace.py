"""An isolated database for running a job without touching any production table."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from millrace.session import get_shared_folder
from millrace.sources.catalog import create_database


@dataclass(frozen=True)
class Workspace:
    """A uniquely named database and folder under the session's shared folder.

    The workspace is retained after the job ends because the result is read from it lazily.
    """

    database: str
    folder: str

    @classmethod
    def create(cls, spark: SparkSession) -> "Workspace":
        name = f"millrace_{uuid4().hex[:12]}"
        workspace = cls(name, f"{get_shared_folder(spark)}/{name}")
        create_database(spark, name, workspace.path("tables"))
        return workspace

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def progress(self, name: str) -> str:
        return self.path(f"progress/{name}")
