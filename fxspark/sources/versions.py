"""Table versions, recorded as empty marker files because creating one is atomic."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from fxspark.sources import storage


class Version(NamedTuple):
    """A merge sequence number and a table ID that stays stable if the table is moved."""

    number: int
    table: str

    @classmethod
    def of_new_table(cls) -> "Version":
        """Return the initial version of a new table, before its first merge."""
        return cls(0, uuid.uuid4().hex)

    @classmethod
    def latest(cls, spark: SparkSession, versions_dir: str) -> "Version | None":
        """Return the highest version recorded in `versions_dir`, or None if there is none."""
        file_names = (
            path.rpartition("/")[2]
            for path in storage.glob_paths(spark, f"{versions_dir}/*-of-*")
        )
        parts = (name.split("-of-") for name in file_names)
        return max(
            (cls(int(number), table_id) for number, table_id in parts), default=None
        )

    def record(self, spark: SparkSession, versions_dir: str) -> None:
        """Write this version's marker file to `versions_dir`."""
        storage.write_text(spark, f"{versions_dir}/{self.number}-of-{self.table}", "")
