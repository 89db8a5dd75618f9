"""Tables and exports published as whole releases.

A release is a new folder ``<root>/release=<n>`` with everything that belongs together.  Readers go
by the last entry of ``<root>/switches``, whose name alone tells the release, so a switch is
the creation of one empty file: it has happened or it hasn't.  A run that stops before
leaves readers on the former release, and nothing is ever overwritten or deleted, which
keeps earlier releases readable.  One run at a time may publish to a root.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staffwise.sources.files import create_empty_file, file_names

_SWITCH = "{:08d}-to-release-{}"


class Releases:
    """The releases under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _switches(self) -> list[int]:
        names = file_names(self.spark, f"{self.root}/switches")
        return [int(name.rsplit("-", 1)[1]) for name in names if not name.startswith((".", "_"))]

    def completed(self) -> list[int]:
        """The numbers of all releases that readers can be switched to."""
        return sorted(set(self._switches()))

    def current(self) -> int | None:
        """The release that readers see; none before the first."""
        switches = self._switches()
        return switches[-1] if switches else None

    def path(self, number: int | None = None) -> str:
        """The folder of a release, by default the current one."""
        number = self.current() if number is None else number
        if number not in self._switches():
            raise FileNotFoundError(f"no release {number or ''} under {self.root}")
        return f"{self.root}/release={number}"

    def switch_to(self, number: int) -> None:
        """Let readers see a completed release again."""
        self.path(number)
        self._switch(number)

    def _switch(self, number: int) -> None:
        create_empty_file(self.spark, f"{self.root}/switches/{_SWITCH.format(len(self._switches()) + 1, number)}")

    @contextmanager
    def new(self) -> Iterator[str]:
        """A folder for the next release, which readers see once the block has ended without an error."""
        numbers = [int(x.split("=")[1]) for x in file_names(self.spark, self.root) if x.startswith("release=")]
        number = max(numbers, default=0) + 1
        yield f"{self.root}/release={number}"
        self._switch(number)

    def table(self, name: str, number: int | None = None) -> DataFrame:
        """A table of a release, by default the current one."""
        return self.spark.read.parquet(f"{self.path(number)}/{name}")


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> Releases:
    """Publish ``tables`` by name as the next release; all of them become visible at once."""
    releases = Releases(spark, root)
    with releases.new() as folder:
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
    return releases
