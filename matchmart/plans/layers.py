"""Storage layers for job output."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from matchmart.sources.versions import VersionedFolder


@dataclass(frozen=True)
class Layers:
    """The versioned folders for each layer of the pipeline.

    ``warehouse`` is loaded incrementally, run by run. Jobs that build the star schema directly from
    the feeds never touch it: they write snapshots to ``built`` or a read-optimized layout to ``mart``.
    """

    raw: VersionedFolder
    staged: VersionedFolder
    warehouse: VersionedFolder
    dashboard: VersionedFolder
    sheets: VersionedFolder
    built: VersionedFolder
    mart: VersionedFolder
    changes: VersionedFolder
    consolidated: VersionedFolder

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Layers":
        """Return the layers as subfolders of ``root``, each named after its field."""
        return cls(
            *(VersionedFolder(spark, f"{root}/{layer.name}") for layer in fields(cls))
        )
