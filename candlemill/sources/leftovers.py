"""Cleanup of directories written and later superseded by the same run.

A live job replaces its bookmarks on every poll and compacts poll output as it accumulates, which
would leave over ten thousand obsolete directories a day. Directories created by other runs are
never modified.
"""

import time
import uuid
from collections import deque
from collections.abc import Hashable, Iterable

from pyspark.sql import SparkSession

from candlemill.sources.files import Folder

RETENTION_SETTING = "spark.candlemill.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 3600


class OwnFolders:
    """Names one writer's subdirectories of `parent` and tracks the partitions stored in them.

    A directory is deleted once no partition has referenced it for the session's `retentionSeconds`.
    This retention period gives previously planned queries time to finish.
    """

    def __init__(self, spark: SparkSession, parent: Folder) -> None:
        self._spark, self._parent = spark, parent
        self._homes: dict[Hashable, str] = {}
        self._superseded: deque[tuple[float, str]] = deque()

    @staticmethod
    def new_name(load_id: int) -> str:
        """Generate a directory name that is unique across writes, including failed attempts."""
        return f"{load_id:09d}-{uuid.uuid4().hex[:8]}"

    def published(self, dir_name: str, partitions: Iterable[Hashable]) -> None:
        """Track a newly published directory. Those from interrupted publishes are never deleted."""
        self._homes |= dict.fromkeys(partitions, dir_name)
        self._retire({dir_name})

    def vacated(self, partitions: Iterable[Hashable]) -> None:
        """Record that partitions have been dropped or moved out of their directories."""
        self._retire({self._homes.pop(p) for p in partitions if p in self._homes})

    def _retire(self, dir_names: set[str]) -> None:
        now = time.monotonic()
        self._superseded.extend(
            (now, name) for name in dir_names - set(self._homes.values())
        )
        retention = float(
            self._spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS))
        )
        while self._superseded and now - self._superseded[0][0] >= retention:
            self._parent.remove(self._superseded.popleft()[1])
