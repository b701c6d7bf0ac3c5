"""Maintenance of the tables written by streaming jobs. Runs alongside the jobs, never inside a micro-batch."""

import itertools
import time

from tillflow.sources.tables import SMALL_PAGE_OPTIONS, Commit, Table

MAX_FOLDERS = 12
READER_GRACE_SECONDS = 3600


class Compactor:
    """Compacts a table's small commit folders into larger ones, clustered by the table's keys."""

    def __init__(self, table: Table):
        self.table = table
        self._superseded_at: dict[Commit, float] = {}

    def superseded(self) -> list[Commit]:
        """Return the superseded commits. Their folders can be deleted once no reader is using them."""
        return sorted(set(self.table.folders()) - set(self.table.commits()))

    def tidy(self) -> None:
        """Compact partitions with too many commits, and delete this run's superseded ones after the grace period."""
        for _, commits in itertools.groupby(
            sorted(self.table.commits()), lambda commit: commit.partition
        ):
            # Skip the latest commit: its batch may still be replayed, so it must stay separate from the others.
            *candidates, _ = commits
            if len(candidates) >= MAX_FOLDERS:
                self._compact(_select_commits_to_compact(candidates))
        now = time.monotonic()
        self._superseded_at = {
            commit: self._superseded_at.get(commit, now) for commit in self.superseded()
        }
        for commit, superseded_at in self._superseded_at.items():
            if now - superseded_at >= READER_GRACE_SECONDS:
                self.table.folder.discard(commit.name)

    def _compact(self, commits: list[Commit]) -> None:
        table, keys = self.table, self.table.keys
        df = table.merge(table.scan(commits))
        df = (
            df.repartitionByRange(*keys).sortWithinPartitions(*keys)
            if keys
            else df.hint("rebalance")
        )
        with table.folder.drafts(
            df.to(table.schema), table.partition, **SMALL_PAGE_OPTIONS
        ) as staging_dirs:
            for staging_dir in staging_dirs.values():
                table.folder.move(
                    staging_dir, commits[0]._replace(last=commits[-1].last).name
                )


def _select_commits_to_compact(commits: list[Commit]) -> list[Commit]:
    """Select the latest commits for size-tiered compaction, so that each row is rewritten only O(log n) times.

    Walks backwards, stopping before a commit that covers more writes than all later commits combined.
    """
    write_counts = [commit.last - commit.first + 1 for commit in commits]
    start = len(commits) - 2
    while start > 0 and write_counts[start - 1] <= sum(write_counts[start:]):
        start -= 1
    return commits[start:]
