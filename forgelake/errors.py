"""Exceptions that a scheduler or an operator is expected to handle."""


class LakeError(Exception):
    """Base class for all errors raised explicitly by the library."""


class TableNotFound(LakeError):
    """No table exists in the directory."""


class FolderInUse(LakeError):
    """The write was rejected because the target directory already contains other data."""


class NoUsableArchive(LakeError):
    """All expected hourly archives are missing or incomplete."""


class NothingToCommit(LakeError):
    """A load found no events, so the table's latest commit is from an earlier run."""


class CommitOutOfOrder(LakeError):
    """A write's commit timestamp is not later than the table's latest commit."""


class CommitUnfinished(LakeError):
    """A write is in progress or has failed, so the table and its history may be inconsistent."""


class CommitNotRetained(LakeError):
    """The row versions needed to read the requested snapshot are no longer retained."""

    def __init__(self, commit_time: str, retained_since: str | None):
        reason = (
            f"history is retained from {retained_since} on"
            if retained_since
            else "the table keeps no history"
        )
        super().__init__(f"cannot go back to {commit_time}: {reason}")


class BreakingSchemaChange(LakeError):
    """A schema drops the field at the dotted ``path`` or changes its type."""

    def __init__(self, path: str):
        super().__init__(
            f"field '{path}' is lost or retyped; rebuild the table to apply this schema"
        )
        self.path = path


class QualityGateFailed(LakeError):
    """A commit failed the quality check named ``check``; ``report`` holds the result rows for all checks."""

    def __init__(self, check: str, message: str, report: list):
        super().__init__(message)
        self.check = check
        self.report = report
