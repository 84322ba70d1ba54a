"""Exceptions that callers may want to handle separately. Invalid arguments raise ``ValueError``."""

from collections.abc import Mapping


class DaywrightError(Exception):
    """Base class for daywright exceptions."""


class ConstraintViolation(DaywrightError):
    """Rows violate a constraint. ``violations`` maps each failed check to its failing row count."""

    def __init__(self, subject: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = "; ".join(
            f"{check}: {count}" for check, count in sorted(self.violations.items())
        )
        super().__init__(f"{subject} breaks its constraints ({details})")


class TargetExists(DaywrightError):
    """A table already exists at the target, and overwriting was not requested."""


class TableNotFound(DaywrightError):
    """No table has been published at the target."""


class AlreadyInstalled(TargetExists):
    """The requested version is already installed at the target."""


class VersionMismatch(DaywrightError):
    """The target's recorded version differs from the version the job requires."""


class InstallFailed(DaywrightError):
    """Building or writing the calendar failed. The original exception is chained as the cause."""
