"""Errors that an operator can act on. Their messages never contain patient data."""


class RollcallError(Exception):
    """A job could not run with the given inputs or folders."""


class SchemaMismatchError(RollcallError):
    """A declared column is missing from a source table or has a different type."""


class NoCommittedVersionError(RollcallError):
    """No committed version was found in a folder that should have one."""


class RejectedRecordsError(RollcallError):
    """A strict run encountered response records that cannot be matched."""

    def __init__(self, counts: dict[str, int]) -> None:
        self.counts = counts
        summary = ", ".join(
            f"{count} {reason}" for reason, count in sorted(counts.items())
        )
        super().__init__(f"response records were rejected: {summary}")
