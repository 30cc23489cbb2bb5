"""Exceptions that identify the input, column or stage that caused a failure."""

from collections.abc import Iterable


class MartwrightError(Exception):
    """Base class for all errors that this library raises explicitly."""


class MissingDataError(MartwrightError):
    """A file, table or model is missing or was only partially written."""


class SchemaError(MartwrightError):
    """A required input column is missing or has the wrong type."""


class ForeignFilesError(MartwrightError):
    """The output path contains files that are not part of a previous output."""


class StageError(MartwrightError):
    """A stage of a multi-stage run failed."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a SchemaError listing any required columns that are missing from `source`."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(f"{source} lacks required columns: {', '.join(missing)}")
