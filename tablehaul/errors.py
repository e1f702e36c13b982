"""Exceptions raised by jobs. Invalid arguments raise ``ValueError`` before any work starts."""


class TablehaulError(RuntimeError):
    """Base class for all errors raised by a running job."""


class SourceNotFound(TablehaulError):
    """The requested table does not exist in the source."""


class SchemaMismatch(TablehaulError):
    """The incoming rows do not match the target table's schema."""


class ConcurrentModification(TablehaulError):
    """Another writer published the table after this draft was created from it."""


class CountCheckFailed(TablehaulError):
    """The target failed the row count check and was not published. ``result`` holds the counts."""

    def __init__(self, message: str, result):
        super().__init__(message)
        self.result = result


class RunAborted(TablehaulError):
    """A table failed in a multi-table run. ``results`` covers the tables published before the failure."""

    def __init__(self, message: str, results: list):
        super().__init__(message)
        self.results = results


class DelimiterCollision(TablehaulError):
    """Values in an unquoted export contain the delimiter, so no files were published."""

    def __init__(self, delimiter: str, row_count: int):
        super().__init__(
            f"{row_count} rows hold the delimiter {delimiter!r}; choose another or quote the fields"
        )
        self.rows = row_count


class TooManyBadLines(TablehaulError):
    """The number of malformed lines exceeded ``max_errors``, so nothing was loaded."""

    def __init__(self, bad_line_count: int, max_errors: int, example: str):
        super().__init__(
            f"{bad_line_count} bad lines exceed the budget of {max_errors}; for example {example}"
        )
        self.bad_lines = bad_line_count


class NoInputFiles(TablehaulError):
    """An overwrite load found no input files, so the table was left unchanged."""


class ManifestError(TablehaulError):
    """A manifest cannot be read, or one of its mandatory files is missing."""


class ScriptError(TablehaulError):
    """A statement in a SQL script failed. ``statement_no`` is 1-based."""

    def __init__(self, message: str, statement_no: int):
        super().__init__(message)
        self.statement_no = statement_no


class DatabaseError(TablehaulError):
    """A database request failed. Credentials are redacted from the message."""
