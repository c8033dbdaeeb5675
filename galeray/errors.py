"""Exceptions raised for invalid job inputs."""


class InputError(ValueError):
    """An entire input is unusable. Individual bad rows are quarantined or nulled instead."""


class MissingTableError(InputError):
    """A required table does not exist, or its last write did not finish."""


class MissingColumnsError(InputError):
    """A table is missing required columns."""

    def __init__(self, table: str, columns: list[str]):
        super().__init__(f"{table} lacks required columns: {', '.join(columns)}")
        self.table = table
        self.columns = columns
