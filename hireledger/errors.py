"""Exceptions raised by hireledger jobs. Spark exceptions propagate unchanged."""


class UnknownTableError(ValueError):
    """The requested table is not one of the hiring tables."""


class MissingTableError(LookupError):
    """The table was never created, or has been dropped."""


class DamagedBackupError(RuntimeError):
    """A backup exists but is corrupt or has unexpected contents."""


class ConcurrentWriteError(RuntimeError):
    """Another job modified the output while this one was writing."""


class OversizedRecordError(ValueError):
    """A source record is too large to fit in a single value."""


class NotLoadedError(LookupError):
    """The rows to be removed are not in the table."""
