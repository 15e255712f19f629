"""Exceptions for expected job failures. None of them leaves the warehouse partially published."""


class TillhouseError(Exception):
    """Base class that lets a scheduler distinguish data or configuration errors from crashes."""


class ConfigurationError(TillhouseError):
    """A required setting is missing or invalid."""


class MissingTableError(TillhouseError):
    """The requested table does not exist in the warehouse."""


class NoExtractsError(TillhouseError):
    """No sales extracts were found in the drop folders."""


class HeaderError(TillhouseError):
    """An extract is missing required columns."""


class RejectedRowsError(TillhouseError):
    """Some records do not conform to the staging schema and quarantine is disabled."""


class NoOrderDatesError(TillhouseError):
    """Staging has no order dates, so the date dimension cannot be built."""


class IncompleteStagingError(TillhouseError):
    """The fact table contains sales missing from staging, so rebuilding it from staging would lose them."""


class KeyCheckError(TillhouseError):
    """Rebuilt tables violate a primary or foreign key constraint."""


class ControlTotalError(TillhouseError):
    """The output's control totals do not reconcile with the input's."""


class ConcurrentPublishError(TillhouseError):
    """Another job published to the warehouse after this one opened it."""
