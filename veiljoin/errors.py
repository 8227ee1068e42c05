"""Exception types that callers may want to handle separately."""


class InvalidRecordsError(ValueError):
    """A job in strict mode encountered records that cannot be indexed."""


class LabelModeMismatchError(ValueError):
    """Labeled data was used with an unlabeled index, or vice versa."""


class SecretMismatchError(PermissionError):
    """The secret does not match the one used to build the index."""


class ReadOnlyIndexError(PermissionError):
    """The operation requires the sender's secret, but the index was opened without it."""


class MissingItemsError(LookupError):
    """A strict read or removal referenced items that are not in the index."""


class ExchangeError(ValueError):
    """A response does not match its request one-to-one."""


class StaleVersionError(RuntimeError):
    """A write, delta or replica is based on a different version of the index."""
