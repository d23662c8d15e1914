"""Exceptions for expected job failures."""


class TabriskError(Exception):
    """Base class for all tabrisk exceptions."""


class InputError(TabriskError):
    """An input is missing, malformed or lacks required columns."""


class ValidationError(TabriskError):
    """The data violates validation rules that the caller asked to enforce."""


class ModelError(TabriskError):
    """A model is incomplete, inconsistent or unsafe to use."""


class DestinationError(TabriskError):
    """An output location or table name is not allowed."""


class SizeLimitError(TabriskError):
    """An object that must fit on a single node, such as a vocabulary or a model, exceeds its size limit."""
