"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """The job cannot produce a correct result from its input. The message explains what to fix."""


class MissingTableError(InputError):
    """A required table is missing from the source or the store."""


class SchemaError(InputError):
    """A declared column is missing from a table or has the wrong type."""


class CorruptFileError(InputError):
    """A CSV file cannot be parsed unambiguously. ``fault`` is the reason code, such as ``unclosed_quote``."""

    def __init__(self, file: str, fault: str):
        super().__init__(f"Cannot read {file}: {fault.replace('_', ' ')}")
        self.fault = fault


class DuplicateEnrolmentError(InputError):
    """An enrolment appears more than once, usually because of a duplicate key in an input table."""


class DuplicateBinEdgesError(InputError):
    """The values have too many ties to be split into the requested number of bins."""
