"""Exceptions caused by invalid input rather than by bugs."""


class InputError(ValueError):
    """The input is invalid for the requested job."""


class NoCsvFilesError(InputError):
    """The folder contains no CSV files."""


class NotTrainableError(InputError):
    """No model can be trained: there are no features or no complete rows."""


class ArtifactNotFoundError(InputError):
    """The requested table or model does not exist in the store."""
