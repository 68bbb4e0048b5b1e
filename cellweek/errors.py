"""Exception types that callers can handle separately."""


class CellweekError(Exception):
    """Base class for failures caused by input data or saved artifacts rather than bugs."""


class ValidationError(CellweekError, ValueError):
    """The data or a feature list violates a constraint that a job relies on."""


class SingleClassError(ValidationError):
    """The training data contains only one class: all hotspots or no hotspots."""


class MissingArtifactError(CellweekError, FileNotFoundError):
    """A table, report or model is missing or was never fully written."""


class UnreadableArtifactError(CellweekError):
    """A report or model was saved, but cannot be loaded."""


class StageError(CellweekError):
    """A pipeline stage failed; the cause is attached."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage
