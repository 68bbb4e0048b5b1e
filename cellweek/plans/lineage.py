"""Lineage tracking to detect stale pipeline outputs.

Each stage write records the versions of the raw reports and all upstream stages, so new data or
rerunning a stage invalidates all downstream stages.
"""

from functools import cached_property

from cellweek.sources.inputs import get_reports_version
from cellweek.sources.workspace import Output, Workspace

CLEAN = "tables/clean_incidents"
LABELLED = "tables/labelled_incidents"
FEATURES = "tables/features"
ENCODER = "reports/encoder"
FOREST = "models/random_forest"
IMPORTANCES = "tables/forest_importances"
_STAGE_ORDER = [CLEAN, LABELLED, FEATURES, ENCODER, FOREST, IMPORTANCES]


class Lineage:
    """Track a workspace's pipeline stage versions against a raw data directory."""

    def __init__(self, workspace: Workspace, data_dir: str):
        self.spark = workspace.spark
        self.workspace = workspace
        self.data_dir = data_dir

    @cached_property
    def _reports_version(self) -> str | None:
        return get_reports_version(self.spark, self.data_dir)

    def output(self, stage: str) -> Output:
        return Output(self.spark, f"{self.workspace.path}/{stage}")

    def stamp(self, stage: str) -> str:
        """Return the stage's current input version, built from the raw reports version and upstream write counts."""
        write_counts = (
            len(self.output(upstream).writes())
            for upstream in _STAGE_ORDER[: _STAGE_ORDER.index(stage)]
        )
        return "-".join(map(str, [self._reports_version, *write_counts]))

    def is_current(self, stage: str, output: Output | None = None) -> bool:
        """Return whether the stage, or another output with the same inputs, is saved and up to date.

        A manually saved output has no input version and is assumed to be current. If the data directory has
        no raw reports, only the upstream stage versions are compared.
        """
        writes = (output or self.output(stage)).writes()
        if not writes or not writes[-1].batch:
            return bool(writes)
        version_slice = slice(0 if self._reports_version else 1, None)
        return (
            writes[-1].batch.split("-")[version_slice]
            == self.stamp(stage).split("-")[version_slice]
        )

    def remember(self, stage: str, **settings: float) -> None:
        """Save a stage's parameters so that a rebuild does not fall back to the defaults."""
        self.workspace.document(f"settings/{stage}").write(settings)

    def settings(self, stage: str) -> dict:
        document = self.workspace.document(f"settings/{stage}")
        return document.read() if document.exists() else {}
