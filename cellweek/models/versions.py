"""Model registry that tracks a workspace's forest versions and which one is serving."""

from cellweek.sources.workspace import Document, Output, Workspace

FIRST_VERSION = 1


class ForestRegistry:
    """Registry of forest versions, each with its own model, encoder and metrics.

    One document lists the completed reviews, and its last entry identifies the serving version. A single
    write therefore both completes a review and switches the model.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.reviews = workspace.document("forest_reviews")

    def model(self, version: int) -> Output:
        return self.workspace.model(f"forest_versions/{version}")

    def metrics(self, version: int) -> Document:
        return self.workspace.document(f"forest_versions/{version}")

    def serving(self) -> int:
        """Return the version number currently serving requests."""
        completed_reviews = self.reviews.read()
        return (
            completed_reviews[-1]["serving_version"]
            if completed_reviews
            else FIRST_VERSION
        )
