"""Save and load fitted models. A model becomes visible only after all its stages are saved."""

from pyspark.ml import PipelineModel

from shelflake.sources.tables import VersionedOutput


def save(model: PipelineModel, output: VersionedOutput) -> None:
    with output.commit() as path:
        model.save(path)


def load(output: VersionedOutput) -> PipelineModel:
    """Load the most recently saved model."""
    return PipelineModel.load(output.latest())
