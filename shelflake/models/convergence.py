"""Convergence settings and checks for iterative estimators."""

from pyspark.ml import PipelineModel
from pyspark.ml.param.shared import HasMaxIter

# Training stops when the relative improvement in loss falls below `tol`. `maxIter` only guards against
# non-convergence, and reaching it is an error.
CONVERGENCE_PARAMS = {"tol": 1e-6, "maxIter": 10_000}


def require_converged(model: PipelineModel) -> PipelineModel:
    """Return the newly fitted model, or raise `RuntimeError` if any stage reached its iteration limit."""
    for stage in model.stages:
        if (
            isinstance(stage, HasMaxIter)
            and stage.summary.totalIterations >= stage.getMaxIter()
        ):
            raise RuntimeError(
                f"{type(stage).__name__} did not converge in {stage.getMaxIter()} iterations."
            )
    return model
