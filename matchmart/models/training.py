"""Helpers for training, saving and loading Spark ML models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from matchmart.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def fit(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a model and log a warning if it hits the iteration limit instead of converging."""
    model = estimator.fit(train_df)
    if estimator.hasParam("tol"):
        summary = model.summary
        iterations = (
            summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
        )
        if iterations >= estimator.getMaxIter():
            log.warning(
                "%s did not converge in %d iterations",
                type(estimator).__name__,
                iterations,
            )
    return model


def feature_vector(feature_cols: Sequence[Column | str]) -> Column:
    """Assemble non-null numeric columns into the ``features`` vector that Spark ML expects."""
    return array_to_vector(array(*feature_cols).cast("array<double>")).alias("features")


@dataclass(frozen=True)
class SavedModel:
    """A model's name in the model store and the class used to load it."""

    name: str
    kind: type[Model]

    def train(
        self, model_store: VersionedFolder, estimator: Estimator, train_df: DataFrame
    ) -> None:
        """Fit and save the model, replacing any previous one. No-op if ``train_df`` is empty."""
        if not train_df.isEmpty():
            with model_store.change() as txn:
                fit(estimator, train_df).save(txn.replace(self.name))

    def load(self, model_store: VersionedFolder) -> Model | None:
        """Load the saved model, or return ``None`` if it does not exist."""
        paths = model_store.current().paths(self.name)
        return self.kind.load(paths[0]) if paths else None
