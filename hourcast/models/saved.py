"""JSON persistence for models with only a few parameters."""

import json
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.sql import SparkSession

from hourcast.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class SavedModel:
    """Base class that persists a subclass's fields as JSON at `<model_dir>/<file_name>`."""

    file_name: ClassVar[str]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to `model_dir`. Fails if one already exists there."""
        HadoopFileSystem(spark).publish_text(
            f"{model_dir}/{self.file_name}", json.dumps(asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model from `model_dir`."""
        return cls(
            **json.loads(
                HadoopFileSystem(spark).read_text(f"{model_dir}/{cls.file_name}")
            )
        )
