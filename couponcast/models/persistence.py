"""Persistence for composite models made up of MLlib models and JSON-serializable fields."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields
from functools import partial
from typing import Any

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)

from couponcast.session import run_concurrently
from couponcast.sources.tables import create_small_dataframe

_MLLIB_MODEL_CLASSES = (
    GBTClassificationModel,
    RandomForestClassificationModel,
    RandomForestRegressionModel,
)


@dataclass(eq=False, repr=False, kw_only=True)
class CompositeModel(Model, MLWritable, MLReadable):
    """Base class for the library's models, which work as MLlib pipeline stages and support ``save`` and ``load``.

    Each submodel in ``parts`` is saved to its own directory. Other subclass fields are stored in the metadata and must
    be JSON-serializable.
    """

    parts: list[Model] = field(default_factory=list)

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _CompositeModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CompositeModelReader(cls)


class _CompositeModelWriter(MLWriter):
    def __init__(self, model: CompositeModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        metadata_df = create_small_dataframe(
            self.sparkSession, [(json.dumps(self._metadata()),)], {"value": "string"}
        )
        save_tasks = [
            partial(part.save, f"{path}/part-{index}")
            for index, part in enumerate(self.model.parts)
        ]
        run_concurrently(
            self.sparkSession,
            [*save_tasks, lambda: metadata_df.write.text(f"{path}/metadata")],
        )

    def _metadata(self) -> dict[str, Any]:
        """Build the metadata that MLlib's readers expect, plus the model's own fields."""
        model = self.model
        return {
            "class": _class_name(type(model)),
            "uid": model.uid,
            "sparkVersion": self.sparkSession.version,
            "paramMap": {},
            "defaultParamMap": {},
            "values": {
                item.name: getattr(model, item.name)
                for item in fields(model)
                if item.name != "parts"
            },
            "parts": [type(part).__name__ for part in model.parts],
        }


class _CompositeModelReader(MLReader):
    def __init__(self, model_class: type[CompositeModel]) -> None:
        super().__init__()
        self.model_class = model_class

    def load(self, path: str) -> CompositeModel:
        metadata = DefaultParamsReader.loadMetadata(
            path, self.sparkSession, _class_name(self.model_class)
        )
        classes = {
            cls.__name__: cls
            for cls in (*_MLLIB_MODEL_CLASSES, *CompositeModel.__subclasses__())
        }
        load_tasks = (
            partial(classes[name].load, f"{path}/part-{index}")
            for index, name in enumerate(metadata["parts"])
        )
        model = self.model_class(
            parts=run_concurrently(self.sparkSession, load_tasks), **metadata["values"]
        )
        model.uid = metadata["uid"]
        return model


def _class_name(model_class: type) -> str:
    return f"{model_class.__module__}.{model_class.__name__}"
