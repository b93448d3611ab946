"""Display names of class codes logged by the classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Penguin species by class code 0, 1, 2.
PENGUIN_CLASSES = {0: "Adelie", 1: "Chinstrap", 2: "Gentoo"}
# Forest cover types by class code 1..7.
COVER_CLASSES = {1: "Spruce/Fir", 2: "Lodgepole Pine", 3: "Ponderosa Pine", 4: "Cottonwood/Willow",
                 5: "Aspen", 6: "Douglas-fir", 7: "Krummholz"}
PENGUIN_MODEL_PREFIX = "penguins_"
COVER_MODEL = "covertype-model"


def _lookup(mapping: dict[int, str], code: Column) -> Column:
    m = F.create_map(*[e for k, v in mapping.items() for e in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, code)


def decode_class(model_name: Column, prediction: Column) -> Column:
    """Class name for penguin and cover models; 'Clase n' for unknown codes; NULL for NULL."""
    code = prediction.cast("long")
    known = (F.when(model_name.startswith(PENGUIN_MODEL_PREFIX), _lookup(PENGUIN_CLASSES, code))
             .when(model_name == COVER_MODEL, _lookup(COVER_CLASSES, code)))
    return F.when(prediction.isNull(), None).otherwise(
        F.coalesce(known, F.concat(F.lit("Clase "), code.cast("string"))))


def is_classifier_with_names(model_name: Column) -> Column:
    return model_name.startswith(PENGUIN_MODEL_PREFIX) | (model_name == COVER_MODEL)
