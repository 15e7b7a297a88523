"""Named business measures that can be grouped and filtered by any attribute of the model."""

from seatwise.measures.catalogue import MEASURES
from seatwise.measures.evaluation import evaluate

__all__ = ["MEASURES", "evaluate"]
