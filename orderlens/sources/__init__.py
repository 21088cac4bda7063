"""Reading, typing, ingesting and storing the seven order tables."""

from orderlens.sources.model import TABLES, Model, load_model, typed_model

__all__ = ["TABLES", "Model", "load_model", "typed_model"]
