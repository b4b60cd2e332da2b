"""Input tables built from the rows that a test states."""

from datetime import datetime

from casepulse import schemas


def ts(text):
    return None if text is None else datetime.fromisoformat(text)


def frame(spark, name, rows):
    """A DataFrame with the declared schema of input table ``name``."""
    schema = schemas.TABLES[name]
    width = len(schema.fields)
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema)
