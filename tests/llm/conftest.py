import tempfile

import pytest
from pyspark.sql import SparkSession

from odd_texts import PROSE


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC").config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def documents(spark):
    rows = [(1, PROSE), (2, None), (3, ""), (4, PROSE), (4, PROSE), (None, "a b"), (6, "naïve  café\n\n\tx <|endoftext|> y"),
            (7, "Z" * 30_000), (8, PROSE.replace("number7,", "changed")), (9, "tail of it all")]
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), i) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, shard long")
