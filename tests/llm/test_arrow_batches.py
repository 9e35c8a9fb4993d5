import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import segmentation
from cardrisk.llm.blocks import text_blocks

ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_for_long_texts(spark, monkeypatch):
    def size_checked_text_blocks(texts: pa.Array, *limits: int):
        if texts.nbytes > 3_000_000:
            raise MemoryError(f"A batch of {texts.nbytes} bytes")
        return text_blocks(texts, *limits)

    spark.conf.unset(ARROW_MAX_BYTES_KEY)
    monkeypatch.setattr(segmentation, "text_blocks", size_checked_text_blocks)
    text = F.concat(F.col("id").cast("string"), F.repeat(F.lit(" word"), 4000)).alias(
        "text"
    )
    docs_df = spark.range(300, numPartitions=1).select(
        F.col("id").alias("doc_id"), text
    )
    assert (
        segmentation.sample_segmentations(docs_df)
        .filter("samples[0].round_trip")
        .count()
        == 300
    )


def test_preserves_user_configured_batch_size(spark, settings):
    settings({ARROW_MAX_BYTES_KEY: "16777216b"})
    segmentation.sample_segmentations(spark.sql("SELECT 1 AS doc_id, 'word' AS text"))
    assert spark.conf.get(ARROW_MAX_BYTES_KEY) == "16777216b"
