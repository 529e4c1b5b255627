import pyarrow as pa
from pyspark.sql import functions as F

from rentmark.llm.texts import make_text_udf
from tests.support import settings


def max_batch_bytes(spark):
    texts_df = spark.range(0, 2000, 1, 1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    batch_bytes_udf = make_text_udf(
        lambda batch: [pa.repeat(batch.nbytes, len(batch))],
        "n bigint",
        slice_bytes=1 << 30,
    )
    return texts_df.agg(F.max(batch_bytes_udf(F.col("text"))["n"])).first()[0]


def test_arrow_batch_size_is_capped_unless_overridden_by_session_config(spark):
    assert max_batch_bytes(spark) < 5_000_000
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        assert max_batch_bytes(spark) >= 20_000_000
