from pyspark.sql import functions as F

from cargolens.functions.text import TOKEN, WHITE_SPACE_CLASS


def test_tokens_end_at_each_white_space_character(spark):
    letters = spark.range(0x3100).select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c"))
    apart = letters.where(F.col("c").rlike(f"^{TOKEN}$") == F.col("c").rlike(f"^[{WHITE_SPACE_CLASS}]$"))
    assert letters.count() > 12_000 and apart.count() == 0
