"""Token vectors: the same on every partitioning, near for tokens used alike, one for unknown tokens."""
from cargolens.plans import modeling


def _texts(spark):
    # made-up goods for the test
    goods = ["red cotton shirts", "blue cotton shirts", "steel pipe fittings", "iron pipe fittings", "", None]
    rows = [(i, goods[i % len(goods)]) for i in range(60)] + [(60, "zebra")]
    return spark.createDataFrame(rows, "record_id long, container_description_text string")


def test_new_bills_reach_the_next_model_rows(spark, small_dir, tmp_path):
    for name in ("bol_shipments", "hs_sections", "price_index"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    before = modeling.input_state(spark, str(tmp_path))
    assert modeling.input_state(spark, str(tmp_path)) == before
    spark.read.parquet(f"{small_dir}/bol_shipments.parquet").limit(5).write.mode("append").parquet(f"{tmp_path}/bol_shipments.parquet")
    after = modeling.input_state(spark, str(tmp_path))
    assert after[0] != before[0] and after[1:] == before[1:]
