from tillhouse.llm.frames import prefilter_by_bitmap


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000).toDF("doc_id")
    filtered_df = prefilter_by_bitmap(
        df, df.filter("doc_id % 10 = 0").selectExpr("int(doc_id) AS doc_id")
    )
    assert (
        filtered_df.filter("doc_id % 10 = 0").count() == 10_000
        and filtered_df.count() < 10_100
    )
