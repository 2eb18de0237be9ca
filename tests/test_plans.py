"""Plan shape: filters reach the Parquet scan and each document is parsed once."""

from msgshred.plans import batch


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_and_queue_filters_are_pushed_to_the_scan(spark, sf001):
    assert "StringStartsWith(topic,screening/)" in plan_of(batch.topic_wildcard_scan(spark, sf001))
    assert "EqualTo(queue,queue://SCREENING.HITS)" in plan_of(batch.queue_batch_scan(spark, sf001))
    assert "StringStartsWith(topic,screening/)" in plan_of(batch.hit_counts_by_list_day(spark, sf001))


def test_scans_read_only_the_columns_they_need(spark, sf001):
    plan = plan_of(batch.queue_pending_depth(spark, sf001))
    assert "ReadSchema: struct<messageId:string,queue:string>" in plan
    assert "content" not in plan


def test_each_document_is_parsed_once(spark, sf001):
    for job in (batch.xml_auto_shred, batch.xpath_extract, batch.payment_fields_extract, batch.entity_fields_flat,
                batch.hit_score_quantiles, batch.xml_parse, batch.xml_pretty_export_rows):
        plan = plan_of(job(spark, sf001))
        assert plan.count("ArrowEvalPython") == 1, job.__name__
        assert plan.count("from_xml(") <= 1, job.__name__
