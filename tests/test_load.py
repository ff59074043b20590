"""Load invariants: replays add nothing, retries equal one load, quantities and amounts add up."""

from pyspark.sql import functions as F

from basketflow.operators.staging import accepted_staging
from basketflow.operators.warehouse import LoadInterrupted, apply_load
from basketflow.plans.load_jobs import bucketed_warehouse, stored_warehouse
from basketflow.operators.transform import transform_sales
from basketflow.sources.tables import till_sales
from basketflow.sources.warehouse import ORDERS, PRODUCTS, TRANSACTIONS
from conftest import data_dir


def transformed_lines(spark, tables):
    """Clean lines made by the transform from the raw sales; most of their files pass staging."""
    rows, _ = transform_sales(till_sales(spark, tables))
    return rows.select("source_file", "line_no", "order_id", "timestamp", "store",
                       F.col("total_price").cast("string").alias("total_price"), "product_name", "price")


def snapshot(store):
    return {t: sorted(tuple(r) for r in store.read(t).collect()) for t in (PRODUCTS, ORDERS, TRANSACTIONS)}


def test_loading_twice_equals_loading_once(spark):
    tables = data_dir("sf0.001")
    store = stored_warehouse(spark, tables, "test-twice")
    staged = accepted_staging(transformed_lines(spark, tables))
    apply_load(staged, store)
    once = snapshot(store)
    apply_load(staged, store)
    assert snapshot(store) == once


def test_one_file_at_a_time_equals_one_batch(spark):
    tables = data_dir("sf0.001")
    lines = transformed_lines(spark, tables)
    batch = stored_warehouse(spark, tables, "test-batch")
    apply_load(accepted_staging(lines), batch)
    single = stored_warehouse(spark, tables, "test-single")
    staged = accepted_staging(lines)
    # The first files one at a time, the rest as one batch.
    for (name,) in sorted(lines.select("source_file").distinct().collect())[:12]:
        apply_load(staged.filter(F.col("source_file") == name), single)
    apply_load(staged.filter(F.col("source_file") > name), single)
    assert snapshot(single) == snapshot(batch)


def test_failed_append_then_retry_equals_plain_load(spark):
    tables = data_dir("sf0.001")
    staged = accepted_staging(transformed_lines(spark, tables))
    plain = stored_warehouse(spark, tables, "test-plain")
    apply_load(staged, plain)
    for step in (PRODUCTS, ORDERS, TRANSACTIONS):
        store = stored_warehouse(spark, tables, f"test-fail-{step}")
        try:
            apply_load(staged, store, stop_after=step)
        except LoadInterrupted:
            pass
        apply_load(staged, store)
        assert snapshot(store) == snapshot(plain)


def test_new_lines_add_up_to_staged_lines(spark):
    tables = data_dir("sf0.001")
    store = stored_warehouse(spark, tables, "test-sums", seeded=False)
    staged = accepted_staging(transformed_lines(spark, tables))
    delta = apply_load(staged, store)
    products = store.read(PRODUCTS)
    ids = products.groupBy("product_name").count()
    # Each staged line is counted once per product id of its name.
    expected = (staged.join(ids, staged.s_product_name == ids.product_name)
                .agg(F.sum("count"), F.sum(F.col("s_price") * F.col("count"))).first())
    got = delta.transactions.agg(F.sum("product_quantity"), F.sum("transaction_price")).first()
    assert got[0] is not None and got[0] > 0
    assert got[0] == expected[0] and float(got[1]) == float(expected[1])
    assert products.agg(F.min("product_id")).first()[0] == 1


def test_small_loads_read_only_the_folders_of_their_orders(spark):
    tables = data_dir("sf0.001")
    staged = accepted_staging(transformed_lines(spark, tables)).persist()
    plain, bucketed = stored_warehouse(spark, tables, "test-unbucketed"), bucketed_warehouse(spark, tables, "test-bucketed")
    before = snapshot(plain)
    assert snapshot(bucketed) == before
    apply_load(staged, plain)
    for (name,) in sorted(staged.select("source_file").distinct().collect()):
        apply_load(staged.filter(F.col("source_file") == name), bucketed)
    after = snapshot(plain)
    assert all(len(after[t]) > len(before[t]) for t in after) and snapshot(bucketed) == after

    ids = plain.read(ORDERS).select("order_id").limit(2)
    wanted = {r[0] for r in ids.collect()}
    for table, rows in bucketed.matching(spark.createDataFrame([(i,) for i in wanted], "order_id string")).items():
        found = [r.order_id for r in rows.collect()]
        assert sum(i in wanted for i in found) == sum(r[0] in wanted for r in after[table])
        assert len(found) < len(after[table]) / 8
